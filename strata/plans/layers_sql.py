"""Reference SQL (DuckDB dialect) for the layer jobs, used as test oracles.

Each constant states, over the landed tables registered as views under
their own names, what the job of the same name returns.  The fragments at
the top spell out the cleaning rules once; the queries are assembled from
them.
"""

# Outer U+0020 spaces removed.
def trim_sql(col: str) -> str:
    return f"trim({col}, ' ')"


# Lenient date: the four accepted spellings, anything else null.
def date_sql(col: str) -> str:
    t = trim_sql(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( ([01]?\\d|2[0-3]):[0-5]\\d(:[0-5]\\d(\\.\\d{{1,9}})?)?)?') "
        f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{8}}') THEN try_strptime({t}, '%Y%m%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN try_strptime({t}, '%Y/%m/%d')::DATE END"
    )


# Lenient decimal: plain numerals only, rounded half away from zero.
def decimal_sql(col: str) -> str:
    t = trim_sql(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


LINE_AMOUNT_SQL = (
    "round(CAST(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice AS DECIMAL(24,2)) "
    "* (1 - CAST(Discount AS DECIMAL(12,6))), 2)::DECIMAL(18,2)"
)

CUSTOMER_COLS = "CustomerID, CompanyName, ContactName, ContactTitle, Address, City, Region, PostalCode, Country, Phone, Fax"
ORDER_COLS = (
    "OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight, "
    "ShipName, ShipAddress, ShipCity, ShipRegion, ShipPostalCode, ShipCountry"
)
DETAIL_COLS = "OrderID, ProductID, UnitPrice, Quantity, Discount"

# Column order that breaks ties between order versions landed at the same moment.
ORDER_TIEBREAK = [
    "CustomerID", "OrderDate", "ShippedDate", "Freight", "ShipCity", "ShipCountry",
    "EmployeeID", "RequiredDate", "ShipVia", "ShipName", "ShipAddress", "ShipRegion", "ShipPostalCode",
]

RAW_CUSTOMERS = f"""
SELECT {CUSTOMER_COLS} FROM customer_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
"""

RAW_ORDERS = f"SELECT {ORDER_COLS} FROM order_headers"
RAW_ORDER_DETAILS = f"SELECT {DETAIL_COLS} FROM order_lines"
RAW_PRODUCTS = (
    "SELECT ProductID, ProductName, SupplierID, CategoryID, QuantityPerUnit, UnitPrice, "
    "UnitsInStock, UnitsOnOrder, ReorderLevel, Discontinued FROM products"
)
RAW_CATEGORIES = "SELECT CategoryID, CategoryName, Description FROM categories"
RAW_ORDERS_ROW_COUNT = "SELECT count(*)::BIGINT AS OrdersRowCount FROM order_headers"

SILVER_CUSTOMERS = f"""
SELECT DISTINCT {", ".join(f"{trim_sql(c)} AS {c}" for c in CUSTOMER_COLS.split(", "))}
FROM ({RAW_CUSTOMERS}) r
WHERE nullif({trim_sql('CustomerID')}, '') IS NOT NULL AND nullif({trim_sql('CompanyName')}, '') IS NOT NULL
"""

_ORDER_SELECT = f"""
  OrderID, {trim_sql('CustomerID')} AS CustomerID, EmployeeID,
  {date_sql('OrderDate')} AS OrderDate, {date_sql('RequiredDate')} AS RequiredDate,
  {date_sql('ShippedDate')} AS ShippedDate, ShipVia, {decimal_sql('Freight')} AS Freight,
  {trim_sql('ShipName')} AS ShipName, {trim_sql('ShipAddress')} AS ShipAddress, {trim_sql('ShipCity')} AS ShipCity,
  {trim_sql('ShipRegion')} AS ShipRegion, {trim_sql('ShipPostalCode')} AS ShipPostalCode,
  {trim_sql('ShipCountry')} AS ShipCountry"""

_ORDER_VALID = f"""OrderID IS NOT NULL AND nullif({trim_sql('CustomerID')}, '') IS NOT NULL
  AND ({date_sql('OrderDate')}) IS NOT NULL"""

SILVER_ORDERS = f"SELECT DISTINCT {_ORDER_SELECT} FROM order_headers WHERE {_ORDER_VALID}"

SILVER_ORDERS_LATEST = f"""
SELECT {ORDER_COLS}, landed_at FROM (
  SELECT {_ORDER_SELECT}, landed_at FROM order_headers WHERE {_ORDER_VALID}
) v
QUALIFY row_number() OVER (
  PARTITION BY OrderID ORDER BY landed_at DESC, {", ".join(c + " DESC NULLS LAST" for c in ORDER_TIEBREAK)}) = 1
"""

SILVER_ORDER_DETAILS = f"""
SELECT DISTINCT {DETAIL_COLS} FROM order_lines
WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL AND Quantity > 0
"""

DIM_CUSTOMER = f"SELECT DISTINCT {CUSTOMER_COLS} FROM ({SILVER_CUSTOMERS}) s"

DIM_PRODUCT = f"""
SELECT DISTINCT p.ProductID, {trim_sql('p.ProductName')} AS ProductName, p.CategoryID, c.CategoryName,
  {trim_sql('p.QuantityPerUnit')} AS QuantityPerUnit, p.UnitPrice, p.Discontinued
FROM products p LEFT JOIN categories c ON p.CategoryID = c.CategoryID
"""


def fact_sql(orders_sql: str) -> str:
    return f"""
SELECT l.OrderID, o.OrderDate, o.ShippedDate, o.CustomerID, l.ProductID, l.Quantity, l.UnitPrice,
  l.Discount, {LINE_AMOUNT_SQL.replace('Quantity', 'l.Quantity').replace('UnitPrice', 'l.UnitPrice').replace('Discount', 'l.Discount')} AS LineAmount,
  o.Freight, o.ShipCity, o.ShipCountry
FROM ({SILVER_ORDER_DETAILS}) l JOIN ({orders_sql}) o ON l.OrderID = o.OrderID
"""


FACT_SALES = fact_sql(SILVER_ORDERS)
FACT_SALES_CURRENT = fact_sql(SILVER_ORDERS_LATEST)

FACT_SALES_NUMBERED_LINES = f"""
WITH lines AS (
  SELECT OrderID, LineNumber, ProductID, UnitPrice, Quantity, Discount FROM numbered_order_lines
  WHERE OrderID IS NOT NULL AND LineNumber IS NOT NULL AND ProductID IS NOT NULL AND Quantity > 0
  QUALIFY row_number() OVER (PARTITION BY OrderID, LineNumber ORDER BY landed_at DESC, ProductID DESC,
    UnitPrice DESC NULLS LAST, Quantity DESC, Discount DESC NULLS LAST) = 1)
SELECT OrderID, LineNumber, OrderDate, ShippedDate, CustomerID, ProductID, Quantity, UnitPrice, Discount,
  {LINE_AMOUNT_SQL} AS LineAmount, Freight, ShipCity, ShipCountry
FROM lines JOIN ({SILVER_ORDERS_LATEST}) o USING (OrderID)
"""

DEPLOY_WAREHOUSE_LAYERS = f"""
SELECT 'raw' AS layer, 'v_customers' AS relation, (SELECT count(*) FROM ({RAW_CUSTOMERS}))::BIGINT AS row_count
UNION ALL SELECT 'raw', 'v_orders', (SELECT count(*) FROM order_headers)::BIGINT
UNION ALL SELECT 'raw', 'v_order_details', (SELECT count(*) FROM order_lines)::BIGINT
UNION ALL SELECT 'raw', 'v_products', (SELECT count(*) FROM products)::BIGINT
UNION ALL SELECT 'raw', 'v_categories', (SELECT count(*) FROM categories)::BIGINT
UNION ALL SELECT 'silver', 'v_customers_clean', (SELECT count(*) FROM ({SILVER_CUSTOMERS}))::BIGINT
UNION ALL SELECT 'silver', 'v_orders_clean', (SELECT count(*) FROM ({SILVER_ORDERS}))::BIGINT
UNION ALL SELECT 'silver', 'v_order_details_clean', (SELECT count(*) FROM ({SILVER_ORDER_DETAILS}))::BIGINT
UNION ALL SELECT 'gold', 'v_dim_customer', (SELECT count(*) FROM ({DIM_CUSTOMER}))::BIGINT
UNION ALL SELECT 'gold', 'v_dim_product', (SELECT count(*) FROM ({DIM_PRODUCT}))::BIGINT
UNION ALL SELECT 'gold', 'v_fact_sales', (SELECT count(*) FROM ({FACT_SALES}))::BIGINT
"""

PERSIST_LAYERS_PARQUET = f"""
SELECT 'silver.customers_clean' AS relation, (SELECT count(*) FROM ({SILVER_CUSTOMERS}) a)::BIGINT AS row_count,
  NULL::BIGINT AS partition_count
UNION ALL SELECT 'silver.orders_clean', (SELECT count(*) FROM ({SILVER_ORDERS}) b)::BIGINT, NULL::BIGINT
UNION ALL SELECT 'silver.order_details_clean', (SELECT count(*) FROM ({SILVER_ORDER_DETAILS}) c)::BIGINT, NULL::BIGINT
UNION ALL SELECT 'gold.dim_customer', (SELECT count(*) FROM ({DIM_CUSTOMER}) d)::BIGINT, NULL::BIGINT
UNION ALL SELECT 'gold.dim_product', (SELECT count(*) FROM ({DIM_PRODUCT}) e)::BIGINT, NULL::BIGINT
UNION ALL SELECT 'gold.fact_sales', (SELECT count(*) FROM ({FACT_SALES}) f)::BIGINT,
  (SELECT count(DISTINCT year(OrderDate) * 100 + month(OrderDate)) FROM ({FACT_SALES}) g)::BIGINT
"""
