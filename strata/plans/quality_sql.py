"""Reference SQL (DuckDB dialect) for the data-quality jobs, used as test oracles."""

from strata.plans.layers_sql import (
    CUSTOMER_COLS,
    DETAIL_COLS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_CURRENT,
    FACT_SALES_NUMBERED_LINES,
    ORDER_COLS,
    RAW_CUSTOMERS,
    SILVER_CUSTOMERS,
    SILVER_ORDER_DETAILS,
    SILVER_ORDERS,
    date_sql,
    decimal_sql,
    trim_sql,
)


def _blank(col: str) -> str:
    return f"nullif({trim_sql(col)}, '') IS NULL"


QUARANTINE_CUSTOMERS = f"""
SELECT {CUSTOMER_COLS},
  CASE WHEN {_blank('CustomerID')} THEN 'missing_customer_id' ELSE 'missing_company_name' END AS reason
FROM ({RAW_CUSTOMERS}) r
WHERE {_blank('CustomerID')} OR {_blank('CompanyName')}
"""

_ORDER_REASON = f"""CASE WHEN OrderID IS NULL THEN 'missing_order_id'
  WHEN {_blank('CustomerID')} THEN 'missing_customer_id'
  WHEN ({date_sql('OrderDate')}) IS NULL THEN 'bad_order_date' END"""

QUARANTINE_ORDERS = f"""
SELECT * FROM (SELECT {ORDER_COLS}, source_file, landed_at, {_ORDER_REASON} AS reason FROM order_headers) q
WHERE reason IS NOT NULL
"""

QUARANTINE_ORDER_LINES = f"""
SELECT * FROM (
  SELECT {DETAIL_COLS}, source_file, landed_at,
    CASE WHEN OrderID IS NULL THEN 'missing_order_id' WHEN ProductID IS NULL THEN 'missing_product_id'
         WHEN Quantity IS NULL OR Quantity <= 0 THEN 'non_positive_quantity' END AS reason
  FROM order_lines) q
WHERE reason IS NOT NULL
"""


QUARANTINE_PRODUCTS = """
SELECT * FROM (
  SELECT *, CASE WHEN ProductID IS NULL THEN 'missing_product_id'
    WHEN least(UnitsInStock, UnitsOnOrder, ReorderLevel) < 0
      OR greatest(UnitsInStock, UnitsOnOrder, ReorderLevel) > 32767 THEN 'stock_out_of_range' END AS reason
  FROM product_files)
WHERE reason IS NOT NULL
"""

ORDER_LINE_FEED_COMPARISON = f"""
WITH sides AS (
  SELECT OrderID, ProductID, (Quantity, UnitPrice, Discount) AS triple, LineAmount, 1 AS plain FROM ({FACT_SALES_CURRENT})
  UNION ALL
  SELECT OrderID, ProductID, (Quantity, UnitPrice, Discount), LineAmount, 0 FROM ({FACT_SALES_NUMBERED_LINES})),
pairs AS (
  SELECT OrderID, ProductID,
    coalesce(list_sort(list(triple::VARCHAR) FILTER (plain = 1)), []) AS p,
    coalesce(list_sort(list(triple::VARCHAR) FILTER (plain = 0)), []) AS n,
    coalesce(sum(LineAmount) FILTER (plain = 1), 0)::DECIMAL(28,2) AS plain_revenue,
    coalesce(sum(LineAmount) FILTER (plain = 0), 0)::DECIMAL(28,2) AS numbered_revenue
  FROM sides GROUP BY OrderID, ProductID)
SELECT OrderID, ProductID,
  CASE WHEN n = [] THEN 'only_plain' WHEN p = [] THEN 'only_numbered'
    WHEN list_sort(list_distinct(p)) = list_sort(list_distinct(n)) THEN 'repeats' ELSE 'values' END AS reason,
  len(p) AS plain_lines, len(n) AS numbered_lines, plain_revenue, numbered_revenue
FROM pairs WHERE p <> n
"""


def _rule(table: str, rule: str, source: str, condition: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM {source})::BIGINT AS rows_checked, "
        f"(SELECT count(*) FROM {source} WHERE {condition})::BIGINT AS rows_failed"
    )


def _duplicates(table: str, source: str, cols: str) -> str:
    return (
        f"SELECT '{table}', 'duplicate_row', (SELECT count(*) FROM {source})::BIGINT, "
        f"((SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {source})))::BIGINT"
    )


_CUR = f"({RAW_CUSTOMERS}) c"
DATA_QUALITY_SUMMARY = "\nUNION ALL ".join(
    [
        _rule("customer_snapshots", "missing_customer_id", _CUR, _blank("CustomerID")),
        _rule("customer_snapshots", "missing_company_name", _CUR, _blank("CompanyName")),
        _duplicates("customer_snapshots", _CUR, CUSTOMER_COLS),
        _rule("order_headers", "missing_order_id", "order_headers", "OrderID IS NULL"),
        _rule("order_headers", "missing_customer_id", "order_headers", _blank("CustomerID")),
        _rule("order_headers", "bad_order_date", "order_headers", f"({date_sql('OrderDate')}) IS NULL"),
        _rule(
            "order_headers",
            "bad_freight",
            "order_headers",
            f"nullif({trim_sql('Freight')}, '') IS NOT NULL AND ({decimal_sql('Freight')}) IS NULL",
        ),
        _duplicates("order_headers", "order_headers", ORDER_COLS),
        _rule("order_lines", "missing_order_id", "order_lines", "OrderID IS NULL"),
        _rule("order_lines", "missing_product_id", "order_lines", "ProductID IS NULL"),
        _rule("order_lines", "non_positive_quantity", "order_lines", "Quantity IS NULL OR Quantity <= 0"),
        _rule("order_lines", "discount_out_of_range", "order_lines", "Discount < 0 OR Discount > 1"),
        _duplicates("order_lines", "order_lines", DETAIL_COLS),
    ]
)


def _reconcile(entity: str, raw: str, rejected: str, clean: str) -> str:
    return f"""SELECT '{entity}' AS entity, r.n::BIGINT AS raw_rows, q.n::BIGINT AS rejected_rows,
  (r.n - q.n - s.n)::BIGINT AS duplicate_rows, s.n::BIGINT AS silver_rows
FROM (SELECT count(*) AS n FROM ({raw}) a) r, (SELECT count(*) AS n FROM ({rejected}) b) q,
     (SELECT count(*) AS n FROM ({clean}) c) s"""


LAYER_ROW_RECONCILIATION = "\nUNION ALL ".join(
    [
        _reconcile("customers", RAW_CUSTOMERS, QUARANTINE_CUSTOMERS, SILVER_CUSTOMERS),
        _reconcile("orders", "SELECT * FROM order_headers", QUARANTINE_ORDERS, SILVER_ORDERS),
        _reconcile("order_details", "SELECT * FROM order_lines", QUARANTINE_ORDER_LINES, SILVER_ORDER_DETAILS),
    ]
)

KEY_CONFLICTS = f"""
SELECT 'customer' AS entity, CustomerID AS key_value, count(*)::BIGINT AS versions
FROM ({SILVER_CUSTOMERS}) a GROUP BY CustomerID HAVING count(*) >= 2
UNION ALL
SELECT 'order', OrderID::VARCHAR, count(*)::BIGINT FROM ({SILVER_ORDERS}) b GROUP BY OrderID HAVING count(*) >= 2
UNION ALL
SELECT 'product', ProductID::VARCHAR, count(*)::BIGINT FROM ({DIM_PRODUCT}) c
WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING count(*) >= 2
"""

ORPHAN_ORDER_LINES = f"""
SELECT * FROM ({SILVER_ORDER_DETAILS}) d WHERE OrderID NOT IN (SELECT OrderID FROM ({SILVER_ORDERS}) o)
"""

ORDERS_WITHOUT_LINES = f"""
SELECT OrderID, count(*)::BIGINT AS order_rows FROM ({SILVER_ORDERS}) o
WHERE OrderID NOT IN (SELECT OrderID FROM ({SILVER_ORDER_DETAILS}) d) GROUP BY OrderID
"""

FACT_UNKNOWN_DIMENSION_KEYS = f"""
WITH f AS ({FACT_SALES})
SELECT 'customer' AS dimension, CustomerID AS key_value, count(*)::BIGINT AS fact_rows,
  sum(LineAmount)::DECIMAL(28,2) AS line_amount
FROM f WHERE CustomerID NOT IN (SELECT CustomerID FROM ({DIM_CUSTOMER}) c) GROUP BY CustomerID
UNION ALL
SELECT 'product', ProductID::VARCHAR, count(*)::BIGINT, sum(LineAmount)::DECIMAL(28,2)
FROM f WHERE ProductID NOT IN (SELECT ProductID FROM ({DIM_PRODUCT}) p WHERE ProductID IS NOT NULL) GROUP BY ProductID
"""
