"""Reference SQL (DuckDB dialect) for the report jobs, used as test oracles.

Every query reads the current sales fact (or the latest order versions) as
a common table expression built from the layer SQL.
"""

from strata.plans.layers_sql import (
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_CURRENT,
    SILVER_ORDER_DETAILS,
    SILVER_ORDERS,
    SILVER_ORDERS_LATEST,
    trim_sql,
)

F = f"f AS ({FACT_SALES_CURRENT})"
L = f"l AS ({SILVER_ORDERS_LATEST})"
MONTH = "date_trunc('month', OrderDate)::DATE"
NET = "coalesce(sum(LineAmount), 0)::DECIMAL(28,2)"

# Product -> category when unambiguous, and the category's single trimmed name.
CATEGORY_CTES = f"""
pc AS (
  SELECT ProductID, CASE WHEN count(DISTINCT CategoryID) = 1 THEN min(CategoryID) END AS Cat
  FROM products WHERE ProductID IS NOT NULL GROUP BY ProductID),
cn AS (
  SELECT CategoryID, CASE WHEN count(DISTINCT {trim_sql('CategoryName')}) = 1 THEN min({trim_sql('CategoryName')}) END AS CategoryName
  FROM categories GROUP BY CategoryID),
fc AS (SELECT f.*, pc.Cat FROM f LEFT JOIN pc ON f.ProductID = pc.ProductID)"""

ORDER_TOTALS = f"""
WITH {F}
SELECT OrderID, any_value(OrderDate) AS OrderDate, any_value(CustomerID) AS CustomerID,
  count(*)::BIGINT AS line_count, sum(Quantity)::BIGINT AS units,
  sum(CASE WHEN UnitPrice IS NOT NULL THEN Quantity * UnitPrice END)::DECIMAL(28,2) AS gross_amount,
  sum(LineAmount)::DECIMAL(28,2) AS net_amount, any_value(Freight) AS freight,
  (sum(LineAmount) + coalesce(any_value(Freight), 0))::DECIMAL(28,2) AS order_total
FROM f GROUP BY OrderID
"""

ORDER_VERSION_FANOUT = f"""
WITH v AS (SELECT OrderID, count(*) AS versions FROM ({SILVER_ORDERS}) s GROUP BY OrderID HAVING count(*) >= 2),
a AS (SELECT OrderID, count(*) AS n, sum(LineAmount) AS amt FROM ({FACT_SALES}) x GROUP BY OrderID),
c AS (SELECT OrderID, count(*) AS n, sum(LineAmount) AS amt FROM ({FACT_SALES_CURRENT}) y GROUP BY OrderID)
SELECT v.OrderID, v.versions::BIGINT AS versions, coalesce(a.n, 0)::BIGINT AS fact_rows,
  coalesce(c.n, 0)::BIGINT AS current_rows, (coalesce(a.amt, 0) - coalesce(c.amt, 0))::DECIMAL(28,2) AS excess_revenue
FROM v LEFT JOIN a ON v.OrderID = a.OrderID LEFT JOIN c ON v.OrderID = c.OrderID
"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH {F}, t AS (SELECT OrderID, count(*) AS line_count FROM f GROUP BY OrderID),
d AS (SELECT line_count::BIGINT AS line_count, count(*)::BIGINT AS orders FROM t GROUP BY line_count)
SELECT line_count, orders, orders / sum(orders) OVER () AS share,
  sum(orders) OVER (ORDER BY line_count) / sum(orders) OVER () AS cumulative_share
FROM d
"""

REVENUE_BY_MONTH = f"""
WITH {F}
SELECT {MONTH} AS month, count(DISTINCT OrderID)::BIGINT AS orders, count(*)::BIGINT AS lines,
  sum(Quantity)::BIGINT AS units, {NET} AS net_revenue
FROM f GROUP BY 1
"""

REVENUE_BY_COUNTRY_MONTH = f"""
WITH {F}
SELECT ShipCountry, {MONTH} AS month, count(DISTINCT OrderID)::BIGINT AS orders, {NET} AS net_revenue
FROM f GROUP BY 1, 2
"""

REVENUE_YTD_BY_COUNTRY = f"""
WITH m AS ({REVENUE_BY_COUNTRY_MONTH})
SELECT ShipCountry, month, net_revenue,
  sum(net_revenue) OVER (PARTITION BY ShipCountry, year(month) ORDER BY month)::DECIMAL(28,2) AS ytd_revenue
FROM m
"""

REVENUE_ROLLUP_COUNTRY_CITY = f"""
WITH {F}
SELECT CASE grouping(ShipCountry, ShipCity) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  ShipCountry, ShipCity, count(DISTINCT OrderID)::BIGINT AS orders, {NET} AS net_revenue
FROM f GROUP BY ROLLUP (ShipCountry, ShipCity)
"""

EMPLOYEE_SALES_MONTH = f"""
WITH {F}, {L}
SELECT l.EmployeeID, date_trunc('month', f.OrderDate)::DATE AS month, count(DISTINCT f.OrderID)::BIGINT AS orders,
  coalesce(sum(f.LineAmount), 0)::DECIMAL(28,2) AS net_revenue
FROM f JOIN l ON f.OrderID = l.OrderID GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_MONTH = f"""
WITH {F}, {CATEGORY_CTES}
SELECT fc.Cat AS CategoryID, cn.CategoryName, date_trunc('month', fc.OrderDate)::DATE AS month,
  sum(fc.Quantity)::BIGINT AS units, coalesce(sum(fc.LineAmount), 0)::DECIMAL(28,2) AS net_revenue
FROM fc LEFT JOIN cn ON fc.Cat = cn.CategoryID GROUP BY 1, 2, 3
"""

CATEGORY_MONTH_OVER_MONTH = f"""
WITH r AS ({REVENUE_BY_CATEGORY_MONTH})
SELECT a.CategoryID, a.month, a.net_revenue, b.net_revenue AS prev_revenue,
  CASE WHEN b.net_revenue IS NOT NULL AND b.net_revenue <> 0
       THEN (a.net_revenue - b.net_revenue)::DOUBLE / b.net_revenue::DOUBLE END AS growth
FROM r a LEFT JOIN r b
  ON a.CategoryID IS NOT DISTINCT FROM b.CategoryID AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

REVENUE_CUBE_CATEGORY_COUNTRY_YEAR = f"""
WITH {F}, {CATEGORY_CTES}, x AS (SELECT Cat, ShipCountry, year(OrderDate)::INT AS yr, LineAmount FROM fc)
SELECT grouping(Cat, ShipCountry, yr)::INT AS grouping_id, Cat AS CategoryID, ShipCountry, yr AS year,
  count(*)::BIGINT AS lines, {NET} AS net_revenue
FROM x GROUP BY CUBE (Cat, ShipCountry, yr)
"""

_GROSS = "sum(CASE WHEN LineAmount IS NOT NULL THEN Quantity * UnitPrice END)"
DISCOUNT_SUMMARY_BY_CATEGORY = f"""
WITH {F}, {CATEGORY_CTES}
SELECT Cat AS CategoryID, count(*)::BIGINT AS lines, count(*) FILTER (WHERE Discount > 0)::BIGINT AS discounted_lines,
  coalesce({_GROSS}, 0)::DECIMAL(28,2) AS gross_amount, {NET} AS net_amount,
  (coalesce({_GROSS}, 0) - coalesce(sum(LineAmount), 0))::DECIMAL(28,2) AS discount_amount
FROM fc GROUP BY Cat
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {F}, {CATEGORY_CTES},
p AS (SELECT Cat, ProductID, sum(Quantity) AS units, sum(LineAmount) AS net FROM fc
      GROUP BY Cat, ProductID HAVING sum(LineAmount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY Cat ORDER BY net DESC, ProductID) AS rk FROM p)
SELECT Cat AS CategoryID, rk::INT AS rank, ProductID, units::BIGINT AS units, net::DECIMAL(28,2) AS net_revenue
FROM r WHERE rk <= 10
"""

TOP_CUSTOMERS_BY_REVENUE = f"""
WITH {F},
c AS (SELECT CustomerID, count(DISTINCT OrderID) AS orders, sum(LineAmount) AS net FROM f
      GROUP BY CustomerID HAVING sum(LineAmount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY net DESC, CustomerID) AS rk FROM c)
SELECT rk::INT AS rank, CustomerID, orders::BIGINT AS orders, net::DECIMAL(28,2) AS net_revenue FROM r WHERE rk <= 100
"""

CUSTOMER_RFM = f"""
WITH {F},
c AS (SELECT CustomerID, max(OrderDate) AS last_order_date, count(DISTINCT OrderID) AS frequency,
        {NET} AS monetary FROM f GROUP BY CustomerID),
a AS (SELECT max(OrderDate) + 1 AS as_of FROM f),
r AS (SELECT c.*, datediff('day', c.last_order_date, a.as_of)::INT AS recency_days FROM c CROSS JOIN a),
n AS (SELECT count(*) AS n FROM c)
SELECT CustomerID, last_order_date, recency_days, frequency::BIGINT AS frequency, monetary,
  (5 - floor(5 * (row_number() OVER (ORDER BY recency_days, CustomerID) - 1) / n))::INT AS r_score,
  (5 - floor(5 * (row_number() OVER (ORDER BY frequency DESC, CustomerID) - 1) / n))::INT AS f_score,
  (5 - floor(5 * (row_number() OVER (ORDER BY monetary DESC, CustomerID) - 1) / n))::INT AS m_score
FROM r CROSS JOIN n
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {F},
m AS (SELECT DISTINCT CustomerID, {MONTH} AS month FROM f),
c AS (SELECT CustomerID, min(month) AS cohort FROM m GROUP BY CustomerID),
x AS (SELECT c.cohort, datediff('month', c.cohort, m.month)::INT AS months_since, count(*) AS active
      FROM m JOIN c ON m.CustomerID = c.CustomerID GROUP BY 1, 2),
s AS (SELECT cohort, active AS size FROM x WHERE months_since = 0)
SELECT x.cohort, x.months_since, s.size::BIGINT AS cohort_size, x.active::BIGINT AS active_customers,
  x.active / s.size AS retention
FROM x JOIN s ON x.cohort = s.cohort
"""

CUSTOMER_RUNNING_REVENUE = f"""
WITH t AS ({ORDER_TOTALS})
SELECT CustomerID, OrderID, OrderDate, coalesce(net_amount, 0)::DECIMAL(28,2) AS net_amount,
  (row_number() OVER w)::INT AS order_seq,
  (sum(coalesce(net_amount, 0)) OVER w)::DECIMAL(28,2) AS running_net,
  datediff('day', lag(OrderDate) OVER w, OrderDate)::INT AS days_since_previous
FROM t
WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate, OrderID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FREIGHT_BY_SHIPPER_MONTH = f"""
WITH {L}
SELECT ShipVia, {MONTH} AS month, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE Freight IS NULL)::BIGINT AS orders_without_freight,
  coalesce(sum(Freight), 0)::DECIMAL(28,2) AS total_freight
FROM l GROUP BY 1, 2
"""

SHIPPING_DELAYS = f"""
WITH {L}
SELECT ShipVia, ShipCountry, count(*)::BIGINT AS shipped_orders,
  avg(datediff('day', OrderDate, ShippedDate))::DOUBLE AS avg_delay_days,
  max(datediff('day', OrderDate, ShippedDate))::INT AS max_delay_days,
  count(*) FILTER (WHERE RequiredDate IS NOT NULL AND RequiredDate < ShippedDate)::BIGINT AS late_orders
FROM l WHERE ShippedDate IS NOT NULL GROUP BY 1, 2
"""

LATE_SHIPMENTS = f"""
WITH {L}, a AS (SELECT max(OrderDate) + 1 AS as_of FROM l)
SELECT OrderID, CustomerID, OrderDate, RequiredDate, ShippedDate, ShippedDate IS NOT NULL AS shipped,
  datediff('day', RequiredDate, coalesce(ShippedDate, as_of))::INT AS days_late
FROM l CROSS JOIN a
WHERE RequiredDate IS NOT NULL
  AND ((ShippedDate IS NOT NULL AND ShippedDate > RequiredDate) OR (ShippedDate IS NULL AND RequiredDate < as_of))
"""

DISCONTINUED_PRODUCT_SALES = f"""
WITH {F}, d AS ({DIM_PRODUCT}),
disc AS (SELECT ProductID FROM d WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING bool_or(Discontinued))
SELECT ProductID, count(*)::BIGINT AS lines, sum(Quantity)::BIGINT AS units, {NET} AS net_revenue,
  max(OrderDate) AS last_order_date
FROM f WHERE ProductID IN (SELECT ProductID FROM disc) GROUP BY ProductID
"""

PRODUCTS_NEVER_SOLD = f"""
WITH d AS ({DIM_PRODUCT}), s AS ({SILVER_ORDER_DETAILS})
SELECT ProductID, count(*)::BIGINT AS dim_rows, bool_or(Discontinued) AS discontinued
FROM d WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM s) GROUP BY ProductID
"""

REORDER_ALERTS = f"""
WITH {F}, a AS (SELECT max(OrderDate) + 1 AS as_of FROM f),
u AS (SELECT ProductID, sum(Quantity) AS u FROM f CROSS JOIN a
      WHERE OrderDate >= as_of - 30 AND OrderDate <= as_of - 1 GROUP BY ProductID)
SELECT p.ProductID, p.SupplierID, p.UnitsInStock, p.UnitsOnOrder, p.ReorderLevel,
  coalesce(u.u, 0)::BIGINT AS units_last_30_days
FROM products p LEFT JOIN u ON p.ProductID = u.ProductID
WHERE p.ProductID IS NOT NULL AND p.Discontinued = false AND p.ReorderLevel > 0
  AND (p.UnitsInStock::INT + p.UnitsOnOrder::INT) <= p.ReorderLevel
"""

PRICE_DEVIATION_BY_PRODUCT = f"""
WITH {F},
lp AS (SELECT ProductID, CASE WHEN count(DISTINCT UnitPrice) = 1 THEN min(UnitPrice) END AS list_price
       FROM products WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT f.ProductID, any_value(lp.list_price) AS list_price, count(*)::BIGINT AS lines,
  min(f.UnitPrice) AS min_price, max(f.UnitPrice) AS max_price, avg(f.UnitPrice)::DOUBLE AS avg_price,
  (CASE WHEN any_value(lp.list_price) IS NOT NULL
        THEN count(*) FILTER (WHERE f.UnitPrice <> lp.list_price) END)::BIGINT AS lines_off_list
FROM f LEFT JOIN lp ON f.ProductID = lp.ProductID
WHERE f.UnitPrice IS NOT NULL GROUP BY f.ProductID
"""

DIM_DATE = f"""
WITH s AS ({SILVER_ORDERS}), span AS (SELECT min(OrderDate) AS lo, max(OrderDate) AS hi FROM s),
g AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS day, year(d)::INT AS year,
  quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day_of_month, isodow(d)::INT AS iso_weekday,
  weekofyear(d)::INT AS iso_week, date_trunc('month', d)::DATE AS month_start, isodow(d) >= 6 AS is_weekend
FROM g
"""

ORDER_FULFILMENT_BY_MONTH = f"""
WITH {L}
SELECT {MONTH} AS month, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE ShippedDate IS NOT NULL AND NOT coalesce(ShippedDate > RequiredDate, false))::BIGINT AS shipped_on_time,
  count(*) FILTER (WHERE ShippedDate > RequiredDate)::BIGINT AS shipped_late,
  count(*) FILTER (WHERE ShippedDate IS NULL)::BIGINT AS not_shipped,
  avg(CASE WHEN ShippedDate IS NOT NULL THEN datediff('day', OrderDate, ShippedDate) END)::DOUBLE AS avg_days_to_ship
FROM l GROUP BY 1
"""
