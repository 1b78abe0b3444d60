"""Reference SQL (DuckDB dialect) for the customer-history jobs, used as test oracles."""

from strata.plans.layers_sql import (
    CUSTOMER_COLS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES_CURRENT,
    SILVER_ORDERS_LATEST,
    trim_sql,
)

_COLS = CUSTOMER_COLS.split(", ")
_OTHERS = _COLS[1:]

# Every snapshot cleaned as the silver customers are.
CLEAN_SNAPSHOTS = f"""
SELECT DISTINCT {", ".join(f"{trim_sql(c)} AS {c}" for c in _COLS)}, snapshot_date
FROM customer_snapshots
WHERE nullif({trim_sql('CustomerID')}, '') IS NOT NULL AND nullif({trim_sql('CompanyName')}, '') IS NOT NULL
"""

# One row per snapshot and CustomerID: the smallest row, nulls first.
KEYED_SNAPSHOTS = f"""
SELECT {CUSTOMER_COLS}, snapshot_date FROM ({CLEAN_SNAPSHOTS}) cs
QUALIFY row_number() OVER (
  PARTITION BY snapshot_date, CustomerID ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _OTHERS)}) = 1
"""

SCD2_CUSTOMER_HISTORY = f"""
WITH k AS ({KEYED_SNAPSHOTS}),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_s,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_s
      FROM (SELECT DISTINCT snapshot_date FROM k) x),
r AS (SELECT k.*, d.prev_s, d.next_s,
        lag(k.snapshot_date) OVER w AS prev_seen, lag(k.ContactName) OVER w AS prev_name,
        row_number() OVER w AS rn
      FROM k JOIN d ON k.snapshot_date = d.snapshot_date
      WINDOW w AS (PARTITION BY k.CustomerID ORDER BY k.snapshot_date)),
s AS (SELECT *, CASE WHEN rn = 1 OR prev_seen <> prev_s OR prev_name IS DISTINCT FROM ContactName
                     THEN 1 ELSE 0 END AS st FROM r),
v AS (SELECT *, sum(st) OVER (PARTITION BY CustomerID ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver FROM s),
g AS (SELECT CustomerID, ver, min(snapshot_date) AS EffectiveFrom, max(snapshot_date) AS last_s FROM v GROUP BY 1, 2),
h AS (SELECT g.CustomerID, {", ".join(f"v.{c}" for c in _OTHERS)}, g.EffectiveFrom,
        coalesce(v.next_s, DATE '9999-12-31') AS EffectiveTo, CASE WHEN v.next_s IS NULL THEN 1 ELSE 0 END AS IsCurrent
      FROM g JOIN v ON g.CustomerID = v.CustomerID AND g.ver = v.ver AND v.snapshot_date = g.last_s)
SELECT (row_number() OVER (ORDER BY CustomerID, EffectiveFrom))::BIGINT AS CustomerSK, {CUSTOMER_COLS},
  EffectiveFrom, EffectiveTo, IsCurrent::INT AS IsCurrent
FROM h
"""

DIM_CUSTOMER_CURRENT = f"""
SELECT CustomerSK, {CUSTOMER_COLS}, EffectiveFrom FROM ({SCD2_CUSTOMER_HISTORY}) h WHERE IsCurrent = 1
"""

CUSTOMER_HISTORY_AS_OF = f"""
SELECT * FROM ({SCD2_CUSTOMER_HISTORY}) h
WHERE EffectiveFrom <= DATE '2024-10-01' AND EffectiveTo > DATE '2024-10-01'
"""

CUSTOMER_SNAPSHOT_PAIRS = f"""
WITH cs AS ({CLEAN_SNAPSHOTS}),
l AS (SELECT max(snapshot_date) AS m FROM cs),
p AS (SELECT max(snapshot_date) AS m FROM cs WHERE snapshot_date < (SELECT m FROM l))
SELECT a.CustomerID, a.ContactName AS PrevContactName, b.ContactName AS CurContactName,
  CASE WHEN a.ContactName = b.ContactName THEN 'unchanged' WHEN a.ContactName <> b.ContactName THEN 'changed' END
    AS change_status
FROM cs a JOIN cs b ON a.CustomerID = b.CustomerID
WHERE a.snapshot_date = (SELECT m FROM p) AND b.snapshot_date = (SELECT m FROM l)
"""

CUSTOMER_SNAPSHOT_DIFF = f"""
WITH k AS ({KEYED_SNAPSHOTS}),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM k) x),
c AS (SELECT k.*, d.snapshot_date AS sd FROM k JOIN d ON k.snapshot_date = d.snapshot_date WHERE d.prev IS NOT NULL),
p AS (SELECT k.*, d.snapshot_date AS sd FROM k JOIN d ON k.snapshot_date = d.prev),
j AS (SELECT coalesce(c.sd, p.sd) AS snapshot_date, coalesce(c.CustomerID, p.CustomerID) AS CustomerID,
        c.CustomerID AS cid, p.CustomerID AS pid,
        list_filter([{", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM p.{x} THEN '{x}' END" for x in _OTHERS)}],
                    lambda x: x IS NOT NULL) AS diffs
      FROM c FULL OUTER JOIN p ON c.sd = p.sd AND c.CustomerID = p.CustomerID)
SELECT snapshot_date, CustomerID,
  CASE WHEN pid IS NULL THEN 'new' WHEN cid IS NULL THEN 'deleted' ELSE 'changed' END AS change_type,
  CASE WHEN pid IS NOT NULL AND cid IS NOT NULL THEN diffs END AS changed_columns
FROM j WHERE pid IS NULL OR cid IS NULL OR len(diffs) > 0
"""

CUSTOMER_SURROGATE_KEYS = f"""
SELECT (row_number() OVER (ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _COLS)}))::BIGINT AS CustomerSK, {CUSTOMER_COLS}
FROM ({DIM_CUSTOMER}) d
"""

FACT_SALES_POINT_IN_TIME = f"""
WITH f AS ({FACT_SALES_CURRENT}), h AS ({SCD2_CUSTOMER_HISTORY})
SELECT f.*, h.CustomerSK, h.ContactName
FROM f LEFT JOIN h ON f.CustomerID = h.CustomerID AND h.EffectiveFrom <= f.OrderDate AND h.EffectiveTo > f.OrderDate
"""

CUSTOMERS_WITHOUT_ORDERS = f"""
SELECT CustomerID, CompanyName, Country, EffectiveFrom FROM ({DIM_CUSTOMER_CURRENT}) c
WHERE CustomerID NOT IN (SELECT CustomerID FROM ({SILVER_ORDERS_LATEST}) l)
"""

FACT_SALES_ENRICHED = f"""
WITH f AS ({FACT_SALES_CURRENT}),
p AS (SELECT ProductID, ProductName, CategoryName FROM ({DIM_PRODUCT}) d WHERE ProductID IS NOT NULL),
c AS ({DIM_CUSTOMER_CURRENT})
SELECT f.*, p.ProductName, p.CategoryName, c.CompanyName, c.Country
FROM f LEFT JOIN p ON f.ProductID = p.ProductID LEFT JOIN c ON f.CustomerID = c.CustomerID
"""

REVENUE_BY_CUSTOMER_VERSION = f"""
WITH p AS ({FACT_SALES_POINT_IN_TIME}), h AS ({SCD2_CUSTOMER_HISTORY}),
v AS (SELECT CustomerID, CustomerSK, count(DISTINCT OrderID)::BIGINT AS orders, count(*)::BIGINT AS lines,
        coalesce(sum(LineAmount), 0)::DECIMAL(28,2) AS net_revenue FROM p GROUP BY CustomerID, CustomerSK)
SELECT v.CustomerID, v.CustomerSK, h.ContactName, h.EffectiveFrom, h.EffectiveTo, v.orders, v.lines, v.net_revenue
FROM v LEFT JOIN h ON v.CustomerSK = h.CustomerSK
"""
