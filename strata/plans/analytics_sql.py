"""Reference SQL (DuckDB dialect) for the analytic jobs whose result can be stated exactly."""

from strata.plans.layers_sql import FACT_SALES_CURRENT

# Exact per-product line counts at or above one percent of all lines: one of
# the answers the heavy-hitter bound admits.
APPROX_PRODUCT_HEAVY_HITTERS = f"""
WITH f AS ({FACT_SALES_CURRENT}),
c AS (SELECT ProductID, count(*)::BIGINT AS lines_estimate FROM f WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT ProductID, lines_estimate FROM c WHERE lines_estimate >= 0.01 * (SELECT sum(lines_estimate) FROM c)
"""
