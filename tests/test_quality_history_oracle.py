"""Quality and customer-history jobs equal their reference SQL (DuckDB)."""

import os

import pytest

from strata.plans import customers, customers_sql, quality, quality_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (quality.quarantine_customers, quality_sql.QUARANTINE_CUSTOMERS),
    (quality.quarantine_orders, quality_sql.QUARANTINE_ORDERS),
    (quality.quarantine_order_lines, quality_sql.QUARANTINE_ORDER_LINES),
    (quality.quarantine_products, quality_sql.QUARANTINE_PRODUCTS),
    (quality.order_line_feed_comparison, quality_sql.ORDER_LINE_FEED_COMPARISON),
    (quality.data_quality_summary, quality_sql.DATA_QUALITY_SUMMARY),
    (quality.layer_row_reconciliation, quality_sql.LAYER_ROW_RECONCILIATION),
    (quality.key_conflicts, quality_sql.KEY_CONFLICTS),
    (quality.orphan_order_lines, quality_sql.ORPHAN_ORDER_LINES),
    (quality.orders_without_lines, quality_sql.ORDERS_WITHOUT_LINES),
    (quality.fact_unknown_dimension_keys, quality_sql.FACT_UNKNOWN_DIMENSION_KEYS),
    (customers.scd2_customer_history, customers_sql.SCD2_CUSTOMER_HISTORY),
    (customers.dim_customer_current, customers_sql.DIM_CUSTOMER_CURRENT),
    (customers.customer_history_as_of, customers_sql.CUSTOMER_HISTORY_AS_OF),
    (customers.customer_snapshot_pairs, customers_sql.CUSTOMER_SNAPSHOT_PAIRS),
    (customers.customer_snapshot_diff, customers_sql.CUSTOMER_SNAPSHOT_DIFF),
    (customers.customer_surrogate_keys, customers_sql.CUSTOMER_SURROGATE_KEYS),
    (customers.fact_sales_point_in_time, customers_sql.FACT_SALES_POINT_IN_TIME),
    (customers.fact_sales_enriched, customers_sql.FACT_SALES_ENRICHED),
    (customers.customers_without_orders, customers_sql.CUSTOMERS_WITHOUT_ORDERS),
    (customers.revenue_by_customer_version, customers_sql.REVENUE_BY_CUSTOMER_VERSION),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_small)), rows_of_duck(duck(sf_small), sql), job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql), job.__name__)
