"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from strata.plans import reports, reports_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (reports.order_totals, reports_sql.ORDER_TOTALS),
    (reports.order_version_fanout, reports_sql.ORDER_VERSION_FANOUT),
    (reports.basket_size_distribution, reports_sql.BASKET_SIZE_DISTRIBUTION),
    (reports.revenue_by_month, reports_sql.REVENUE_BY_MONTH),
    (reports.revenue_by_country_month, reports_sql.REVENUE_BY_COUNTRY_MONTH),
    (reports.revenue_ytd_by_country, reports_sql.REVENUE_YTD_BY_COUNTRY),
    (reports.revenue_rollup_country_city, reports_sql.REVENUE_ROLLUP_COUNTRY_CITY),
    (reports.employee_sales_month, reports_sql.EMPLOYEE_SALES_MONTH),
    (reports.revenue_by_category_month, reports_sql.REVENUE_BY_CATEGORY_MONTH),
    (reports.category_month_over_month, reports_sql.CATEGORY_MONTH_OVER_MONTH),
    (reports.revenue_cube_category_country_year, reports_sql.REVENUE_CUBE_CATEGORY_COUNTRY_YEAR),
    (reports.discount_summary_by_category, reports_sql.DISCOUNT_SUMMARY_BY_CATEGORY),
    (reports.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY),
    (reports.top_customers_by_revenue, reports_sql.TOP_CUSTOMERS_BY_REVENUE),
    (reports.customer_rfm, reports_sql.CUSTOMER_RFM),
    (reports.customer_cohort_retention, reports_sql.CUSTOMER_COHORT_RETENTION),
    (reports.customer_running_revenue, reports_sql.CUSTOMER_RUNNING_REVENUE),
    (reports.freight_by_shipper_month, reports_sql.FREIGHT_BY_SHIPPER_MONTH),
    (reports.shipping_delays, reports_sql.SHIPPING_DELAYS),
    (reports.late_shipments, reports_sql.LATE_SHIPMENTS),
    (reports.discontinued_product_sales, reports_sql.DISCONTINUED_PRODUCT_SALES),
    (reports.products_never_sold, reports_sql.PRODUCTS_NEVER_SOLD),
    (reports.reorder_alerts, reports_sql.REORDER_ALERTS),
    (reports.price_deviation_by_product, reports_sql.PRICE_DEVIATION_BY_PRODUCT),
    (reports.dim_date, reports_sql.DIM_DATE),
    (reports.order_fulfilment_by_month, reports_sql.ORDER_FULFILMENT_BY_MONTH),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_report_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_small)), rows_of_duck(duck(sf_small), sql), job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_report_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql), job.__name__)
