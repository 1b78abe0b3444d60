"""Each layer job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from strata.plans import layers, layers_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (layers.raw_customers, layers_sql.RAW_CUSTOMERS),
    (layers.raw_orders, layers_sql.RAW_ORDERS),
    (layers.raw_order_details, layers_sql.RAW_ORDER_DETAILS),
    (layers.raw_products, layers_sql.RAW_PRODUCTS),
    (layers.raw_categories, layers_sql.RAW_CATEGORIES),
    (layers.raw_orders_row_count, layers_sql.RAW_ORDERS_ROW_COUNT),
    (layers.silver_customers, layers_sql.SILVER_CUSTOMERS),
    (layers.silver_orders, layers_sql.SILVER_ORDERS),
    (layers.silver_order_details, layers_sql.SILVER_ORDER_DETAILS),
    (layers.silver_orders_latest, layers_sql.SILVER_ORDERS_LATEST),
    (layers.dim_customer, layers_sql.DIM_CUSTOMER),
    (layers.dim_product, layers_sql.DIM_PRODUCT),
    (layers.fact_sales, layers_sql.FACT_SALES),
    (layers.fact_sales_current, layers_sql.FACT_SALES_CURRENT),
    (layers.fact_sales_numbered_lines, layers_sql.FACT_SALES_NUMBERED_LINES),
    (layers.deploy_warehouse_layers, layers_sql.DEPLOY_WAREHOUSE_LAYERS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_reference_sql(spark, sf_small, job, sql):
    con = duck(sf_small)
    assert_same_rows(rows_of_spark(job(spark, sf_small)), rows_of_duck(con, sql), job.__name__)


@pytest.mark.parametrize("job,sql", CASES[:15], ids=[c[0].__name__ for c in CASES[:15]])
def test_layer_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    import os

    odd = os.path.join(data_dir, "odd")
    con = duck(odd)
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(con, sql), job.__name__)
