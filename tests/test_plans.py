"""Physical plans keep the work in the JVM, prune columns and push filters."""

import contextlib
import datetime as dt
import io
import re

import pytest

from strata.plans import analytics, customers, incremental, layers, quality, reports
from strata.sources import landing as L


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    layers.fact_sales,
    layers.fact_sales_current,
    layers.silver_orders,
    layers.silver_orders_latest,
    layers.dim_product,
    reports.revenue_by_category_month,
    reports.revenue_cube_category_country_year,
    reports.top_products_per_category,
    reports.employee_sales_month,
    quality.data_quality_summary,
    customers.fact_sales_point_in_time,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_line_scan_reads_only_declared_columns(spark, sf_small):
    text = plan_text(layers.silver_order_details(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("landed_at" not in s and "source_file" not in s for s in schemas)
    assert "IsNotNull(OrderID)" in text and "IsNotNull(ProductID)" in text


def test_fact_aggregates_partially_before_shuffling(spark, sf_small):
    text = plan_text(layers.fact_sales_current(spark, sf_small))
    # Deduplication and latest-version picks are combined map-side.
    assert text.count("HashAggregate") + text.count("SortAggregate") >= 4


def test_landing_day_batches_push_the_time_range_to_the_scan(spark, sf_small):
    raw = L.raw_orders_from(L.Landing(spark, sf_small).order_headers(), keep=("landed_at",))
    batch = incremental._in_days(raw, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    text = plan_text(batch)
    assert "GreaterThanOrEqual(landed_at" in text and "LessThan(landed_at" in text


def test_current_fact_reads_only_the_order_columns_it_needs(spark, sf_small):
    text = plan_text(layers.fact_sales_current(spark, sf_small))
    order_scans = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "landed_at" in s]
    assert order_scans
    for schema in order_scans:
        assert "ShipName" not in schema and "ShipAddress" not in schema and "RequiredDate" not in schema


def test_repeats_and_orphans_are_found_by_sorting(spark, sf_small):
    # Hash tables of whole rows and a broadcast of all order IDs grow with the tables.
    text = plan_text(quality.orphan_order_lines(spark, sf_small))
    assert "SortMergeJoin LeftAnti" in text
    assert "HashAggregate" not in text and "BroadcastExchange" not in text


def test_churn_scores_read_the_totalled_orders(spark, sf_small):
    text = plan_text(analytics.customer_churn_propensity(spark, sf_small))
    assert "frequency" in text and "Quantity" not in text  # no sales line is read again
