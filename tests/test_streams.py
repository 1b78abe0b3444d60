"""Streams stopped half-way and resumed give the batch relations."""

import pytest
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.incremental import Store
from strata.plans.warehouse import Warehouse
from strata.streaming import jobs
from tests.oracle import assert_same_rows, rows_of_spark
from tests.test_incremental import _order, _ts, _write_landing

HALF = "landed_at < timestamp_ntz'2024-12-01 00:00:00'"


def land(spark, root, table, folder, condition):
    """Add some rows of a landed table to a landing folder, as three files."""
    rows = spark.read.parquet(f"{root}/{table}.parquet").where(condition)
    rows.repartition(3).write.mode("append").parquet(folder)
    return folder


def test_silver_orders_stream_resumes(spark, sf_small, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for condition in (HALF, f"not {HALF}"):
        land(spark, sf_small, "order_headers", landing, condition)
        jobs.run_silver_orders_stream(
            spark, landing, f"{scratch_dir}/silver", f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint", max_files=2
        )
    wh = Warehouse(spark, sf_small)
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{scratch_dir}/silver")), rows_of_spark(wh.silver_orders()), "silver")
    rejected = silver.quarantine_orders_from(wh.raw_orders(keep=("source_file", "landed_at")))
    streamed = spark.read.parquet(f"{scratch_dir}/quarantine").select(*rejected.columns)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(rejected), "quarantine")


def test_sales_stream_resumes(spark, sf_small, scratch_dir):
    folders = {t: f"{scratch_dir}/{t}" for t in ("order_headers", "order_lines")}
    for condition in (HALF, f"not {HALF}"):
        for table, folder in folders.items():
            land(spark, sf_small, table, folder, condition)
        jobs.run_sales_stream(spark, *folders.values(), f"{scratch_dir}/store", f"{scratch_dir}/checkpoint", max_files=2)
    store = Store(spark, f"{scratch_dir}/store")
    assert_same_rows(rows_of_spark(jobs.stored_fact(store)), rows_of_spark(Warehouse(spark, sf_small).fact_sales_current()), "fact")
    assert_same_rows(rows_of_spark(jobs.daily_revenue(store)), rows_of_spark(jobs.daily_revenue_batch(spark, sf_small)), "daily")
    assert_same_rows(rows_of_spark(jobs.late_lines(store)), rows_of_spark(jobs.late_lines_batch(spark, sf_small)), "late")


def test_a_late_order_restates_a_finalized_day(spark, tmp_path):
    # Made-up orders: the lines of order 99 arrive in time, its header weeks later.
    _write_landing(str(tmp_path), [_order(1, "7", "2024-03-01", None, "1", _ts(1)), _order(99, "7", "2024-03-01", None, "1", _ts(29))])
    orders, lines = spark.read.parquet(f"{tmp_path}/order_headers.parquet"), spark.read.parquet(f"{tmp_path}/order_lines.parquet")
    late_line = lines.limit(1).withColumn("landed_at", F.lit("2024-03-20 00:00:00").cast("timestamp_ntz"))
    args = (spark, f"{tmp_path}/orders", f"{tmp_path}/lines", f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    orders.where("OrderID = 1").write.parquet(f"{tmp_path}/orders")
    lines.union(late_line).write.parquet(f"{tmp_path}/lines")
    jobs.run_sales_stream(*args)
    store = Store(spark, f"{tmp_path}/store")
    assert [r.lines for r in store.read("finalized_days").collect()] == [2]
    assert jobs.restated_days(store).count() == 0
    orders.where("OrderID = 99").write.mode("append").parquet(f"{tmp_path}/orders")
    jobs.run_sales_stream(*args)
    restated = jobs.restated_days(Store(spark, f"{tmp_path}/store")).collect()
    assert [(r.finalized_lines, r.lines) for r in restated] == [(2, 3)]


@pytest.mark.parametrize("stream, batch", [(jobs.stream_daily_revenue, jobs.daily_revenue_batch), (jobs.stream_late_lines, jobs.late_lines_batch)])
def test_streams_read_the_landed_tables(spark, sf_small, stream, batch):
    assert_same_rows(rows_of_spark(stream(spark, sf_small)), rows_of_spark(batch(spark, sf_small)), stream.__name__)
