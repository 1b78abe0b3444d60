"""Laws of the layers: idempotent cleaning and safe re-deployment."""

import uuid

from strata.plans import layers, silver
from strata.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, rows_of_spark


def test_cleaning_customers_twice_changes_nothing(spark, sf_small):
    once = Warehouse(spark, sf_small).silver_customers()
    twice = silver.silver_customers_from(once)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once), "clean twice")


def test_deploying_twice_publishes_the_same_views(spark, sf_small):
    first = sorted(tuple(r) for r in layers.deploy_warehouse_layers(spark, sf_small).collect())
    views = {f"{layer}.{name}": rows_of_spark(spark.table(f"{layer}.{name}")) for layer, name, _ in first}
    second = sorted(tuple(r) for r in layers.deploy_warehouse_layers(spark, sf_small).collect())
    assert first == second
    for name, rows in views.items():
        assert_same_rows(rows_of_spark(spark.table(name)), rows, name)
    assert {r.name for r in spark.catalog.listDatabases()} >= {"raw", "silver", "gold"}


def test_persisting_twice_keeps_one_readable_copy(spark, sf_small, scratch_dir):
    first = {r["relation"]: (r["row_count"], r["partition_count"]) for r in layers.persist_layers(spark, sf_small, scratch_dir).collect()}
    second = {r["relation"]: (r["row_count"], r["partition_count"]) for r in layers.persist_layers(spark, sf_small, scratch_dir).collect()}
    assert first == second
    assert spark.table("gold.fact_sales").count() == first["gold.fact_sales"][0]
    assert first["gold.fact_sales"][1] > 1


def test_a_later_copy_without_a_month_has_no_rows_of_it(spark, scratch_dir):
    table = f"gold.months_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, 2024), (2, 2025)], "id long, year int")
    layers.replace_table(spark, rows, table, scratch_dir, ["year"])
    layers.replace_table(spark, rows.where("year = 2025"), table, scratch_dir, ["year"])
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, 2025)]


def test_stored_history_merge_matches_full_history(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    from strata.plans import customers
    from strata.sources.landing import Landing

    table = f"gold.history_{uuid.uuid4().hex[:8]}"
    snapshots = Landing(spark, sf_small).customer_snapshots()
    once = customers.apply_latest_snapshot(spark, snapshots, table, scratch_dir)
    once_rows = rows_of_spark(once)
    twice = customers.apply_latest_snapshot(spark, snapshots, table, scratch_dir)
    assert_same_rows(rows_of_spark(twice), once_rows, "second merge changes nothing")
    full = customers.scd2_customer_history(spark, sf_small)
    body = [c for c in full.columns if c != "CustomerSK"]
    assert_same_rows(rows_of_spark(once.select(*body)), rows_of_spark(full.select(*body)), "same versions")
    keys = [r["CustomerSK"] for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert once.where(F.col("CustomerSK").isNull()).count() == 0


def test_snapshot_pairs_with_explicit_dates_match_the_defaults(spark, sf_small):
    import datetime as dt

    from strata.plans import customers

    default = customers.customer_snapshot_pairs(spark, sf_small)
    explicit = customers.customer_snapshot_pairs(spark, sf_small, dt.date(2024, 8, 1), dt.date(2025, 2, 1))
    assert_same_rows(rows_of_spark(explicit), rows_of_spark(default), "explicit dates")
    assert {r["change_status"] for r in default.collect()} <= {"changed", "unchanged", None}
