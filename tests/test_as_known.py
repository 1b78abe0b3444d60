"""The fact over time equals a fact rebuilt from the rows landed by each day."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.plans import as_known
from strata.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, rows_of_spark
from tests.test_incremental import _order, _ts, _write_landing, ORDERS


def rebuilt(spark, root, folder):
    """The current fact of every landing day, each from its own copy of the tables."""
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("order_headers", "order_lines")}
    days = {r.d for t in tables.values() for r in t.select(F.to_date("landed_at").alias("d")).distinct().collect()}
    facts = {}
    for day in sorted(days):
        for name, table in tables.items():
            table.where(F.to_date("landed_at") <= F.lit(day)).write.parquet(f"{folder}/{day}/{name}.parquet")
        facts[day] = Counter(rows_of_spark(Warehouse(spark, f"{folder}/{day}").fact_sales_current()))
    return facts


def test_equals_a_fact_rebuilt_for_each_day(spark, tmp_path):
    # Made-up orders: order 2 moves to another date, and later back.
    moved = [_order(2, "8", "2024-03-05", None, "free", _ts(8)), _order(2, "8", "3/2/2024", None, "free", _ts(9))]
    root = _write_landing(str(tmp_path), [*ORDERS, *moved])
    facts = rebuilt(spark, root, str(tmp_path / "days"))

    feed, before = [], Counter()
    for day, fact in facts.items():
        feed += [(day, "insert", *row) for row in (fact - before).elements()] + [(day, "delete", *row) for row in (before - fact).elements()]
        before = fact
    assert_same_rows(rows_of_spark(as_known.fact_sales_change_feed(spark, root)), feed, "feed")

    snapshot, last = [], {}
    for day, fact in facts.items():
        lines, revenue = Counter(), defaultdict(int)
        for row, n in fact.items():
            lines[row[1]] += n
            revenue[row[1]] += n * (row[8] or 0)
        for date in set(last) | set(lines):
            snapshot.append((day, date, lines[date], revenue[date], revenue[date] - last.get(date, 0)))
            last[date] = revenue[date]
    got = [(r.landing_day, r.order_date, r.lines, r.net_revenue, r.restated) for r in as_known.fact_sales_daily_snapshot(spark, root).collect()]
    assert Counter(got) == Counter(snapshot)


def test_feed_and_snapshot_end_at_the_current_fact(spark, sf_small):
    current = Counter(rows_of_spark(Warehouse(spark, sf_small).fact_sales_current()))
    applied = Counter()
    for _, change, *row in sorted(rows_of_spark(as_known.fact_sales_change_feed(spark, sf_small)), key=lambda r: r[:2]):
        applied[tuple(row)] += 1 if change == "insert" else -1
    assert +applied == current and min(applied.values()) == 0

    snapshot = as_known.fact_sales_daily_snapshot(spark, sf_small).collect()
    final = max(r.landing_day for r in snapshot)
    lines, restated = Counter(), Counter()
    for row, n in current.items():
        lines[row[1]] += n
    for r in snapshot:
        restated[r.order_date] += r.restated
    ended = {r.order_date: r for r in snapshot if r.landing_day == final}
    assert {d: r.lines for d, r in ended.items() if r.lines} == lines
    assert all(restated[d] == r.net_revenue for d, r in ended.items())


@pytest.mark.parametrize("as_of", [None, dt.date(2025, 3, 1)])
def test_nowcast_is_nearer_than_what_is_known(spark, data_dir, as_of):
    root = f"{data_dir}/sf0.01"
    found = as_known.recent_revenue_nowcast(spark, root, as_of).collect()
    assert len(found) == 30 and all(r.expected_revenue is not None for r in found)
    final = Warehouse(spark, root).fact_sales_current().groupBy("OrderDate").agg(F.sum("LineAmount").alias("net"))
    final = {r.OrderDate: float(r.net or 0) for r in final.collect()}
    missed = sum(abs(float(r.known_revenue) - final.get(r.order_date, 0)) for r in found)
    expected = sum(abs(r.expected_revenue - final.get(r.order_date, 0)) for r in found)
    assert expected <= 0.75 * missed, (expected, missed)
