"""Incremental loads equal the batch relations, whatever the commit size or restarts.

The order and line rows are made up for the test: versions of one order
landing on different days, resent lines, lines before their order, an
invalid later version and an orphan line.
"""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata import schemas as S
from strata.plans import incremental as I
from strata.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, rows_of_spark


def _ts(day, hour=9):
    return dt.datetime(2024, 3, day, hour, 0, 0)


def _order(oid, cust, date, shipped, freight, landed):
    return {
        "OrderID": oid, "CustomerID": cust, "EmployeeID": 1, "OrderDate": date, "RequiredDate": "2024-04-01",
        "ShippedDate": shipped, "ShipVia": 1, "Freight": freight, "ShipName": " Shop ", "ShipAddress": "1 Road",
        "ShipCity": " Oslo", "ShipRegion": None, "ShipPostalCode": "0150", "ShipCountry": "Norway",
        "source_file": f"orders/{landed.date()}.csv", "landed_at": landed,
    }


ORDERS = [
    _order(1, " 7", "2024-03-01", "NULL", "10.5", _ts(1)),
    _order(1, "7 ", "2024-03-01", "2024-03-04", "10.50", _ts(4)),  # shipped update
    _order(2, "8", "3/2/2024", None, "free", _ts(2)),
    _order(2, "8", "n/a", None, "1.00", _ts(6)),  # invalid later version: ignored
    _order(3, "9", "20240303", None, "3,50", _ts(5)),  # lands after its lines
    _order(None, "9", "2024-03-03", None, "1.00", _ts(5)),  # rejected
    _order(1, " 7", "2024-03-01", "NULL", "10.5", _ts(7)),  # stale version resent later: wins
]

LINES = [
    (1, 10, Decimal("2.50"), 4, 0.0, _ts(1)),
    (1, 10, Decimal("2.50"), 4, 0.0, _ts(3)),  # resent
    (1, 11, Decimal("9.99"), 1, 0.15, _ts(2)),
    (2, 10, Decimal("2.50"), 2, None, _ts(2)),
    (3, 12, None, 5, 0.05, _ts(3)),  # before its order
    (3, 12, Decimal("1.00"), 0, 0.0, _ts(3)),  # rejected quantity
    (99, 10, Decimal("2.50"), 1, 0.0, _ts(4)),  # orphan
]


def _write_landing(folder, headers=ORDERS):
    orders = pa.Table.from_pylist(
        headers,
        schema=pa.schema(
            [(f.name, pa.int64() if f.name == "OrderID" else pa.int32() if f.name in ("EmployeeID", "ShipVia") else pa.string())
             for f in S.ORDERS]
            + [("source_file", pa.string()), ("landed_at", pa.timestamp("us"))]
        ),
    )
    pq.write_table(orders, os.path.join(folder, "order_headers.parquet"))
    lines = pa.table(
        {
            "OrderID": pa.array([r[0] for r in LINES], pa.int64()),
            "ProductID": pa.array([r[1] for r in LINES], pa.int64()),
            "UnitPrice": pa.array([r[2] for r in LINES], pa.decimal128(18, 2)),
            "Quantity": pa.array([r[3] for r in LINES], pa.int32()),
            "Discount": pa.array([r[4] for r in LINES], pa.float64()),
            "source_file": pa.array([f"lines/{r[5].date()}.csv" for r in LINES]),
            "landed_at": pa.array([r[5] for r in LINES], pa.timestamp("us")),
        }
    )
    pq.write_table(lines, os.path.join(folder, "order_lines.parquet"))
    return folder


@pytest.fixture()
def landing(tmp_path):
    return _write_landing(str(tmp_path))


@pytest.mark.parametrize("days_per_commit", [1, 3])
def test_merge_orders_resumes_and_equals_latest_versions(spark, landing, tmp_path, days_per_commit):
    store = str(tmp_path / "store")
    first = I.merge_orders_incremental(spark, landing, store, days_per_commit=days_per_commit, max_commits=2)
    assert first.count() >= 1
    final = I.merge_orders_incremental(spark, landing, store, days_per_commit=days_per_commit)
    expect = Warehouse(spark, landing).silver_orders_latest()
    assert_same_rows(rows_of_spark(final), rows_of_spark(expect), "merge")
    latest = {r["OrderID"]: r for r in final.collect()}
    assert latest[1]["ShippedDate"] is None  # the stale resend landed last
    assert latest[2]["OrderDate"] == dt.date(2024, 3, 2)
    again = I.merge_orders_incremental(spark, landing, store, days_per_commit=days_per_commit)
    assert_same_rows(rows_of_spark(again), rows_of_spark(expect), "rerun changes nothing")


def test_merge_is_idempotent_when_a_day_is_applied_twice(spark, landing, tmp_path):
    store = I.Store(spark, str(tmp_path / "store"))
    wh = Warehouse(spark, landing)
    from strata.plans import silver

    valid = silver.valid_orders(wh.raw_orders(keep=("landed_at",)), keep=("landed_at",))
    I.merge_orders(store, valid, I.Buckets(width=2))
    assert I.stored_orders(store).count() == 0  # nothing counts before the commit
    store.commit()
    once = rows_of_spark(I.stored_orders(store))
    I.merge_orders(store, valid, I.Buckets(width=2))
    store.commit()
    assert_same_rows(rows_of_spark(I.stored_orders(store)), once, "twice")


@pytest.mark.parametrize("days_per_commit", [1, 2])
def test_incremental_fact_equals_current_fact(spark, landing, tmp_path, days_per_commit):
    store = str(tmp_path / "store")
    I.incremental_fact_load(spark, landing, store, days_per_commit=days_per_commit, max_commits=3)
    final = I.incremental_fact_load(spark, landing, store, days_per_commit=days_per_commit)
    expect = Warehouse(spark, landing).fact_sales_current()
    assert_same_rows(rows_of_spark(final), rows_of_spark(expect), "fact")
    assert {r["OrderID"] for r in final.collect()} == {1, 2, 3}
    assert I.Store(spark, store).read("quarantine_order_lines").count() == 1


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step, every", [("stage", 4), ("commit", 2)])
def test_a_stop_at_any_step_loses_nothing(spark, landing, tmp_path, monkeypatch, step, every):
    store, narrow = str(tmp_path / "store"), I.Buckets(width=2)
    whole, calls = getattr(I.Store, step), []

    def stopping(self, *args):
        calls.append(args)
        if len(calls) % every == 0:
            raise Stopped
        return whole(self, *args)

    monkeypatch.setattr(I.Store, step, stopping)
    stops, before = 0, []
    while True:
        try:
            I.incremental_fact_load(spark, landing, store, days_per_commit=3, buckets=narrow)
            break
        except Stopped:
            stops += 1
            rows = rows_of_spark(I.stored_fact(I.Store(spark, store)))
            assert len(rows) >= len(before)  # the last committed fact is still readable
            before = rows
            if step == "stage":
                monkeypatch.setattr(I.Store, step, whole)
    assert stops
    assert_same_rows(rows_of_spark(I.stored_fact(I.Store(spark, store))), rows_of_spark(Warehouse(spark, landing).fact_sales_current()), "fact")


def test_a_file_that_lands_later_on_a_merged_day_is_loaded(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    first = I.incremental_fact_load(spark, landing, store, history=2)
    assert {r.OrderID for r in first.collect()} == {1, 2, 3}
    assert spark.read.parquet(f"{store}/log").agg({"version": "max"}).first()[0] == 3  # the history, then two days
    order = _order(99, "5", "2024-03-02", None, "1.00", _ts(2, 23)) | {"source_file": "orders/late.csv"}
    with_late = str(tmp_path / "again")
    os.makedirs(with_late)
    _write_landing(with_late, [*ORDERS, order])
    second = I.incremental_fact_load(spark, with_late, store)
    assert_same_rows(rows_of_spark(second), rows_of_spark(Warehouse(spark, with_late).fact_sales_current()), "fact")
    assert 99 in {r.OrderID for r in second.collect()}
