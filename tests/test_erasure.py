"""Erased customers leave no trace but their sales."""

from collections import Counter
from pathlib import Path

import pytest

from strata import schemas as S
from strata.plans import erasure
from strata.plans.gold import fact_from
from strata.plans.silver import latest_orders_from
from strata.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/sf0.01"  # the smallest one with departed customers


@pytest.fixture()
def stored(spark, root, tmp_path):
    tables, _ = erasure.store_customer_tables(spark, root, str(tmp_path), tmp_path.name)
    return tables, str(tmp_path)


def everything(spark, tables):
    return {t: Counter(rows_of_spark(spark.table(t))) for t in (tables.snapshots, tables.orders, *tables.records)}


def clean(value):
    return (value or "").strip(" ")


def test_departed_customers_are_erased_and_nothing_else(spark, root, stored):
    tables, location = stored
    snapshots = spark.table(tables.snapshots).collect()
    latest = max(r.snapshot_date for r in snapshots)
    ids = {clean(r.CustomerID) for r in snapshots} - {""}
    gone = ids - {clean(r.CustomerID) for r in snapshots if r.snapshot_date == latest}
    before = {t: spark.table(t).collect() for t in (tables.snapshots, tables.orders, *tables.records)}
    known = ids | {clean(r.CustomerID) for r in before[tables.orders]}
    assert gone & {clean(r.CustomerID) for r in before[tables.orders]}

    erasure.erase_customers(spark, tables, location)
    for table in (tables.snapshots, *tables.records):
        kept = [r for r in before[table] if clean(r.CustomerID) not in gone]
        assert Counter(spark.table(table).collect()) == Counter(kept), table

    # Take the pseudonyms from the orders that have a unique remainder, then put them into all expected rows.
    rest = lambda r: tuple(v for c, v in r.asDict().items() if c not in ("CustomerID", *erasure.PERSONAL))
    after, names = spark.table(tables.orders).collect(), {}
    unique = {rest(r): r.CustomerID for r in after}
    repeats = Counter(rest(r) for r in before[tables.orders])
    for r in before[tables.orders]:
        if clean(r.CustomerID) in gone and repeats[rest(r)] == 1:
            assert names.setdefault(clean(r.CustomerID), unique[rest(r)]) == unique[rest(r)]
    assert len(set(names.values())) == len(names) and not set(names.values()) & known
    assert all(len(n) <= 15 and " " not in n for n in names.values())
    hidden = dict.fromkeys(erasure.PERSONAL)
    expected = [
        tuple((r.asDict() | hidden | {"CustomerID": names[clean(r.CustomerID)]}).values()) if clean(r.CustomerID) in gone else tuple(r)
        for r in before[tables.orders]
    ]
    assert Counter(map(tuple, after)) == Counter(expected)

    # Every sale still counts.
    warehouse = Warehouse(spark, root)
    fact = fact_from(warehouse.silver_order_details(), latest_orders_from(spark.table(tables.orders), S.FACT_ORDER_COLUMNS))
    same = rows_of_spark(warehouse.fact_sales_current().drop("CustomerID"))
    assert_same_rows(rows_of_spark(fact.drop("CustomerID")), same, "fact")

    done = everything(spark, tables)
    erasure.erase_customers(spark, tables, location)
    assert everything(spark, tables) == done


def test_named_customers(spark, stored):
    tables, location = stored
    buyer = next(clean(r.CustomerID) for r in spark.table(tables.orders).collect() if clean(r.CustomerID))
    earlier = erasure.erase_customers(spark, tables, location, [f" {buyer} ", "", "nobody"])
    for table in (tables.snapshots, tables.orders, *tables.records):
        assert buyer not in {clean(r.CustomerID) for r in spark.table(table).select("CustomerID").collect()}
    assert len(earlier) >= 3 and not list(Path(location).glob("pseudonyms_*"))
