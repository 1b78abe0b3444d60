"""Freight shares add up, and comparison without regard to case collapses what it should."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from strata.plans import freight, quality
from strata.plans.customers import clean_snapshots
from strata.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, rows_of_spark


def check_shares(rows):
    orders = defaultdict(list)
    for r in rows:
        orders[r.OrderID].append(r)
    for lines in orders.values():
        total, units = lines[0].Freight, sum(r.Quantity for r in lines)
        if total is None:
            assert all(r.FreightShare is None for r in lines)
            continue
        assert sum(r.FreightShare for r in lines) == total
        assert all(abs(r.FreightShare - total * r.Quantity / units) <= Decimal("0.01") for r in lines)


def test_freight_shares_sum_to_the_freight(spark, sf_small):
    found = freight.fact_sales_freight_share(spark, sf_small)
    check_shares(found.collect())
    assert_same_rows(rows_of_spark(found.drop("FreightShare")), rows_of_spark(Warehouse(spark, sf_small).fact_sales_current()), "fact")


def test_negative_and_uneven_freight(spark):
    fact = spark.createDataFrame(
        [(o, p, 1 + p % 3, Decimal(f), Decimal(1), 0.0) for o, f in enumerate(["-10.00", "0.01", "100.00", "-0.05", "0.00"]) for p in range(7)]
        + [(9, 1, 5, None, None, None)],
        "OrderID long, ProductID long, Quantity int, Freight decimal(18,2), UnitPrice decimal(18,2), Discount double",
    )
    check_shares(freight.share_freight(fact).collect())


def fold(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def history_rows(rows, fold):
    """Versions over all snapshots: one per first sight, change of contact or return."""
    smallest = {}
    for r in rows:
        key = (r.snapshot_date, fold(r.CustomerID))
        row = tuple((v is not None, v or "") for c, v in r.asDict().items() if c != "snapshot_date")
        found = (row, r.ContactName)
        smallest[key] = min(smallest.get(key, found), found, key=lambda x: x[0])
    versions, before = 0, {}
    for date in sorted({d for d, _ in smallest}):
        now = {key: fold(row[1]) for (d, key), row in smallest.items() if d == date}
        versions += sum(key not in before or before[key] != name for key, name in now.items())
        before = now
    return versions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_case_blind_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wh = Warehouse(spark, root)
    expected = {}
    for name in ("silver_customers", "silver_orders", "dim_product"):
        rows = getattr(wh, name)().collect()
        expected[name] = (len(rows), len({tuple(map(fold, r)) for r in rows}))
    lines = defaultdict(int)
    for r in wh.silver_order_details().collect():
        lines[r.OrderID] += 1
    orders = wh.silver_orders().collect()
    expected["fact_sales"] = (
        sum(lines[r.OrderID] for r in orders),
        sum(lines[r[0]] for r in {tuple(map(fold, r)) for r in orders}),
    )
    snapshots = clean_snapshots(wh.landing.customer_snapshots()).collect()
    expected["scd2_customer_history"] = (history_rows(snapshots, lambda v: v), history_rows(snapshots, fold))
    found = quality.case_blind_comparison_impact(spark, root).collect()
    assert {r.relation: (r.exact_rows, r.case_blind_rows) for r in found} == expected


def test_alike_customers_collapse(spark, tmp_path):
    # Made-up customers whose IDs and names differ in case, trailing spaces or accents.
    names = [("a1", "Åse"), ("A1 ", "ÅSE"), ("a1", "Ase"), ("b", "Ida")]
    other = ["x"] * 8
    rows = [(i, "Shop", n, *other, dt.date(2025, 1, 1), "f") for i, n in names]
    columns = ["CustomerID", "CompanyName", "ContactName", "ContactTitle", "Address", "City", "Region", "PostalCode", "Country", "Phone", "Fax"]
    schema = ", ".join(f"{c} string" for c in columns) + ", snapshot_date date, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "customer_snapshots.parquet"))
    kept = Warehouse(spark, str(tmp_path)).silver_customers(case_blind=True).collect()
    assert {(r.CustomerID, r.ContactName) for r in kept} == {("A1", "ÅSE"), ("a1", "Ase"), ("b", "Ida")}
