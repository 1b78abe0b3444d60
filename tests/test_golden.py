"""A small hand-built warehouse read from CSV, with odd rows and known results.

All rows are made up for the test.  Spaces inside fields are significant.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from strata import schemas as S
from strata.plans import gold, silver
from strata.sources.landing import csv_scan

CUSTOMERS = '''CustomerID,CompanyName,ContactName,ContactTitle,Address,City,Region,PostalCode,Country,Phone,Fax
1,Acme,Ana,Owner,"1 Main St, ""Rear""",Oslo,,0150,Norway,111,
 1 , Acme ,Ana,Owner,"1 Main St, ""Rear""",Oslo,,0150,Norway,111,
2,Birch,Bo,Buyer,2 Elm St,Malmö,,21120,Sweden,222,
10,Cedar,Cy,Buyer,3 Oak St,Lyon,,69001,France,333,
3,Dune,,Owner,4 Ash St,Graz,,8010,Austria,444,
  ,NoKey,Ed,Owner,5 Fir St,Bern,,3001,Switzerland,555,
4,  ,Flo,Owner,6 Yew St,Cork,,T12,Ireland,666,
'''

ORDERS = '''OrderID,CustomerID,EmployeeID,OrderDate,RequiredDate,ShippedDate,ShipVia,Freight,ShipName,ShipAddress,ShipCity,ShipRegion,ShipPostalCode,ShipCountry
100,1,5,2024-03-01,2024-03-29,2024-03-05,1,12.5,Acme,1 Main St,Oslo,,0150,Norway
100, 1 ,5,2024-03-01 00:00:00.000,2024-03-29,2024-03-05,1,12.50,Acme,1 Main St, Oslo ,,0150,Norway
101,2,6,3/2/2024,soon,NULL,2,free,Birch,2 Elm St,Malmö,,21120,Sweden
102,99,6,2024-03-03,,,2,32.385,Ghost,9 Bay St,Riga,,1010,Latvia
103,2,6,2024-02-30,,,2,1.00,Birch,2 Elm St,Malmö,,21120,Sweden
104,  ,6,2024-03-04,,,2,1.00,Birch,2 Elm St,Malmö,,21120,Sweden
,2,6,2024-03-05,,,2,1.00,Birch,2 Elm St,Malmö,,21120,Sweden
105,10,7,2024-03-06,,,3,4.00,Cedar,3 Oak St,Lyon,,69001,France
'''

DETAILS = '''OrderID,ProductID,UnitPrice,Quantity,Discount
100,1,14.00,12,0
100,1,14.00,12,0
100,2,9.80,10,0.15
101,1,2.01,1,0.5
102,77,5.00,2,
103,1,14.00,1,0
999,1,14.00,1,0
100,3,5.00,0,0
100,3,5.00,-1,0
100,,5.00,1,0
,1,5.00,1,0
'''

PRODUCTS = '''ProductID,ProductName,SupplierID,CategoryID,QuantityPerUnit,UnitPrice,UnitsInStock,UnitsOnOrder,ReorderLevel,Discontinued
1, Tea ,1,1, 10 boxes ,18.00,39,0,10,0
1,Tea,2,1,10 boxes,18.00,5,0,10,0
2,Syrup,1,2,12 bottles,10.00,13,70,25,1
3,Salt,1,9,1 kg,2.00,0,0,0,0
,Unkeyed,1,,1 kg,1.00,0,0,0,0
'''

CATEGORIES = '''CategoryID,CategoryName,Description
1,Drinks,"Tea, coffee"
2, Sauces ,Sweet and savoury
3,Unused,No products
'''


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return {
        "customers": csv_scan(spark, _write(folder, "Customers.csv", CUSTOMERS), S.CUSTOMERS, "customers"),
        "orders": csv_scan(spark, _write(folder, "Orders.csv", ORDERS), S.ORDERS, "orders"),
        "details": csv_scan(spark, _write(folder, "OrderDetails.csv", DETAILS), S.ORDER_DETAILS, "details"),
        "products": csv_scan(spark, _write(folder, "Products.csv", PRODUCTS), S.PRODUCTS, "products"),
        "categories": csv_scan(spark, _write(folder, "Categories.csv", CATEGORIES), S.CATEGORIES, "categories"),
    }


def test_raw_reads_every_row(golden):
    counts = {k: v.count() for k, v in golden.items()}
    assert counts == {"customers": 7, "orders": 8, "details": 11, "products": 5, "categories": 3}
    flags = {r["ProductName"]: r["Discontinued"] for r in golden["products"].collect()}
    assert flags["Syrup"] is True and flags["Salt"] is False
    address = golden["customers"].where("CustomerID = '1'").first()["Address"]
    assert address == '1 Main St, "Rear"'


def test_silver_customers(golden):
    rows = silver.silver_customers_from(golden["customers"]).collect()
    assert sorted(r["CustomerID"] for r in rows) == ["1", "10", "2", "3"]
    one = [r for r in rows if r["CustomerID"] == "1"][0]
    assert one["Fax"] is None and one["Region"] is None


def test_silver_orders(golden):
    rows = {r["OrderID"]: r for r in silver.silver_orders_from(golden["orders"]).collect()}
    assert sorted(rows) == [100, 101, 102, 105]
    assert rows[101]["OrderDate"] == dt.date(2024, 3, 2)
    assert rows[101]["RequiredDate"] is None and rows[101]["ShippedDate"] is None and rows[101]["Freight"] is None
    assert rows[102]["Freight"] == Decimal("32.39")
    assert rows[100]["ShipCity"] == "Oslo"


def test_silver_order_details(golden):
    assert silver.silver_order_details_from(golden["details"]).count() == 6


def test_dimensions(golden):
    assert gold.dim_customer_from(silver.silver_customers_from(golden["customers"])).count() == 4
    dim = gold.dim_product_from(golden["products"], golden["categories"]).collect()
    assert len(dim) == 4
    names = {r["ProductName"]: r["CategoryName"] for r in dim}
    assert names["Syrup"] == " Sauces " and names["Salt"] is None and names["Unkeyed"] is None


def test_fact_sales(golden):
    fact = gold.fact_from(silver.silver_order_details_from(golden["details"]), silver.silver_orders_from(golden["orders"]))
    got = sorted((r["OrderID"], r["ProductID"], r["CustomerID"], r["OrderDate"], r["LineAmount"], r["Freight"]) for r in fact.collect())
    assert got == [
        (100, 1, "1", dt.date(2024, 3, 1), Decimal("168.00"), Decimal("12.50")),
        (100, 2, "1", dt.date(2024, 3, 1), Decimal("83.30"), Decimal("12.50")),
        (101, 1, "2", dt.date(2024, 3, 2), Decimal("1.01"), None),
        (102, 77, "99", dt.date(2024, 3, 3), None, Decimal("32.39")),
    ]


@pytest.mark.parametrize(
    "fields,text,label",
    [
        (S.ORDER_DETAILS, "OrderID,ProductID,UnitPrice,Quantity,Discount\nabc,1,1.00,1,0\n", "abc in an integer column"),
        (S.ORDER_DETAILS, 'OrderID,ProductID,UnitPrice,Quantity,Discount\n1,1,"1,50",1,0\n', "comma decimal"),
        (S.CUSTOMERS, CUSTOMERS.splitlines()[0] + "\n1234567890123456,Acme,,,,,,,,,\n", "over-wide id"),
        (
            S.ORDERS,
            "OrderID,CustomerID,EmployeeID,OrderDate,RequiredDate,ShippedDate,ShipVia\n1,1,1,2024-01-01,,,1\n",
            "seven-column header",
        ),
    ],
)
def test_bad_inputs_fail(spark, tmp_path, fields, text, label):
    path = _write(str(tmp_path), "bad.csv", text)
    with pytest.raises(Exception):
        csv_scan(spark, path, fields, label).collect()


def test_csv_landing_adds_file_metadata(spark, tmp_path):
    from strata.sources.landing import csv_landing

    folder = tmp_path / "orders"
    folder.mkdir()
    _write(str(folder), "orders_01.csv", ORDERS)
    df = csv_landing(spark, str(folder), S.ORDERS, "orders")
    rows = df.collect()
    assert len(rows) == 8
    assert all(r["source_file"].endswith("orders_01.csv") and r["landed_at"] is not None for r in rows)


def test_warehouse_over_csv_landing_folders(spark, tmp_path):
    from strata.plans.warehouse import Warehouse

    root = tmp_path / "lake"
    snapshot = root / "customer_snapshots" / "snapshot_date=2025-02-01"
    snapshot.mkdir(parents=True)
    _write(str(snapshot), "Customers.csv", CUSTOMERS)
    for name, text in [("order_headers", ORDERS), ("order_lines", DETAILS), ("products", PRODUCTS), ("categories", CATEGORIES)]:
        (root / name).mkdir()
        _write(str(root / name), f"{name}.csv", text)
    formats = {name: "csv" for name in ["customer_snapshots", "order_headers", "order_lines", "products", "categories"]}
    wh = Warehouse(spark, str(root), formats=formats)
    assert sorted(r["CustomerID"] for r in wh.silver_customers().collect()) == ["1", "10", "2", "3"]
    assert wh.fact_sales().count() == 4
    assert wh.fact_sales_current().count() == 4
    assert wh.dim_product().count() == 4
    raw = wh.raw_orders(keep=("source_file", "landed_at")).collect()
    assert all(r["source_file"].endswith("order_headers.csv") and r["landed_at"] is not None for r in raw)
