"""Declared schemas of the five landed files.

Each file binds its fields by position to a declared column list.  Text
columns carry a declared maximum width in characters; a longer value is a
load error, not something to truncate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    width: int | None = None  # maximum characters for text columns


def _text(name: str, width: int) -> Field:
    return Field(name, T.StringType(), width)


# Customers file: eleven text columns with their declared widths.
CUSTOMERS = (
    _text("CustomerID", 15),
    _text("CompanyName", 100),
    _text("ContactName", 100),
    _text("ContactTitle", 100),
    _text("Address", 100),
    _text("City", 50),
    _text("Region", 50),
    _text("PostalCode", 20),
    _text("Country", 50),
    _text("Phone", 30),
    _text("Fax", 30),
)

# Orders file: dates and freight stay text in the raw layer.
ORDERS = (
    Field("OrderID", T.LongType()),
    _text("CustomerID", 15),
    Field("EmployeeID", T.IntegerType()),
    _text("OrderDate", 30),
    _text("RequiredDate", 30),
    _text("ShippedDate", 30),
    Field("ShipVia", T.IntegerType()),
    _text("Freight", 30),
    _text("ShipName", 100),
    _text("ShipAddress", 100),
    _text("ShipCity", 50),
    _text("ShipRegion", 50),
    _text("ShipPostalCode", 20),
    _text("ShipCountry", 50),
)

# Order-lines file: five numeric columns.
ORDER_DETAILS = (
    Field("OrderID", T.LongType()),
    Field("ProductID", T.LongType()),
    Field("UnitPrice", T.DecimalType(18, 2)),
    Field("Quantity", T.IntegerType()),
    Field("Discount", T.DoubleType()),
)

# Numbered order-lines file: the same lines with their place within the order.
NUMBERED_LINES = (
    Field("OrderID", T.LongType()),
    Field("LineNumber", T.IntegerType()),
    *ORDER_DETAILS[1:],
)

# Products file: ten columns including small integers and a flag.
PRODUCTS = (
    Field("ProductID", T.LongType()),
    _text("ProductName", 80),
    Field("SupplierID", T.LongType()),
    Field("CategoryID", T.LongType()),
    _text("QuantityPerUnit", 40),
    Field("UnitPrice", T.DecimalType(18, 2)),
    Field("UnitsInStock", T.ShortType()),
    Field("UnitsOnOrder", T.ShortType()),
    Field("ReorderLevel", T.ShortType()),
    Field("Discontinued", T.BooleanType()),
)

# Stock counts are delivered as integers and held to small ones.
STOCK_COLUMNS = ("UnitsInStock", "UnitsOnOrder", "ReorderLevel")
PRODUCT_FILES = tuple(Field(f.name, T.IntegerType()) if f.name in STOCK_COLUMNS else f for f in PRODUCTS)

# Categories file: three columns.
CATEGORIES = (
    Field("CategoryID", T.LongType()),
    _text("CategoryName", 50),
    _text("Description", 255),
)


def names(fields) -> list[str]:
    return [f.name for f in fields]


CUSTOMER_COLUMNS = names(CUSTOMERS)
ORDER_COLUMNS = names(ORDERS)
ORDER_DETAIL_COLUMNS = names(ORDER_DETAILS)
PRODUCT_COLUMNS = names(PRODUCTS)
CATEGORY_COLUMNS = names(CATEGORIES)

# Order of columns that breaks ties between order versions landed at the same
# moment.  The columns the sales fact reads come first, so the version a
# narrow pick (landed_at plus the fact's columns) chooses agrees, on those
# columns, with the pick over whole rows.
ORDER_TIEBREAK = [
    "CustomerID", "OrderDate", "ShippedDate", "Freight", "ShipCity", "ShipCountry",
    "EmployeeID", "RequiredDate", "ShipVia", "ShipName", "ShipAddress", "ShipRegion", "ShipPostalCode",
]

# Order columns the sales fact carries.
FACT_ORDER_COLUMNS = ["CustomerID", "OrderDate", "ShippedDate", "Freight", "ShipCity", "ShipCountry"]

# Silver orders: the three dates become dates and freight a decimal.
SILVER_ORDER_TYPES = {
    "OrderDate": T.DateType(),
    "RequiredDate": T.DateType(),
    "ShippedDate": T.DateType(),
    "Freight": T.DecimalType(18, 2),
}

# Sales fact columns, in published order.
FACT_COLUMNS = [
    "OrderID", "OrderDate", "ShippedDate", "CustomerID", "ProductID", "Quantity",
    "UnitPrice", "Discount", "LineAmount", "Freight", "ShipCity", "ShipCountry",
]

# Customer history columns, in published order.
HISTORY_COLUMNS = ["CustomerSK", *CUSTOMER_COLUMNS, "EffectiveFrom", "EffectiveTo", "IsCurrent"]


def text_schema(fields) -> T.StructType:
    """All-text schema used to read delimited files before strict typing."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields])


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype, True) for f in fields])
