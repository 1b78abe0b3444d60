"""Gold layer: the sales star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import line_amount
from strata.functions.text import trim_spaces
from strata.operators.cleaning import distinct_rows

DIM_PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "CategoryID", "CategoryName", "QuantityPerUnit", "UnitPrice", "Discontinued",
]


def dim_customer_from(silver_customers: DataFrame) -> DataFrame:
    """Distinct clean customers; CustomerID is not made unique."""
    return silver_customers.select(*S.CUSTOMER_COLUMNS).distinct()


def dim_product_from(raw_products: DataFrame, raw_categories: DataFrame, case_blind: bool = False) -> DataFrame:
    """Products with their category name looked up; name and pack trimmed.

    A left join keeps products with no or an unknown category.  The category
    table is tiny, so adaptive execution broadcasts it once it has measured
    it; nothing here forces a broadcast.
    """
    cats = raw_categories.select("CategoryID", "CategoryName")
    products = raw_products.join(cats, "CategoryID", "left").select(
        "ProductID",
        trim_spaces("ProductName").alias("ProductName"),
        "CategoryID",
        "CategoryName",
        trim_spaces("QuantityPerUnit").alias("QuantityPerUnit"),
        "UnitPrice",
        "Discontinued",
    )
    return distinct_rows(products, case_blind)


def fact_from(
    lines: DataFrame, orders: DataFrame, extra: tuple[str, ...] = (), line_extra: tuple[str, ...] = ()
) -> DataFrame:
    """Join clean lines to order rows on OrderID and compute the line amount.

    Every pair of a line and an order row with equal OrderID gives a row, so
    repeated order versions multiply lines.  ``extra`` order columns are
    carried along for reports that need more order attributes, and
    ``line_extra`` line columns likewise.  The
    shuffle join is left to the planner; a hot OrderID is split by the
    adaptive skew-join handling rather than landing in one task.
    """
    o = orders.select("OrderID", "OrderDate", "ShippedDate", "CustomerID", "Freight", "ShipCity", "ShipCountry", *extra)
    return lines.join(o, "OrderID", "inner").select(
        "OrderID",
        "OrderDate",
        "ShippedDate",
        "CustomerID",
        "ProductID",
        "Quantity",
        "UnitPrice",
        "Discount",
        line_amount("Quantity", "UnitPrice", "Discount").alias("LineAmount"),
        "Freight",
        "ShipCity",
        "ShipCountry",
        *extra,
        *line_extra,
    )
