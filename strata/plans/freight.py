"""Freight of an order split over its sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.operators.numbering import running_by_key
from strata.plans.warehouse import Warehouse


def share_freight(fact: DataFrame) -> DataFrame:
    """Add ``FreightShare``: the part of the order's Freight that a line carries, by Quantity.

    A line gets what the freight of all units up to and with it, in whole cents,
    exceeds that of the units before it.  So the shares of an order sum to its
    freight, and each is within a cent of the exact part.  The running sum of
    units works over ranges of rows, so an order of any size is spread over tasks.
    """
    units = fact.groupBy("OrderID").agg(F.sum("Quantity").alias("units"))
    order = ["ProductID", "Quantity", "UnitPrice", "Discount"]
    running = running_by_key(fact, ["OrderID"], order, {"up_to": "Quantity"}).join(units, "OrderID")
    cents = "cast(Freight * 100 as decimal(20,0))"
    part = f"cast({cents} * up_to div units - {cents} * (up_to - Quantity) div units as decimal(20,0))"
    return running.select(*fact.columns, F.expr(f"cast({part} / 100 as decimal(18,2))").alias("FreightShare"))


def fact_sales_freight_share(spark: SparkSession, root: str) -> DataFrame:
    """The current sales fact with freight that can be summed over any of its lines."""
    return share_freight(Warehouse(spark, root).fact_sales_current()).select(*S.FACT_COLUMNS, "FreightShare")
