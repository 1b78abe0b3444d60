"""What each landed file contributes to the current sales fact.

A fact without a file is never built.  Taking one file away can change an order
only if that file alone delivered its latest version, and remove a line only if
no other file delivered it.  So each order and each line has at most one file
that it depends on, and all files are judged in one pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import line_amount
from strata.plans import silver
from strata.plans.warehouse import Warehouse

_VERSION = [c for c in S.ORDER_TIEBREAK if c in S.FACT_ORDER_COLUMNS]


def order_dependence(orders: DataFrame) -> DataFrame:
    """(OrderID, order_file, falls_back) of every valid order.

    ``order_file`` is the file without which the order would look different to
    the fact, null if there is none.  ``falls_back`` tells whether an earlier
    version would then take its place.  Each file's best version of an order is
    found before the shuffle, and of these the window keeps the first two.
    """
    best = F.max(F.struct("landed_at", F.struct(*_VERSION).alias("version"))).alias("best")
    per_file = silver.valid_orders(orders, keep=("landed_at", "source_file")).groupBy("OrderID", "source_file").agg(best)
    by_rank = Window.partitionBy("OrderID").orderBy(F.desc("best"), "source_file")
    leading = per_file.withColumn("place", F.row_number().over(by_rank)).where("place <= 2")
    first, second = F.col("place") == 1, F.col("place") == 2
    pair = leading.groupBy("OrderID").agg(
        F.max(F.when(first, F.col("source_file"))).alias("file"),
        F.max(F.when(first, F.col("best.version"))).alias("version"),
        F.max(F.when(second, F.col("best.version"))).alias("fallback"),
    )
    changes = ~F.col("version").eqNullSafe(F.col("fallback"))
    return pair.select("OrderID", F.when(changes, F.col("file")).alias("order_file"), F.col("fallback").isNotNull().alias("falls_back"))


def line_dependence(lines: DataFrame) -> DataFrame:
    """Distinct valid lines with ``line_file``, the only file that delivered the line (null: several did)."""
    files = silver.valid_order_lines(lines, keep=("source_file",)).groupBy(*S.ORDER_DETAIL_COLUMNS)
    return files.agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).select(
        *S.ORDER_DETAIL_COLUMNS, F.when(F.col("first") == F.col("last"), F.col("first")).alias("line_file")
    )


def landed_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every landed file, the fact rows and the revenue that change if it is withdrawn.

    ``lost_rows`` leave the fact and ``gained_rows`` enter it, such as lines that
    fall back to an earlier version of their order.
    """
    warehouse = Warehouse(spark, root)
    keep = ("source_file", "landed_at")
    orders, lines = warehouse.raw_orders(keep), warehouse.raw_order_details(keep)

    fact = line_dependence(lines).join(order_dependence(orders), "OrderID").withColumn(
        "amount", F.coalesce(line_amount("Quantity", "UnitPrice", "Discount"), F.lit(0))
    )
    gone = F.struct(F.col("line_file").alias("source_file"), F.lit(0).alias("gained"), (-F.col("amount")).alias("revenue"))
    restated = F.struct(
        # A line that comes from the same file goes with it, whatever becomes of its order.
        F.when(~F.col("order_file").eqNullSafe(F.col("line_file")), F.col("order_file")).alias("source_file"),
        F.col("falls_back").cast("int").alias("gained"),
        F.when(F.col("falls_back"), F.lit(0)).otherwise(-F.col("amount")).alias("revenue"),
    )
    changes = fact.select(F.inline(F.array(gone, restated))).where("source_file is not null").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lost_rows"), F.sum("gained").alias("gained_rows"), F.sum("revenue").alias("revenue_change")
    )
    landed = orders.select("source_file").union(lines.select("source_file")).groupBy("source_file")
    return landed.agg(F.count(F.lit(1)).alias("landed_rows")).join(changes, "source_file", "left").select(
        "source_file",
        "landed_rows",
        F.coalesce("lost_rows", F.lit(0)).cast("long").alias("lost_rows"),
        F.coalesce("gained_rows", F.lit(0)).cast("long").alias("gained_rows"),
        F.coalesce("revenue_change", F.lit(0)).cast("decimal(28,2)").alias("revenue_change"),
    )
