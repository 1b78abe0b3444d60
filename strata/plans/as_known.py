"""The sales fact as it was known on each landing day.

Nothing is rebuilt day by day.  Each order has a version per landing day that
changed it, and each line a day on which it first arrived.  A fact row is thus
known from one day until another, and everything here follows from these
intervals: the feed of changes takes their ends, and the daily snapshot sums
the signed amounts that they add and remove.

A landing day is a calendar date on which a row of either table landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas as S
from strata.plans import gold, silver
from strata.plans.warehouse import Warehouse

MONEY = "decimal(28,2)"
_VERSION = [c for c in S.ORDER_TIEBREAK if c in S.FACT_ORDER_COLUMNS]
#: Ages in days after which a day's sales are taken as complete, and up to which they teach what is typical.
MATURE, LEARNED = 45, 165


def order_versions(orders: DataFrame) -> DataFrame:
    """The version of each order at the end of each day that changed it, with that day and the next one's.

    ``orders`` holds raw order rows with ``landed_at``.  Rows of one order and
    day are reduced to the latest before they are shuffled, so a window holds
    one row per landing day of an order.
    """
    best = F.max(F.struct("landed_at", *_VERSION)).alias("best")
    daily = (
        silver.valid_orders(orders, keep=("landed_at",))
        .groupBy("OrderID", F.to_date("landed_at").alias("since"))
        .agg(best)
        .select("OrderID", "since", F.struct(*[f"best.{c}" for c in _VERSION]).alias("version"))
    )
    by_day = Window.partitionBy("OrderID").orderBy("since")
    before = F.lag("version").over(by_day)
    changed = daily.withColumn("before", before).where(F.col("before").isNull() | ~F.col("version").eqNullSafe(F.col("before")))
    return changed.select("OrderID", "version.*", "since", F.lead("since").over(by_day).alias("until"))


def fact_intervals(warehouse: Warehouse) -> DataFrame:
    """Every row that the current fact ever held, with its first day and the day it was gone (null: never)."""
    lines = (
        silver.valid_order_lines(warehouse.raw_order_details(keep=("landed_at",)), keep=("landed_at",))
        .groupBy(*S.ORDER_DETAIL_COLUMNS)
        .agg(F.to_date(F.min("landed_at")).alias("arrived"))
    )
    versions = order_versions(warehouse.raw_orders(keep=("landed_at",)))
    rows = gold.fact_from(lines, versions, extra=("since", "until"), line_extra=("arrived",))
    known = rows.withColumn("since", F.greatest("since", "arrived")).drop("arrived")
    return known.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def _changes(intervals: DataFrame, *columns: str) -> DataFrame:
    """(landing_day, sign) of each row's coming and going: 1 and -1."""
    ends = F.array(
        F.struct(F.col("since").alias("landing_day"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("landing_day"), F.lit(-1).alias("sign")),
    )
    return intervals.select(F.inline(ends), *columns).where("landing_day is not null")


def fact_sales_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The rows that each landing day added to the current sales fact or removed from it.

    Applied in order to an empty table, they give the fact.
    """
    changes = _changes(fact_intervals(Warehouse(spark, root)), *S.FACT_COLUMNS)
    change = F.when(F.col("sign") > 0, "insert").otherwise("delete")
    return changes.select("landing_day", change.alias("change"), *S.FACT_COLUMNS)


def _daily_changes(intervals: DataFrame) -> DataFrame:
    """What each landing day changed about the lines and the revenue of each order date."""
    return (
        _changes(intervals, "OrderDate", "LineAmount")
        .groupBy("landing_day", F.col("OrderDate").alias("order_date"))
        .agg(F.sum("sign").alias("lines"), F.coalesce(F.sum(F.col("LineAmount") * F.col("sign")), F.lit(0)).cast(MONEY).alias("restated"))
    )


def fact_sales_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue of each order date as known at the end of each landing day.

    An order date has a row for every landing day from the first that knew a
    sale of it.  ``restated`` is the change of its revenue since the landing day before.
    """
    warehouse = Warehouse(spark, root)
    changes = _daily_changes(fact_intervals(warehouse))
    landed = [t.select(F.to_date("landed_at").alias("day")) for t in (warehouse.landing.order_headers(), warehouse.landing.order_lines())]
    calendar = landed[0].union(landed[1]).agg(F.collect_set("day")).scalar()  # one value per calendar day
    first = changes.groupBy("order_date").agg(F.min("landing_day").alias("first"))
    days = first.select("order_date", "first", F.explode(calendar).alias("landing_day")).where("landing_day >= first")
    so_far = Window.partitionBy("order_date").orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, ["landing_day", "order_date"], "left").select(
        "landing_day",
        "order_date",
        F.coalesce(F.sum("lines").over(so_far), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("restated").over(so_far), F.lit(0)).cast(MONEY).alias("net_revenue"),
        F.coalesce("restated", F.lit(0)).cast(MONEY).alias("restated"),
    )


def recent_revenue_nowcast(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Known and expected final revenue of the 30 order dates up to ``as_of``.

    What is still missing of a day is the usual revenue of its weekday times the
    share that usually lands after that many days.  Both are learned from the
    order dates that were complete on ``as_of``; nothing landed later is used.
    By default ``as_of`` is 60 days before the latest order date.
    """
    warehouse = Warehouse(spark, root)
    today = F.lit(as_of) if as_of else F.date_sub(warehouse.fact_sales_current().agg(F.max("OrderDate")).scalar(), 60)
    changes = _daily_changes(fact_intervals(warehouse)).where(F.col("landing_day") <= today)
    lag, age = F.datediff("landing_day", "order_date"), F.datediff(today, F.col("order_date"))
    changes = changes.select("order_date", "restated", lag.alias("lag"), age.alias("age"), F.dayofweek("order_date").alias("weekday"))
    complete = changes.where(F.col("age").between(MATURE, LEARNED))

    usual = complete.groupBy("weekday").agg((F.sum("restated") / F.count_distinct("order_date")).cast("double").alias("usual"))
    recent = F.explode(F.sequence(F.lit(0), F.lit(29)))
    landed_later: Column = F.sum(F.when(F.col("lag") > F.col("recent"), F.col("restated")).otherwise(0)) / F.sum("restated")
    missing = complete.select("lag", "restated", recent.alias("recent")).groupBy("recent").agg(landed_later.cast("double").alias("missing"))

    known = changes.where(F.col("age").between(0, 29)).groupBy("order_date").agg(F.sum("restated").alias("known"))
    ages = spark.range(30).select(F.col("id").cast("int").alias("recent"), today.alias("today")).where("today is not null")
    days = ages.withColumn("order_date", F.date_sub("today", F.col("recent"))).withColumn("weekday", F.dayofweek("order_date"))
    value = F.coalesce("known", F.lit(0)).cast(MONEY)
    return (
        days.join(known, "order_date", "left")
        .join(usual, "weekday", "left")
        .join(missing, "recent", "left")
        .select(
            "order_date",
            value.alias("known_revenue"),
            (value.cast("double") + F.coalesce(F.col("usual") * F.col("missing"), F.lit(0.0))).alias("expected_revenue"),
        )
    )
