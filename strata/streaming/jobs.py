"""Streaming jobs: clean orders, the current sales fact and daily revenue.

``stream_silver_orders`` is a plain Structured Streaming pipeline: clean,
drop duplicates across all batches (exact, kept in the state store), append
to a Parquet sink whose commit log makes the output exactly-once, and route
rejected rows to a quarantine sink.

The sales stream reads order and line files as one tagged stream and hands
each micro-batch to :func:`strata.plans.incremental.apply_sales_batch`, which
merges it into the stored tables of the touched OrderID ranges.  All tables of
a micro-batch are committed at once, and the merge is idempotent, so a
micro-batch replayed after a failure changes nothing.  Per (range, day) partial
aggregates of on-time lines and the late lines are maintained alongside, so the
daily revenue is a small aggregate over them.  Once the arrivals pass a day's
cutoff, its revenue is stored as finalized.  No later line changes it, but a
later order row can, and then the day is restated.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata import schemas as S
from strata.plans import gold, silver
from strata.plans.incremental import Buckets, Store, apply_sales_batch, distinct_lines, stored_fact
from strata.plans.warehouse import Warehouse
from strata.session import checkpoint_dir
from strata.sources import landing as L

LANDED_ORDERS = T.StructType(
    [*S.struct(S.ORDERS).fields, T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
)
LANDED_LINES = T.StructType(
    [
        *S.struct(S.ORDER_DETAILS).fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Lines count as on time when they arrive before midnight at the start of
# OrderDate plus this many days.
ON_TIME_DAYS = 8


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int) -> DataFrame:
    """Files of a landing folder as a stream, oldest first, ``max_files`` per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", False)
        .parquet(folder)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- orders


def run_silver_orders_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files: int = 50,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Clean landed order files into an append-only silver table.

    With ``until_caught_up`` the queries process every available file (in
    batches of ``max_files``) and stop; otherwise they keep running.
    """
    raw = L.raw_orders_from(landed_stream(spark, landing, LANDED_ORDERS, max_files), keep=("source_file", "landed_at"))
    clean = silver.valid_orders(raw).dropDuplicates()
    rejected = silver.quarantine_orders_from(raw)

    def start(df: DataFrame, path: str, ck: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck)
        w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
        return w.start(path)

    queries = [start(clean, output, f"{checkpoint}/silver"), start(rejected, quarantine, f"{checkpoint}/quarantine")]
    if until_caught_up:
        for q in queries:
            _run(q)
    return queries


# ----------------------------------------------------------------- sales


def _tagged(spark: SparkSession, orders_folder: str, lines_folder: str, max_files: int) -> DataFrame:
    orders = landed_stream(spark, orders_folder, LANDED_ORDERS, max_files)
    lines = landed_stream(spark, lines_folder, LANDED_LINES, max_files)
    raw_o = L.raw_orders_from(orders, keep=("source_file", "landed_at"))
    raw_l = L.raw_order_details_from(lines, keep=("source_file", "landed_at"))
    o = raw_o.select(F.lit("order").alias("kind"), F.struct(*[F.col(c) for c in raw_o.columns]).alias("o"))
    ln = raw_l.select(F.lit("line").alias("kind"), F.struct(*[F.col(c) for c in raw_l.columns]).alias("l"))
    return o.unionByName(ln, allowMissingColumns=True)


def sales_batch_writer(store: Store, buckets: Buckets):
    """The foreachBatch function of the sales stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        orders = batch.where(F.col("kind") == "order").select("o.*")
        lines = batch.where(F.col("kind") == "line").select("l.*")
        for name, rejected in (
            ("quarantine_orders", silver.quarantine_orders_from(orders)),
            ("quarantine_order_lines", silver.quarantine_order_lines_from(lines)),
        ):
            store.stage(rejected.withColumn("batch_id", F.lit(batch_id)), name, "batch_id", [batch_id])
        new_orders = silver.valid_orders(orders, keep=("landed_at",))
        new_lines = silver.valid_order_lines(lines, keep=("landed_at",)).withColumnRenamed("landed_at", "arrival")
        fact, touched = apply_sales_batch(store, new_orders, new_lines, buckets)
        if fact is not None:
            on_time = F.col("arrival") < _cutoff("OrderDate")
            parts = fact.where(on_time).groupBy("bucket", F.col("OrderDate").alias("day")).agg(
                F.count(F.lit(1)).alias("lines"), F.sum("LineAmount").alias("net")
            )
            store.stage(parts, "daily_parts", "bucket", touched)
            store.stage(_late(fact.where(~on_time), "bucket"), "late_lines", "bucket", touched)
        store.commit()
        latest = new_lines.agg(F.max("arrival")).first()[0]
        if latest is not None:
            finalize_days(store, latest, batch_id)
        batch.unpersist()

    return write


def finalize_days(store: Store, latest: dt.datetime, batch_id: int) -> None:
    """Store the revenue of the days whose cutoff the latest arrival has passed, once each."""
    due = daily_revenue(store).where(_cutoff("day") <= F.lit(latest).cast("timestamp_ntz"))
    done = store.read("finalized_days")
    if done is not None:
        due = due.join(done, "day", "left_anti")
    store.stage(due.withColumn("batch_id", F.lit(batch_id)), "finalized_days", "batch_id", [batch_id])
    store.commit()


def run_sales_stream(
    spark: SparkSession,
    orders_folder: str,
    lines_folder: str,
    store_folder: str,
    checkpoint: str,
    max_files: int = 50,
    buckets: Buckets = Buckets(),
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep the sales fact, daily revenue parts and late lines current from landed files."""
    store = Store(spark, store_folder)
    w = (
        _tagged(spark, orders_folder, lines_folder, max_files)
        .writeStream.foreachBatch(sales_batch_writer(store, buckets))
        .option("checkpointLocation", f"{checkpoint}/sales")
    )
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    query = w.start()
    if until_caught_up:
        _run(query)
    return query


REVENUE = "day date, lines long, net_revenue decimal(28,2)"


def daily_revenue(store: Store) -> DataFrame:
    """Daily on-time revenue as the rows read so far give it."""
    parts = store.read("daily_parts")
    if parts is None:
        return store.spark.createDataFrame([], REVENUE)
    return parts.groupBy("day").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(28,2)").alias("net_revenue"),
    )


def restated_days(store: Store) -> DataFrame:
    """Days whose revenue is no longer what was finalized, with both values."""
    done = store.read("finalized_days")
    done = store.spark.createDataFrame([], REVENUE) if done is None else done.select("day", "lines", "net_revenue")
    then = done.select("day", F.col("lines").alias("finalized_lines"), F.col("net_revenue").alias("finalized_revenue"))
    now = then.join(daily_revenue(store), "day", "left").fillna(0, ["lines", "net_revenue"])
    return now.where("lines <> finalized_lines or net_revenue <> finalized_revenue")


def late_lines(store: Store) -> DataFrame:
    df = store.read("late_lines")
    if df is None:
        return store.spark.createDataFrame(
            [],
            "OrderID long, ProductID long, Quantity int, LineAmount decimal(18,2), OrderDate date, "
            "arrival timestamp_ntz, days_late int",
        )
    return df.drop("bucket")


# ------------------------------------------------ streams over landed tables


def _landed(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet*"  # a table may be a single file, which a stream reads by pattern only


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stream_silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed orders into a new silver table, and return it."""
    work = _new_folder(spark, "orders-stream")
    run_silver_orders_stream(spark, _landed(root, "order_headers"), f"{work}/silver", f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.schema(Warehouse(spark, root).silver_orders().schema).parquet(f"{work}/silver")


def _streamed_sales(spark: SparkSession, root: str) -> Store:
    work = _new_folder(spark, "sales-stream")
    landed = _landed(root, "order_headers"), _landed(root, "order_lines")
    run_sales_stream(spark, *landed, f"{work}/store", f"{work}/checkpoint")
    return Store(spark, f"{work}/store")


def stream_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed orders and lines into a new store, and return its sales fact."""
    return stored_fact(_streamed_sales(spark, root))


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of the lines that arrived in time, from a stream into a new store."""
    return daily_revenue(_streamed_sales(spark, root))


def stream_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that arrived after their day's cutoff, from a stream into a new store."""
    return late_lines(_streamed_sales(spark, root))


# ------------------------------------------------------- batch definitions


def fact_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The current fact with each line's arrival: its earliest landed_at.

    The batch statement of what the sales stream maintains; the streamed
    daily revenue and late lines must equal what this gives once every file
    has been read.
    """
    wh = Warehouse(spark, root)
    raw_lines = wh.raw_order_details(keep=("landed_at",))
    lines = distinct_lines(silver.valid_order_lines(raw_lines, keep=("landed_at",)).withColumnRenamed("landed_at", "arrival"))
    return gold.fact_from(lines, wh.silver_orders_latest(), line_extra=("arrival",))


def _cutoff(day: str) -> Column:
    """The moment from which a line of this order date is late."""
    return F.to_timestamp_ntz(F.date_add(day, ON_TIME_DAYS))


def _late(fact: DataFrame, *keep: str) -> DataFrame:
    days = F.timestamp_diff("DAY", _cutoff("OrderDate"), F.col("arrival")).cast("int")
    return fact.select("OrderID", "ProductID", "Quantity", "LineAmount", "OrderDate", "arrival", days.alias("days_late"), *keep)


def daily_revenue_batch(spark: SparkSession, root: str) -> DataFrame:
    fact = fact_with_arrival(spark, root).where(F.col("arrival") < _cutoff("OrderDate"))
    return fact.groupBy(F.col("OrderDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("LineAmount"), F.lit(0)).cast("decimal(28,2)").alias("net_revenue")
    )


def late_lines_batch(spark: SparkSession, root: str) -> DataFrame:
    return _late(fact_with_arrival(spark, root).where(F.col("arrival") >= _cutoff("OrderDate")))
