"""Incremental loads: landing-day batches merged into stored tables.

The tables of a load are cut by OrderID range.  A commit writes the touched
ranges of all its tables to new folders and then appends one file to the log,
which makes them current together with the landed files they came from.  A
written folder never changes, so a merge may read what it replaces, and a stop
at any point leaves the last committed state readable.

A landing day is merged while the log lacks one of its files, so a file that
lands later on a merged day is loaded by the next run.  Every merge is
idempotent (distinct lines, latest version per order), so merging a day again
changes nothing, and days merged together give the same tables as one by one.

A store has one writer at a time.  Folders that no longer count stay on disk.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.plans import gold, silver
from strata.sources import landing as L

ORDER_STATE_COLUMNS = [*S.ORDER_COLUMNS, "landed_at"]
LINE_STATE_COLUMNS = [*S.ORDER_DETAIL_COLUMNS, "arrival"]


@dataclass(frozen=True)
class Buckets:
    """OrderID ranges of ``width`` numbers, so their number grows with the orders and not their size."""

    width: int = 1 << 20

    def of(self, col: str = "OrderID") -> Column:
        return F.floor(F.col(col) / F.lit(self.width)).cast("long")

    def touched(self, *tables: DataFrame) -> list[int]:
        """The ranges that hold rows of the tables."""
        found = reduce(DataFrame.union, [t.select(self.of().alias("bucket")) for t in tables])
        return [r.bucket for r in found.distinct().collect()]


class Store:
    """Tables in immutable folders, and the log that says which of them count.

    A log entry names either the folder of a table's part (null: the part is
    empty) or a landed file that a job has merged.  The latest entry of a part counts.
    """

    LOG = "version long, name string, part string, folder string, source_file string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._staged: list[tuple[str, str, str | None]] = []
        entries = self.log().where("source_file is null").groupBy("name", "part")
        self._folders: dict[str, dict[str, str | None]] = {}
        self._version = 0
        for r in entries.agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version")).collect():
            self._folders.setdefault(r.name, {})[r.part] = r.folder
            self._version = max(self._version, r.version)

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.LOG)

    def read(self, name: str, parts: list | None = None) -> DataFrame | None:
        """The committed rows of a table, or of some of its parts; None if there are none."""
        folders = self._folders.get(name, {})
        chosen = folders.values() if parts is None else [folders.get(str(p)) for p in parts]
        return self._open([f for f in chosen if f])

    def _open(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*folders) if folders else None

    def stage(self, df: DataFrame, name: str, by: str, parts: list) -> DataFrame | None:
        """Write new contents for some parts of a table; they count from the next commit on.

        A part without rows becomes empty.  Returns the written rows.
        """
        folder = f"{self.folder}/{name}/{uuid4().hex}"
        df.withColumn("part", F.col(by).cast("string")).write.partitionBy("part").parquet(folder)
        written = {r.part for r in self.spark.read.schema("part string").parquet(folder).distinct().collect()} if parts else set()
        folders = {str(p): f"{folder}/part={p}" if str(p) in written else None for p in parts}
        self._staged += [(name, part, path) for part, path in folders.items()]
        return self._open([f for f in folders.values() if f])

    def commit(self, job: str = "", files: DataFrame | None = None) -> None:
        """Make all staged parts current, and record the (day, source_file) rows that ``job`` has merged.

        The entries go into one file, which appears in the log at once or not at all.
        """
        self._version += 1
        entries = self.spark.createDataFrame([(self._version, *s, None) for s in self._staged], self.LOG)
        if files is not None:
            version, none = F.lit(self._version).cast("long"), F.lit(None).cast("string")
            entries = entries.union(files.select(version, F.lit(job), F.col("day").cast("string"), none, "source_file"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        for name, part, folder in self._staged:
            self._folders.setdefault(name, {})[part] = folder
        self._staged = []

    def merged_files(self, job: str) -> DataFrame:
        """(day, source_file) of the landed files that a job has merged."""
        merged = self.log().where((F.col("name") == job) & F.col("source_file").isNotNull())
        return merged.select(F.col("part").cast("date").alias("day"), "source_file").distinct()


def landed_files(*tables: DataFrame) -> DataFrame:
    """(day, source_file) of the landed tables; the day is the calendar date of landed_at."""
    files = [t.select(F.to_date("landed_at").alias("day"), "source_file").distinct() for t in tables]
    return reduce(DataFrame.union, files).distinct()


def _in_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows landed on days first..last (a range predicate the scan can push down)."""
    # Bounds are wall-clock times without a zone, like landed_at itself, so
    # the session's time zone never shifts a batch.
    lo = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return df.where((F.col("landed_at") >= lo) & (F.col("landed_at") < hi))


def _batches(store: Store, job: str, files: DataFrame, days_per_commit: int, history: int) -> list[list[dt.date]]:
    """The days with files that are not merged yet, in the groups that are committed together.

    All but the last ``history`` days of a first load are one group, if ``history`` is given.
    One row per calendar day reaches the driver: the list of batches, not the data.
    """
    new = files.join(store.merged_files(job), ["day", "source_file"], "left_anti")
    days = sorted(r.day for r in new.select("day").distinct().collect())
    first = len(days) - history if history and store._version == 0 else 0
    groups = [days[:first]] if first > 0 else []
    return groups + [days[i : i + days_per_commit] for i in range(max(first, 0), len(days), days_per_commit)]


def _quarantine(store: Store, rejected: DataFrame, name: str, days: list[dt.date]) -> None:
    """Replace the rejected rows of some landing days."""
    store.stage(rejected.withColumn("landing_day", F.to_date("landed_at")), name, "landing_day", days)


def latest_orders(rows: DataFrame) -> DataFrame:
    """One row per OrderID: the latest landed, ties broken by its values.

    Nothing depends on which rows are new and which are stored, so batches of
    any size and order leave the same table.
    """
    best = F.max(F.struct("landed_at", *S.ORDER_TIEBREAK)).alias("_b")
    others = [c for c in S.ORDER_COLUMNS if c != "OrderID"]
    return rows.groupBy("OrderID").agg(best).select(
        "OrderID", *[F.col(f"_b.{c}").alias(c) for c in others], F.col("_b.landed_at").alias("landed_at")
    )


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Distinct clean lines, each with its earliest arrival."""
    return rows.groupBy(*S.ORDER_DETAIL_COLUMNS).agg(F.min("arrival").alias("arrival"))


def merge_orders(store: Store, new_valid: DataFrame, buckets: Buckets, table: str = "orders_clean") -> None:
    """Upsert valid order rows into the stored table by OrderID (the latest landed wins)."""
    touched = buckets.touched(new_valid)
    new, old = new_valid.select(*ORDER_STATE_COLUMNS), store.read(table, touched)
    merged = latest_orders(new if old is None else new.union(old.select(*ORDER_STATE_COLUMNS)))
    store.stage(merged.withColumn("bucket", buckets.of()), table, "bucket", touched)


def merge_orders_incremental(
    spark: SparkSession,
    root: str,
    store_folder: str | None = None,
    days_per_commit: int = 1,
    max_commits: int | None = None,
    buckets: Buckets = Buckets(),
    history: int = 0,
) -> DataFrame:
    """Merge landed order files, day by day, into a stored clean orders table.

    Rejected rows of each batch go to a quarantine table by landing day.  Stops
    after ``max_commits`` commits when given (to resume later); otherwise runs
    until every landed file is merged.  With ``history``, a first load merges
    all but that many of the last days in one commit.  Returns the stored table.
    """
    store = Store(spark, store_folder or _default_store(spark, "orders_incremental"))
    raw = L.raw_orders_from(L.Landing(spark, root).order_headers(), keep=("source_file", "landed_at"))
    files = landed_files(raw)
    for days in _batches(store, "orders", files, days_per_commit, history)[:max_commits]:
        batch = _in_days(raw, days[0], days[-1])
        _quarantine(store, silver.quarantine_orders_from(batch), "quarantine_orders", days)
        merge_orders(store, silver.valid_orders(batch, keep=("landed_at",)), buckets)
        store.commit("orders", files.where(F.col("day").between(days[0], days[-1])))
    return stored_orders(store)


def stored_orders(store: Store) -> DataFrame:
    df = store.read("orders_clean")
    if df is None:
        empty = store.spark.createDataFrame([], S.struct(S.ORDERS)).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
        return empty.withColumns({c: F.col(c).cast(kind) for c, kind in S.SILVER_ORDER_TYPES.items()})
    return df.select(*ORDER_STATE_COLUMNS)


def _default_store(spark: SparkSession, name: str) -> str:
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/strata_{name}_{uuid4().hex[:8]}"


# ------------------------------------------------------------- sales fact


def apply_sales_batch(
    store: Store, new_orders: DataFrame, new_lines: DataFrame, buckets: Buckets
) -> tuple[DataFrame | None, list[int]]:
    """Merge new valid orders and lines, then rebuild the fact of the touched ranges.

    ``new_orders`` holds valid cleaned orders with landed_at; ``new_lines``
    valid lines with ``arrival``.  Lines whose order has not landed stay in
    the line state and enter the fact when the order arrives; a newer order
    version rewrites the fact rows of its order; a resent line is absorbed
    by the distinct line state.  Nothing counts before the caller commits.
    Returns the rebuilt fact rows (with ``arrival`` and ``bucket``), or None,
    and the touched ranges.
    """
    touched = buckets.touched(new_orders, new_lines)

    def merged(new: DataFrame, name: str, columns: list[str], merge) -> DataFrame | None:
        new, old = new.select(*columns), store.read(name, touched)
        rows = merge(new if old is None else new.union(old.select(*columns)))
        return store.stage(rows.withColumn("bucket", buckets.of()), name, "bucket", touched)

    orders = merged(new_orders, "orders_state", ORDER_STATE_COLUMNS, latest_orders)
    lines = merged(new_lines, "lines_state", LINE_STATE_COLUMNS, distinct_lines)
    if orders is None or lines is None:
        return None, touched
    fact = gold.fact_from(lines.drop("bucket"), orders.drop("bucket"), line_extra=("arrival",))
    return store.stage(fact.withColumn("bucket", buckets.of()), "fact", "bucket", touched), touched


def incremental_fact_load(
    spark: SparkSession,
    root: str,
    store_folder: str | None = None,
    days_per_commit: int = 1,
    max_commits: int | None = None,
    buckets: Buckets = Buckets(),
    history: int = 0,
) -> DataFrame:
    """Load the sales fact landing day by landing day; returns the stored fact.

    Options are as in :func:`merge_orders_incremental`.
    """
    store = Store(spark, store_folder or _default_store(spark, "fact_incremental"))
    land = L.Landing(spark, root)
    raw_orders = L.raw_orders_from(land.order_headers(), keep=("source_file", "landed_at"))
    raw_lines = L.raw_order_details_from(land.order_lines(), keep=("source_file", "landed_at"))
    files = landed_files(raw_orders, raw_lines)
    for days in _batches(store, "fact", files, days_per_commit, history)[:max_commits]:
        orders, lines = _in_days(raw_orders, days[0], days[-1]), _in_days(raw_lines, days[0], days[-1])
        _quarantine(store, silver.quarantine_orders_from(orders), "quarantine_orders", days)
        _quarantine(store, silver.quarantine_order_lines_from(lines), "quarantine_order_lines", days)
        arrived = silver.valid_order_lines(lines, keep=("landed_at",)).withColumnRenamed("landed_at", "arrival")
        apply_sales_batch(store, silver.valid_orders(orders, keep=("landed_at",)), arrived, buckets)
        store.commit("fact", files.where(F.col("day").between(days[0], days[-1])))
    return stored_fact(store)


def stored_fact(store: Store) -> DataFrame:
    df = store.read("fact")
    if df is None:
        from pyspark.sql import types as T

        schema = T.StructType(
            [
                T.StructField("OrderID", T.LongType()), T.StructField("OrderDate", T.DateType()),
                T.StructField("ShippedDate", T.DateType()), T.StructField("CustomerID", T.StringType()),
                T.StructField("ProductID", T.LongType()), T.StructField("Quantity", T.IntegerType()),
                T.StructField("UnitPrice", T.DecimalType(18, 2)), T.StructField("Discount", T.DoubleType()),
                T.StructField("LineAmount", T.DecimalType(18, 2)), T.StructField("Freight", T.DecimalType(18, 2)),
                T.StructField("ShipCity", T.StringType()), T.StructField("ShipCountry", T.StringType()),
            ]
        )
        return store.spark.createDataFrame([], schema)
    return df.select(*S.FACT_COLUMNS)


#: Landing days that a first load commits one by one, after all earlier ones together.
DAILY = 5


def incremental_fact_load_from_history(spark: SparkSession, root: str) -> DataFrame:
    """A new store of the sales fact: its history in one commit, then a commit per landing day."""
    return incremental_fact_load(spark, root, history=DAILY)


def merge_orders_from_history(spark: SparkSession, root: str) -> DataFrame:
    """A new store of clean orders: its history in one commit, then a commit per landing day."""
    return merge_orders_incremental(spark, root, history=DAILY)
