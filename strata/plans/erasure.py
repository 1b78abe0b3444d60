"""Erasure of departed customers' personal data from the stored tables.

Their orders stay, under a pseudonym drawn at random, so every sale still
counts.  Which pseudonym stands for whom is kept only while the orders are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_blank, trim_spaces
from strata.plans.customers import history_from
from strata.plans.layers import replace_table
from strata.plans.silver import quarantine_customers_from
from strata.sources import landing as L

#: Order columns that tell who received the goods and where.
PERSONAL = ("ShipName", "ShipAddress", "ShipPostalCode")


@dataclass(frozen=True)
class CustomerTables:
    """Names of the stored tables that hold personal data of customers.

    ``records`` are tables of customers, such as their history and the rejected
    rows, from which all rows of an erased customer are removed.
    """

    snapshots: str
    orders: str
    records: tuple[str, ...] = ()


def departed_customers(snapshots: DataFrame) -> DataFrame:
    """Trimmed CustomerIDs that are in some snapshot but not in the latest one."""
    latest = snapshots.agg(F.max("snapshot_date")).scalar()
    seen = snapshots.where(~is_blank("CustomerID")).groupBy(trim_spaces("CustomerID").alias("CustomerID"))
    return seen.agg(F.max("snapshot_date").alias("last")).where(F.col("last") < latest).select("CustomerID")


def without_customers(rows: DataFrame, erased: DataFrame) -> DataFrame:
    ids = erased.select(F.col("CustomerID").alias("_erased"))
    return rows.join(ids, trim_spaces(rows["CustomerID"]) == ids["_erased"], "left_anti")


def under_pseudonyms(orders: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """The same order rows; those of customers with a pseudonym carry it and lose their personal columns."""
    names = pseudonyms.select(F.col("CustomerID").alias("_erased"), F.col("pseudonym").alias("_pseudonym"))
    joined = orders.join(names, trim_spaces(orders["CustomerID"]) == names["_erased"], "left")
    hidden = {c: F.when(F.col("_pseudonym").isNull(), F.col(c)).alias(c) for c in PERSONAL}
    hidden["CustomerID"] = F.coalesce("_pseudonym", "CustomerID").alias("CustomerID")
    return joined.select(*[hidden.get(c, F.col(c)) for c in orders.columns])


def draw_pseudonyms(erased: DataFrame, folder: str) -> DataFrame:
    """A random pseudonym of 15 letters and digits for each customer.

    They are written to ``folder``, as a second evaluation would draw others.
    """
    erased.select("CustomerID", F.randstr(F.lit(15)).alias("pseudonym")).write.parquet(folder)
    return erased.sparkSession.read.parquet(folder)


def all_new(drawn: DataFrame, taken: DataFrame) -> bool:
    """Whether the pseudonyms differ from each other and from all ``taken`` CustomerIDs."""
    repeated = drawn.groupBy("pseudonym").count().where("count > 1").select("pseudonym")
    clashing = drawn.select("pseudonym").join(taken, F.col("pseudonym") == trim_spaces(taken["CustomerID"]), "left_semi")
    return repeated.union(clashing).isEmpty()


def erase_customers(
    spark: SparkSession, tables: CustomerTables, location: str, customer_ids: Sequence[str] | None = None
) -> set[str]:
    """Erase customers from the stored tables: by default those missing from the latest snapshot.

    Each table is replaced in one step.  The snapshots come last, as they tell who
    has departed: after a stop, another run finishes the work.  Returns the
    folders of the earlier copies.  They still hold the data until they are
    removed, which is left to the caller, who knows whether others read them.
    """
    snapshots, orders = spark.table(tables.snapshots), spark.table(tables.orders)
    if customer_ids is None:
        erased = departed_customers(snapshots)
    else:
        given = spark.createDataFrame([(i,) for i in customer_ids], "CustomerID string")
        erased = given.where(~is_blank("CustomerID")).select(trim_spaces("CustomerID").alias("CustomerID")).distinct()
    earlier = {file.rsplit("/", 1)[0] for t in (tables.snapshots, tables.orders, *tables.records) for file in spark.table(t).inputFiles()}

    taken = snapshots.select("CustomerID").union(orders.select("CustomerID"))
    links = []
    try:
        while not links or not all_new(drawn, taken):
            links.append(f"{location.rstrip('/')}/pseudonyms_{uuid4().hex}")
            drawn = draw_pseudonyms(erased, links[-1])
        replace_table(spark, under_pseudonyms(orders, drawn), tables.orders, location)
    finally:
        _remove(spark, links)
    for table in (*tables.records, tables.snapshots):
        replace_table(spark, without_customers(spark.table(table), erased), table, location)
    return earlier


def _remove(spark: SparkSession, made: Sequence[str]) -> None:
    """Remove folders that this run has written."""
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store_customer_tables(spark: SparkSession, root: str, location: str, suffix: str) -> tuple[CustomerTables, list[str]]:
    """Store the landed snapshots and orders, the customer history and the rejected customers.

    Returns the tables' names and the folders written for them.
    """
    landing = L.Landing(spark, root)
    snapshots = landing.customer_snapshots()
    contents = {
        f"raw.customer_snapshots_{suffix}": snapshots,
        f"raw.order_headers_{suffix}": landing.order_headers(),
        f"gold.customer_history_{suffix}": history_from(snapshots),
        f"silver.quarantine_customers_{suffix}": quarantine_customers_from(L.raw_customers_from(snapshots)),
    }
    folders = [replace_table(spark, rows, table, location) for table, rows in contents.items()]
    stored_snapshots, stored_orders, *records = contents
    return CustomerTables(stored_snapshots, stored_orders, tuple(records)), folders


def erase_customer_data(spark: SparkSession, root: str, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """Store the customer tables, erase the departed customers from them, and return the stored orders.

    The copies that the erasure replaces were written here, so they are removed as well.
    """
    suffix = uuid4().hex[:8]
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/strata_erasure_{suffix}"
    tables, replaced = store_customer_tables(spark, root, location, suffix)
    erase_customers(spark, tables, location, customer_ids)
    _remove(spark, replaced)
    return spark.table(tables.orders)
