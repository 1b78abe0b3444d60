"""Customer history jobs: type-2 history, snapshot comparison and point-in-time joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.operators import history as H
from strata.operators.cleaning import match_numeric_key
from strata.operators.numbering import row_number_global
from strata.plans import silver
from strata.plans.warehouse import Warehouse
from strata.sources import landing as L
from strata.functions.text import concat_text, fold_case

TRACKED = ["ContactName"]
DEMO_START = dt.date(2024, 1, 1)
DEMO_CHANGE = dt.date(2025, 2, 1)


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot cleaned as the silver customers are, keeping its date."""
    declared = L.apply_declared(snapshots, S.CUSTOMERS, "customers", keep=("snapshot_date",))
    cleaned = silver.clean_customer_columns(declared, keep=("snapshot_date",))
    return cleaned.where(silver.passes(silver.customer_rules())).distinct()


def keyed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Clean snapshots with one row per (snapshot, CustomerID): the smallest row."""
    return H.one_row_per_key(clean_snapshots(snapshots), "CustomerID", S.CUSTOMER_COLUMNS)


def history_from(snapshots: DataFrame, case_blind: bool = False) -> DataFrame:
    """Customer history; with ``case_blind``, IDs and contact names that differ only in case or trailing spaces are equal."""
    if not case_blind:
        return H.history_from_snapshots(keyed_snapshots(snapshots), "CustomerID", S.CUSTOMER_COLUMNS, TRACKED)
    columns = ["_id", *S.CUSTOMER_COLUMNS]
    keyed = H.one_row_per_key(clean_snapshots(snapshots).withColumn("_id", fold_case("CustomerID")), "_id", columns)
    keyed = keyed.withColumn("_contact", fold_case("ContactName"))
    return H.history_from_snapshots(keyed, "_id", [*columns, "_contact"], ["_contact"]).select(*S.HISTORY_COLUMNS)


def scd2_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history over all snapshots, tracking the contact name."""
    return history_from(L.Landing(spark, root).customer_snapshots())


def scd2_customer_demo(spark: SparkSession, root: str) -> DataFrame:
    """History from the current clean customers and a simulated previous snapshot.

    The previous snapshot is a copy in which customer 1 had the contact name
    'Old ' + its name.  A null name on either side gives no row, and the
    untracked columns come from the previous row.  Sorted by CustomerID then
    EffectiveFrom.
    """
    current = Warehouse(spark, root).silver_customers()
    previous = current.withColumn(
        "ContactName",
        F.when(match_numeric_key("CustomerID", 1), concat_text(F.lit("Old "), F.col("ContactName"))).otherwise(
            F.col("ContactName")
        ),
    )
    hist = H.history_from_two_snapshots(
        previous, current, "CustomerID", S.CUSTOMER_COLUMNS, "ContactName", DEMO_START, DEMO_CHANGE
    )
    return hist.orderBy("CustomerID", "EffectiveFrom")


def dim_customer_current_from(history: DataFrame) -> DataFrame:
    return history.where(F.col("IsCurrent") == 1).select("CustomerSK", *S.CUSTOMER_COLUMNS, "EffectiveFrom")


def dim_customer_current(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every customer present in the latest snapshot."""
    return dim_customer_current_from(scd2_customer_history(spark, root))


def customer_history_as_of(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Each customer's version valid on ``as_of``."""
    return H.valid_on(scd2_customer_history(spark, root), as_of)


def customer_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """New, deleted and changed customers between consecutive snapshots."""
    keyed = keyed_snapshots(L.Landing(spark, root).customer_snapshots())
    return H.snapshot_diff(keyed, "CustomerID", S.CUSTOMER_COLUMNS)


def customer_snapshot_pairs(
    spark: SparkSession, root: str, previous: dt.date | None = None, current: dt.date | None = None
) -> DataFrame:
    """Previous and current clean rows of each customer with the contact-name status.

    Defaults compare the second-latest with the latest snapshot.  Each side
    keeps all its clean rows, so k and m rows under one ID give k x m pairs.
    """
    cleaned = clean_snapshots(L.Landing(spark, root).customer_snapshots())
    if previous is None or current is None:
        dates = cleaned.select("snapshot_date").distinct()
        # The latest two snapshot dates; a scalar subquery each.
        latest = dates.agg(F.max("snapshot_date")).scalar()
        second = dates.where(F.col("snapshot_date") < latest).agg(F.max("snapshot_date")).scalar()
        prev_d = F.lit(previous) if previous is not None else second
        cur_d = F.lit(current) if current is not None else latest
    else:
        prev_d, cur_d = F.lit(previous), F.lit(current)
    p = cleaned.where(F.col("snapshot_date") == prev_d).select("CustomerID", F.col("ContactName").alias("PrevContactName"))
    c = cleaned.where(F.col("snapshot_date") == cur_d).select("CustomerID", F.col("ContactName").alias("CurContactName"))
    pairs = p.join(c, "CustomerID", "inner")
    status = (
        F.when(F.col("PrevContactName") == F.col("CurContactName"), "unchanged")
        .when(F.col("PrevContactName") != F.col("CurContactName"), "changed")
    )
    return pairs.select("CustomerID", "PrevContactName", "CurContactName", status.alias("change_status"))


def customer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free keys 1..N over dim_customer in a total order of all eleven columns."""
    dim = Warehouse(spark, root).dim_customer()
    order = [F.col(c).asc_nulls_first() for c in S.CUSTOMER_COLUMNS]
    keyed = row_number_global(dim, order, "CustomerSK")
    return keyed.select("CustomerSK", *S.CUSTOMER_COLUMNS)


def fact_sales_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each current sale with the customer version valid on its order date.

    An equi-join on CustomerID with the interval as an extra condition; the
    history side has few rows per customer, and a customer with very many
    sales is split by the adaptive skew-join handling.
    """
    fact = Warehouse(spark, root).fact_sales_current()
    hist = scd2_customer_history(spark, root).select(
        F.col("CustomerID").alias("_hid"), "CustomerSK", F.col("ContactName"), "EffectiveFrom", "EffectiveTo"
    )
    cond = (
        (fact["CustomerID"] == hist["_hid"])
        & (hist["EffectiveFrom"] <= fact["OrderDate"])
        & (hist["EffectiveTo"] > fact["OrderDate"])
    )
    return fact.join(hist, cond, "left").select(*S.FACT_COLUMNS, "CustomerSK", "ContactName")


def fact_sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Current sales with product, category and current customer attributes."""
    wh = Warehouse(spark, root)
    fact = wh.fact_sales_current()
    products = wh.dim_product().where(F.col("ProductID").isNotNull()).select("ProductID", "ProductName", "CategoryName")
    customers = dim_customer_current(spark, root).select("CustomerID", "CompanyName", "Country")
    return (
        fact.join(products, "ProductID", "left")
        .join(customers, "CustomerID", "left")
        .select(*S.FACT_COLUMNS, "ProductName", "CategoryName", "CompanyName", "Country")
    )


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    current = dim_customer_current(spark, root)
    buyers = wh.silver_orders_latest().select("CustomerID")
    return current.join(buyers, "CustomerID", "left_anti").select("CustomerID", "CompanyName", "Country", "EffectiveFrom")


# ------------------------------------------------------------ stored history

def apply_latest_snapshot(spark: SparkSession, snapshots: DataFrame, table: str, location_root: str) -> DataFrame:
    """Merge the newest snapshot into the stored history table, in place.

    If the table does not exist it is first built from every older snapshot.
    The merged history replaces the table whole (new folder, then the table
    is repointed), so a failed run leaves the stored history readable.
    """
    from strata.plans.layers import replace_table
    from strata.session import checkpoint_dir

    checkpoint_dir(spark)
    layer, name = table.split(".")
    keyed = keyed_snapshots(snapshots)
    latest = keyed.agg(F.max("snapshot_date")).scalar()
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        older = keyed.where(F.col("snapshot_date") < latest)
        initial = H.history_from_snapshots(older, "CustomerID", S.CUSTOMER_COLUMNS, TRACKED)
        replace_table(spark, initial.select(*S.HISTORY_COLUMNS), table, location_root)
    stored = spark.table(table)
    snap = keyed.where(F.col("snapshot_date") == latest).drop("snapshot_date")
    merged = H.apply_snapshot(stored, snap, latest, "CustomerID", S.CUSTOMER_COLUMNS, TRACKED)
    # Cut the lineage to the table being replaced before writing over it.
    pinned = merged.select(*S.HISTORY_COLUMNS).checkpoint(eager=True)
    replace_table(spark, pinned, table, location_root)
    return spark.table(table)


def scd2_apply_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored history from older snapshots, then merge the newest one twice.

    The second merge must change nothing.  Tables live in a fresh folder of
    the session's warehouse location.
    """
    import uuid

    location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/strata_history_{uuid.uuid4().hex[:8]}"
    table = f"gold.customer_history_{uuid.uuid4().hex[:8]}"
    snapshots = L.Landing(spark, root).customer_snapshots()
    apply_latest_snapshot(spark, snapshots, table, location)
    return apply_latest_snapshot(spark, snapshots, table, location)


def revenue_by_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Sales attributed to the customer version that was valid when each order was placed.

    Shows how revenue splits across a customer's contact-name changes.
    Sales made outside every version (unknown customers, orders before the
    first snapshot) form a row with null CustomerSK per CustomerID.  The
    point-in-time fact is aggregated per version first and only then joined
    to the history for the version's dates.
    """
    pit = fact_sales_point_in_time(spark, root)
    per_version = pit.groupBy("CustomerID", "CustomerSK").agg(
        F.count_distinct("OrderID").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("LineAmount"), F.lit(0)).cast("decimal(28,2)").alias("net_revenue"),
    )
    versions = scd2_customer_history(spark, root).select("CustomerSK", "ContactName", "EffectiveFrom", "EffectiveTo")
    return per_version.join(versions, "CustomerSK", "left").select(
        "CustomerID", "CustomerSK", "ContactName", "EffectiveFrom", "EffectiveTo", "orders", "lines", "net_revenue"
    )
