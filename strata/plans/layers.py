"""Jobs over the three warehouse layers: read, clean, model, publish, persist.

Every job takes the Spark session and the root folder of the landed tables
and returns a DataFrame; only deploy and persist also publish or write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import catalog
from strata.plans import views
from strata.plans.warehouse import Warehouse
from strata.sources.landing import Landing


def published(spark: SparkSession, root: str, layer: str, view: str) -> DataFrame:
    """Publish a view, with those it reads, and read it by name."""
    views.publish(Landing(spark, root), (layer, view))
    return spark.table(f"{layer}.{view}")


# raw layer ------------------------------------------------------------------

def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    """The current (latest) customer file under its declared text schema, unfiltered."""
    return published(spark, root, "raw", "v_customers")


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """All order rows under the declared fourteen-column schema; dates and freight stay text."""
    return published(spark, root, "raw", "v_orders")


def raw_order_details(spark: SparkSession, root: str) -> DataFrame:
    """All order-line rows under the declared five-column numeric schema."""
    return published(spark, root, "raw", "v_order_details")


def raw_products(spark: SparkSession, root: str) -> DataFrame:
    """All product rows under the declared ten-column schema."""
    return published(spark, root, "raw", "v_products")


def raw_categories(spark: SparkSession, root: str) -> DataFrame:
    """All category rows under the declared three-column schema."""
    return published(spark, root, "raw", "v_categories")


def raw_orders_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of raw order rows, the load check."""
    return catalog.row_count(Warehouse(spark, root).raw_orders(), "OrdersRowCount")


# silver layer -----------------------------------------------------------------

def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed customers with an ID and a company name, without repeats."""
    return published(spark, root, "silver", "v_customers_clean")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean order rows with dates and freight converted, without repeats."""
    return published(spark, root, "silver", "v_orders_clean")


def silver_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with both keys and a positive quantity, without repeats."""
    return published(spark, root, "silver", "v_order_details_clean")


def silver_orders_latest(spark: SparkSession, root: str) -> DataFrame:
    """Most recently landed valid version of every order (what an upsert keeps)."""
    return Warehouse(spark, root).silver_orders_latest()


# gold layer -------------------------------------------------------------------

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The distinct clean customers."""
    return published(spark, root, "gold", "v_dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Products with their category name."""
    return published(spark, root, "gold", "v_dim_product")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean order lines joined to clean orders, with the line amount."""
    return published(spark, root, "gold", "v_fact_sales")


def fact_sales_current(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_sales_current()


def fact_sales_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current sales fact keyed by order and line number."""
    return Warehouse(spark, root).fact_sales_numbered_lines()


def preview_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Any ten rows of the published sales fact (the deployment spot check)."""
    return catalog.preview(fact_sales(spark, root), 10)


# deployment -------------------------------------------------------------------

def deploy(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Publish raw, silver and gold in order; later layers read earlier ones by name.

    Returns the (layer, relation) pairs in publishing order.  Republishing
    replaces every definition, so running it twice gives the same views.
    """
    return views.publish(Landing(spark, root), *views.VIEWS)


def deploy_warehouse_layers(spark: SparkSession, root: str) -> DataFrame:
    """Deploy the layers and report each published relation's row count.

    The counts are computed by one job: each view contributes a one-row
    aggregate and the rows are unioned.
    """
    parts = []
    for layer, name in deploy(spark, root):
        counted = spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# persisted copies ---------------------------------------------------------------

def replace_table(
    spark: SparkSession, df: DataFrame, table: str, location_root: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new copy and make ``table``, a catalog view, read it.

    The copy goes to a fresh folder, and the view is switched to it in one step
    once it is complete.  So a stop at any point leaves a readable copy.
    Returns the folder written.
    """
    layer, name = table.split(".")
    folder = f"{location_root.rstrip('/')}/{layer}/{name}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(folder)
    catalog.publish_view(spark, f"SELECT * FROM parquet.`{folder}`", layer, name)
    return folder


def persist_layers(spark: SparkSession, root: str, location_root: str) -> DataFrame:
    """Write the silver and gold relations as Parquet tables under ``location_root``.

    The fact is partitioned by order year and month.  Each table is replaced
    whole; returns (relation, row_count, partition_count) read back from the
    written tables.
    """
    wh = Warehouse(spark, root)
    fact = wh.fact_sales().withColumn("order_year", F.year("OrderDate")).withColumn(
        "order_month", F.month("OrderDate")
    )
    relations = {
        "silver.customers_clean": (wh.silver_customers(), None),
        "silver.orders_clean": (wh.silver_orders(), None),
        "silver.order_details_clean": (wh.silver_order_details(), None),
        "gold.dim_customer": (wh.dim_customer(), None),
        "gold.dim_product": (wh.dim_product(), None),
        "gold.fact_sales": (fact, ["order_year", "order_month"]),
    }
    parts = []
    for table, (df, part) in relations.items():
        replace_table(spark, df, table, location_root, part)
        written = spark.table(table)
        if part:
            stats = written.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(*[F.col(p) for p in part]).alias("partition_count"),
            )
        else:
            stats = written.agg(F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("long").alias("partition_count"))
        parts.append(stats.select(F.lit(table).alias("relation"), "row_count", "partition_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist_layers_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Persist the layers under the session's warehouse folder."""
    location = spark.conf.get("spark.sql.warehouse.dir")
    return persist_layers(spark, root, location.rstrip("/") + "/strata_layers")
