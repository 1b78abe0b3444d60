"""Products that a customer has not bought yet and is likely to buy.

A product's score is the number of its buyers times the customer's taste for
its category: how much more the customer buys from it than others do.  Taste
leans towards that of all customers where few purchases are known.

Customers are not compared with all products.  A category's products all share
the customer's taste, so only the first ones by buyers matter, and from the
categories that a customer never bought, only the best sellers of all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.numbering import running_by_key
from strata.plans.warehouse import Warehouse
from strata.session import checkpoint_dir

#: The list of all products beside those of the categories (-1: products without a category).
ALL, NO_CATEGORY = -2, -1


def recommend(bought: DataFrame, catalog: DataFrame, count: int = 10, prior: float = 20.0) -> DataFrame:
    """The ``count`` best candidates of every customer, ranked from 1; all of them if there are fewer.

    ``bought`` holds (CustomerID, ProductID) rows and ``catalog`` one row per
    product with ``category`` and ``discontinued``.  A customer's taste counts as
    much as that of all customers after ``prior`` products.  Ties go to the smaller ProductID.

    To skip what a customer already has, each list is read as far as ``count``
    places plus the number of its products that the customer bought.
    """
    checkpoint_dir(bought.sparkSession)
    pairs = bought.distinct().checkpoint()  # read by every step below
    products = (
        pairs.groupBy("ProductID").agg(F.count(F.lit(1)).alias("buyers"))
        .join(catalog, "ProductID", "left")
        .select("ProductID", "buyers", F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), "discontinued")
    )
    total = products.agg(F.sum("buyers")).scalar()
    usual = products.groupBy("category").agg((F.sum("buyers") / total).alias("usual"))

    owned = pairs.join(products.select("ProductID", "category"), "ProductID")
    tastes = owned.groupBy("CustomerID", "category").agg(F.count(F.lit(1)).alias("owned"))
    sizes = pairs.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("owned"))
    taste = (F.col("owned") / F.col("usual") + prior) / (F.col("all_owned") + prior)
    lists = (
        tastes.join(usual, "category")
        .join(sizes.withColumnRenamed("owned", "all_owned"), "CustomerID")
        .select("CustomerID", F.col("category").alias("list"), "owned", taste.alias("taste"))
        .union(sizes.select("CustomerID", F.lit(ALL).cast("long"), "owned", F.lit(prior) / (F.col("owned") + prior)))
    )

    sold = products.where(~F.coalesce("discontinued", F.lit(False)))
    lined_up = sold.select(
        F.explode(F.array(F.col("category"), F.lit(ALL).cast("long"))).alias("list"), "ProductID", "buyers", (-F.col("buyers")).alias("order")
    )
    places = running_by_key(lined_up, ["list"], ["order", "ProductID"], {}, seq_name="place").select("list", "place", "ProductID", "buyers")

    wanted = lists.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + count)))
    candidates = (
        wanted.join(places, ["list", "place"])
        .join(pairs, ["CustomerID", "ProductID"], "left_anti")
        .groupBy("CustomerID", "ProductID")
        .agg(F.max(F.col("buyers") * F.col("taste")).alias("score"))
    )
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "ProductID")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("CustomerID", F.col("rank").cast("int"), "ProductID", "score")


def product_recommendations(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Ten products for every customer, learned from the sales before ``as_of``.

    By default that is 29 days before the latest order date, so that the last
    30 days can show how good the choice was.  Discontinued products are left out.
    """
    warehouse = Warehouse(spark, root)
    fact = warehouse.fact_sales_current()
    until = F.lit(as_of) if as_of else F.date_sub(fact.agg(F.max("OrderDate")).scalar(), 29)
    catalog = warehouse.raw_products().groupBy("ProductID").agg(
        F.min("CategoryID").alias("category"), F.coalesce(F.max("Discontinued"), F.lit(False)).alias("discontinued")
    )
    return recommend(fact.where(F.col("OrderDate") < until).select("CustomerID", "ProductID"), catalog)
