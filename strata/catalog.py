"""Publishing relations by name.

Layers are namespaces of the session catalog.  A published relation is a view
stored in its layer, such as ``gold.v_fact_sales``, which other sessions on the
same catalog find too.  Publishing replaces an earlier definition in one step,
which makes a rerun safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "silver", "gold")


def ensure_layer(spark: SparkSession, layer: str) -> None:
    """Create the layer's namespace if it is absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")


def publish_view(spark: SparkSession, sql: str, layer: str, name: str) -> DataFrame:
    """Publish a query as view ``name`` of ``layer``, replacing an earlier one."""
    ensure_layer(spark, layer)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {sql}")
    return spark.table(f"{layer}.{name}")


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; the choice is open, as in a deployment spot check."""
    return df.limit(n)
