"""Top-k selection that never gathers a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_col: str | None = None,
    buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k without ties.

    Two phases: rows are first ranked within (group, salt bucket), keeping
    at most ``k`` per bucket, then the at most ``buckets * k`` survivors of
    each group are ranked.  A group with millions of rows is thus spread
    over ``buckets`` tasks in the first phase.  ``order`` must be a total
    order (end it with a unique column) for the result to be determined.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.monotonically_increasing_id()), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked 1..k.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so the ranking window only ever sees
    ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
