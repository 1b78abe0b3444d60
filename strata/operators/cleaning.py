"""Generic row filters and cleaning rules.

Each rule is a boolean Column, so the same rule both filters the clean rows
and labels the rejected ones, and the two can never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import fold_case, is_blank, trim_spaces


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def non_blank(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_blank(c)
    return cond


def positive(col: str) -> Column:
    """True for values above 0; null values fail the rule."""
    return F.coalesce(F.col(col) > 0, F.lit(False))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim outer U+0020 spaces from the named columns, keeping column order."""
    wanted = set(columns)
    return df.select(*[trim_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def distinct_rows(df: DataFrame, case_blind: bool = False) -> DataFrame:
    """Rows without repeats.

    With ``case_blind``, rows are alike when their texts differ only in case or
    trailing spaces; of alike rows the smallest, compared exactly, stays.
    """
    if not case_blind:
        return df.distinct()
    alike = [(fold_case(name) if kind == "string" else F.col(name)).alias(f"_{name}") for name, kind in df.dtypes]
    return df.groupBy(*alike).agg(F.min(F.struct(*df.columns)).alias("_row")).select("_row.*")


def distinct_rows_by_key(df: DataFrame, key: str, case_blind: bool = False) -> DataFrame:
    """As :func:`distinct_rows`, for many rows of which equal ones share ``key``.

    The rows are shuffled and sorted by ``key`` once, which a later join on it
    uses as well.  No task holds a hash table of whole rows, neither before the
    shuffle nor after it, and a sort spills what does not fit.
    """
    others = [c for c in df.columns if c != key]
    texts = {name for name, kind in df.dtypes if case_blind and kind == "string"}
    alike = Window.partitionBy(key, *[fold_case(c) if c in texts else F.col(c) for c in others])
    first = F.row_number().over(alike.orderBy(*(others if case_blind else [key])))
    return df.repartition(key).withColumn("_copy", first).where("_copy = 1").drop("_copy")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is false, or null if all pass."""
    expr = None
    for name, ok in rules:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def rewrite_where(col: str, condition: Column, value: Column) -> Column:
    """Replace the value of ``col`` on rows matching ``condition``."""
    return F.when(condition, value).otherwise(F.col(col))


def match_numeric_key(col: str, n: int) -> Column:
    """True when text ``col`` reads as the integer ``n``; non-numeric text never matches."""
    return F.coalesce(F.col(col).try_cast("long") == F.lit(n), F.lit(False))
