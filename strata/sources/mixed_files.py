"""Delimited files whose headers differ, loaded together by column name."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import check_width, strict_cast


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """(file, header) of every file in a folder and those below it: its first line.

    The files are read once for it, as lines of text.  A first line lies in the
    part of a file that starts at byte 0, ahead of all others there.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    starts = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    return starts.where("start = 0").groupBy("file").agg(F.first("value").alias("header"))


def load_by_name(spark: SparkSession, folder: str, fields: Sequence[S.Field], needed: Sequence[str], label: str) -> DataFrame:
    """The rows of all files in a folder, each value in the column that its file's header names.

    Columns that a file lacks are null, and so is empty text; columns that are not
    declared are left out.  All other text arrives unchanged.  Fails if a file
    lacks one of the ``needed`` columns or names one twice.  Files with equal
    headers are read together.  Their names pass through Spark's driver, as they
    do whenever Spark lists a folder.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers(spark, folder).toLocalIterator():
        names = tuple(next(csv.reader([header]), ()))
        missing = [c for c in needed if c not in names]
        if missing or len(set(names)) < len(names):
            raise ValueError(f"{label}: {file} lacks the columns {missing} or repeats one; its header is {header!r}")
        # Spark reads file names as patterns, so their special characters are escaped.
        layouts.setdefault(names, []).append(re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file)))

    def read(names: tuple[str, ...], files: list[str]) -> DataFrame:
        rows = (
            spark.read.schema(", ".join(f"`{n.replace('`', '``')}` string" for n in names))
            .options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST")
            .csv(files)
        )
        return rows.select(*[_typed(f, label) if f.name in names else F.lit(None).cast(f.dtype).alias(f.name) for f in fields])

    empty = spark.createDataFrame([], S.struct(fields))
    return reduce(DataFrame.union, [read(*layout) for layout in layouts.items()] or [empty])


def _typed(field: S.Field, label: str):
    text, name = F.nullif(F.col(field.name), F.lit("")), f"{label}.{field.name}"
    typed = check_width(text, field.width, name) if field.width else strict_cast(text, field.dtype, name)
    return typed.alias(field.name)


def load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Order files with the fourteen declared columns or any of them, but at least those that the sales fact uses."""
    return load_by_name(spark, folder, S.ORDERS, ["OrderID", *S.FACT_ORDER_COLUMNS], "orders")
