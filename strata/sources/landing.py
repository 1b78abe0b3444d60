"""Landed tables and the raw layer.

The lake holds five landed tables.  ``Landing`` maps each name to a path and
reads it; the ``raw_*`` functions apply a file's declared column list, types
and widths, which is all the raw layer does.  Values are not cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import check_width, strict_cast

# Declared layout of each landed table.
FIELDS = {
    "customer_snapshots": S.CUSTOMERS,
    "order_headers": S.ORDERS,
    "order_lines": S.ORDER_DETAILS,
    "products": S.PRODUCTS,
    "categories": S.CATEGORIES,
    "numbered_order_lines": S.NUMBERED_LINES,
    "product_files": S.PRODUCT_FILES,
}
TABLES = tuple(FIELDS)


class Landing:
    """The landed tables under one root folder.

    By default each table is ``<root>/<name>.parquet``.  ``formats`` marks
    tables landed as folders of CSV files (``<root>/<name>/``), read under
    their declared schemas with file metadata and any partition folders
    (such as ``snapshot_date=2025-02-01``).  ``paths`` overrides the location
    of individual tables, so the same jobs run against any lake layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, str] | None = None,
        formats: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.formats = {name: "parquet" for name in TABLES}
        if formats:
            self.formats.update(formats)
        self.paths = {
            name: f"{self.root}/{name}" + (".parquet" if self.formats[name] == "parquet" else "") for name in TABLES
        }
        if paths:
            self.paths.update(paths)

    def table(self, name: str) -> DataFrame:
        if self.formats[name] == "csv":
            return csv_landing(self.spark, self.paths[name], FIELDS[name], name)
        return self.spark.read.parquet(self.paths[name])

    def customer_snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    def products(self) -> DataFrame:
        return self.table("products")

    def categories(self) -> DataFrame:
        return self.table("categories")


def check_header(df: DataFrame, fields, label: str) -> None:
    """Fail unless the declared names appear, in declared order, among the columns.

    Extra columns (such as landing metadata) are allowed; a missing or
    reordered declared column is an error instead of silently shifted fields.
    """
    declared = S.names(fields)
    present = [c for c in df.columns if c in set(declared)]
    if present != declared:
        missing = [c for c in declared if c not in df.columns]
        raise ValueError(
            f"{label}: header does not match the declared columns; "
            f"missing {missing}, found order {present}"
        )


def declared_columns(df: DataFrame, fields, label: str) -> list[Column]:
    """Columns of ``df`` typed and width-checked as declared."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in fields:
        col = F.col(f.name)
        if types[f.name] != f.dtype:
            col = strict_cast(col, f.dtype, f"{label}.{f.name}")
        if f.width is not None:
            col = check_width(col, f.width, f"{label}.{f.name}")
        out.append(col.alias(f.name))
    return out


def apply_declared(df: DataFrame, fields, label: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto the declared schema (plus ``keep`` metadata columns)."""
    check_header(df, fields, label)
    return df.select(*declared_columns(df, fields, label), *keep)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot (a filter on a scalar subquery of the max date)."""
    latest = snapshots.agg(F.max("snapshot_date")).scalar()
    return snapshots.where(F.col("snapshot_date") == latest)


def raw_customers_from(snapshots: DataFrame) -> DataFrame:
    return apply_declared(latest_snapshot(snapshots), S.CUSTOMERS, "customers")


def raw_orders_from(headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return apply_declared(headers, S.ORDERS, "orders", keep)


def raw_order_details_from(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return apply_declared(lines, S.ORDER_DETAILS, "order_details", keep)


def raw_products_from(products: DataFrame) -> DataFrame:
    return apply_declared(products, S.PRODUCTS, "products")


def raw_categories_from(categories: DataFrame) -> DataFrame:
    return apply_declared(categories, S.CATEGORIES, "categories")


def csv_scan(spark: SparkSession, path: str, fields, label: str, check_header_names: bool = True) -> DataFrame:
    """Read delimited text under a declared schema, skipping the header line.

    Every field is read as text and then converted with strict casts, which
    accept 0/1 flags and reject values such as '1,50' that a typed CSV parse
    would misread.  Doubled quotes inside quoted fields are unescaped.  With
    ``check_header_names`` the header must carry the declared names in order,
    so a file with other columns fails instead of shifting fields.
    """
    reader = (
        spark.read.schema(S.text_schema(fields))
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", not check_header_names)
    )
    df = reader.csv(path)
    return df.select(*declared_columns(df, fields, label))


def csv_landing(spark: SparkSession, folder: str, fields, label: str, check_header_names: bool = True) -> DataFrame:
    """A folder of landed CSV files, with the landing metadata the lake provides.

    Rows are read as in :func:`csv_scan`; ``source_file`` is the file's path
    and ``landed_at`` its modification time, both taken from Spark's hidden
    file metadata column, so the landing step needs no extra bookkeeping.
    """
    reader = (
        spark.read.schema(S.text_schema(fields))
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", not check_header_names)
    )
    df = reader.csv(folder)
    declared = set(S.names(fields))
    partitions = [c for c in df.columns if c not in declared]
    return df.select(
        *declared_columns(df, fields, label),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        *partitions,
    )
