"""The eleven published views, defined by SQL text so that they last in the catalog.

A view of a DataFrame ends with its session.  These are stored in the catalog
instead: raw views read the landed files, and every later view reads earlier
ones by layer and name.  With a shared metastore any later session finds them.

``tests/test_views.py`` holds each view against the DataFrame relation of
:class:`strata.plans.warehouse.Warehouse` that reports build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import catalog
from strata import schemas as S
from strata.functions.convert import COMPACT_DATE, ISO_DATE, MONTH_FIRST_DATE, PLAIN_DECIMAL, SLASHED_DATE
from strata.plans.gold import DIM_PRODUCT_COLUMNS
from strata.plans.silver import ORDER_TRIMMED
from strata.sources.landing import FIELDS, Landing, check_header

#: The landed table behind each raw view.
RAW = {
    "v_customers": "customer_snapshots",
    "v_orders": "order_headers",
    "v_order_details": "order_lines",
    "v_products": "products",
    "v_categories": "categories",
}


def _trim(text: str) -> str:
    return f"trim(BOTH ' ' FROM {text})"


def _date(text: str) -> str:
    """Lenient date, as :func:`strata.functions.convert.try_date`."""
    t = _trim(text)
    return f"""try_cast(CASE
    WHEN {t} RLIKE r'{ISO_DATE}' THEN left({t}, 10)
    WHEN {t} RLIKE r'{MONTH_FIRST_DATE}' THEN concat_ws('-', split({t}, '/')[2], split({t}, '/')[0], split({t}, '/')[1])
    WHEN {t} RLIKE r'{COMPACT_DATE}' THEN concat_ws('-', left({t}, 4), substr({t}, 5, 2), substr({t}, 7, 2))
    WHEN {t} RLIKE r'{SLASHED_DATE}' THEN translate({t}, '/', '-') END AS date)"""


def _decimal(text: str) -> str:
    """Lenient decimal, as :func:`strata.functions.convert.try_decimal`."""
    return f"CASE WHEN {_trim(text)} RLIKE r'{PLAIN_DECIMAL}' THEN try_cast({_trim(text)} AS decimal(18,2)) END"


def _declared(field: S.Field, landed_type: str, label: str) -> str:
    """A landed column under its declared type and width; what does not fit fails the query."""
    name, kind = field.name, field.dtype.simpleString()
    value = name
    if landed_type != kind:
        value = f"try_cast({name} AS {kind})"
        value = f"if({name} IS NOT NULL AND {value} IS NULL, raise_error('{label}.{name}: value does not fit {kind}'), {value})"
    if field.width is not None:
        wide = f"octet_length({name}) > {field.width} AND char_length({name}) > {field.width}"
        value = f"if({wide}, raise_error('{label}.{name}: text longer than {field.width} characters'), {value})"
    return f"{value} AS {name}"


def raw_view(landing: Landing, view: str) -> str:
    """The SQL of a raw view over its landed files."""
    table = RAW[view]
    if landing.formats[table] != "parquet":
        raise ValueError(f"{table}: only Parquet landings can be published")
    schema = landing.table(table).schema
    check_header(landing.table(table), FIELDS[table], table)
    files = f"parquet.`{landing.paths[table]}`"
    columns = [_declared(f, schema[f.name].dataType.simpleString(), table) for f in FIELDS[table]]
    latest = f"\nWHERE snapshot_date = (SELECT max(snapshot_date) FROM {files})" if view == "v_customers" else ""
    return f"SELECT {', '.join(columns)}\nFROM {files}{latest}"


def _clean_order(column: str) -> str:
    if column in ("OrderDate", "RequiredDate", "ShippedDate"):
        return f"{_date(column)} AS {column}"
    if column == "Freight":
        return f"{_decimal(column)} AS {column}"
    return f"{_trim(column)} AS {column}" if column in ORDER_TRIMMED else column


V_CUSTOMERS_CLEAN = f"""
SELECT DISTINCT {', '.join(f'{_trim(c)} AS {c}' for c in S.CUSTOMER_COLUMNS)}
FROM raw.v_customers
WHERE {_trim('CustomerID')} <> '' AND {_trim('CompanyName')} <> ''"""


def _distinct_by_order(columns: list[str], rows: str) -> str:
    """Rows without repeats, as :func:`strata.operators.cleaning.distinct_rows_by_key` on OrderID."""
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(columns)} ORDER BY OrderID) AS copy FROM ({rows}))
WHERE copy = 1"""


V_ORDERS_CLEAN = _distinct_by_order(S.ORDER_COLUMNS, f"""
    SELECT /*+ REPARTITION(OrderID) */ {', '.join(_clean_order(c) for c in S.ORDER_COLUMNS)}
    FROM raw.v_orders
    WHERE OrderID IS NOT NULL AND {_trim('CustomerID')} <> '' AND {_date('OrderDate')} IS NOT NULL""")

V_ORDER_DETAILS_CLEAN = _distinct_by_order(S.ORDER_DETAIL_COLUMNS, """
    SELECT /*+ REPARTITION(OrderID) */ * FROM raw.v_order_details
    WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL AND Quantity > 0""")

V_DIM_CUSTOMER = f"SELECT DISTINCT {', '.join(S.CUSTOMER_COLUMNS)} FROM silver.v_customers_clean"

_product = {"CategoryName": "c.CategoryName", **{c: f"{_trim(f'p.{c}')} AS {c}" for c in ("ProductName", "QuantityPerUnit")}}
V_DIM_PRODUCT = f"""
SELECT DISTINCT {', '.join(_product.get(c, f'p.{c}') for c in DIM_PRODUCT_COLUMNS)}
FROM raw.v_products p LEFT JOIN raw.v_categories c ON p.CategoryID = c.CategoryID"""

#: The line amount is exact until it is rounded once, as in :func:`strata.functions.convert.line_amount`.
V_FACT_SALES = """
SELECT l.OrderID, o.OrderDate, o.ShippedDate, o.CustomerID, l.ProductID, l.Quantity, l.UnitPrice, l.Discount,
  CAST(round(CAST(CAST(l.Quantity AS decimal(10,0)) * CAST(l.UnitPrice AS decimal(18,2)) AS decimal(24,2))
    * (CAST(1 AS decimal(1,0)) - CAST(l.Discount AS decimal(12,6))), 2) AS decimal(18,2)) AS LineAmount,
  o.Freight, o.ShipCity, o.ShipCountry
FROM silver.v_order_details_clean l JOIN silver.v_orders_clean o ON l.OrderID = o.OrderID"""

#: Views over other views: their SQL and the views they read.
LATER: dict[tuple[str, str], tuple[str, list[tuple[str, str]]]] = {
    ("silver", "v_customers_clean"): (V_CUSTOMERS_CLEAN, [("raw", "v_customers")]),
    ("silver", "v_orders_clean"): (V_ORDERS_CLEAN, [("raw", "v_orders")]),
    ("silver", "v_order_details_clean"): (V_ORDER_DETAILS_CLEAN, [("raw", "v_order_details")]),
    ("gold", "v_dim_customer"): (V_DIM_CUSTOMER, [("silver", "v_customers_clean")]),
    ("gold", "v_dim_product"): (V_DIM_PRODUCT, [("raw", "v_products"), ("raw", "v_categories")]),
    ("gold", "v_fact_sales"): (V_FACT_SALES, [("silver", "v_order_details_clean"), ("silver", "v_orders_clean")]),
}
VIEWS = [*(("raw", view) for view in RAW), *LATER]


def publish(landing: Landing, *wanted: tuple[str, str]) -> list[tuple[str, str]]:
    """Publish the wanted (layer, view) pairs, after all that they read; returns what was published."""
    done: list[tuple[str, str]] = []

    def add(view: tuple[str, str]) -> None:
        if view in done:
            return
        if view[0] == "raw":
            sql = raw_view(landing, view[1])
        else:
            sql, reads = LATER[view]
            for earlier in reads:
                add(earlier)
        catalog.publish_view(landing.spark, sql, *view)
        done.append(view)

    for view in wanted:
        add(view)
    return done


def profile(spark: SparkSession, views: list[tuple[str, str]] = VIEWS) -> DataFrame:
    """Rows, nulls and blanks of every column of the named views, one aggregate per view."""
    parts = []
    for layer, name in views:
        view = spark.table(f"{layer}.{name}")
        columns = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(field.name).isNull()).alias("null_count"),
                (
                    F.count_if(F.trim(F.col(field.name), F.lit(" ")) == "")
                    if field.dataType.simpleString() == "string"
                    else F.lit(None).cast("long")
                ).alias("blank_count"),
            )
            for position, field in enumerate(view.schema, 1)
        ]
        counted = view.agg(F.count("*").alias("row_count"), F.array(*columns).alias("columns"))
        parts.append(counted.select(F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "row_count", F.inline("columns")))
    profiled = parts[0]
    for part in parts[1:]:
        profiled = profiled.union(part)
    return profiled.select(
        "layer", "relation", "position", "column_name", "data_type", "row_count", "null_count", "blank_count"
    )


def profile_published_layers(spark: SparkSession, root: str) -> DataFrame:
    """Publish all views, then profile them by name in a new session, as a later user finds them."""
    publish(Landing(spark, root), *VIEWS)
    return profile(spark.newSession())
