"""Silver layer: cleaned, typed relations.

Each entity has a ``*_rules`` list of (name, condition) pairs.  The clean
relation keeps rows passing every rule; the quarantine keeps the others with
the first failing rule.  Deduplication is over whole cleaned rows, after
trimming and conversion, so spellings that differ only in padding collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import try_date, try_decimal
from strata.functions.text import trim_spaces
from strata.operators.cleaning import distinct_rows, distinct_rows_by_key, first_failure, non_blank, not_null, positive

# ---------------------------------------------------------------- customers

def customer_rules() -> list[tuple[str, Column]]:
    """Rules a customer row must pass, in the order they are reported."""
    return [
        ("missing_customer_id", non_blank("CustomerID")),
        ("missing_company_name", non_blank("CompanyName")),
    ]


def passes(rules) -> Column:
    cond = F.lit(True)
    for _, ok in rules:
        cond = cond & ok
    return cond


def clean_customer_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim all eleven customer columns (no filtering)."""
    return raw.select(*[trim_spaces(c).alias(c) for c in S.CUSTOMER_COLUMNS], *keep)


def silver_customers_from(raw: DataFrame, case_blind: bool = False) -> DataFrame:
    """Trimmed customers with an ID and a company name, whole-row duplicates removed."""
    return distinct_rows(clean_customer_columns(raw).where(passes(customer_rules())), case_blind)


def quarantine_customers_from(raw: DataFrame) -> DataFrame:
    """Raw customer rows that cleaning rejects, as delivered, with the failed rule."""
    return raw.select(*S.CUSTOMER_COLUMNS, first_failure(customer_rules()).alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ------------------------------------------------------------------- orders

ORDER_TRIMMED = ["CustomerID", "ShipName", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode", "ShipCountry"]

def order_rules() -> list[tuple[str, Column]]:
    """Rules an order row must pass, in the order they are reported."""
    return [
        ("missing_order_id", not_null("OrderID")),
        ("missing_customer_id", non_blank("CustomerID")),
        ("bad_order_date", try_date("OrderDate").isNotNull()),
    ]


def clean_order_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim text, convert the three dates and freight leniently (no filtering)."""
    cols = []
    for c in S.ORDER_COLUMNS:
        if c in ("OrderDate", "RequiredDate", "ShippedDate"):
            cols.append(try_date(c).alias(c))
        elif c == "Freight":
            cols.append(try_decimal(c).alias(c))
        elif c in ORDER_TRIMMED:
            cols.append(trim_spaces(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols, *keep)


def valid_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order rows that pass every rule, duplicates kept."""
    return clean_order_columns(raw.where(passes(order_rules())), keep)


def silver_orders_from(raw: DataFrame, case_blind: bool = False) -> DataFrame:
    return distinct_rows_by_key(valid_orders(raw), "OrderID", case_blind)


def quarantine_orders_from(raw: DataFrame) -> DataFrame:
    """Rejected order rows as delivered, with file, landing time and first failed rule."""
    return raw.select(
        *S.ORDER_COLUMNS, "source_file", "landed_at", first_failure(order_rules()).alias("reason")
    ).where(F.col("reason").isNotNull())


def latest_versions(valid: DataFrame, key: str, order_col: str, tiebreak: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, carrying ``tiebreak`` columns.

    A max over a struct whose first field is ``order_col`` is a plain
    aggregate, so it is combined map-side: a key holding a third of all rows
    shrinks to one row per map task before the shuffle.  Rows tied on
    ``order_col`` are told apart by the ``tiebreak`` columns in their order.
    Only the carried columns are read and cleaned, so a narrow pick prunes
    the scan.
    """
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in tiebreak])).alias("_best")
    return valid.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in tiebreak], F.col(f"_best.{order_col}").alias(order_col)
    )


def latest_orders_from(raw_with_landing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Most recently landed valid version of each order, with the requested columns.

    Ties on landed_at are broken in the fixed column order of
    ``ORDER_TIEBREAK``, restricted to the requested columns; since the
    columns the fact reads lead that order, narrow and full picks agree.
    """
    wanted = set(columns or S.ORDER_COLUMNS)
    tiebreak = [c for c in S.ORDER_TIEBREAK if c in wanted]
    valid = valid_orders(raw_with_landing, keep=("landed_at",))
    out = [c for c in S.ORDER_COLUMNS if c in wanted or c == "OrderID"]
    return latest_versions(valid, "OrderID", "landed_at", tiebreak).select(*out, "landed_at")


def silver_orders_latest_from(raw_with_landing: DataFrame) -> DataFrame:
    """Most recently landed valid version of each order, all columns and landed_at."""
    return latest_orders_from(raw_with_landing)


# -------------------------------------------------------------- order lines

def order_line_rules() -> list[tuple[str, Column]]:
    """Rules an order line must pass, in the order they are reported."""
    return [
        ("missing_order_id", not_null("OrderID")),
        ("missing_product_id", not_null("ProductID")),
        ("non_positive_quantity", positive("Quantity")),
    ]


def valid_order_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.where(passes(order_line_rules())).select(*S.ORDER_DETAIL_COLUMNS, *keep)


def silver_order_details_from(raw: DataFrame) -> DataFrame:
    """Lines with both keys and a positive quantity; whole-row duplicates removed."""
    return distinct_rows_by_key(valid_order_lines(raw), "OrderID")


def quarantine_order_lines_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        *S.ORDER_DETAIL_COLUMNS, "source_file", "landed_at", first_failure(order_line_rules()).alias("reason")
    ).where(F.col("reason").isNotNull())


def numbered_lines_from(raw: DataFrame) -> DataFrame:
    """The latest landed valid version of each order line, by order and line number.

    ``raw`` carries ``landed_at``.  Lines with equal values but different
    numbers all stay; of versions that land together, the greatest values win.
    """
    valid = raw.where(passes([*order_line_rules(), ("missing_line_number", not_null("LineNumber"))]))
    values = [c for c in S.ORDER_DETAIL_COLUMNS if c != "OrderID"]
    latest = F.max(F.struct("landed_at", *values)).alias("latest")
    return valid.groupBy("OrderID", "LineNumber").agg(latest).select("OrderID", "LineNumber", *[f"latest.{c}" for c in values])


# ----------------------------------------------------------------- products


def product_rules() -> list[tuple[str, Column]]:
    """Rules a delivered product row must pass, in the order they are reported."""
    fits = [F.coalesce(F.col(c).between(0, 32767), F.lit(True)) for c in S.STOCK_COLUMNS]
    return [("missing_product_id", not_null("ProductID")), ("stock_out_of_range", fits[0] & fits[1] & fits[2])]


def quarantine_products_from(raw: DataFrame) -> DataFrame:
    """Rejected product rows as delivered, with file, landing time and first failed rule."""
    return raw.select(
        *S.PRODUCT_COLUMNS, "source_file", "landed_at", first_failure(product_rules()).alias("reason")
    ).where(F.col("reason").isNotNull())
