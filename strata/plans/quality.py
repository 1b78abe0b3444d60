"""Data-quality jobs: quarantines, rule counts, reconciliation and key checks.

Rule counts are conditional aggregates computed in one pass over each
input; duplicate counts compare the row count with a distinct count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.convert import try_decimal, try_date
from strata.functions.text import trim_spaces
from strata.plans import silver
from strata.plans.customers import history_from
from strata.plans.warehouse import Warehouse

MONEY_SUM = "decimal(28,2)"


def _quarantine_location(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata_quarantine"


def _write_quarantine(spark: SparkSession, df: DataFrame, name: str, location: str | None) -> DataFrame:
    from strata.plans.layers import replace_table

    replace_table(spark, df, f"quality.{name}", location or _quarantine_location(spark))
    return spark.table(f"quality.{name}")


def quarantine_customers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rejected rows of the current customer file, with the failed rule, stored as a table."""
    rejected = silver.quarantine_customers_from(Warehouse(spark, root).raw_customers())
    return _write_quarantine(spark, rejected, "quarantine_customers", location)


def quarantine_orders(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    rejected = silver.quarantine_orders_from(Warehouse(spark, root).raw_orders(keep=("source_file", "landed_at")))
    return _write_quarantine(spark, rejected, "quarantine_orders", location)


def quarantine_order_lines(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    raw = Warehouse(spark, root).raw_order_details(keep=("source_file", "landed_at"))
    return _write_quarantine(spark, silver.quarantine_order_lines_from(raw), "quarantine_order_lines", location)


def quarantine_products(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Delivered product rows without an ID or with a stock count beyond small integers, stored as a table."""
    rejected = silver.quarantine_products_from(Warehouse(spark, root).raw_product_files())
    return _write_quarantine(spark, rejected, "quarantine_products", location)


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]], declared: list[str]) -> DataFrame:
    """One row per rule: (table_name, rule, rows_checked, rows_failed)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(fails, 1)).alias(f"_f{i}") for i, (_, fails) in enumerate(rules)]
    aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in declared])).alias("_distinct"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("rule"), F.col(f"_f{i}").cast("long").alias("rows_failed"))
               for i, (name, _) in enumerate(rules)]
    entries.append(F.struct(F.lit("duplicate_row").alias("rule"), (F.col("_n") - F.col("_distinct")).cast("long").alias("rows_failed")))
    return one.select(F.lit(table).alias("table_name"), F.col("_n").cast("long").alias("rows_checked"), F.inline(F.array(*entries))).select(
        "table_name", "rule", "rows_checked", "rows_failed"
    )


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each cleaning rule, per input; rules counted independently."""
    wh = Warehouse(spark, root)

    def blank(c: str) -> Column:
        return F.nullif(trim_spaces(c), F.lit("")).isNull()

    customers = _rule_counts(
        wh.raw_customers(),
        "customer_snapshots",
        [("missing_customer_id", blank("CustomerID")), ("missing_company_name", blank("CompanyName"))],
        S.CUSTOMER_COLUMNS,
    )
    freight_text = F.nullif(trim_spaces("Freight"), F.lit(""))
    orders = _rule_counts(
        wh.raw_orders(),
        "order_headers",
        [
            ("missing_order_id", F.col("OrderID").isNull()),
            ("missing_customer_id", blank("CustomerID")),
            ("bad_order_date", try_date("OrderDate").isNull()),
            ("bad_freight", freight_text.isNotNull() & try_decimal("Freight").isNull()),
        ],
        S.ORDER_COLUMNS,
    )
    lines = _rule_counts(
        wh.raw_order_details(),
        "order_lines",
        [
            ("missing_order_id", F.col("OrderID").isNull()),
            ("missing_product_id", F.col("ProductID").isNull()),
            ("non_positive_quantity", F.coalesce(F.col("Quantity") <= 0, F.lit(True))),
            ("discount_out_of_range", (F.col("Discount") < 0) | (F.col("Discount") > 1)),
        ],
        S.ORDER_DETAIL_COLUMNS,
    )
    return customers.unionByName(orders).unionByName(lines)


def layer_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows = rejected + collapsed duplicates + clean rows, per entity."""
    wh = Warehouse(spark, root)

    def counts(entity: str, raw: DataFrame, rejected: DataFrame, clean: DataFrame) -> DataFrame:
        # Three row counts as scalar subqueries on the one-row raw count.
        r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        rejected_rows = rejected.agg(F.count(F.lit(1))).scalar()
        silver_rows = clean.agg(F.count(F.lit(1))).scalar()
        return r.select(
            F.lit(entity).alias("entity"),
            "raw_rows",
            rejected_rows.alias("rejected_rows"),
            (F.col("raw_rows") - rejected_rows - silver_rows).alias("duplicate_rows"),
            silver_rows.alias("silver_rows"),
        )

    raw_c = wh.raw_customers()
    raw_o = wh.raw_orders(keep=("source_file", "landed_at"))
    raw_l = wh.raw_order_details(keep=("source_file", "landed_at"))
    return (
        counts("customers", raw_c, silver.quarantine_customers_from(raw_c), wh.silver_customers())
        .unionByName(counts("orders", raw_o, silver.quarantine_orders_from(raw_o), wh.silver_orders()))
        .unionByName(counts("order_details", raw_l, silver.quarantine_order_lines_from(raw_l), wh.silver_order_details()))
    )


def _conflicts(df: DataFrame, entity: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key_value"), "versions")
    )


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys carrying two or more distinct clean rows."""
    wh = Warehouse(spark, root)
    return (
        _conflicts(wh.silver_customers(), "customer", "CustomerID")
        .unionByName(_conflicts(wh.silver_orders(), "order", "OrderID"))
        .unionByName(_conflicts(wh.dim_product(), "product", "ProductID"))
    )


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose order is missing from the clean orders.

    The merge hint keeps the order IDs from being broadcast: the planner judges
    them by the size of the compressed files, which is far below theirs.
    """
    wh = Warehouse(spark, root)
    return wh.silver_order_details().join(wh.silver_orders().select("OrderID").hint("merge"), "OrderID", "left_anti")


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    per_order = wh.silver_orders().groupBy("OrderID").agg(F.count(F.lit(1)).alias("order_rows"))
    return per_order.join(wh.silver_order_details().select("OrderID"), "OrderID", "left_anti")


def fact_unknown_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose customer or product key is missing from its dimension.

    The fact is aggregated per key first, so the anti-joins compare one row
    per key with the dimension.
    """
    wh = Warehouse(spark, root)
    fact = wh.fact_sales()

    def unknown(dimension: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = fact.groupBy(key).agg(
            F.count(F.lit(1)).alias("fact_rows"), F.sum("LineAmount").cast(MONEY_SUM).alias("line_amount")
        )
        missing = per_key.join(dim.where(F.col(key).isNotNull()).select(key), key, "left_anti")
        return missing.select(
            F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("key_value"), "fact_rows", "line_amount"
        )

    return unknown("customer", "CustomerID", wh.dim_customer()).unionByName(
        unknown("product", "ProductID", wh.dim_product())
    )


def order_line_feed_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Orders and products whose sales differ between the plain and the numbered feed of order lines.

    Both facts are reduced to counts per (quantity, price, discount) before they
    meet, so one grouping compares them as multisets and no pairs are formed.
    """
    wh = Warehouse(spark, root)
    key, values = ["OrderID", "ProductID"], ["Quantity", "UnitPrice", "Discount"]
    feeds = {"plain": wh.fact_sales_current(), "numbered": wh.fact_sales_numbered_lines()}
    sides = [
        fact.select(*key, *values, "LineAmount", *[F.lit(int(side == name)).alias(side) for side in feeds])
        for name, fact in feeds.items()
    ]
    amount = lambda side: F.sum(F.when(F.col(side) == 1, F.col("LineAmount")))
    triples = sides[0].union(sides[1]).groupBy(*key, *values).agg(
        *[F.sum(side).alias(side) for side in feeds], *[amount(side).alias(f"{side}_amount") for side in feeds]
    )
    pairs = triples.groupBy(*key).agg(
        *[F.sum(side).alias(f"{side}_lines") for side in feeds],
        *[F.coalesce(F.sum(f"{side}_amount"), F.lit(0)).cast(MONEY_SUM).alias(f"{side}_revenue") for side in feeds],
        F.bool_or(F.col("plain") != F.col("numbered")).alias("differ"),
        F.bool_and((F.col("plain") > 0) & (F.col("numbered") > 0)).alias("same_triples"),
    )
    reason = (
        F.when(F.col("numbered_lines") == 0, "only_plain")
        .when(F.col("plain_lines") == 0, "only_numbered")
        .when(F.col("same_triples"), "repeats")
        .otherwise("values")
    )
    return pairs.where("differ").select(
        *key, reason.alias("reason"), "plain_lines", "numbered_lines", "plain_revenue", "numbered_revenue"
    )


def case_blind_comparison_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows of five relations when texts are compared exactly, and when case and trailing spaces do not count."""
    wh = Warehouse(spark, root)
    snapshots = wh.landing.customer_snapshots()
    relations = {
        "silver_customers": wh.silver_customers,
        "silver_orders": wh.silver_orders,
        "dim_product": wh.dim_product,
        "fact_sales": wh.fact_sales,
        "scd2_customer_history": lambda case_blind: history_from(snapshots, case_blind),
    }
    counts = []
    for name, relation in relations.items():
        exact, blind = (relation(case_blind=flag).agg(F.count("*").alias("n")) for flag in (False, True))
        counts.append(exact.select(F.lit(name).alias("relation"), F.col("n").alias("exact_rows"), blind.scalar().alias("case_blind_rows")))
    return reduce(DataFrame.union, counts)
