"""The warehouse model: every relation of the three layers as a lazy DataFrame.

``Warehouse(spark, root)`` builds plans only; nothing runs until an action.
The jobs in :mod:`strata.plans.jobs` take ``(spark, root)`` and return one of
these relations or a report built on them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strata import schemas as S
from strata.plans import gold, silver
from strata.sources import landing as L


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, str] | None = None,
        formats: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.landing = L.Landing(spark, root, paths, formats)

    # raw layer -------------------------------------------------------------
    def raw_customers(self) -> DataFrame:
        return L.raw_customers_from(self.landing.customer_snapshots())

    def raw_orders(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return L.raw_orders_from(self.landing.order_headers(), keep)

    def raw_order_details(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return L.raw_order_details_from(self.landing.order_lines(), keep)

    def raw_numbered_lines(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return L.apply_declared(self.landing.table("numbered_order_lines"), S.NUMBERED_LINES, "numbered_lines", keep)

    def raw_product_files(self) -> DataFrame:
        """Every delivered product row, before stock counts are held to small integers."""
        keep = ("source_file", "landed_at")
        return L.apply_declared(self.landing.table("product_files"), S.PRODUCT_FILES, "product_files", keep)

    def raw_products(self) -> DataFrame:
        return L.raw_products_from(self.landing.products())

    def raw_categories(self) -> DataFrame:
        return L.raw_categories_from(self.landing.categories())

    # silver layer ----------------------------------------------------------
    # ``case_blind`` removes rows as repeats even if their texts differ in case or trailing spaces.
    def silver_customers(self, case_blind: bool = False) -> DataFrame:
        return silver.silver_customers_from(self.raw_customers(), case_blind)

    def silver_orders(self, case_blind: bool = False) -> DataFrame:
        return silver.silver_orders_from(self.raw_orders(), case_blind)

    def silver_order_details(self) -> DataFrame:
        return silver.silver_order_details_from(self.raw_order_details())

    def silver_orders_latest(self) -> DataFrame:
        return silver.silver_orders_latest_from(self.raw_orders(keep=("landed_at",)))

    # gold layer ------------------------------------------------------------
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer_from(self.silver_customers())

    def dim_product(self, case_blind: bool = False) -> DataFrame:
        return gold.dim_product_from(self.raw_products(), self.raw_categories(), case_blind)

    def fact_sales(self, case_blind: bool = False) -> DataFrame:
        return gold.fact_from(self.silver_order_details(), self.silver_orders(case_blind))

    def latest_orders(self, columns: list[str]) -> DataFrame:
        """Latest valid version of each order, carrying only ``columns``."""
        return silver.latest_orders_from(self.raw_orders(keep=("landed_at",)), columns)

    def fact_sales_current(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """One order version per order: lines joined to the latest valid version.

        Only the order columns the fact needs are read, cleaned and shuffled.
        """
        orders = self.latest_orders([*S.FACT_ORDER_COLUMNS, *extra])
        return gold.fact_from(self.silver_order_details(), orders, extra)

    def fact_sales_numbered_lines(self) -> DataFrame:
        """The current fact from the numbered feed: each line of an order counts once, equal ones too."""
        lines = silver.numbered_lines_from(self.raw_numbered_lines(keep=("landed_at",)))
        fact = gold.fact_from(lines, self.latest_orders(S.FACT_ORDER_COLUMNS), line_extra=("LineNumber",))
        return fact.select("OrderID", "LineNumber", *[c for c in S.FACT_COLUMNS if c != "OrderID"])
