"""Sales reports over the star schema.

All reports read ``fact_sales_current`` (one version per order).  Sums of
money are exact decimals.  Wherever a report needs product or category
attributes, the fact is first aggregated by product (and the report's other
keys) and only then joined to the product-level lookup: the join sees one
row per product and key rather than every sales line, and a product on a
tenth of all lines costs one partial aggregate per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import trim_spaces
from strata.operators.numbering import row_number_global, running_by_key
from strata.operators.ranking import top_k, top_k_per_group
from strata.plans.warehouse import Warehouse

MONEY = T.DecimalType(28, 2)


def _money_sum(col: str | Column, zero: bool = True) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    s = F.sum(c)
    return (F.coalesce(s, F.lit(0)) if zero else s).cast(MONEY)


def month_of(col: str = "OrderDate") -> Column:
    return F.trunc(F.col(col), "month")


def day_after_latest_order(df: DataFrame) -> Column:
    """Default report date: the day after the latest OrderDate (a scalar subquery)."""
    return df.agg(F.date_add(F.max("OrderDate"), 1)).scalar()


# ---------------------------------------------------------------- lookups

def product_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per ProductID with its category, when it is unambiguous.

    A product's category is the single distinct non-null CategoryID of its
    rows (null if none or conflicting); the name is the single distinct
    trimmed name of that category (null otherwise).
    """
    per_product = (
        products.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.count_distinct("CategoryID").alias("_n"), F.min("CategoryID").alias("_c"))
        .select("ProductID", F.when(F.col("_n") == 1, F.col("_c")).alias("CategoryID"))
    )
    names = (
        categories.groupBy("CategoryID")
        .agg(F.count_distinct(trim_spaces("CategoryName")).alias("_n"), F.min(trim_spaces("CategoryName")).alias("_m"))
        .select("CategoryID", F.when(F.col("_n") == 1, F.col("_m")).alias("CategoryName"))
    )
    return per_product.join(names, "CategoryID", "left").select("ProductID", "CategoryID", "CategoryName")


def _with_category(by_product: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach CategoryID/CategoryName to rows already aggregated per product."""
    lookup = product_category(wh.landing.products(), wh.landing.categories())
    return by_product.join(lookup, "ProductID", "left")


# -------------------------------------------------------------- order level

def order_totals_from(fact: DataFrame) -> DataFrame:
    priced = F.when(F.col("UnitPrice").isNotNull(), F.col("Quantity").cast(T.DecimalType(10, 0)) * F.col("UnitPrice"))
    agg = fact.groupBy("OrderID").agg(
        F.any_value("OrderDate").alias("OrderDate"),
        F.any_value("CustomerID").alias("CustomerID"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("Quantity").cast("long").alias("units"),
        F.sum(priced).cast(MONEY).alias("gross_amount"),
        F.sum("LineAmount").cast(MONEY).alias("net_amount"),
        F.any_value("Freight").alias("freight"),
    )
    return agg.withColumn(
        "order_total", (F.col("net_amount") + F.coalesce(F.col("freight"), F.lit(0))).cast(MONEY)
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order totalled once: lines, units, gross, net, freight once, order total."""
    return order_totals_from(Warehouse(spark, root).fact_sales_current())


def order_version_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How repeated clean order versions multiply lines and revenue in the fact."""
    wh = Warehouse(spark, root)
    versions = wh.silver_orders().groupBy("OrderID").agg(F.count(F.lit(1)).alias("versions")).where("versions >= 2")
    full = wh.fact_sales().groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("LineAmount").alias("_full")
    )
    cur = wh.fact_sales_current().groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("current_rows"), F.sum("LineAmount").alias("_cur")
    )
    out = versions.join(full, "OrderID", "left").join(cur, "OrderID", "left")
    return out.select(
        "OrderID",
        "versions",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        (F.coalesce("_full", F.lit(0)) - F.coalesce("_cur", F.lit(0))).cast(MONEY).alias("excess_revenue"),
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders by number of lines, with share and cumulative share.

    The windows run over one row per distinct line count, a handful of rows.
    """
    totals = order_totals_from(Warehouse(spark, root).fact_sales_current())
    sizes = totals.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))
    all_rows = Window.partitionBy()
    running = Window.orderBy("line_count").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("orders").over(all_rows)
    return sizes.select(
        "line_count",
        "orders",
        (F.col("orders") / total).alias("share"),
        (F.sum("orders").over(running) / total).alias("cumulative_share"),
    )


# ------------------------------------------------------------- by time/place

def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    fact = Warehouse(spark, root).fact_sales_current()
    return fact.groupBy(month_of().alias("month")).agg(
        F.count_distinct("OrderID").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("units"),
        _money_sum("LineAmount").alias("net_revenue"),
    )


def revenue_by_country_month_from(fact: DataFrame) -> DataFrame:
    return fact.groupBy("ShipCountry", month_of().alias("month")).agg(
        F.count_distinct("OrderID").alias("orders"), _money_sum("LineAmount").alias("net_revenue")
    )


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_country_month_from(Warehouse(spark, root).fact_sales_current())


def revenue_ytd_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date revenue per country at each month end (a window of at most 12 rows)."""
    monthly = revenue_by_country_month_from(Warehouse(spark, root).fact_sales_current())
    w = Window.partitionBy("ShipCountry", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "ShipCountry", "month", "net_revenue", F.sum("net_revenue").over(w).cast(MONEY).alias("ytd_revenue")
    )


def revenue_rollup_country_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by country and city with country subtotals and a grand total."""
    fact = Warehouse(spark, root).fact_sales_current()
    rolled = fact.rollup("ShipCountry", "ShipCity").agg(
        F.grouping_id().alias("_g"),
        F.count_distinct("OrderID").alias("orders"),
        _money_sum("LineAmount").alias("net_revenue"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "ShipCountry", "ShipCity", "orders", "net_revenue")


def employee_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per employee and month.

    The fact is built once with the order's EmployeeID carried along, so no
    second join to the orders is needed.
    """
    fact = Warehouse(spark, root).fact_sales_current(extra=("EmployeeID",))
    return fact.groupBy("EmployeeID", month_of().alias("month")).agg(
        F.count_distinct("OrderID").alias("orders"), _money_sum("LineAmount").alias("net_revenue")
    )


# --------------------------------------------------------------- categories

def _by_product(fact: DataFrame, keys: list[Column], aggs: list[Column]) -> DataFrame:
    return fact.groupBy("ProductID", *keys).agg(*aggs)


def revenue_by_category_month_from(wh: Warehouse) -> DataFrame:
    fact = wh.fact_sales_current()
    pre = _by_product(
        fact,
        [month_of().alias("month")],
        [F.sum("Quantity").alias("_units"), F.sum("LineAmount").alias("_net")],
    )
    cat = _with_category(pre, wh)
    return cat.groupBy("CategoryID", "month").agg(
        F.first("CategoryName").alias("CategoryName"),
        F.sum("_units").cast("long").alias("units"),
        _money_sum("_net").alias("net_revenue"),
    ).select("CategoryID", "CategoryName", "month", "units", "net_revenue")


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_category_month_from(Warehouse(spark, root))


def category_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue growth against the calendar month before, per category."""
    monthly = revenue_by_category_month_from(Warehouse(spark, root))
    w = Window.partitionBy("CategoryID").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("net_revenue").over(w)
    out = monthly.select(
        "CategoryID",
        "month",
        "net_revenue",
        F.when(prev_month == F.add_months("month", -1), prev_rev).alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("net_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return out.withColumn("growth", growth)


def revenue_cube_category_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over every subset of (category, country, year), with grouping ids."""
    wh = Warehouse(spark, root)
    pre = _by_product(
        wh.fact_sales_current(),
        [F.col("ShipCountry"), F.year("OrderDate").alias("year")],
        [F.count(F.lit(1)).alias("_lines"), F.sum("LineAmount").alias("_net")],
    )
    cat = _with_category(pre, wh)
    cubed = cat.cube("CategoryID", "ShipCountry", "year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_lines").cast("long").alias("lines"),
        _money_sum("_net").alias("net_revenue"),
    )
    return cubed.select("grouping_id", "CategoryID", "ShipCountry", "year", "lines", "net_revenue")


def discount_summary_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gross versus net revenue and the share of discounted lines, per category."""
    wh = Warehouse(spark, root)
    has_amount = F.col("LineAmount").isNotNull()
    gross = F.when(has_amount, F.col("Quantity").cast(T.DecimalType(10, 0)) * F.col("UnitPrice"))
    pre = _by_product(
        wh.fact_sales_current(),
        [],
        [
            F.count(F.lit(1)).alias("_lines"),
            F.count(F.when(F.col("Discount") > 0, 1)).alias("_disc"),
            F.sum(gross).alias("_gross"),
            F.sum("LineAmount").alias("_net"),
        ],
    )
    cat = _with_category(pre, wh)
    agg = cat.groupBy("CategoryID").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_disc").cast("long").alias("discounted_lines"),
        _money_sum("_gross").alias("gross_amount"),
        _money_sum("_net").alias("net_amount"),
    )
    return agg.withColumn("discount_amount", (F.col("gross_amount") - F.col("net_amount")).cast(MONEY))


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    wh = Warehouse(spark, root)
    pre = _by_product(
        wh.fact_sales_current(), [], [F.sum("Quantity").alias("_units"), F.sum("LineAmount").alias("_net")]
    )
    cat = _with_category(pre, wh).where(F.col("_net").isNotNull())
    ranked = top_k_per_group(
        cat, ["CategoryID"], [F.col("_net").desc(), F.col("ProductID").asc()], k, "rank", salt_col="ProductID"
    )
    return ranked.select(
        "CategoryID",
        F.col("rank").cast("int").alias("rank"),
        "ProductID",
        F.col("_units").cast("long").alias("units"),
        F.col("_net").cast(MONEY).alias("net_revenue"),
    )


# ---------------------------------------------------------------- customers

def _customer_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("CustomerID").agg(
        F.count_distinct("OrderID").alias("orders"),
        F.sum("LineAmount").cast(MONEY).alias("net_revenue"),
        F.max("OrderDate").alias("last_order_date"),
    )


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    totals = _customer_totals(Warehouse(spark, root).fact_sales_current()).where(F.col("net_revenue").isNotNull())
    ranked = top_k(totals, [F.col("net_revenue").desc(), F.col("CustomerID").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "CustomerID", F.col("orders").cast("long"), "net_revenue")


def _quintile(position: str, n: Column) -> Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")


def customer_rfm_from(fact: DataFrame, as_of: Column | dt.date | None = None) -> DataFrame:
    """Recency, frequency, monetary value and quintile scores per customer.

    Each score needs every customer's position in a total order; positions
    come from gap-free numbering over range partitions, never from a
    single-partition window.  Ascending recency is descending last order
    date, so the numbering does not wait for the report date; the customer
    count and the default report date are then read from the numbered (and
    checkpointed) customers instead of scanning the sales again.
    """
    base = fact.groupBy("CustomerID").agg(
        F.max("OrderDate").alias("last_order_date"),
        F.count_distinct("OrderID").alias("frequency"),
        _money_sum("LineAmount").alias("monetary"),
    )
    r = row_number_global(base, [F.col("last_order_date").desc(), F.col("CustomerID").asc()], "_ri")
    f = row_number_global(r, [F.col("frequency").desc(), F.col("CustomerID").asc()], "_fi")
    m = row_number_global(f, [F.col("monetary").desc(), F.col("CustomerID").asc()], "_mi")
    n = m.agg(F.count(F.lit(1))).scalar()
    if as_of is None:
        as_of_col = m.agg(F.date_add(F.max("last_order_date"), 1)).scalar()
    else:
        as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return m.select(
        "CustomerID",
        "last_order_date",
        F.datediff(as_of_col, F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        "monetary",
        _quintile("_ri", n).alias("r_score"),
        _quintile("_fi", n).alias("f_score"),
        _quintile("_mi", n).alias("m_score"),
    )


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm_from(Warehouse(spark, root).fact_sales_current())


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase month's customers buying again k months later.

    Windows are per customer over that customer's active months, so a group
    is bounded by the calendar span, not by order volume.
    """
    fact = Warehouse(spark, root).fact_sales_current()
    active = fact.select("CustomerID", month_of().alias("month")).distinct()
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    counts = with_cohort.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort",
        "months_since",
        size.cast("long").alias("cohort_size"),
        F.col("active_customers").cast("long"),
        (F.col("active_customers") / size).alias("retention"),
    )


def customer_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer's cumulative revenue and order count so far.

    A customer holding a large share of all orders is scanned across many
    range partitions (see :func:`running_by_key`), not in one task.
    """
    totals = order_totals_from(Warehouse(spark, root).fact_sales_current())
    base = totals.select(
        "CustomerID", "OrderID", "OrderDate", F.coalesce("net_amount", F.lit(0)).cast(MONEY).alias("net_amount")
    )
    scanned = running_by_key(
        base,
        keys=["CustomerID"],
        order=["OrderDate", "OrderID"],
        sums={"running_net": "net_amount"},
        seq_name="order_seq",
        previous={"_prev_date": "OrderDate"},
    )
    return scanned.select(
        "CustomerID",
        "OrderID",
        "OrderDate",
        "net_amount",
        F.col("order_seq").cast("int"),
        F.col("running_net").cast(MONEY),
        F.datediff("OrderDate", "_prev_date").cast("int").alias("days_since_previous"),
    )


# ---------------------------------------------------------------- shipping

def freight_by_shipper_month(spark: SparkSession, root: str) -> DataFrame:
    latest = Warehouse(spark, root).silver_orders_latest()
    return latest.groupBy("ShipVia", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("Freight").isNull(), 1)).alias("orders_without_freight"),
        _money_sum("Freight").alias("total_freight"),
    )


def shipping_delays(spark: SparkSession, root: str) -> DataFrame:
    shipped = Warehouse(spark, root).silver_orders_latest().where(F.col("ShippedDate").isNotNull())
    delay = F.datediff("ShippedDate", "OrderDate")
    late = F.col("RequiredDate").isNotNull() & (F.col("RequiredDate") < F.col("ShippedDate"))
    return shipped.groupBy("ShipVia", "ShipCountry").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.avg(delay).cast("double").alias("avg_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count(F.when(late, 1)).alias("late_orders"),
    )


def late_shipments(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    latest = Warehouse(spark, root).silver_orders_latest()
    d = day_after_latest_order(latest) if as_of is None else F.lit(as_of)
    shipped = F.col("ShippedDate").isNotNull()
    late = F.col("RequiredDate").isNotNull() & (
        (shipped & (F.col("ShippedDate") > F.col("RequiredDate"))) | (~shipped & (F.col("RequiredDate") < d))
    )
    return latest.where(late).select(
        "OrderID",
        "CustomerID",
        "OrderDate",
        "RequiredDate",
        "ShippedDate",
        shipped.alias("shipped"),
        F.datediff(F.coalesce("ShippedDate", d), "RequiredDate").cast("int").alias("days_late"),
    )


# ---------------------------------------------------------------- products

def _discontinued_ids(dim_product: DataFrame) -> DataFrame:
    return (
        dim_product.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.bool_or("Discontinued").alias("_d"))
        .where(F.col("_d"))
        .select("ProductID")
    )


def discontinued_product_sales(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    per_product = wh.fact_sales_current().groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("units"),
        _money_sum("LineAmount").alias("net_revenue"),
        F.max("OrderDate").alias("last_order_date"),
    )
    return per_product.join(_discontinued_ids(wh.dim_product()), "ProductID", "left_semi")


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    dims = wh.dim_product().where(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("dim_rows"), F.bool_or("Discontinued").alias("discontinued")
    )
    sold = wh.silver_order_details().select("ProductID")
    return dims.join(sold, "ProductID", "left_anti")


def reorder_alerts(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    fact = wh.fact_sales_current()
    d = day_after_latest_order(fact) if as_of is None else F.lit(as_of)
    stock = F.col("UnitsInStock").cast("int") + F.col("UnitsOnOrder").cast("int")
    products = wh.raw_products().where(
        F.col("ProductID").isNotNull()
        & (F.col("Discontinued") == F.lit(False))
        & (F.col("ReorderLevel") > 0)
        & (stock <= F.col("ReorderLevel").cast("int"))
    )
    recent = (
        fact.where((F.col("OrderDate") >= F.date_sub(d, 30)) & (F.col("OrderDate") <= F.date_sub(d, 1)))
        .groupBy("ProductID")
        .agg(F.sum("Quantity").alias("_u"))
    )
    return products.join(recent, "ProductID", "left").select(
        "ProductID",
        "SupplierID",
        "UnitsInStock",
        "UnitsOnOrder",
        "ReorderLevel",
        F.coalesce("_u", F.lit(0)).cast("long").alias("units_last_30_days"),
    )


def price_deviation_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Charged prices against list price, from per-(product, price) counts."""
    wh = Warehouse(spark, root)
    listed = (
        wh.raw_products()
        .where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.count_distinct("UnitPrice").alias("_n"), F.min("UnitPrice").alias("_p"))
        .select("ProductID", F.when(F.col("_n") == 1, F.col("_p")).alias("list_price"))
    )
    per_price = (
        wh.fact_sales_current()
        .where(F.col("UnitPrice").isNotNull())
        .groupBy("ProductID", "UnitPrice")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    joined = per_price.join(listed, "ProductID", "left")
    off = F.when(F.col("UnitPrice") != F.col("list_price"), F.col("_c")).otherwise(F.lit(0))
    return joined.groupBy("ProductID").agg(
        F.first("list_price", ignorenulls=True).alias("list_price"),
        F.sum("_c").cast("long").alias("lines"),
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
        (F.sum(F.col("UnitPrice") * F.col("_c")).cast("double") / F.sum("_c")).alias("avg_price"),
        F.when(F.first("list_price", ignorenulls=True).isNotNull(), F.sum(off)).cast("long").alias("lines_off_list"),
    )


# -------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per day between the first and last clean order dates."""
    orders = Warehouse(spark, root).silver_orders()
    span = orders.agg(F.min("OrderDate").alias("lo"), F.max("OrderDate").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    iso_weekday = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    return days.select(
        (F.year("day") * 10000 + F.month("day") * 100 + F.dayofmonth("day")).cast("int").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        iso_weekday.alias("iso_weekday"),
        F.weekofyear("day").alias("iso_week"),
        F.trunc("day", "month").alias("month_start"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


def order_fulfilment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: orders shipped on time, shipped late and not shipped, and days to ship.

    Reads the latest version of each order.  An order is late when it
    shipped after a known required date; on time when it shipped on or
    before it, or shipped with no required date.
    """
    latest = Warehouse(spark, root).silver_orders_latest()
    shipped = F.col("ShippedDate").isNotNull()
    late = shipped & F.col("RequiredDate").isNotNull() & (F.col("ShippedDate") > F.col("RequiredDate"))
    return latest.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(shipped & ~late, 1)).alias("shipped_on_time"),
        F.count(F.when(late, 1)).alias("shipped_late"),
        F.count(F.when(~shipped, 1)).alias("not_shipped"),
        F.avg(F.when(shipped, F.datediff("ShippedDate", "OrderDate"))).cast("double").alias("avg_days_to_ship"),
    )
