"""Analytical jobs: sketches, identity resolution, segmentation, forecasting, churn, baskets."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import digits_only
from strata.operators.graph import components
from strata.plans import customers as C
from strata.plans.reports import customer_rfm_from, day_after_latest_order, month_of
from strata.plans.warehouse import Warehouse
from strata.session import checkpoint_dir

# ------------------------------------------------------------------ sketches


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (about 1% error)."""
    fact = Warehouse(spark, root).fact_sales_current()
    return fact.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_approx"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_line_amount_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of line amounts per month from a quantile sketch.

    ``percentile_approx`` returns values of the column whose rank error is at
    most n / accuracy, well inside one percent of n.
    """
    fact = Warehouse(spark, root).fact_sales_current().where(F.col("LineAmount").isNotNull())
    q = F.percentile_approx("LineAmount", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    money = T.DecimalType(18, 2)
    return agg.select(
        "month", "lines", *[F.col("_q")[i].cast(money).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_product_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, in one pass over the lines.

    Per-product counts are combined map-side, so each map task sends one
    counter per product it saw.  The total is a window sum over those
    counters: one row per product, bounded by the catalog rather than by
    the number of sales lines, and no second scan of the lines.  The counts
    are exact, which is within any stated error bound.
    """
    from pyspark.sql import Window

    fact = Warehouse(spark, root).fact_sales_current().where(F.col("ProductID").isNotNull())
    counts = fact.groupBy("ProductID").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = F.sum("lines_estimate").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("lines_estimate") >= F.lit(share) * F.col("_total")).drop(
        "_total"
    )


# -------------------------------------------------------- identity clusters


def identity_memberships(current: DataFrame) -> DataFrame:
    """(CustomerID, attr) rows: a normalised phone, or company plus postcode."""
    phone = digits_only("Phone")
    by_phone = current.where(F.length(phone) >= 7).select("CustomerID", F.concat(F.lit("phone:"), phone).alias("attr"))
    company = F.lower(F.col("CompanyName"))
    has_pair = (F.coalesce(company, F.lit("")) != "") & (F.coalesce(F.col("PostalCode"), F.lit("")) != "")
    by_company = current.where(has_pair).select(
        "CustomerID", F.concat(F.lit("company:"), company, F.lit("\u0001"), F.col("PostalCode")).alias("attr")
    )
    return by_phone.unionByName(by_company)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Current customers grouped into likely-same businesses (connected components)."""
    current = C.dim_customer_current(spark, root).select("CustomerID", "CompanyName", "PostalCode", "Phone")
    labelled = components(current.select("CustomerID"), identity_memberships(current), "CustomerID")
    return labelled.select(
        "CustomerID", F.col("component").alias("cluster_id"), F.col("component_size").cast("long").alias("cluster_size")
    )


# ---------------------------------------------------------------- segments

FEATURES = ["_fr", "_ff", "_fm"]


def rfm_features(rfm: DataFrame) -> DataFrame:
    """log1p of recency, frequency and non-negative monetary, standardised."""
    raw = rfm.select(
        "CustomerID",
        F.log1p(F.col("recency_days").cast("double")).alias("_fr"),
        F.log1p(F.col("frequency").cast("double")).alias("_ff"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_fm"),
    )
    # Means and deviations are scalar subqueries over the same input, which
    # the optimizer merges into one aggregate.
    def standardised(c: str) -> Column:
        mu = raw.agg(F.avg(c)).scalar()
        sd = raw.agg(F.stddev_pop(c)).scalar()
        return F.when(sd > 0, (F.col(c) - mu) / sd).otherwise(F.lit(0.0)).alias(c)

    return raw.select("CustomerID", *[standardised(c) for c in FEATURES])


def _nearest(centroids: list[tuple[int, list[float]]]) -> Column:
    """Index of the closest centroid (ties to the lowest index)."""
    best = None
    best_d = None
    for idx, center in centroids:
        d = sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, center))
        if best is None:
            best, best_d = F.lit(idx), d
        else:
            better = d < best_d
            best = F.when(better, F.lit(idx)).otherwise(best)
            best_d = F.when(better, d).otherwise(best_d)
    return best


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means with Spark ML, then Lloyd rounds until assignments are stable.

    Spark ML's k-means stops on a tolerance; the extra rounds (centroids of
    at most ``k`` rows brought to the driver) run until no customer moves,
    so every customer ends nearest to the mean of its own segment.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_dir(features.sparkSession)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="_v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="segment", maxIter=50, tol=1e-6).fit(vec)
    assigned = model.transform(vec).drop("_v").checkpoint(eager=True)
    seen: set[tuple] = set()
    while True:
        cents = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        centroids = sorted((int(r["segment"]), [float(r[c]) for c in FEATURES]) for r in cents)
        state = tuple((i, *center) for i, center in centroids)
        if state in seen:
            raise RuntimeError("k-means moves customers back and forth between equally near segments")
        seen.add(state)
        moved = assigned.withColumn("_new", _nearest(centroids)).checkpoint(eager=True)
        changes = moved.where(F.col("_new") != F.col("segment")).limit(1).count()
        assigned = moved.drop("segment").withColumnRenamed("_new", "segment")
        if changes == 0:
            break
    return assigned.select("CustomerID", F.col("segment").cast("int"))


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five customer segments by log-scaled, standardised recency, frequency and value."""
    rfm = customer_rfm_from(Warehouse(spark, root).fact_sales_current())
    return kmeans_segments(rfm_features(rfm), k)


# ----------------------------------------------------------------- forecast


def weekly_trend_forecast(
    weekly: DataFrame, key: str, last_week: Column, window_weeks: int | Column = 26, horizon: int = 8, half_life: float | None = None
) -> DataFrame:
    """Least-squares trend per key over the last ``window_weeks`` weeks, projected ahead.

    A week weighs half as much as one that is ``half_life`` weeks younger; without
    it, all weigh the same.  ``weekly`` has (key, week, units) for weeks with sales
    only.  Weeks with no sales count as zero without being materialised: the sums
    over the weeks' ages need no rows, and only those with units need the sales.
    Forecasts are floored at zero.
    """
    n = F.lit(window_weeks).cast("int")
    weight = lambda age: F.pow(F.lit(0.5 ** (1 / half_life) if half_life else 1.0), age)
    x = -F.datediff(last_week, F.col("week")) / 7  # 0 in the last week
    y = weight(-x) * F.col("units")
    inside = weekly.where((x <= 0) & (x > -n))
    sums = inside.groupBy(key).agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    ages = F.sequence(F.lit(0), F.col("weeks") - 1)
    over = lambda power: F.aggregate(ages, F.lit(0.0), lambda total, age: total + weight(age) * F.pow(-age, F.lit(power)))
    sums = sums.withColumn("weeks", n).withColumns({"s": over(0), "sx": over(1), "sxx": over(2)})
    slope = F.try_divide(F.expr("s * sxy - sx * sy"), F.expr("s * sxx - sx * sx"))
    fitted = sums.withColumn("trend_per_week", F.coalesce(slope, F.lit(0.0))).withColumn(
        "level", F.expr("(sy - trend_per_week * sx) / s")
    ).withColumn("avg_weekly_units", F.expr("sy / s"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        key,
        F.date_add(last_week, F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("trend_per_week") * F.col("horizon")).alias(
            "forecast_units"
        ),
        "avg_weekly_units",
        "trend_per_week",
    )


def product_demand_forecast(spark: SparkSession, root: str, half_life: float = 13, horizon: int = 8) -> DataFrame:
    """Weekly units per active product for the next ``horizon`` weeks.

    Trained on all full weeks (weeks start on Monday), of which recent ones weigh
    more; unfinished first and last weeks are left out, as they would bend every
    trend.  Active products that were never sold get a zero forecast,
    and discontinued products get none.
    """
    wh = Warehouse(spark, root)
    fact = wh.fact_sales_current()
    weekly = fact.groupBy("ProductID", F.date_trunc("week", "OrderDate").cast("date").alias("week")).agg(
        F.sum("Quantity").alias("units")
    )
    last_week = fact.agg(
        F.date_sub(F.date_trunc("week", F.date_add(F.max("OrderDate"), 1)).cast("date"), 7)
    ).scalar()
    first_week = fact.agg(F.date_trunc("week", F.date_add(F.min("OrderDate"), 6)).cast("date")).scalar()
    weeks = (F.datediff(last_week, first_week) / 7 + 1).cast("int")
    # Active products enter with a zero-unit row, so unsold ones get a zero
    # forecast; the zero adds nothing to the sums of sold products.
    active = wh.raw_products().where(
        F.col("ProductID").isNotNull() & ~F.coalesce(F.col("Discontinued"), F.lit(False))
    ).select("ProductID").distinct()
    unsold = active.select("ProductID", last_week.alias("week"), F.lit(0).cast("long").alias("units"))
    inside = weekly.join(active, "ProductID", "left_semi").unionByName(unsold)
    return weekly_trend_forecast(inside, "ProductID", last_week, weeks, horizon, half_life)


# -------------------------------------------------------------------- churn

CHURN_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "orders_last_90", "versions"]


def churn_features(orders: DataFrame, history: DataFrame, reference: Column) -> DataFrame:
    """Per-customer features from orders strictly before ``reference``."""
    before = orders.where(F.col("OrderDate") < reference)
    per_customer = before.groupBy("CustomerID").agg(
        F.datediff(reference, F.max("OrderDate")).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.log1p(F.greatest(F.sum("net").cast("double"), F.lit(0.0))).alias("monetary"),
        F.datediff(reference, F.min("OrderDate")).cast("double").alias("tenure_days"),
        F.count(F.when(F.col("OrderDate") >= F.date_sub(reference, 90), 1)).cast("double").alias("orders_last_90"),
    )
    known = history.where(F.col("EffectiveFrom") < reference)
    versions = known.groupBy("CustomerID").agg(F.count(F.lit(1)).cast("double").alias("versions"))
    return per_customer.join(versions, "CustomerID", "left").fillna(0.0, subset=["versions"])


def customer_churn_propensity(spark: SparkSession, root: str, horizon_days: int = 90) -> DataFrame:
    """Probability that each buying customer places no order in the next 90 days.

    A logistic regression is trained on the state ``horizon_days`` before the
    latest order date (label: no order in the following ``horizon_days``)
    and applied to the state on the day after the latest order.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    wh = Warehouse(spark, root)
    fact = wh.fact_sales_current()
    orders = fact.groupBy("OrderID").agg(
        F.any_value("CustomerID").alias("CustomerID"),
        F.any_value("OrderDate").alias("OrderDate"),
        F.sum("LineAmount").alias("net"),
    )
    # Both fits and the scores read the orders several times, so they are totalled once.
    checkpoint_dir(spark)
    orders = orders.checkpoint()
    history = C.scd2_customer_history(spark, root)
    score_day = day_after_latest_order(orders)
    cutoff = F.date_sub(score_day, horizon_days)
    train = churn_features(orders, history, cutoff)
    later = orders.where((F.col("OrderDate") >= cutoff) & (F.col("OrderDate") < score_day)).select("CustomerID").distinct()
    labelled = train.join(later.withColumn("_active", F.lit(1)), "CustomerID", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    )
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    vec = assembler.transform(labelled)
    scale_model = scaler.fit(vec)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(
        scale_model.transform(vec)
    )
    current = churn_features(orders, history, score_day)
    scored = model.transform(scale_model.transform(assembler.transform(current)))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "CustomerID",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("orders"),
        F.col("tenure_days").cast("int").alias("tenure_days"),
    )


# ----------------------------------------------------------------- baskets


def product_pair_affinity(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    Products in fewer than ``min_orders`` baskets cannot be in a frequent
    pair, so baskets are first reduced to frequent products; only their
    co-occurrences are counted (with the self-join on OrderID), and
    support, confidence and lift follow from three counts per pair.
    """
    fact = Warehouse(spark, root).fact_sales_current()
    baskets = fact.select("OrderID", "ProductID").where(F.col("ProductID").isNotNull()).distinct()
    n_orders = fact.agg(F.count_distinct("OrderID").cast("double")).scalar()
    item_counts = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("ProductID"), "ProductID", "left_semi")
    a = kept.select("OrderID", F.col("ProductID").alias("product_a"))
    b = kept.select("OrderID", F.col("ProductID").alias("product_b"))
    pairs = (
        a.join(b, "OrderID")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
    na = frequent.select(F.col("ProductID").alias("product_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("ProductID").alias("product_b"), F.col("n").alias("n_b"))
    joined = pairs.join(na, "product_a").join(nb, "product_b")
    support = F.col("pair_orders") / n_orders
    return joined.select(
        "product_a",
        "product_b",
        F.col("pair_orders").cast("long"),
        support.alias("support"),
        (F.col("pair_orders") / F.col("n_a")).alias("confidence_a_b"),
        (F.col("pair_orders") / F.col("n_b")).alias("confidence_b_a"),
        (support / ((F.col("n_a") / n_orders) * (F.col("n_b") / n_orders))).alias("lift"),
    )
