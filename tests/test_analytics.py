"""Analytic jobs checked against brute force, stated error bounds or held-out accuracy."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from strata.plans import analytics as A
from strata.plans.warehouse import Warehouse


def test_kmeans_assignments_are_stable(spark):
    rng = random.Random(1)
    rows = [(f"c{i}", rng.gauss(c, 0.3), rng.gauss(-c, 0.3), rng.gauss(c / 2, 0.3)) for i in range(300) for c in [rng.choice([0, 3, 6])]]
    feats = spark.createDataFrame(rows, "CustomerID string, _fr double, _ff double, _fm double")
    seg = {r["CustomerID"]: r["segment"] for r in A.kmeans_segments(feats, k=5).collect()}
    points = {r[0]: np.array(r[1:]) for r in rows}
    members = defaultdict(list)
    for cid, s in seg.items():
        members[s].append(points[cid])
    centroids = {s: np.mean(v, axis=0) for s, v in members.items()}
    for cid, s in seg.items():
        own = np.sum((points[cid] - centroids[s]) ** 2)
        assert all(own <= np.sum((points[cid] - c) ** 2) + 1e-9 for c in centroids.values())
    assert set(seg.values()) <= set(range(5))


def test_rfm_features_are_standardised(spark):
    rfm = spark.createDataFrame(
        [("a", 1, 1, -5.0), ("b", 10, 3, 100.0), ("c", 30, 9, 2000.0), ("d", 5, 1, 0.0)],
        "CustomerID string, recency_days int, frequency long, monetary double",
    )
    out = A.rfm_features(rfm).toPandas()
    for c in A.FEATURES:
        assert abs(out[c].mean()) < 1e-9
        assert abs(out[c].std(ddof=0) - 1) < 1e-9


def test_trend_forecast_matches_least_squares(spark):
    last = dt.date(2024, 6, 24)  # a Monday
    weeks = 8
    rng = random.Random(2)
    rows = []
    truth = {}
    for p in range(3):
        series = [0.0] * weeks
        for w in range(weeks):
            if rng.random() < 0.7:  # some weeks have no sales at all
                series[w] = float(rng.randint(1, 30))
                rows.append((p, last - dt.timedelta(days=7 * (weeks - 1 - w)), int(series[w])))
        truth[p] = np.polyfit(np.arange(weeks), np.array(series), 1)
    weekly = spark.createDataFrame(rows, "ProductID long, week date, units long")
    out = A.weekly_trend_forecast(weekly, "ProductID", F.lit(last), window_weeks=weeks, horizon=3).collect()
    for r in out:
        slope, intercept = truth[r["ProductID"]]
        expect = max(0.0, intercept + slope * (weeks - 1 + r["horizon"]))
        assert math.isclose(r["forecast_units"], expect, abs_tol=1e-9)
        assert math.isclose(r["trend_per_week"], slope, abs_tol=1e-9)
        assert r["week_start"] == last + dt.timedelta(days=7 * r["horizon"])


def test_demand_forecast_uses_all_full_weeks(spark, sf_small):
    fact = Warehouse(spark, sf_small).fact_sales_current().select("ProductID", "OrderDate", "Quantity").toPandas()
    days = [d.date() if hasattr(d, "date") else d for d in fact["OrderDate"]]
    monday = lambda d: d - dt.timedelta(days=d.weekday())
    first, last = monday(min(days) + dt.timedelta(days=6)), monday(max(days) + dt.timedelta(days=1)) - dt.timedelta(days=7)
    weeks = (last - first).days // 7 + 1
    series = defaultdict(lambda: np.zeros(weeks))
    for product, day, units in zip(fact["ProductID"], days, fact["Quantity"]):
        if 0 <= (at := (monday(day) - first).days // 7) < weeks:
            series[product][at] += units
    weight = 0.5 ** (np.arange(weeks)[::-1] / 13)
    for r in A.product_demand_forecast(spark, sf_small).collect():
        slope, level = np.polyfit(np.arange(weeks), series[r["ProductID"]], 1, w=np.sqrt(weight))
        assert math.isclose(r["forecast_units"], max(0.0, level + slope * (weeks - 1 + r["horizon"])), abs_tol=1e-6)


def test_pair_affinity_matches_brute_force(spark, sf_small):
    out = {(r["product_a"], r["product_b"]): r for r in A.product_pair_affinity(spark, sf_small, min_orders=3).collect()}
    fact = Warehouse(spark, sf_small).fact_sales_current().select("OrderID", "ProductID").collect()
    baskets = defaultdict(set)
    for r in fact:
        baskets[r["OrderID"]].add(r["ProductID"])
    n = len(baskets)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    expect = {k: v for k, v in pairs.items() if v >= 3}
    assert set(out) == set(expect)
    for (a, b), r in out.items():
        assert r["pair_orders"] == expect[(a, b)]
        assert math.isclose(r["lift"], (expect[(a, b)] / n) / ((single[a] / n) * (single[b] / n)))
        assert math.isclose(r["confidence_a_b"], expect[(a, b)] / single[a])


def test_sketches_stay_within_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fact = Warehouse(spark, root).fact_sales_current()
    exact = {r["month"]: r["n"] for r in fact.groupBy(F.trunc("OrderDate", "month").alias("month")).agg(F.count_distinct("CustomerID").alias("n")).collect()}
    for r in A.approx_distinct_customers_by_month(spark, root).collect():
        assert abs(r["customers_approx"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    amounts = defaultdict(list)
    for r in fact.where(F.col("LineAmount").isNotNull()).select(F.trunc("OrderDate", "month").alias("m"), "LineAmount").collect():
        amounts[r["m"]].append(r["LineAmount"])
    for r in A.approx_line_amount_percentiles(spark, root).collect():
        values = sorted(amounts[r["month"]])
        n = len(values)
        assert r["lines"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n or hi + 0.01 * n >= q * n
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= 0.01 * n
    counts = Counter(r["ProductID"] for r in fact.select("ProductID").collect())
    total = sum(counts.values())
    got = {r["ProductID"]: r["lines_estimate"] for r in A.approx_product_heavy_hitters(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(e - counts[p]) <= 0.001 * total for p, e in got.items())


def test_identity_clusters_follow_shared_phones_and_company_postcodes(spark):
    # Made-up customers: 1-2 share a phone (formatted differently), 2-3 share
    # company and postcode, 4 has a too-short phone, 5 stands alone.
    rows = [
        ("1", "Acme", "0150", "(555) 123-4567"),
        ("2", "ACME AS", "9999", "555.123.4567"),
        ("3", "acme as", "9999", None),
        ("4", "Solo", "", "12-34"),
        ("5", "Other", "1000", "999 888 7777"),
        ("6", "", "1000", "12"),
    ]
    current = spark.createDataFrame(rows, "CustomerID string, CompanyName string, PostalCode string, Phone string")
    from strata.operators.graph import components

    got = {r["CustomerID"]: (r["component"], r["component_size"]) for r in components(current.select("CustomerID"), A.identity_memberships(current), "CustomerID").collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1), "6": ("6", 1)}


def test_churn_model_beats_chance_on_held_out_customers(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = os.path.join(data_dir, "sf0.01")
    scored = A.customer_churn_propensity(spark, root)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    # Held-out check: features at 180 days before the end, labels from the
    # following 90 days, evaluated on customers the model never saw.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    fact = Warehouse(spark, root).fact_sales_current()
    orders = fact.groupBy("OrderID").agg(F.any_value("CustomerID").alias("CustomerID"), F.any_value("OrderDate").alias("OrderDate"), F.sum("LineAmount").alias("net"))
    end = fact.agg(F.max("OrderDate")).first()[0]
    ref = F.lit(end - dt.timedelta(days=180))
    hist = spark.createDataFrame([], "CustomerID string, EffectiveFrom date")
    feats = A.churn_features(orders, hist, ref)
    later = orders.where((F.col("OrderDate") >= ref) & (F.col("OrderDate") < F.date_add(ref, 90))).select("CustomerID").distinct().withColumn("_a", F.lit(1))
    data = feats.join(later, "CustomerID", "left").withColumn("label", F.when(F.col("_a").isNull(), 1.0).otherwise(0.0))
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    vec = VectorAssembler(inputCols=A.CHURN_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(vec.transform(train))
    model = LogisticRegression(regParam=0.01).fit(scaler.transform(vec.transform(train)))
    auc = BinaryClassificationEvaluator().evaluate(model.transform(scaler.transform(vec.transform(test))))
    assert auc > 0.6
