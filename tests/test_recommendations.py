"""Recommendations equal a scoring of all candidates, and later purchases bear them out."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.plans.recommendations import product_recommendations, recommend
from strata.plans.warehouse import Warehouse


def all_scored(bought, catalog, count, prior):
    pairs = set(bought)
    buyers = Counter(p for _, p in pairs)
    category = {p: catalog.get(p, (None, False))[0] for p in buyers}
    usual = Counter(category[p] for _, p in pairs)
    own = defaultdict(Counter)
    for c, p in pairs:
        own[c][category[p]] += 1
    best = {}
    for c, tastes in own.items():
        n = tastes.total()
        score = lambda p: buyers[p] * (tastes[category[p]] * len(pairs) / usual[category[p]] + prior) / (n + prior)
        open_ = [p for p in buyers if (c, p) not in pairs and not catalog.get(p, (None, False))[1]]
        best[c] = sorted((round(score(p), 9) for p in open_), reverse=True)[:count]
    return best


def test_equals_a_scoring_of_all_candidates(spark):
    pick = random.Random(3)
    catalog = {p: (pick.choice([1, 2, 3, None]), pick.random() < 0.2) for p in range(40)}
    bought = [(f"c{pick.randint(1, 12)}", min(int(pick.expovariate(0.1)), 44)) for _ in range(150)]
    bought += [("all", p) for p in range(45)] + [("most", p) for p in range(3, 45)]
    rows = [(p, *row) for p, row in catalog.items()]
    found = recommend(
        spark.createDataFrame(bought, "CustomerID string, ProductID long"),
        spark.createDataFrame(rows, "ProductID long, category long, discontinued boolean"),
        count=5,
    ).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.CustomerID, r.rank)):
        got[r.CustomerID].append(round(r.score, 9))
        assert r.rank == len(got[r.CustomerID])
        assert (r.CustomerID, r.ProductID) not in bought and not catalog.get(r.ProductID, (None, False))[1]
    assert len({(r.CustomerID, r.ProductID) for r in found}) == len(found)
    assert got == {c: scores for c, scores in all_scored(bought, catalog, 5, 20.0).items() if scores}


def test_recommended_products_are_bought_more_often(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = product_recommendations(spark, root).select("CustomerID", "ProductID")
    sales = Warehouse(spark, root).fact_sales_current().select("CustomerID", "ProductID", "OrderDate").checkpoint()
    until = F.date_sub(sales.agg(F.max("OrderDate")).scalar(), 29)
    before = sales.where(F.col("OrderDate") < until)
    later = sales.where(F.col("OrderDate") >= until).select("CustomerID", "ProductID").distinct()
    new = later.join(before, ["CustomerID", "ProductID"], "left_anti").count()
    customers, products = before.select("CustomerID").distinct().count(), before.select("ProductID").distinct().count()
    hits = found.join(later, ["CustomerID", "ProductID"]).count() / found.count()
    assert hits > 20 * new / (customers * products)
