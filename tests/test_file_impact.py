"""The impact of a file equals the difference to a fact rebuilt without it."""

import random
from collections import Counter

from pyspark.sql import functions as F

from strata.plans.file_impact import landed_file_impact
from strata.plans.warehouse import Warehouse
from tests.oracle import rows_of_spark
from tests.test_incremental import ORDERS, _order, _ts, _write_landing


def without_each_file(spark, root, folder):
    """What the current fact loses and gains without each file, from its own copy of the tables."""
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("order_headers", "order_lines")}
    landed = Counter(r.source_file for t in tables.values() for r in t.select("source_file").collect())
    fact = Counter(rows_of_spark(Warehouse(spark, root).fact_sales_current()))
    revenue = lambda rows: sum(n * (row[8] or 0) for row, n in rows.items())
    found = set()
    for place, file in enumerate(sorted(landed)):
        for name, table in tables.items():
            table.where(F.col("source_file") != file).write.parquet(f"{folder}/{place}/{name}.parquet")
        other = Counter(rows_of_spark(Warehouse(spark, f"{folder}/{place}").fact_sales_current()))
        lost, gained = fact - other, other - fact
        found.add((file, landed[file], lost.total(), gained.total(), revenue(other) - revenue(fact)))
    return found


def test_equals_a_fact_rebuilt_without_each_file(spark, tmp_path):
    # Made-up versions of three orders, several of them equal, tied or in the files of the order lines.
    pick = random.Random(5)
    made_up = []
    for _ in range(24):
        landed = _ts(pick.randint(1, 9))
        order = _order(pick.randint(1, 3), pick.choice("78"), "2024-03-01", None, pick.choice(["1.00", "2.00"]), landed)
        made_up.append(order | {"source_file": pick.choice(["a.csv", "b.csv", "lines/2024-03-02.csv", "lines/2024-03-03.csv"])})
    for name, orders in {"few": ORDERS, "versions": made_up, "one": made_up[:3]}.items():
        (tmp_path / name).mkdir()
        root = _write_landing(str(tmp_path / name), orders)
        got = {tuple(r) for r in landed_file_impact(spark, root).collect()}
        assert got == without_each_file(spark, root, str(tmp_path / name / "without")), name
