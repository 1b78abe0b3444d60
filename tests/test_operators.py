"""Operators checked against brute-force versions on small hand-built rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.convert import try_date, try_decimal
from strata.operators.graph import components
from strata.operators.numbering import row_number_global, running_by_key
from strata.operators.ranking import top_k, top_k_per_group


@settings(max_examples=8, deadline=None)
@given(
    keys=st.lists(st.tuples(st.sampled_from(["1", "10", "2", "b", "A", "é", ""]), st.integers(0, 5)), min_size=0, max_size=60),
    parts=st.integers(1, 7),
)
def test_row_number_global_is_gap_free_and_ordered(spark, keys, parts):
    df = spark.createDataFrame(keys, "k string, v int").repartition(parts)
    out = row_number_global(df, ["k", "v"], "n", partitions=parts).collect()
    numbers = sorted(r["n"] for r in out)
    assert numbers == list(range(1, len(keys) + 1))
    by_n = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["n"])]
    assert by_n == sorted(keys, key=lambda kv: (kv[0].encode("utf-8"), kv[1]))


def test_running_by_key_matches_brute_force(spark):
    rng = random.Random(3)
    # One hot key holding most rows, spread over several range partitions.
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 9)}", i, Decimal(rng.randint(-500, 500)) / 100) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, pos int, amount decimal(10,2)")
    out = running_by_key(
        df, ["key"], ["pos"], {"total": "amount"}, seq_name="seq", previous={"prev_pos": "pos"}, partitions=6
    ).collect()
    expect = {}
    groups = defaultdict(list)
    for key, pos, amount in rows:
        groups[key].append((pos, amount))
    for key, items in groups.items():
        total, prev = Decimal(0), None
        for seq, (pos, amount) in enumerate(sorted(items), start=1):
            total += amount
            expect[(key, pos)] = (total, seq, prev)
            prev = pos
    got = {(r["key"], r["pos"]): (r["total"], r["seq"], r["prev_pos"]) for r in out}
    assert got == expect


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 5, salt_col="id", buckets=4).collect()
    expect = set()
    for g in {"a", "b", None}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        expect |= {(g, rank, r[1]) for rank, r in enumerate(members, start=1)}
    assert {(r["g"], r["rank"], r["id"]) for r in got} == expect


def test_top_k_overall(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "id int, s int")
    got = [(r["rank"], r["id"]) for r in top_k(df, [F.col("s").desc(), F.col("id").asc()], 4).collect()]
    assert sorted(got) == [(1, 6), (2, 13), (3, 20), (4, 27)]


def test_components_match_union_find(spark):
    rng = random.Random(11)
    ids = [f"c{i}" for i in range(60)]
    links = [(rng.choice(ids), f"a{rng.randint(0, 40)}") for _ in range(70)]
    # A long chain: components must follow links transitively.
    links += [(f"c{i}", f"chain{i}") for i in range(20)] + [(f"c{i + 1}", f"chain{i}") for i in range(20)]
    records = spark.createDataFrame([(i,) for i in ids], "id string")
    memberships = spark.createDataFrame(links, "id string, attr string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in components(records, memberships, "id").collect()}

    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = defaultdict(list)
    for i, a in links:
        by_attr[a].append(i)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    expect = {}
    for members in groups.values():
        for m in members:
            expect[m] = (min(members), len(members))
    assert got == expect


SNAPSHOTS = [
    # (date, id, name, city) -- made-up customers
    (dt.date(2024, 1, 1), "1", "Ana", "Oslo"),
    (dt.date(2024, 1, 1), "2", "Bo", "Lund"),
    (dt.date(2024, 1, 1), "3", None, "Graz"),
    (dt.date(2024, 2, 1), "1", "Ana", "Bergen"),
    (dt.date(2024, 2, 1), "3", None, "Graz"),
    (dt.date(2024, 2, 1), "4", "Di", "Rome"),
    (dt.date(2024, 3, 1), "1", "ana", "Bergen"),
    (dt.date(2024, 3, 1), "2", "Bo", "Lund"),
    (dt.date(2024, 3, 1), "3", "Cy", "Graz"),
]
END = dt.date(9999, 12, 31)


def _snapshots(spark, rows=SNAPSHOTS):
    return spark.createDataFrame(rows, "snapshot_date date, id string, name string, city string")


@pytest.mark.parametrize("n", [0, 1, 5])
def test_row_number_global_small_inputs(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "v int")
    assert sorted(r["n"] for r in row_number_global(df, ["v"], "n").collect()) == list(range(1, n + 1))


def test_row_number_global_splits_a_heavily_tied_key(spark):
    # A third of the rows share one sort key; they must not share one partition.
    rows = [("same", i) for i in range(300)] + [(f"k{i:03d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = row_number_global(df, ["k"], "n", partitions=6)
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 901))
    from strata.operators import numbering

    pinned = numbering.ranged(df.withColumn("_t", F.xxhash64("k", "v")), ["k", "_t"], partitions=6)
    per_part = pinned.groupBy(numbering._PID).count().collect()
    assert max(r["count"] for r in per_part) < 300


def test_operators_accept_empty_inputs(spark):
    empty = spark.createDataFrame([], "key string, pos int, amount decimal(10,2)")
    out = running_by_key(empty, ["key"], ["pos"], {"total": "amount"}, seq_name="seq", previous={"prev": "pos"})
    assert out.count() == 0
    records = spark.createDataFrame([("a",), ("b",)], "id string")
    no_links = spark.createDataFrame([], "id string, attr string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in components(records, no_links, "id").collect()}
    assert got == {"a": ("a", 1), "b": ("b", 1)}


def test_running_by_key_handles_null_keys(spark):
    rows = [(None, i, Decimal(1)) for i in range(50)] + [("x", i, Decimal(2)) for i in range(50)]
    df = spark.createDataFrame(rows, "key string, pos int, amount decimal(10,2)")
    out = running_by_key(df, ["key"], ["pos"], {"total": "amount"}, seq_name="seq", partitions=5).collect()
    for r in out:
        step = Decimal(1) if r["key"] is None else Decimal(2)
        assert r["seq"] == r["pos"] + 1 and r["total"] == step * (r["pos"] + 1)


def test_text_ending_in_a_newline_is_no_date_or_number(spark):
    rows = spark.createDataFrame([("20240305\n", "12.5\n"), ("20240305", "12.5")], "d string, n string")
    got = rows.select(try_date("d").alias("d"), try_decimal("n").alias("n")).collect()
    assert got[0].d is None and got[0].n is None
    assert str(got[1].d) == "2024-03-05" and str(got[1].n) == "12.50"


def test_components_of_a_long_chain(spark):
    links = [(i, f"link{k}") for i in range(300) for k in (i, i + 1)]
    memberships = spark.createDataFrame(links, "id long, attr string")
    got = components(spark.range(300), memberships, "id").select("component").distinct().collect()
    assert [r.component for r in got] == [0]


def test_distinct_rows_by_key_keeps_what_distinct_rows_keeps(spark):
    from strata.operators.cleaning import distinct_rows, distinct_rows_by_key

    rows = [(1, "a", None), (1, "a", None), (1, "A ", None), (1, "a", 2.5), (2, "a", None), (2, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "id long, name string, price double")
    for case_blind in (False, True):
        expected = distinct_rows(df, case_blind).collect()
        assert sorted(distinct_rows_by_key(df, "id", case_blind).collect(), key=str) == sorted(expected, key=str)
