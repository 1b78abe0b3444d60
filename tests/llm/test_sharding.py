from collections import defaultdict

from strata.llm import sharding


def shards_of(df, shards):
    held = defaultdict(list)
    for row in sharding.shard(df, shards).collect():
        held[row.shard].append(row)
    return held


def test_bytes_are_near_equal_with_a_hot_text(spark):
    rows = [(i, "the same text" if i % 3 == 0 else "x" * (i % 50)) for i in range(3000)]
    held = shards_of(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    assert sorted(held) == list(range(7))
    sizes = [sum(r.size for r in rows) for rows in held.values()]
    assert max(sizes) - min(sizes) <= 2 * 58
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in held.values())
    assert sorted(r.doc_id for rows in held.values() for r in rows) == list(range(3000))
    # Copies of a text lie side by side, so only shards next to each other share them.
    hot = sorted(k for k, rows in held.items() if any(r.text == "the same text" for r in rows))
    assert hot == list(range(hot[0], hot[-1] + 1)) and len(hot) < 7


def test_odd_rows(spark):
    rows = [(None, None, 1), (None, "a", 2), (None, "a", 2), (1, "", 3)]
    held = shards_of(spark.createDataFrame(rows, "doc_id long, text string, size int"), 24)
    assert sorted(r.size for rows in held.values() for r in rows) == [8, 8, 9, 9]
    assert not shards_of(spark.createDataFrame([], "doc_id long, text string"), 3)
    assert len(shards_of(spark.createDataFrame(rows, "doc_id long, text string, key int"), 1)[0]) == 4
