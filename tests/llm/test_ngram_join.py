import itertools
import random

import pytest

from strata.llm import ngram_join


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root, links = {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)

    def top(i):
        return i if root[i] == i else top(root[i])

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and len(a & b) >= 0.8 * len(a | b):
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((top(i), top(j)))
            root[high] = low
    return {i: (top(i), links[i]) for i, _ in rows}


def documents():
    pick, rows = random.Random(3), [(0, None), (1, ""), (2, "two words"), (3, "two words"), (4, " \n")]
    for group in range(12):
        words = [f"w{pick.randrange(5000)}" for _ in range(120)]
        for copy in range(group):
            changed = list(words)
            for _ in range(copy % 5):
                changed[pick.randrange(120)] = f"new{pick.random()}"
            rows.append((len(rows), " ".join(changed)))
    return rows


@pytest.mark.parametrize("block", [3, 512])
def test_classes_and_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    rows = documents()
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == brute_force(rows)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (7, "other words here", "c"), (None, text, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rep string")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.rep) for r in kept.collect()) == [(0, "d"), (3, "b"), (7, "c")]


def test_lone_pairs_at_the_threshold_are_found_beside_many_easy_ones(spark):
    pick, rows = random.Random(8), []
    for _ in range(600):  # 89 of 111 shingles are common: a similarity of 0.802
        words = [f"w{pick.randrange(10**6)}" for _ in range(104)]
        rows += [words, words[:93] + [f"v{pick.randrange(10**6)}" for _ in range(11)]]
    same = [f"w{pick.randrange(10**6)}" for _ in range(300)]
    rows += [[*same, f"end{k}"] for k in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    found = ngram_join.near_duplicates(docs).where("doc_id < 1200 and n_links = 1").count() // 2
    assert found >= 0.985 * 600


def test_rows_that_repeat_an_id_with_other_texts(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(1, a), (1, b), (2, b + " end"), (3, a + " end"), (4, a)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 1, 2)]


def test_half_similar_texts_of_one_template_form_no_group(spark):
    pick = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    rows = [(i, " ".join([*base, *(f"own{i}-{k}" for k in range(75))])) for i in range(300)]
    rows.append((300, rows[7][1] + " end"))
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = ngram_join._classes(docs.withColumnRenamed("doc_id", "id"), 5)[1]
    units = ngram_join._meetings(classes, 0.8).groupBy("unit", "trie").count()
    assert units.where("trie < 0").count() <= 1 and units.agg({"count": "max"}).first()[0] < 100
    linked = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).where("n_links > 0").collect()}
    assert linked == {7: (7, 1), 300: (7, 1)}


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_partitioning_changes_nothing(spark, parts):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    assert {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()} == brute_force(rows)
