import random

import numpy as np

from strata.llm import decontamination


def test_copies_and_paraphrases_are_found_and_clean_texts_stay(spark):
    pick = random.Random(6)
    words = lambda n: [f"w{int(pick.paretovariate(0.25)) % 20000}" for _ in range(n)]
    items = [(i, words(pick.randint(30, 60))) for i in range(40)]
    rows, planted = [(900, None), (901, ""), (None, " ".join(items[0][1]))], set()
    for i in range(120):
        text = words(pick.randint(5, 400))
        if i % 3 == 0:
            item, copy = pick.choice(items)
            copy = list(copy)
            if i % 2:  # a paraphrase: words changed, the end as it was
                for _ in range(len(copy) // 10):
                    copy[pick.randrange(3 * len(copy) // 4)] = "changed"
            at = pick.randint(0, len(text))
            text[at:at] = copy
            planted.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    more = [(100, None), (101, "too short"), (None, "no id " * 10)]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), *more], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark)
    found = {(r.doc_id, r.item_id): r.share for r in found.collect()}
    assert set(found) == planted | {(None, 0)}, {k: v for k, v in found.items() if k not in planted}
    kept = {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in planted}
    assert decontamination.contaminated(docs, benchmark.where("false")).count() == 0


def test_common_subsequence():
    pick = random.Random(2)
    for _ in range(200):
        a, b = ([pick.randrange(6) for _ in range(pick.randint(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for k, y in enumerate(b):
                row.append(last[k] + 1 if x == y else max(row[-1], last[k + 1]))
        assert decontamination.common_subsequence(np.array(a), np.array(b)) == row[-1]


def test_short_passages_beside_many_long_ones_are_found(spark):
    pick = random.Random(9)
    items = [[f"rare{i}x{k}" for k in range(60 if i >= 300 else 8)] for i in range(1500)]
    other = [word for words in items[300:] for word in words]
    docs = [(i, " ".join([*pick.choices(other, k=40), *items[i], *pick.choices(other, k=40)])) for i in range(300)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(300)}


def test_short_texts_and_scripts_without_spaces_are_found(spark):
    items = [(1, "What is 2+2?", "4"), (2, "Name the red planet.", None), (3, "水的化学式是什么？", None), (4, "ประเทศไทยมีเมืองหลวงชื่ออะไร", None), (5, "谁写的？", None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    rows = [
        (1, 'He asked "What is 2+2?" and she said: "4".', {1}),
        (2, "What is 2+2? Nobody knew.", set()),
        (3, "Q:Name the red planet. A:Mars", {2}),
        (4, "Name the planet that is red.", set()),
        (5, "问题：水的化学式是什么？答案是H2O。", {3}),
        (6, "水是生命之源，化学是一门科学。", set()),
        (7, "คำถามประเทศไทยมีเมืองหลวงชื่ออะไรคำตอบคือกรุงเทพ", {4}),
        (8, "这本书是谁写的？我不知道。", {5}),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark, answer="answer").collect()}
    assert found == {(i, item) for i, _, held in rows for item in held}
