import re
from collections import Counter

from strata.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)


def test_measurements_equal_a_plain_count(spark):
    texts = [
        None, "", " \n\t", "one", "a b c a b c", "a a a a", "x\ny\nx\n\n y\nx", "é中   😀 #|<", "a b c d a b c\x0bd a",
        "w " * 5000 + "end", "\n".join(["same line of words"] * 40), " ".join(map(str, range(3000))),
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r)[1:] for r in q.ledger(docs).select("doc_id", *[f"measures.{c}" for c in columns]).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean, "a"), (2, "short", "b"), (3, clean + " ###" * 9, "c"), (4, "same again " * 40, "d"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    kept = q.filter_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [rows[0]]
    report = {r["without"]: r.gained for r in q.ablations(q.ledger(docs), "v1").collect()}
    for rule in q.POLICIES["v1"]:
        others = q.mask_of([r for r in q.POLICIES["v1"] if r != rule])
        without = q.ledger(docs).where(f"failures & {others} = 0").count()
        assert report[rule] == without - 1
    assert report[None] == 0


def test_empty_table(spark):
    assert q.filter_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
