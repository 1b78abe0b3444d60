import random

from strata.llm import line_dedup
from strata.llm.storage import stored


def without_repeats(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        old, new = text.split("\n"), []
        for line in old:
            words = set(line.split())
            if words:
                hit = any(len(words & s) >= 0.8 * len(words | s) for s in seen)
                seen.append(words)
                if hit:
                    continue
            new.append(line)
        if len(new) == len(old) or "".join(new).strip():
            out[i] = "\n".join(new)
    return out


def test_equals_comparison_with_every_earlier_line(spark):
    pick = random.Random(4)
    lines = [[f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(pick.choice([1, 2, 4, 6, 10, 40, 150]))] for _ in range(60)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(pick.randint(1, 6)):
            line = list(pick.choice(lines))
            for _ in range(pick.choice([0, 0, 1, 2, 6])):
                line[pick.randrange(len(line))] = f"new{pick.randrange(300)}"
            text.append(" ".join(line))
        rows.append((i, "\n".join(text)))
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(rows)


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(None, line, 1, "p"), (1, None, None, "q"), (2, "", 0, "r"), (3, f"{line}\nrest", 32, "s"), (4, f"{line}\n \nnew", 33, "t"), (5, line, 27, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, lines string")
    got = line_dedup.remove_repeated_lines(docs).select(*docs.columns).collect()
    assert sorted(tuple(r)[1:] for r in got if r.doc_id is None) == [(line, 1, "p")]
    assert {r.doc_id: (r.text, r.n_chars) for r in got if r.doc_id} == {
        1: (None, None), 2: ("", 0), 3: (f"{line}\nrest", 32), 4: (" \nnew", 5)
    }
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def test_members_of_a_large_group_of_similar_lines(spark):
    # Every line shares 18 of its 20 words with the first one, but only 16 or so with each other.
    pick = random.Random(9)
    base = [f"w{k}" for k in range(20)]
    lines = [base] + [[f"new{i}-{k}" if k in places else w for k, w in enumerate(base)] for i in range(300) for places in [pick.sample(range(20), 2)]]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(rows) == {0: rows[0][1]}


def test_pairs_grow_with_the_lines_of_a_group_and_not_with_their_square(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        table = stored(df, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    # Every line shares 19 of its 20 words with the first one, and 18 with most others.
    lines = [[f"new{i}" if i and k == i % 20 else f"w{k}" for k in range(20)] for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.remove_repeated_lines(docs).collect()] == [0]
    assert max(sizes) <= 400 * 5  # five prefix words each


def test_scripts_without_spaces(spark):
    rows = [(1, "今天天气很好我们去公园散步吧"), (2, "今天天气很好我们去公园散步吧"), (3, "明天可能会下雨所以带上雨伞"), (4, "今天天气很好我们去公园散步吧！")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as n_removed")
    got = line_dedup.remove_repeated_lines(docs)
    assert sorted((r.doc_id, r.n_removed) for r in got.collect()) == [(1, 0), (3, 0)]
