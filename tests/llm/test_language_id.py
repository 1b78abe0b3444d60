import random

from strata.llm import language_id

# Made-up languages: each has syllables of its own beside common ones.
SYLLABLES = {
    "aa": ["ka", "to", "ri", "men", "sol"],
    "bb": ["zu", "gra", "pel", "men", "sol"],
    "cc": ["жу", "гра", "пел", "мен", "сол"],
}


def sentence(pick, lang, words):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_texts(spark):
    pick = random.Random(2)
    rows = [(i, lang, sentence(pick, lang, pick.choice([4, 30]))) for i, lang in enumerate(pick.choices(list(SYLLABLES), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.train(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert len(found) == 400
    assert sum(found[i].lang_pred == lang for i, lang, _ in rows[200:]) >= 195
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark):
    pick = random.Random(3)
    long = sentence(pick, "bb", 300_000)
    rows = [(1, "aa", sentence(pick, "aa", 50), "x"), (2, "bb", long, "x"), (3, None, None, "x"), (4, "aa", "", "x"), (5, None, "12 + 3!", "x")]
    rows += [(6, None, "ŵŵŵŵ", "x"), (7, None, "Tokari riri tosol", "x"), (7, None, "Tokari riri tosol", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    found = [tuple(r) for r in language_id.identify(docs, language_id.train(docs)).orderBy("doc_id").collect()]
    assert [r[1] for r in found] == ["aa", "bb", "und", "und", "und", "aa", "aa", "aa"]
    assert [r[2] for r in found][2:6] == [0, 0, 0, 0]
    nothing = docs.where("false")
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(nothing)).collect()} == {"und"}


def test_many_languages_share_the_filter(spark):
    # Each of 70 made-up languages has three letters of its own.
    rows = [(k, f"l{k:02}", " ".join(chr(0x4E00 + 3 * k + i % 3) * 3 for i in range(40))) for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: lang for k, lang, _ in rows}
