"""Secrets in texts: long strings, sorted by a random forest.

Every run of at least ``SHORTEST`` key characters is a candidate, however many
of them a word holds; a run such as ``name=value`` is cut behind its equals signs.
Most candidates are long words, addresses, check sums or identifiers.  A forest
trained on labelled findings tells them from secrets by

* length, and the share of digits and capitals;
* transitions between kinds of characters, and between vowels and consonants;
* dictionary coverage: the share of the string made of words that the corpus uses;
* neighbouring words that announce a secret, or another long string;
* the path of the text, as tests and examples hold no real secrets.

Scanning is built of SQL functions and Spark's own forest.  A null text has no
candidates; a null path counts as an unremarkable one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

SHORTEST = 16
#: A word of the dictionary occurs at least so often in the corpus.
DICTIONARY_USES = 20
#: At most so many labelled findings train the forest.
LABELLED = 20_000

WHITE_RUN = r"[\x20\x09-\x0D]+"
#: A part of a run, up to its equals signs, that ends at least ``SHORTEST`` characters into the run.
KEY = r"[A-Za-z0-9+/_\-.~]++=*+(?<=[A-Za-z0-9+/=_\-.~]{%d})" % SHORTEST
#: Characters before a later candidate of a word that count as its neighbourhood.
NEAR = 40
ANNOUNCES = r"(?i)(token|secret|passw|pwd|credential|bearer|auth|api|private|access|key)"
EXPLAINS = r"(?i)(commit|sha\d|md5|hash|sum|digest|uuid|guid|revision|version|build|id\b)"
HARMLESS_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
FEATURES = (
    "length", "digits", "capitals", "transitions", "vowel_changes", "coverage",
    "announced", "assigned", "explained", "harmless_path", "placeholder",
)


def candidates(texts: DataFrame) -> DataFrame:
    """(id, path, place, found, before) for the long strings of (id, path, text) rows."""
    words = texts.select("id", "path", F.split("text", WHITE_RUN).alias("words"))
    near = F.expr(
        f"filter(transform(words, (w, i) -> if(length(w) >= {SHORTEST}, struct(i as place, w as word, "
        "concat_ws(' ', get(words, i - 3), get(words, i - 2), get(words, i - 1)) as before), null)), x -> x is not null)"
    )
    held = words.select("id", "path", F.explode(near).alias("at")).select(
        "id", "path", "at.place", "at.before", F.regexp_extract_all("at.word", F.lit(KEY), F.lit(0)).alias("strings"), F.split("at.word", KEY).alias("gaps")
    )
    each = F.expr(
        "transform(strings, (s, i) -> struct(s as found, "
        f"if(i = 0, concat_ws(' ', before, gaps[0]), right(concat(strings[i - 1], gaps[i]), {NEAR})) as before))"
    )
    return held.select("id", "path", "place", F.explode(each).alias("one")).select("id", "path", "place", "one.found", "one.before")


def dictionary(texts: DataFrame) -> DataFrame:
    """(word) of the letters-only words, in lower case, that the texts use often."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    used = words.where("length(word) between 3 and 40").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return used.where(F.col("n") >= DICTIONARY_USES).select("word")


def _share(pattern: str) -> Column:
    return F.regexp_count("found", F.lit(pattern)) / F.length("found")


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the features of every candidate."""
    strings = found.select("found").distinct()
    runs = strings.select("found", F.explode(F.expr(r"regexp_extract_all(lower(found), '[a-z]{3,}', 0)")).alias("word"))
    covered = runs.join(words, "word").groupBy("found").agg(F.sum(F.length("word")).alias("covered"))
    flag = lambda column, pattern: F.coalesce(F.col(column), F.lit("")).rlike(pattern).cast("double")
    features = {
        "length": F.length("found").cast("double"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "transitions": _share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "vowel_changes": _share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "coverage": F.coalesce("covered", F.lit(0)) / F.length("found"),
        "announced": flag("before", ANNOUNCES),
        "assigned": flag("before", "[=:][^A-Za-z0-9]*$"),
        "explained": flag("before", EXPLAINS),
        "harmless_path": flag("path", HARMLESS_PATH),
        "placeholder": flag("found", r"(?i)(.)\1{5,}|your|example|changeme"),
    }
    return found.join(covered, "found", "left").withColumns(features).drop("covered")


def train(findings: DataFrame, words: DataFrame) -> PipelineModel:
    """Fit a forest to (id, path, text, is_secret) rows that hold one candidate each.

    Of more than ``LABELLED`` rows, those with the smallest hashed ids are taken.
    """
    chosen = findings.orderBy(F.xxhash64("id"), "id").limit(LABELLED)
    rows = described(candidates(chosen), words).join(chosen.select("id", F.col("is_secret").cast("double").alias("label")), "id")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=5, labelCol="label", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(stored(rows, "findings"))


def scan(texts: DataFrame, model: PipelineModel, words: DataFrame) -> DataFrame:
    """The secrets in (id, path, text) rows: (id, place, secret_sha256, preview, probability).

    ``place`` counts the words of the text from 0.  The secret itself does not
    leave the scan; its digest finds other copies of it.
    """
    scored = model.transform(described(stored(candidates(texts), "candidates"), words))
    return scored.where("prediction = 1").select(
        "id",
        F.col("place").cast("long"),
        F.sha2("found", 256).alias("secret_sha256"),
        F.concat(F.left("found", F.lit(4)), F.lit("...")).alias("preview"),
        vector_to_array("probability")[1].alias("probability"),
    )
