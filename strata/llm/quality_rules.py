"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores one bit per
failed rule beside the measurements, so that a policy (a named, versioned set
of rules) is a bit mask applied later without reading the texts again, and an
ablation ("what would we keep without this rule?") is an aggregate over the
few bit patterns that occur.

Everything runs as built-in SQL functions inside the scan: no shuffle, and so
no task that depends on how documents are distributed over sources or copies.

Words are runs of characters other than U+0020 and U+0009 to U+000D.  A null
text counts as a text without words.  Columns of the input that the ledger
does not name are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> condition on the measurements under which a document fails.
#: A rule's bit is its place in this list: append new rules, never reorder.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 12 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "exclamations": "10 * n_exclamations > n_words",
}

#: Policy version -> the rules it enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations",
)


def mask_of(rules: Sequence[str]) -> int:
    """The bit mask of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _repeated(sorted_grams: str, bits: str) -> str:
    """Ascending word positions of the windows that occur at least twice.

    ``sorted_grams`` holds one number per window: its hash, with the low
    ``bits`` bits replaced by its position.  Equal windows are neighbours.
    """
    near = "shiftright(get({0}, i {1} 1) ^ x, {2}) = 0"
    before, after = (near.format(sorted_grams, sign, bits) for sign in "-+")
    found = f"filter({sorted_grams}, (x, i) -> {before} or {after})"
    return f"sort_array(transform({found}, x -> x & (shiftleft(1L, {bits}) - 1)))"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, a struct of long counts, to every document.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the same text, the first find included.
    ``n_dup_lines`` counts the lines with a word that equal an earlier line.
    """
    taken = set(docs.columns)
    own = {}
    for name in ("text", "words", "lines", "codes", "bits", "grams", "again"):
        own[name] = f"_{name}"
        while own[name] in taken:
            own[name] = "_" + own[name]
    t, words, lines, codes, bits, grams, again = own.values()
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(F.col(t), F.lit(WHITE))
    none = F.array().cast("array<string>")
    out = docs.withColumn(t, body)
    out = out.withColumn(words, F.when(trimmed == "", none).otherwise(F.split(trimmed, WHITE_RUN)))
    out = out.withColumn(lines, F.filter(F.split(F.col(t), "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != ""))
    out = out.withColumn(codes, F.transform(words, lambda w: F.xxhash64(w)))
    out = out.withColumn(bits, F.length(F.bin(F.size(words).cast("long"))))
    out = out.withColumn(
        grams,
        F.expr(
            f"sort_array(transform(slice({codes}, 1, greatest(size({codes}) - 2, 0)), (x, i) -> "
            f"shiftleft(shiftright(xxhash64(x, {codes}[i + 1], {codes}[i + 2]), {bits}), {bits}) | cast(i as bigint)))"
        ),
    )
    out = out.withColumn(again, F.expr(_repeated(grams, bits)))
    covered = F.expr(
        f"if(size({again}) = 0, 0L, aggregate(transform({again}, (p, i) -> "
        f"if(i = 0, 3L, least(3L, p - {again}[i - 1]))), 0L, (a, b) -> a + b))"
    )
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.char_length(t) - F.char_length(F.regexp_replace(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        (F.char_length(t) - F.char_length(F.replace(F.col(t), F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    # A generator keeps later filters on the measures above it; pushed below, they
    # would be rewritten in terms of the text and evaluated once per word.
    return out.withColumn("measures", F.explode(F.array(measures))).drop(*own.values())


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures`` and ``failures`` (one bit per failed rule) to every document."""
    bits = [
        F.when(F.expr(_on_measures(rule)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, rule in enumerate(RULES.values())
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, text).withColumn("failures", failures)


def _on_measures(rule: str) -> str:
    return " ".join(f"measures.{w}" if w in MEASUREMENTS else w for w in rule.replace("(", "( ").split())


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What a policy keeps as a whole, and what it would keep without each rule.

    Returns (``without``, ``kept``, ``gained``); ``without`` is null for the
    whole policy.  The ledger is first counted per bit pattern, so the rules
    are compared over a handful of rows.
    """
    rules = POLICIES[policy]
    whole = mask_of(rules)
    patterns = rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    cases = F.array(
        F.struct(F.lit(None).cast("string").alias("without"), F.lit(whole).cast("long").alias("mask")),
        *[F.struct(F.lit(r).alias("without"), F.lit(whole & ~mask_of([r])).cast("long").alias("mask")) for r in rules],
    )
    kept = lambda mask: F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(mask) == 0, F.col("n"))), F.lit(0))
    return (
        patterns.select("failures", "n", F.inline(cases))
        .groupBy("without")
        .agg(kept(F.col("mask")).alias("kept"), kept(F.lit(whole).cast("long")).alias("_all"))
        .select("without", "kept", (F.col("kept") - F.col("_all")).alias("gained"))
    )


def filter_documents(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns only."""
    return ledger(docs, text).where(passes(policy)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of every document with the verdict of the newest policy."""
    rows = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select(
        "doc_id",
        *[f"measures.{m}" for m in MEASUREMENTS],
        "failures",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
    )
