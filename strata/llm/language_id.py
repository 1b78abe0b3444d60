"""Language identification with a bit-sliced Bloom filter of character n-grams.

Training takes about ``SAMPLE`` documents of each language.  An n-gram belongs to
every language in which it is at least half as frequent as in its best one.  All
languages share one filter: each of its slots holds a bit per language, so the
slots of an n-gram, combined by AND, tell at once all languages that contain it.

A text's n-grams are looked up and counted per language.  From each count goes
what the filter reports by mistake, which the share of its set bits tells.  The
language with the highest count wins, and the score is its share of all counts.

Case does not matter, and all that is not a letter counts as a space.  A text
that is null or has no letter is ``und`` with score 0.  If no n-gram is known or
counts are equal, the language with more training documents wins, then the first
by name.  Without any labelled document, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import mix, slices

#: Single letters tell scripts apart, longer n-grams the languages of a script.
LENGTHS = (1, 3, 4)
#: Expected number of documents of a language that the filter learns from.
SAMPLE = 1_000
#: Frequency that an n-gram needs in a language, as a share of its highest one.
TYPICAL = 0.5
#: Slots of the filter (two to this power), and how many of them an n-gram has.
SLOT_BITS, HASHES = 20, 3
#: Characters that are looked up together.
TOGETHER = 1 << 20

UNKNOWN = "und"


@dataclass
class Model:
    """Languages, and for every 64 of them an array of slots."""

    languages: list[str]
    slots: np.ndarray

    def mistakes(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that the filter takes for its own."""
        bits = [(self.slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1) for k in range(len(self.languages))]
        return np.array([b.mean() for b in bits]) ** HASHES


@cache
def _letters() -> np.ndarray:
    """Whether each character is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, hash) of all n-grams that start at a letter or just before one."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    chars = np.frombuffer(" ".join(lowered).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(lowered), dtype=np.int32), [len(t) + 1 for t in lowered])
    letter = np.append(_letters()[chars], False)
    chars = np.where(letter[:-1], chars, 32).astype(np.uint64)
    for start in range(0, len(chars), TOGETHER):
        for n in LENGTHS:
            at = np.arange(start, min(start + TOGETHER, len(chars) - n + 1))
            near = letter[at] | letter[at + 1] if n > 1 else letter[at]
            at = at[near & (owner[at] == owner[at + n - 1])]
            hashes = np.full(len(at), n, np.uint64)
            for k in range(n):
                hashes = hashes * np.uint64(0x110000) + chars[at + k]
            yield owner[at], mix(hashes)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, n) for the texts of each slice."""
    for batch in batches:
        for part in slices(batch, 1):
            langs = part["lang"].dictionary_encode()
            codes = langs.indices.to_numpy()
            for owner, hashes in _ngrams(part["text"]):
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    found, n = np.unique(hashes[codes[owner] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                        names=["lang", "ngram", "n"],
                    )


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Learn the languages of the documents whose language is known."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(id).alias("id"))
    known = known.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents")).orderBy(F.desc("documents"), "lang").collect()
    languages = [r.lang for r in sizes]
    of_language = F.create_map(*[F.lit(x) for r in sizes for x in r]).cast("map<string,long>")
    chosen = known.where(F.pmod(F.xxhash64("id"), of_language[F.col("lang")]) < SAMPLE)
    counted = chosen.select("lang", "text").mapInArrow(_counted, "lang string, ngram long, n long")
    counted = stored(counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "language-ngrams")

    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    often = counted.join(totals, "lang").select("lang", "ngram", (F.col("n") / F.col("total")).alias("often"))
    most = often.groupBy("ngram").agg(F.max("often").alias("most"))
    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    slots = [F.shiftrightunsigned("ngram", SLOT_BITS * k).bitwiseAND((1 << SLOT_BITS) - 1) for k in range(HASHES)]
    filled = (
        often.join(most, "ngram")
        .where(F.col("often") >= TYPICAL * F.col("most"))
        .select((number / 64).cast("int").alias("word"), F.expr("1L").alias("one"), (number % 64).cast("int").alias("bit"), F.explode(F.array(*slots)).alias("slot"))
        .groupBy("word", "slot")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
        .toArrow()  # at most one row per slot and 64 languages
    )
    table = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    table[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return Model(languages, table)


def identify(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every document."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.mistakes()))
    mask = np.uint64((1 << SLOT_BITS) - 1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mistakes = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, 1):
                n = part.num_rows
                counts, total = np.zeros((len(model.languages), n)), np.zeros(n)
                for owner, hashes in _ngrams(part[1]):
                    total += np.bincount(owner, minlength=n)
                    places = [(hashes >> np.uint64(SLOT_BITS * k)) & mask for k in range(HASHES)]
                    for word, slots in enumerate(model.slots):
                        found = slots[places[0]]
                        for place in places[1:]:
                            found &= slots[place]
                        for k in range(64 * word, min(64 * word + 64, len(model.languages))):
                            has = (found >> np.uint64(k % 64)) & np.uint64(1)
                            counts[k] += np.bincount(owner, has, minlength=n)
                counts = np.maximum(counts - total * mistakes[:, None], 0) / (1 - mistakes[:, None])
                sums = counts.sum(axis=0)
                best = np.where(total > 0, counts.argmax(axis=0), -1) if len(counts) else np.full(n, -1)
                score = np.divide(counts.max(axis=0, initial=0), sums, out=np.zeros(n), where=sums > 0)
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(names[best], pa.string()), pa.array(score)], names=[id, "lang_pred", "score"]
                )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text)).mapInArrow(task, f"`{id}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that the model has not seen.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
