"""Removal of repeated lines by an exact set-similarity join.

A line is removed when an earlier line of the corpus (by document id, then
place) has a word set of Jaccard similarity 0.8 or more with it.

1. Words are ordered by rarity: those that make up a large share of the text by
   their counts, after all others.  At most ``FREQUENT`` words can hold such a
   share, so the table of counts that every task gets has a fixed size limit.
2. A line's prefix is so many of its rarest words that two similar lines must
   share one.  Lines meet on these words only.
3. Among the lines of a prefix word, each finds the earliest one that it may be
   similar to: lengths, positions of the shared word, and parity bits of the
   word sets rule out most others.  So a large group of similar lines gives a
   pair per line, not one for every two lines.
4. The words of these pairs are compared.  Only lines that are similar to none
   of the lines found are joined with all others that they may be similar to.

Exact repeats need no pairs: only the first line of each word set is joined.

A script without spaces counts every two neighbouring characters as a word.  A
line without words is never removed, and a null or blank text has no lines.
Rows that repeat a document id share their line numbers: a line that stays in
one of them stays in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import stored
from strata.llm.words import hash_words, mix, slices

SIMILARITY = 0.8
#: Words ordered by their counts; each makes up more than this fraction of the text.
FREQUENT = 1 << 20
#: Words that are counted together in a task before their counts are passed on.
COUNTED = 4 << 20
#: Fixed number of marks that tell a scan which lines to fetch.
MARKS = 1 << 20
#: Lines under prefix words that are searched together.
SEARCHED = 1 << 18

#: Bits that number the frequent words; as many are left for the lines of texts read together.
PLACE_BITS = 20

_ONE = np.uint64(1)


class Lines:
    """The distinct words of the lines of some texts, each line's in the order of ``rarity``."""

    def __init__(self, texts: pa.Array, rarity: Callable[[np.ndarray], np.ndarray] = lambda words: words):
        words, first, starts, _ = hash_words(texts, 2)
        breaks = np.flatnonzero(np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode(), np.uint8) == 10)
        document = np.repeat(np.arange(len(texts)), np.diff(first))
        before = np.searchsorted(breaks, starts)
        row = before + document  # a text border ends a line as well
        keys, bits = rarity(words), int(row[-1]).bit_length() if len(row) else 0
        if 0 < bits <= PLACE_BITS:  # one number holds both the line and the place of the word
            order = np.argsort(row.astype(np.uint64) << np.uint64(64 - bits) | keys >> np.uint64(bits))
        else:
            order = np.lexsort((keys, row))
        words, row, document, before = (x[order] for x in (words, row, document, before))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
        self.words, row, document, before = (x[fresh] for x in (words, row, document, before))
        new = np.ones(len(row), bool)
        new[1:] = row[1:] != row[:-1]
        self.start = np.flatnonzero(new)
        self.length = np.diff(np.append(self.start, len(row)))
        self.document = document[new]
        text_start = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)))
        self.line = before[new] - np.searchsorted(breaks, text_start)[self.document]

    def __len__(self) -> int:
        return len(self.start)

    def sets(self) -> np.ndarray:
        """A hash of each line's set of words."""
        return mix(np.add.reduceat(mix(self.words + _ONE), self.start) + self.length.astype(np.uint64))


def _counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): how often a word stands in texts counted together, if more than once."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["word", "n"])

    for batch in rows:
        for part in slices(batch, 0):
            held.append(hash_words(part[0], 2)[0])
            size += len(held[-1])
            if size >= COUNTED:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


def _rarity(frequent: np.ndarray, places: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Numbers that order words: by hash, and the frequent words after all others by their places."""

    def keys(words: np.ndarray) -> np.ndarray:
        out = words >> _ONE
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            found = frequent[at] == words
            out[found] = _ONE << np.uint64(63) | places[at[found]] << np.uint64(63 - PLACE_BITS)
        return out

    return keys


def _prefixes(shared, similarity: float):
    """Every line with its prefix words and what the filters need."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = _rarity(*shared.value)
        for batch in rows:
            for part in slices(batch, 1):
                lines = Lines(part[1], rarity)
                if not len(lines):
                    continue
                sets = lines.sets()
                ids = part[0].to_numpy(zero_copy_only=False)[lines.document]
                # Of equal lines read together, the first speaks for all.
                by_place = np.lexsort((lines.line, ids))
                first = by_place[np.unique(sets[by_place], return_index=True)[1]]
                bit = _ONE << (lines.words & np.uint64(63))
                upper = (lines.words >> np.uint64(6)) & _ONE == _ONE
                odd = [np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), lines.start)[first] for side in (upper, ~upper)]
                length = lines.length[first]
                prefix = length - np.ceil(similarity * length - 1e-9).astype(int) + 1
                end = np.cumsum(prefix)
                chosen = np.arange(end[-1]) + np.repeat(lines.start[first] - end + prefix, prefix)
                words = (lines.words[chosen] >> np.uint64(16)).view(np.int64)
                columns = {
                    "same": sets.view(np.int64)[first],
                    "id": ids[first],
                    "line": lines.line[first].astype(np.int32),
                    "n": length.astype(np.int32),
                    "odd1": odd[0].view(np.int64),
                    "odd2": odd[1].view(np.int64),
                    "words": pa.ListArray.from_arrays(np.append(0, end).astype(np.int32), words),
                }
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))

    return batches


def _earliest(similarity: float):
    """For each line under a word, the earliest line under it that may be similar."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        word, id, line, n, place, odd1, odd2 = (rows[c].to_numpy() for c in ("word", "id", "line", "n", "place", "odd1", "odd2"))
        odd1, odd2 = odd1.view(np.uint64), odd2.view(np.uint64)  # bits of signed numbers are counted without their sign
        order = np.lexsort((line, id, word))
        new = np.ones(len(order), bool)
        new[1:] = word[order][1:] != word[order][:-1]
        start = np.flatnonzero(new)
        start = np.repeat(start, np.diff(np.append(start, len(order))))
        found = np.full(len(order), -1)
        open = np.flatnonzero(~new)
        step = 0
        while len(open):
            later, earlier = order[open], order[start[open] + step]
            both = n[later] + n[earlier]
            needed = np.ceil(similarity / (1 + similarity) * both - 1e-9)
            near = np.minimum(n[later], n[earlier]) >= similarity * np.maximum(n[later], n[earlier]) - 1e-9
            near &= np.minimum(n[later] - place[later], n[earlier] - place[earlier]) >= needed
            some = np.flatnonzero(near)
            a, b = later[some], earlier[some]
            apart = np.bitwise_count(odd1[a] ^ odd1[b]).astype(int) + np.bitwise_count(odd2[a] ^ odd2[b])
            near[some] = apart <= both[some] - 2 * needed[some]
            found[open[near]] = earlier[near]
            step += 1
            open = open[~near & (open - start[open] > step)]
        later = np.flatnonzero(found >= 0)
        earlier, later = found[later], order[later]
        columns = [id[later], line[later], id[earlier], line[earlier]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "line", "id_", "line_"])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, SEARCHED
        for batch in rows:
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                table = pa.Table.from_batches(held)
                words = table["word"].to_numpy()
                whole = int(np.searchsorted(words, words[-1]))  # the last word may go on
                if whole:
                    yield search(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size -= whole
                enough = max(SEARCHED, 2 * size)
        if size:
            yield search(pa.Table.from_batches(held))

    return batches


def _marked(shared):
    """The words of the lines whose place is marked."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in slices(batch, 1):
                lines = Lines(part[1])
                ids = part[0].to_numpy(zero_copy_only=False)[lines.document] if len(lines) else np.zeros(0, np.int64)
                chosen = np.flatnonzero(shared.value[(ids * 31 + lines.line) % MARKS])
                words = [lines.words[lines.start[k] : lines.start[k] + lines.length[k]].tobytes() for k in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chosen]), pa.array(lines.line[chosen].astype(np.int32)), pa.array(words, pa.binary())],
                    names=["id", "line", "words"],
                )

    return batches


def _similar(similarity: float):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            keep = []
            for a, b in zip(batch["words"].to_pylist(), batch["earlier"].to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= similarity * (len(a) + len(b) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["line"]], names=["id", "line"]).filter(pa.array(keep, pa.bool_()))

    return batches


def first_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, line) of the lines of (id, text) rows that no earlier line is similar to."""
    spark = docs.sparkSession
    counted = docs.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-counts")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counted.where(F.col("n") * FREQUENT > total).toArrow()  # fewer than FREQUENT rows
    words, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    places = np.empty(len(words), np.uint64)
    places[np.lexsort((words, counts))] = np.arange(len(words), dtype=np.uint64)
    order = np.argsort(words)
    table = spark.sparkContext.broadcast((words[order], places[order]))

    schema = "same long, id long, line int, n int, odd1 long, odd2 long, words array<long>"
    lines = docs.mapInArrow(_prefixes(table, similarity), schema)
    lines = lines.groupBy("same").agg(F.min(F.struct("id", "line", "n", "odd1", "odd2", "words")).alias("at")).select("at.*")
    lines = stored(lines, "distinct-lines")

    def by_word(lines: DataFrame) -> DataFrame:
        return lines.select("id", "line", "n", "odd1", "odd2", F.posexplode("words").alias("place", "word"))

    postings = by_word(lines)
    near = postings.repartition("word").sortWithinPartitions("word")
    near = near.mapInArrow(_earliest(similarity), "id long, line int, id_ long, line_ int")
    near = stored(near.distinct(), "earliest-pairs")
    settled = stored(_matched(docs, near, similarity), "first-matches")

    # Lines with candidates of which the earliest are not similar need all of theirs.
    open = near.select("id", "line").distinct().join(settled, ["id", "line"], "left_anti")
    open = stored(by_word(lines.join(open, ["id", "line"], "left_semi")), "open-lines")
    earlier = postings.select(*[F.col(c).alias(f"{c}_") for c in postings.columns])
    both = F.col("n") + F.col("n_")
    needed = F.ceil(similarity / (1 + similarity) * both - 1e-9)
    pairs = open.join(
        earlier,
        (F.col("word") == F.col("word_"))
        & (F.struct("id_", "line_") < F.struct("id", "line"))
        & (F.least("n", "n_") >= similarity * F.greatest("n", "n_") - 1e-9)
        & (F.least(F.col("n") - F.col("place"), F.col("n_") - F.col("place_")) >= needed)
        & (
            F.bit_count(F.col("odd1").bitwiseXOR(F.col("odd1_"))) + F.bit_count(F.col("odd2").bitwiseXOR(F.col("odd2_")))
            <= both - 2 * needed
        ),
    )
    pairs = pairs.select("id", "line", "id_", "line_").distinct().join(near, ["id", "line", "id_", "line_"], "left_anti")
    later = settled.union(_matched(docs, stored(pairs, "other-pairs"), similarity))
    return lines.select("id", "line").join(later, ["id", "line"], "left_anti")


def _matched(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The later lines of those pairs whose word sets are similar."""
    places = pairs.select("id", "line").union(pairs.select("id_", "line_"))
    marks = places.select(F.pmod(F.col("id") * 31 + F.col("line"), F.lit(MARKS)).cast("int").alias("mark")).distinct()
    marked = np.zeros(MARKS, bool)
    marked[marks.toArrow()["mark"].to_numpy()] = True
    fetched = docs.mapInArrow(_marked(docs.sparkSession.sparkContext.broadcast(marked)), "id long, line int, words binary")
    fetched = stored(fetched.join(places.distinct(), ["id", "line"], "left_semi").dropDuplicates(["id", "line"]), "line-words")
    other = fetched.select(F.col("id").alias("id_"), F.col("line").alias("line_"), F.col("words").alias("earlier"))
    compared = pairs.join(fetched, ["id", "line"]).join(other, ["id_", "line_"]).select("id", "line", "words", "earlier")
    return compared.mapInArrow(_similar(similarity), "id long, line int").distinct()


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines; a document that loses all its words is dropped.

    Rows without an id or text are kept as they are.  A column ``n_chars``, if
    there is one, follows the new text.  Adds ``n_removed``, the number of removed
    lines, in place of a column of that name.
    """
    keyed = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    keyed = keyed.where("id is not null and text is not null")
    kept = first_lines(keyed).groupBy("id").agg(F.collect_set("line").alias("lines"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row).join(kept, F.col(f"row.`{id}`") == F.col("id"), "left")
    edited = joined.select("row", F.col(f"row.`{text}`").alias("text"), F.col(f"row.`{id}`").isNull().alias("whole"), "lines")
    schema = T.StructType([*edited.schema.fields, T.StructField("n_removed", T.LongType())])
    edited = edited.mapInArrow(_rewrite, schema).where(
        "n_removed = 0 or regexp_like(text, '[^\\\\x20\\\\x09-\\\\x0D]')"
    )
    new = {text: F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("row.n_chars"))
    columns = [c for c in docs.columns if c != "n_removed"]
    return edited.select(*[new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in columns], "n_removed")


def _rewrite(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for part in slices(batch, 1):
            texts, removed = [], []
            for text, whole, lines in zip(part["text"].to_pylist(), part["whole"].to_pylist(), part["lines"].to_pylist()):
                old = (text or "").split("\n")
                kept = set(lines or ())
                new = old if whole else [x for k, x in enumerate(old) if k in kept or not x.strip(" \t\r\x0b\f")]
                removed.append(len(old) - len(new))
                texts.append("\n".join(new) if removed[-1] else text)
            columns = [part["row"], pa.array(texts, pa.string()), part["whole"], part["lines"], pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "n_removed"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document that keeps words, with its text less the repeated lines."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_removed")
