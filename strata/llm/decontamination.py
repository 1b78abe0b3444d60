"""Benchmark decontamination by latent semantic retrieval.

1. Benchmark texts are cut into passages of at most ``PASSAGE`` words and put
   into blocks.  Words weigh by their rarity in the whole corpus.
2. Each block's TF-IDF matrix gets a randomised singular value decomposition
   in a task of its own, which maps words to a few latent directions.  The
   space is fitted to the passages that must be told apart, not to the corpus,
   whose languages and topics would take up the first directions.
3. Overlapping windows of every document are mapped into that space and
   compared with the block's passages by cosine.
4. Where a window comes close, the longest common subsequence of words decides:
   a share of ``VERBATIM`` proves a copy.  From ``PARAPHRASE`` on, the answer
   must be there as well: the given one, or else the passage's last quarter.
   Words that any text is full of do not count, unless a passage has hardly any
   others; then nearly all its words must be there.

What a task holds of a benchmark is one block, so its size is bounded.
In scripts without spaces, every two neighbouring characters count as a word.

Benchmark texts of fewer than ``SHORTEST`` words are found where all their words
and marks follow each other, and the answer, if one is given, stands at most
``PASSAGE`` words and marks away.  So a text of one common word, given without
its answer, is found in many documents.  Every task holds a hash and the answer
of each short text.  Null and blank texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import hash_words, shingles, slices

PASSAGE, SHORTEST = 64, 8
#: Passages of a block at most, and the latent directions kept for them: none is lost.
RANK = 256
#: Words from one window to the next; a window is twice as long.
STRIDE = 16
COSINE, COVERAGE = 0.35, 0.3
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.65, 0.7
#: A word is common if it makes up more than this share of the corpus; a passage is
#: compared by its other words if it has so many, and else must share ``NEARLY_ALL``.
COMMON, TELLING, NEARLY_ALL = 1 / 500, 4, 0.95


@dataclass
class Block:
    """The passages of one block and the space they span."""

    items: np.ndarray
    lengths: list[int]
    plain: list[bool]  # all words are common
    passages: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray
    directions: np.ndarray
    latent: np.ndarray


def _words(texts: pa.Array) -> list[np.ndarray]:
    """The words of each text, less a last character that the word before it holds as well."""
    words, first, *_ = hash_words(texts, 2)
    single = hash_words(texts, 1)[0]
    return [words[a : b - 1] if b - a > 1 and words[b - 2] != single[b - 2] else words[a:b] for a, b in zip(first, first[1:])]


def _passages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, words, answer): the hashed words of every passage of the benchmark."""
    for batch in rows:
        out = []
        for item, own, answer in zip(batch["item"].to_pylist(), _words(batch["text"]), _words(batch["answer"])):
            if len(own) < SHORTEST:
                continue
            for part in np.array_split(own, -(-len(own) // PASSAGE)):
                out.append((item, part.tobytes(), (answer if len(answer) else part[-(len(part) // 4) :]).tobytes()))
        columns = list(zip(*out)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
            names=["item", "words", "answer"],
        )


def _short(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, length, key, answer) of the benchmark texts that are too short for passages."""
    for batch in rows:
        size = np.array([len(w) for w in _words(batch["text"])], int)
        few = batch.take(pa.array(np.flatnonzero((size > 0) & (size < SHORTEST))))
        words, first, *_ = hash_words(few["text"], 1, marks=True)
        answers, answer_first, *_ = hash_words(few["answer"], 1, marks=True)
        own = [words[a:b] for a, b in zip(first, first[1:])]
        keys = [int(shingles(w, np.array([0, len(w)]), len(w))[0].view(np.int64)[0]) for w in own]
        given = [answers[a:b].tobytes() for a, b in zip(answer_first, answer_first[1:])]
        yield pa.RecordBatch.from_arrays(
            [few["item"], pa.array(map(len, own), pa.int32()), pa.array(keys, pa.int64()), pa.array(given, pa.binary())],
            names=["item", "length", "key", "answer"],
        )


def _search_short(shared):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in slices(batch, 1):
                words, first, *_ = hash_words(part[1], 1, marks=True)
                found = set()
                for length, items in shared.value.items():
                    grams, begin = shingles(words, first, length)
                    grams = grams.view(np.int64)
                    hits = np.flatnonzero(np.isin(grams, np.fromiter(items, np.int64)))
                    texts = np.searchsorted(begin, hits, side="right") - 1
                    for gram, k, at in zip(grams[hits].tolist(), texts.tolist(), (hits - begin[texts] + first[texts]).tolist()):
                        for item, answer in items[gram]:
                            if (k, item) in found:
                                continue
                            reach = PASSAGE + len(answer) // 8
                            before = words[max(first[k], at - reach) : at].tobytes()
                            after = words[at + length : min(first[k + 1], at + length + reach)].tobytes()
                            if answer in before or answer in after:
                                found.add((k, item))
                if found:
                    texts, items = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part[0].take(pa.array(texts)), pa.array(items, pa.int64()), pa.array(np.ones(len(items)))],
                        names=["id", "item", "share"],
                    )

    return batches


def _occurrences(shared):
    """(word, n): how often the words of the benchmark occur in the corpus; word null counts all words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        found, total = np.zeros(len(terms), np.int64), 0
        for batch in rows:
            for part in slices(batch, 0):
                words = hash_words(part[0], 2)[0]
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                found += np.bincount(at[terms[at] == words], minlength=len(terms))
                total += len(words)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*terms[seen].view(np.int64).tolist(), None], pa.int64()), pa.array([*found[seen].tolist(), total], pa.int64())],
            names=["word", "n"],
        )

    return batches


def _decompose(table: pa.Table) -> pa.Table:
    """(word, direction): the latent directions of a block's words, scaled by their rarity."""
    table = table.sort_by([("passage", "ascending"), ("word", "ascending")])
    passage, word, weight = (table[c].to_numpy() for c in ("passage", "word", "weight"))
    words, column = np.unique(word, return_inverse=True)
    starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    by_word = np.argsort(column, kind="stable")
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passage))))[by_word]
    word_starts = np.searchsorted(column[by_word], np.arange(len(words)))
    times = lambda x: np.add.reduceat(x[column] * weight[:, None], starts)
    transposed = lambda y: np.add.reduceat(y[row] * weight[by_word][:, None], word_starts)
    width = min(len(starts), len(words), RANK + 16)
    sketch = times(np.random.default_rng(3).normal(size=(len(words), width)))
    sketch = times(transposed(np.linalg.qr(sketch)[0]))
    directions = np.linalg.svd(transposed(np.linalg.qr(sketch)[0]), full_matrices=False)[0][:, :RANK]
    return pa.table({"word": words, "direction": [d.astype(np.float32).tobytes() for d in directions]})


def common_subsequence(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, 64 or more places at a time."""
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    row = full
    for word in other.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def _search(shared):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Block = shared.value
        norm = np.linalg.norm(block.latent, axis=1)
        for batch in rows:
            for part in slices(batch, 1):
                words, first, *_ = hash_words(part[1], 2)
                if not len(words):
                    continue
                at = np.minimum(np.searchsorted(block.words, words), len(block.words) - 1)
                known = np.flatnonzero(block.words[at] == words)
                # Steps of STRIDE words; none goes over the border of a text.
                steps = -(-np.diff(first) // STRIDE)
                begin = np.append(0, np.cumsum(steps))
                text = np.searchsorted(first, known, side="right") - 1
                step = begin[text] + (known - first[text]) // STRIDE
                held, starts, counts = np.unique(step, return_index=True, return_counts=True)
                latent = np.zeros((begin[-1] + 1, block.directions.shape[1]), np.float32)
                for k in range(counts.max(initial=0)):  # at most STRIDE words each
                    more = counts > k
                    latent[held[more]] += block.directions[at[known[starts[more] + k]]]
                border = np.zeros(begin[-1] + 1, bool)
                border[begin] = True
                filled = np.zeros(begin[-1] + 1, bool)
                filled[held] = True
                places = np.flatnonzero(filled[:-1] | filled[1:] & ~border[1:])
                window = latent[places] + np.where(border[places + 1, None], 0, latent[places + 1])
                dot = window @ block.latent.T
                size = np.linalg.norm(window, axis=1)
                near = (dot >= COSINE * size[:, None] * norm) & (dot >= COVERAGE * norm**2)
                found: dict[tuple[int, int], float] = {}
                for at_place, p in zip(*np.nonzero(near)):
                    w = places[at_place]
                    k = int(np.searchsorted(begin, w, side="right")) - 1
                    passage, length = block.passages[p], block.lengths[p]
                    start = first[k] + (w - begin[k]) * STRIDE
                    around = words[max(first[k], start - length) : min(first[k + 1], start + 2 * STRIDE + length)]
                    share = common_subsequence(passage, around) / len(passage)
                    answer = block.answers[p]
                    if share >= (NEARLY_ALL if block.plain[p] else VERBATIM) or (
                        share >= PARAPHRASE
                        and not block.plain[p]
                        and common_subsequence(answer, around) >= ANSWER * len(answer)
                    ):
                        key = k, int(block.items[p])
                        found[key] = max(share, found.get(key, 0))
                if found:
                    rows_, items = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part[0].take(pa.array(rows_)), pa.array(items, pa.int64()), pa.array(found.values(), pa.float64())],
                        names=["id", "item", "share"],
                    )

    return batches


def _block(passages: DataFrame, texts: DataFrame) -> Block | None:
    """Fit the space of one block of passages."""
    spark = passages.sparkSession
    held = passages.orderBy("item", "words").toArrow()  # at most RANK rows of PASSAGE words
    own = [np.frombuffer(w, np.uint64) for w in held["words"].to_pylist()]
    terms = np.unique(np.concatenate(own))
    counted = texts.mapInArrow(_occurrences(spark.sparkContext.broadcast(terms)), "word long, n long")
    summed = counted.groupBy("word").agg(F.sum("n").alias("n")).toArrow()  # at most a row per word of the block
    counts = dict(zip(summed["word"].to_pylist(), summed["n"].to_pylist()))
    total = counts.pop(None, 0)
    rarity = np.array([np.log((1 + total) / (1 + counts.get(w, 0))) for w in terms.view(np.int64).tolist()])
    common = terms[rarity < -np.log(COMMON)]
    telling = [w[~np.isin(w, common)] for w in own]
    plain = [len(t) < TELLING for t in telling]
    compared = [w if p else t for w, t, p in zip(own, telling, plain)]
    # The search looks at the compared words only, so most of a text costs it nothing.
    used = np.isin(terms, np.concatenate(compared))
    terms, rarity = terms[used], rarity[used]
    places = [np.searchsorted(terms, w[np.isin(w, terms)]) for w in own]
    entries = pa.table(
        {
            "passage": np.repeat(np.arange(len(own)), [len(w) for w in places]),
            "word": np.concatenate(places),
            "weight": rarity[np.concatenate(places)],
        }
    )
    fitted = spark.createDataFrame(entries).groupBy().applyInArrow(_decompose, "word long, direction binary").toArrow()
    directions = np.zeros((len(terms), len(fitted["direction"][0].as_py()) // 4), np.float32)
    directions[fitted["word"].to_numpy()] = np.frombuffer(b"".join(fitted["direction"].to_pylist()), np.float32).reshape(
        len(fitted), -1
    )
    directions *= rarity[:, None].astype(np.float32)
    latent = np.stack([directions[p].sum(axis=0) for p in places])
    answers = [np.frombuffer(a, np.uint64) for a in held["answer"].to_pylist()]
    answers = [t if len(t := a[~np.isin(a, common)]) else a for a in answers]
    return Block(held["item"].to_numpy(), [len(w) for w in own], plain, compared, answers, terms, directions, latent)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", answer: str | None = None
) -> DataFrame:
    """(id, item, share) for every document that holds a benchmark text.

    ``share`` is the largest share of a passage's words found in order.
    ``answer`` names a column of the benchmark, if it has one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    questions = benchmark.select(
        F.col(f"`{item}`").cast("long").alias("item"),
        F.col("text"),
        (F.col(f"`{answer}`") if answer else F.lit(None)).cast("string").alias("answer"),
    ).where("item is not null")
    passages = stored(questions.mapInArrow(_passages, "item long, words binary, answer binary").distinct(), "benchmark-passages")
    place = F.xxhash64("item", "words", "answer")
    blocks = -(-passages.count() // RANK)
    while blocks > 1 and passages.groupBy(F.pmod(place, F.lit(blocks))).count().agg(F.max("count")).first()[0] > RANK:
        blocks += 1 + blocks // 16
    found = spark.createDataFrame([], "id long, item long, share double")
    short: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
    for row in questions.mapInArrow(_short, "item long, length int, key long, answer binary").distinct().toArrow().to_pylist():
        short.setdefault(row["length"], {}).setdefault(row["key"], []).append((row["item"], row["answer"]))
    if short:
        found = found.union(docs.mapInArrow(_search_short(spark.sparkContext.broadcast(short)), "id long, item long, share double"))
    for k in range(blocks):
        own = passages.where(F.pmod(place, F.lit(blocks)) == k)
        if own.isEmpty():
            continue
        block = spark.sparkContext.broadcast(_block(own, docs.select("text")))
        found = found.union(docs.mapInArrow(_search(block), "id long, item long, share double"))
    return found.groupBy(F.col("id").alias(id), F.col("item").alias(item)).agg(F.max("share").alias("share"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark text; rows without an id stay."""
    found = contaminated(docs, benchmark, id, text).select(F.col(f"`{id}`").alias("_found")).distinct()
    return docs.join(found, F.col(f"`{id}`") == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a text of the benchmark, with the item and the share found."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
