"""Near-duplicate documents: exact Jaccard join on word shingles over an LSH forest.

1. Texts with the same set of shingles form a class.
2. Each class gets a MinHash signature.  Every trie of the forest reads it from
   another value on, round to its start, so prefixes can have any length.
3. Classes that share a long prefix are nearly equal.  Those that hang together
   over such prefixes form a group, whose pairs are verified together.
4. Prefixes are then shortened until a pair at the threshold shares one with the
   target chance.  Whether it is found does not depend on what else the corpus
   holds.  Only pairs between groups are left to verify, node by node.  A pair
   counts in the first trie where it meets.
5. Pairs are verified on their true shingles inside tasks.  A large group or node
   is cut into blocks, and every two blocks meet in a task of their own.

What leaves a task is one row per class with the number of its links, never
the pairs, so a group of any size gives no more rows than it has members.

A text with fewer words than a shingle is one shingle; a text without words,
null ones included, is similar to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import hash_words, mix, shingles, slices
from strata.operators.graph import components

WIDTH, SIMILARITY, RECALL = 5, 0.8, 0.995
#: Values of a signature, each the start of a trie or inside the shortest prefix of one.
HASHES = 108
#: Long prefixes have so many times the values of the shortest ones.
LONG = 6
#: Members and bytes of a block; a task verifies the pairs of two blocks.
BLOCK_ROWS, BLOCK_BYTES = 512, 8 << 20

_SEEDS = np.random.default_rng(11).integers(1, 2**32, (2, HASHES), np.uint32) | np.uint32(1)


def _signatures(width: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in slices(batch, 1):
                grams, begin = shingles(*hash_words(part[1])[:2], width)
                full = np.flatnonzero(np.diff(begin))
                if not len(full):
                    continue
                at = begin[full]
                short = (grams >> np.uint64(32)).astype(np.uint32)
                signature = np.empty((len(full), HASHES), np.uint32)
                for k, (a, b) in enumerate(_SEEDS.T):
                    signature[:, k] = np.minimum.reduceat(short * a + b, at)
                owner = np.repeat(np.arange(len(full)), np.diff(begin)[full])
                order = np.lexsort((grams, owner))
                grams, owner = grams[order], owner[order]
                fresh = np.ones(len(grams), bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
                kept = np.where(fresh, grams, 0)
                again = np.where(fresh, mix(grams + np.uint64(1)), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part[c].take(pa.array(full)) for c in ("id", "mark", "bytes")),
                        pa.array(np.add.reduceat(kept, at).view(np.int64)),
                        pa.array(np.add.reduceat(again, at).view(np.int64)),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    names=["id", "mark", "bytes", "set1", "set2", "signature"],
                )

    return batches


def _classes(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """(id, set1, set2) of every text with words, and one row per distinct set of shingles.

    A class is named by ``set1``.  ``id`` and ``mark`` lead to a row that holds its text.
    """
    texts = docs.select("id", "text", F.xxhash64("text").alias("mark"), F.octet_length("text").alias("bytes"))
    schema = "id long, mark long, bytes int, set1 long, set2 long, signature binary"
    signed = stored(texts.mapInArrow(_signatures(width), schema), "signatures")
    first = F.min(F.struct("id", "mark", "bytes", "signature")).alias("first")
    classes = signed.groupBy("set1", "set2").agg(first, F.count(F.lit(1)).alias("copies"))
    return signed.select("id", "set1", "set2"), stored(classes.select("set1", "set2", "copies", "first.*"), "shingle-sets")


def shortest_prefix(similarity: float) -> int:
    """The longest prefixes of which a pair of this similarity shares one with chance ``RECALL``."""
    missed = lambda length: (1 - similarity**length) ** (HASHES // length)
    return max((k for k in range(1, HASHES + 1) if missed(k) <= 1 - RECALL), default=1)


def _nodes(classes: DataFrame, apart: int, length: int) -> DataFrame:
    """The classes with their node in every trie; tries start ``apart`` values from each other.

    The upper bits of a node hold the number of its trie.
    """
    ring = F.concat("signature", "signature")
    prefix = lambda t: F.substring(ring, 4 * apart * t + 1, 4 * min(length, HASHES))
    node = lambda t: F.shiftrightunsigned(F.xxhash64(prefix(t)), 8).bitwiseOR(F.lit(t << 56).cast("long"))
    return classes.withColumn("node", F.explode(F.array(*[node(t) for t in range(HASHES // apart)])))


def _meetings(classes: DataFrame, similarity: float) -> DataFrame:
    """(unit, trie, set1, home): classes whose pairs are verified together.

    A unit is a group of nearly equal classes, without a trie, or a node that classes
    of several groups share.  ``home`` is the group of a class.
    """
    apart = shortest_prefix(similarity)
    close = _nodes(classes.select("set1", "signature"), apart, LONG * apart).select("set1", F.col("node").alias("attr"))
    met = close.groupBy("attr").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("attr")
    close = stored(close.join(met, "attr"), "long-prefixes")
    groups = stored(components(close.select("set1").distinct(), close, "set1").select("set1", F.col("component").alias("home")), "groups")

    homes = classes.select("set1", "signature").join(groups, "set1", "left")
    homes = homes.withColumn("home", F.coalesce("home", "set1"))
    nodes = stored(_nodes(homes, apart, apart).select("set1", "home", "node"), "short-prefixes")
    members = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set1")).alias("who")]
    open_nodes = nodes.groupBy("node").agg(*members, F.min("home").alias("a"), F.max("home").alias("b")).where("a < b")
    # Of nodes with the same members, the one in the first trie has all their pairs.
    first = open_nodes.groupBy("n", "who").agg(F.min("node").alias("node")).select("node")
    between = nodes.join(first, "node").select(F.col("node").alias("unit"), F.shiftright("node", 56).cast("int").alias("trie"), "set1", "home")
    return between.union(groups.select("home", F.lit(-1), "set1", "home"))


def _met_before(signatures: list[bytes], apart: int, trie: int) -> np.ndarray:
    """Which pairs share the shortest prefix of an earlier trie."""
    values = np.frombuffer(b"".join(signatures), np.uint32).reshape(len(signatures), HASHES)
    met = np.zeros((len(values), len(values)), bool)
    for t in range(trie):
        prefix = np.ascontiguousarray(values[:, t * apart : (t + 1) * apart]).view(f"V{4 * apart}").ravel()
        label = np.unique(prefix, return_inverse=True)[1]
        met |= label[:, None] == label[None, :]
    return met


def _verify(width: int, similarity: float):
    """Links within one block, or between two, and the links' connected parts."""
    apart = shortest_prefix(similarity)

    def unit(table: pa.Table) -> pa.Table:
        sets, copies, side, home = (table[c].to_numpy() for c in ("set1", "copies", "side", "home"))
        trie = table["trie"][0].as_py()
        grams, begin = shingles(*hash_words(table["text"].combine_chunks())[:2], width)
        owner = np.repeat(np.arange(len(sets)), np.diff(begin))
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[fresh], owner[fresh]
        sizes = np.bincount(owner, minlength=len(sets))
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        number = np.cumsum(new) - 1
        shared = np.bincount(number, minlength=1)[number] > 1
        number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(number.max(initial=-1)) + 1, 2048):
            a, b = np.searchsorted(number, [low, low + 2048])
            has = np.zeros((len(sets), 2048), np.float32)
            has[owner[a:b], number[a:b] - low] = 1
            common += has @ has.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if side.min() != side.max():  # pairs within a block are counted where it meets itself
            linked &= side[:, None] != side[None, :]
        if trie >= 0:
            linked &= (home[:, None] != home[None, :]) & ~_met_before(table["signature"].to_pylist(), apart, trie)
        root, last = np.arange(len(sets)), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
        links = linked.astype(np.int64) @ copies
        return pa.table({"set1": sets, "links": links, "root": sets[root]}).filter(pa.array(links > 0))

    return unit


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH, similarity: float = SIMILARITY
) -> DataFrame:
    """(id, class_id, n_links) for every document with an id.

    ``n_links`` counts the other documents whose shingles have at least the
    given Jaccard similarity, exact copies included; ``class_id`` is the
    smallest id that can be reached over links.  Rows that repeat an id are
    counted as documents of their own.
    """
    docs = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    members, classes = _classes(docs, width)
    found = _meetings(classes, similarity).join(classes.drop("set2"), "set1")
    found = stored(found.withColumn("signature", F.when(F.col("trie") >= 0, F.col("signature"))), "meetings")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sizes = found.groupBy("unit", "trie").agg(blocks.alias("blocks"))
    texts = docs.withColumn("mark", F.xxhash64("text")).join(found.select("id", "mark").distinct(), ["id", "mark"], "left_semi")
    texts = texts.dropDuplicates(["id", "mark"])
    units = (
        found.join(sizes, ["unit", "trie"])
        .join(texts, ["id", "mark"])
        .withColumn("side", F.pmod(F.xxhash64("set1"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("side", "other"))
        .withColumn("high", F.greatest("side", "other"))
        .select("unit", "trie", "low", "high", "side", "set1", "home", "copies", "signature", "text")
    )
    verified = stored(
        units.groupBy("unit", "trie", "low", "high").applyInArrow(_verify(width, similarity), "set1 long, links long, root long"),
        "verified-links",
    )
    links = verified.groupBy("set1").agg(F.sum("links").alias("links"))
    # What the units found is joined over the classes that they share.
    parts = verified.select("set1", "root")
    parts = stored(parts.union(parts.select("root", "root")).distinct(), "linked-parts")
    parts = components(parts.select("set1").distinct(), parts.withColumnRenamed("root", "attr"), "set1").select("set1", "component")
    smallest = parts.join(classes.select("set1", "id"), "set1").groupBy("component").agg(F.min("id").alias("smallest"))
    per_class = (
        classes.join(parts.join(smallest, "component").join(links, "set1"), "set1", "left")
        .select(
            "set1",
            "set2",
            F.coalesce("smallest", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = members.join(per_class, ["set1", "set2"]).select("id", "class_id", "n_links")
    wordless = docs.where(F.coalesce(F.btrim("text", F.lit(" \t\n\x0b\f\r")), F.lit("")) == "")
    return found.union(wordless.select("id", "id", F.lit(0).cast("long"))).withColumnRenamed("id", id)


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates, and of each class the one with the smallest id.

    Rows without an id stay; of rows that repeat an id, one stays.
    """
    first = near_duplicates(docs, id, text).where(f"class_id = `{id}`").select(f"`{id}`").distinct()
    kept = docs.join(first, [id], "left_semi").dropDuplicates([id])
    return kept.union(docs.where(F.col(f"`{id}`").isNull()))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
