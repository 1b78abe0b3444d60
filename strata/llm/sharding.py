"""Shards of near-equal size by histogram sort.

Documents are ordered by a 64-bit key: 32 bits from the text, so that equal
texts lie side by side, then 32 bits from the document id, so that a text with
any number of copies can still be cut.  Splitters between shards are found
without sorting: each round counts the exact bytes and rows in equal steps of
the key range, and the next round looks only into the steps that a wanted
boundary falls into.  Once every splitter is close enough, the documents are
exchanged once, straight to their places.

Only built-in SQL functions are used.  A null text has no bytes; an empty table
gives an empty result.  Identical rows share a key and stay together.  Columns
named ``size``, ``shard`` or ``slot`` are replaced; all others are kept.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Bits of the key that one round resolves: at most 1024 steps per boundary.
BITS = 10
ROW_OVERHEAD = 8
#: A boundary may miss its place by this share of a shard.
TOLERANCE = 0.001
#: A shard is exchanged and numbered in cells of about this many bytes.
CELL_BYTES = 128 << 20


@dataclass(frozen=True)
class Splitter:
    """All keys below ``key`` hold ``size`` bytes in ``rows`` rows."""

    key: int
    size: int
    rows: int


def _steps(keys: DataFrame, shift: int, coarser: int, inside: list[int] | None) -> list[tuple[int, int, int]]:
    """(step, bytes, rows) of the filled steps of ``2 ** shift`` keys, within some of the coarser steps."""
    if inside is not None:
        keys = keys.where(F.shiftright("key", coarser).isin(inside))
    step = F.shiftright("key", shift)
    counted = keys.groupBy(step.alias("step")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    return sorted(tuple(row) for row in counted.collect())


def splitters(keys: DataFrame, total: int, parts: int) -> list[Splitter]:
    """``parts - 1`` ascending splitters that cut (key, size) rows into parts of near-equal bytes."""
    wanted = [total * i // parts for i in range(1, parts)]
    allowed = int(TOLERANCE * total / parts)
    best: dict[int, Splitter] = {}
    open_steps: dict[int, tuple[int, int]] | None = None  # step of the last round -> bytes and rows below it
    shift = 64
    while shift and (open_steps is None or open_steps):
        coarser, shift = shift, max(shift - BITS, 0)
        counted = _steps(keys, shift, coarser, None if open_steps is None else list(open_steps))
        below: list[Splitter] = []
        groups: dict[int, list[tuple[int, int, int]]] = {}
        for row in counted:
            groups.setdefault(0 if open_steps is None else row[0] >> coarser - shift, []).append(row)
        for parent, rows in groups.items():
            size, count = (0, 0) if open_steps is None else open_steps[parent]
            for (step, *_), more, further in zip(
                rows, accumulate((r[1] for r in rows), initial=size), accumulate((r[2] for r in rows), initial=count)
            ):
                below.append(Splitter(step << shift, more, further))
            last = rows[-1]
            below.append(Splitter((last[0] + 1) << shift, more + last[1], further + last[2]))
        sizes = [s.size for s in below]
        still: dict[int, tuple[int, int]] = {}
        for target in wanted:
            if target in best and abs(best[target].size - target) <= allowed:
                continue
            at = bisect_right(sizes, target) - 1
            near = [s for s in (below[at] if at >= 0 else None, below[at + 1] if at + 1 < len(below) else None, best.get(target)) if s]
            best[target] = min(near, key=lambda s: (abs(s.size - target), s.key))
            if abs(best[target].size - target) > allowed and 0 <= at < len(below) - 1 and below[at + 1].rows - below[at].rows > 1:
                still[below[at].key >> shift] = (below[at].size, below[at].rows)
        open_steps = still
    return [best[target] for target in wanted]


def _place(key: Column, bounds: list[int], values: list[Column]) -> Column:
    """The value of the range that the key lies in, by binary search."""
    if not bounds:
        return values[0]
    half = len(bounds) // 2
    lower = _place(key, bounds[:half], values[: half + 1])
    return F.when(key < bounds[half], lower).otherwise(_place(key, bounds[half + 1 :], values[half + 1 :]))


def shard(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards whose bytes are near equal.

    Adds ``size`` (UTF-8 bytes of the text and a fixed overhead), ``shard`` and
    ``slot``, the gapless place within the shard, from 0.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    by_text = F.xxhash64(F.col(f"`{text}`")).bitwiseAND(F.lit(-1 << 32).cast("long"))
    by_id = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 32)
    size = (F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size")
    placed = docs.select(row, by_text.bitwiseOR(by_id).alias("key"), size)
    keys = stored(placed.select("key", "size"), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cells = max(1, -(-total // (shards * CELL_BYTES)))
    cuts = [Splitter(-1 << 63, 0, 0), *splitters(keys, total, shards * cells)] if total else [Splitter(-1 << 63, 0, 0)]
    first_rows = [cuts[i - i % cells].rows for i in range(len(cuts))]
    where = [
        F.struct(
            F.lit(i).alias("cell"), F.lit(i // cells).alias("shard"), F.lit(cut.rows - start).cast("long").alias("start")
        )
        for i, (cut, start) in enumerate(zip(cuts, first_rows))
    ]
    cell = _place(F.col("key"), [cut.key for cut in cuts[1:]], where)
    rank = F.expr(f"row_number() over (partition by at order by key, row.`{key}`)")
    out = placed.withColumn("at", cell).withColumn("slot", F.col("at.start") + rank - 1)
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return out.select(*own, "size", F.col("at.shard").alias("shard"), "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with the check sum of each text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return shard(docs, 24).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
