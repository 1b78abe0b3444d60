"""Gap-free row numbering and ordered scans that never gather a table in one task.

``Window.orderBy(...)`` with no partition moves every row into a single
partition.  Instead the rows are range-partitioned on the sort key, sorted
within partitions and checkpointed (so every later read sees the same
partitions), each partition is counted, and a running sum of those few
counts gives each partition its offset.  The offset table has one row per
partition, a size bound that does not grow with the data, so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_PID = "_strata_pid"
_POS = "_strata_pos"


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order``, sort within partitions and checkpoint.

    The result carries the partition id and the position within the
    partition (0-based).  Both are fixed because the checkpoint pins the
    partitioning and the order within each partition.
    """
    checkpoint_dir(df.sparkSession)
    cols = _order(order)
    if partitions:
        parted = df.repartitionByRange(partitions, *cols)
    else:
        parted = df.repartitionByRange(*cols)
    pinned = parted.sortWithinPartitions(*cols).checkpoint(eager=True)
    pid = F.spark_partition_id()
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the record number in the lower 33 bits.
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return pinned.withColumn(_PID, pid).withColumn(_POS, pos)


def _partition_offsets(pinned: DataFrame) -> DataFrame:
    counts = pinned.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PID, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def row_number_global(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Number all rows ``start``, ``start``+1, ... in ``order`` with no gaps.

    Rows tied on ``order`` get consecutive numbers in an unspecified order.
    ``start`` may be a Column (for example a stored maximum plus one).  A
    hash of the whole row is appended to the sort key, so a sort key shared
    by a large share of rows is still split over many range partitions.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_strata_tie")
    pinned = ranged(df.withColumn("_strata_tie", spread), [*order, "_strata_tie"], partitions).drop("_strata_tie")
    offsets = _partition_offsets(pinned)
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = pinned.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("_offset") + F.col(_POS) + base).cast("long")
    )
    return numbered.drop(_PID, _POS, "_offset")


def running_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, str],
    seq_name: str | None = None,
    previous: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per-key running sums, positions and previous values in ``order``.

    ``sums`` maps an output name to the column summed from the key's first
    row up to and including the current row; ``seq_name`` is the 1-based
    position within the key; ``previous`` maps an output name to a column
    whose value on the key's previous row is wanted (null on the first).

    A key with a huge number of rows is spread over many range partitions;
    each partition scans its own rows and the first key of each partition
    receives a carry from earlier partitions, computed over one row per
    partition.  No task ever holds more than one range partition.
    """
    previous = previous or {}
    keys = list(keys)
    pinned = ranged(df, [*keys, *order], partitions)
    key_struct = F.struct(*[F.col(k) for k in keys])

    # Scan within (partition, key): groups are bounded by the partition size.
    w = Window.partitionBy(_PID, *keys).orderBy(_POS)
    local = pinned
    for out, col in sums.items():
        local = local.withColumn(out, F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = local.withColumn("_seq", F.row_number().over(w))
    for out, col in previous.items():
        local = local.withColumn(out, F.lag(col).over(w))

    # One row per partition, from one aggregate over the scanned rows: its
    # first key, and its last row, which holds the last key's totals, count
    # and last values within the partition.
    last_row = F.struct(
        key_struct.alias("_k"),
        *[F.col(out).alias(f"_t_{out}") for out in sums],
        F.col("_seq").alias("_t_n"),
        *[F.col(col).alias(f"_t_{out}") for out, col in previous.items()],
    )
    per_part = local.groupBy(_PID).agg(
        F.min_by(key_struct, F.col(_POS)).alias("_first"), F.max_by(last_row, F.col(_POS)).alias("_lr")
    ).select(
        _PID,
        "_first",
        F.col("_lr._k").alias("_last"),
        *[F.col(f"_lr._t_{out}").alias(f"_t_{out}") for out in sums],
        F.col("_lr._t_n").alias("_t_n"),
        *[F.col(f"_lr._t_{out}").alias(f"_t_{out}") for out in previous],
    )
    # Carry into partition p: cumulative totals of p's first key over the
    # contiguous earlier partitions that end with that key.
    wl = Window.partitionBy("_last").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_part
    for out in sums:
        cum = cum.withColumn(f"_c_{out}", F.sum(f"_t_{out}").over(wl))
    cum = cum.withColumn("_c_n", F.sum("_t_n").over(wl))
    wo = Window.orderBy(_PID)
    carry = cum.select(
        _PID,
        "_first",
        (F.lag("_last").over(wo) == F.col("_first")).alias("_continues"),
        *[F.lag(f"_c_{out}").over(wo).alias(f"_carry_{out}") for out in sums],
        F.lag("_c_n").over(wo).alias("_carry_n"),
        *[F.lag(f"_t_{out}").over(wo).alias(f"_carry_{out}") for out in previous],
    )
    carry = carry.where(F.col("_continues")).drop("_continues")

    joined = local.join(F.broadcast(carry), _PID, "left")
    hit = F.coalesce(key_struct == F.col("_first"), F.lit(False))
    out = joined
    for name in sums:
        out = out.withColumn(name, F.when(hit, F.col(name) + F.col(f"_carry_{name}")).otherwise(F.col(name)))
    if seq_name:
        out = out.withColumn(seq_name, F.when(hit, F.col("_seq") + F.col("_carry_n")).otherwise(F.col("_seq")))
    for name in previous:
        first_row = F.col("_seq") == 1
        out = out.withColumn(
            name, F.when(hit & first_row, F.col(f"_carry_{name}")).otherwise(F.col(name))
        )
    drop = [c for c in out.columns if c.startswith("_carry_") or c in (_PID, _POS, "_seq", "_first")]
    return out.drop(*drop)
