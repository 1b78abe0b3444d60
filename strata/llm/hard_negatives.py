"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For every anchor, the rows of its label that score highest are its positives.
For each positive, the hard negatives are the best rows of other labels whose
score lies within a window below the positive's score.

1. Components become integers, so that scores are exact inner products.
2. Rows are dealt into blocks of a fixed size, and so are the anchors.  Every
   block of anchors meets every block of rows in a task of its own.
3. In a block, each dimension has a list of the rows sorted by their component.
   An anchor reads each list from the end that its own component's sign makes
   the better one, and scores every row it meets.  The threshold is the score
   of a row that has the component last read in every list, so no row still
   unread scores higher.  The search ends once the threshold is strictly below
   the kth score found (or the lower end) of each of the anchor's windows.
4. The best rows of all blocks are ranked together.

Rows with a null id, label or vector, or with a null or non-finite component,
take no part.  Vectors of different lengths never meet.  Of rows that repeat an
id, the one with the smallest label and vector takes part.  An empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: What a component is multiplied with before it is rounded down, and the size it is then held to.
SCALE, LARGEST = 256, 1 << 26
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Rows and components of a block, and anchors that search it together.
BLOCK_ROWS, BLOCK_VALUES, ANCHORS = 1 << 14, 1 << 21, 1 << 12
#: Entries of each list that are read first; every further step reads four times as many.
FIRST_DEPTH = 16


class Lists:
    """The rows of a block by id, with a sorted list of them for every dimension."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _matrix(table)
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[dict], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, its k best allowed rows and their scores."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)  # a component of 0 adds nothing
        seen = np.zeros(n, bool)
        rows, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while depth < n:
            last, depth = depth, min(4 * depth or FIRST_DEPTH, n)
            if depth < n:
                read = np.zeros(n, bool)
                read[self.order[last:depth, up]] = True
                read[self.order[n - depth : n - last, down]] = True
                new = np.flatnonzero(read & ~seen)
            else:
                new = np.flatnonzero(~seen)
            seen[new] = True
            new = new[allowed[new]]
            rows = np.append(rows, new)
            scores = np.append(scores, (self.vectors[new] @ anchor).astype(np.int64))
            found = [self._best(rows, scores, window, k) for window in windows]
            if depth < n:
                threshold = self.values[depth - 1, up] @ anchor[up] + self.values[n - depth, down] @ anchor[down]
                if all(threshold < (best[1][-1] if len(best[1]) == k else w["low"]) for w, best in zip(windows, found)):
                    break
        return found

    @staticmethod
    def _best(rows: np.ndarray, scores: np.ndarray, window: dict, k: int) -> tuple[np.ndarray, np.ndarray]:
        inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
        best = inside[np.lexsort((rows[inside], -scores[inside]))[:k]]
        return rows[best], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as floats while all inner products are exact in them, else as integers."""
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
    matrix = flat.reshape(table.num_rows, len(flat) // table.num_rows)
    small = matrix.shape[1] * int(np.abs(flat).max(initial=0)) ** 2 < 1 << 50
    return matrix.astype(np.float64) if small else matrix


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: int, anchor_blocks: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, window_id, row_id, score, rank) of the k best rows in each window of each anchor.

    Anchors carry ``windows``, an array of (window_id, low, high).
    """

    def task(queries: pa.Table, table: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "window_id": [], "row_id": [], "score": []}
        if queries.num_rows and table.num_rows:
            lists, vectors = Lists(table), _matrix(queries)
            if vectors.dtype != lists.vectors.dtype:
                vectors, lists.vectors, lists.values = (x.astype(np.int64) for x in (vectors, lists.vectors, lists.values))
            columns = (queries[c].to_pylist() for c in ("id", "label", "windows"))
            for id, label, windows, vector in zip(*columns, vectors):
                allowed = ((lists.labels == label) == same_label) & (lists.ids != id)
                for window, (at, scores) in zip(windows, lists.search(vector, allowed, windows, k)):
                    found["anchor_id"] += [id] * len(at)
                    found["window_id"] += [window["window_id"]] * len(at)
                    found["row_id"] += lists.ids[at].tolist()
                    found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["length", "anchor_block", "row_block"]
    length = F.size("vector").alias("length")
    left = anchors.select("*", length, block(anchor_blocks).alias("anchor_block"), everywhere(blocks).alias("row_block"))
    own = [F.col(c).alias(c) for c in rows.columns]  # anchors may be rows of the same table
    right = rows.select(*own, length, everywhere(anchor_blocks).alias("anchor_block"), block(blocks).alias("row_block"))
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    found = met.applyInArrow(task, "anchor_id long, window_id long, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` chooses.

    Higher scores come first, and of equal ones the smaller id.  A positive
    with a negative score has no negatives, as its window is empty.
    """
    held = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    rows = (
        vectors.where(F.col(label).isNotNull() & F.col(id).isNotNull() & F.forall(vector, finite))
        .select(
            F.col(id).cast("long").alias("id"),
            F.struct(F.xxhash64(label).alias("label"), F.transform(vector, held).alias("vector"), is_anchor.alias("is_anchor")).alias("row"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    rows = stored(rows, "integer-vectors")
    sizes = rows.agg(F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-sizes[0] // BLOCK_ROWS), -(-sizes[0] * sizes[2] // BLOCK_VALUES))
    anchor_blocks = max(1, -(-sizes[1] // ANCHORS))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    low, high = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    everything = F.array(F.struct(F.col("id").alias("window_id"), low.alias("low"), high.alias("high")))
    found = _best_rows(anchors.withColumn("windows", everything), rows, blocks, anchor_blocks, positives, True)
    found = stored(found.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    window = F.struct(
        F.col("positive_id").alias("window_id"),
        F.expr(f"({LOWEST} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{HIGHEST} * positive_score div 100").alias("high"),
    )
    windows = found.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    wrong = _best_rows(anchors.join(windows, "id"), rows, blocks, anchor_blocks, negatives, False)
    wrong = wrong.select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return wrong.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
