import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


def brute_force(rows, is_anchor):
    clean = {}
    for id, label, vector, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            clean[id] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for anchor in filter(is_anchor, clean):
        label, vector = clean[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in clean.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return out


def rows(n, dimensions, seed):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.3) for _ in range(dimensions)] for _ in range(4)]
    out = []
    for id in range(n):
        centre = pick.choice(centres)
        # Eighths are exact as floats and make many ties.
        vector = [round(8 * (x + pick.gauss(0, 0.15))) / 8 for x in centre]
        out.append((id, pick.randrange(3), vector, "a"))
    return out


@pytest.mark.parametrize("block, depth", [(64, 2), (1 << 14, 16)])
def test_equals_scoring_every_pair(spark, monkeypatch, block, depth):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", depth)
    made = rows(300, 6, 5)
    odd = [(400, None, [1.0] * 6, "a"), (405, 1, None, "a"), (410, 1, [1.0, None] * 3, "a"), (415, 1, [float("nan")] * 6, "a")]
    odd += [(420, 1, [float("inf")] * 6, "a"), (425, 1, [0.0] * 6, "a"), (430, 1, [0.5, 0.5], "a"), (431, 1, [0.5, 0.25], "a"), (432, 2, [0.25, 0.375], "a")]
    odd += [(435, 1, [], "a"), (436, 1, [], "a"), (437, 2, [], "a")]
    vectors = spark.createDataFrame(made + odd + made[:9], SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(made + odd, lambda id: id % 5 == 0)


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).count() == 0


def test_search_ends_without_reading_low_rows():
    pick = random.Random(1)
    vectors = [[pick.randrange(100), pick.randrange(100)] for _ in range(5000)]
    lists = hard_negatives.Lists(pa.table({"id": range(5000), "label": [0] * 5000, "vector": vectors}))
    low = np.array([max(v) < 50 for v in vectors])
    lists.vectors[low] = 1000  # such a row would win, were it read
    window = {"low": -(1 << 63), "high": (1 << 63) - 1}
    (_, scores), = lists.search(np.array([3.0, 1.0]), np.ones(5000, bool), [window], 3)
    assert scores.tolist() == sorted((3 * a + b for a, b in vectors), reverse=True)[:3]
