"""Hard negatives against a brute-force version, on small vectors invented for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.hard_negatives import mine_hard_negatives, packed_planes, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, v string, score long"  # columns named like internal ones


def vectors() -> list[tuple]:
    """Clusters with ties, copies, another length, and rows that take no part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 4]], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(12)]
    rows += [(400 + i, [float(i % 3), 1.0], i % 2) for i in range(9)]
    rows += [(i, rows[i][1], rows[i][2]) for i in (10, 11)]  # the same rows twice, one of them an anchor
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e9, 0.0], [0.0, 0.0]]
    return rows + [(500 + i, x, 1) for i, x in enumerate(odd)] + [(600, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v and i is not None and label is not None and all(x is not None and abs(x) < 65536 for x in v)]
    out = []
    for i, a, own in {(i, tuple(v), label) for i, v, label in good if i % every == 0}:
        scored = sorted((-sum(map(int.__mul__, a, v)), j, label) for j, v, label in good if j != i and len(v) == len(a))
        for p, j, _ in [s for s in scored if s[2] == own][:5]:
            fit = [(n, k) for n, k, label in scored if label != own and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [{}, {"anchor_block": 7, "block": 40}])
def test_negatives_equal_brute_force(spark, blocks):
    rows = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, **blocks)
    want = brute_force(rows, 5)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_scores_are_exact_for_every_sign_and_width():
    rng = np.random.default_rng(1)
    for dims, size in ((1, 1), (8, 300), (13, 1 << 23)):
        a, b = rng.integers(-size, size, (2, 20, dims))
        b[0], b[1] = -size, 0
        assert (scores(subset_sums(a), packed_planes(b)) == b @ a.T).all()


def test_empty_tables_and_tables_without_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, None, None), (2, [1.0], 0, None, None)], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") > 5).count() == 0
    assert mine_hard_negatives(one, F.col("vec_id") > 1).count() == 0  # no positive, so no negative
