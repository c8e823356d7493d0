"""Line removal against a brute-force version, on lines invented for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.lines import _may_match, line_key, repeated_lines


def made_lines() -> list[str]:
    """Lines with edits, shared passages, repeats and few words."""
    rng = random.Random(11)
    word = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    base = [rng.choices(word, k=rng.randrange(3, 70)) for _ in range(60)]
    passage = rng.choices(word, k=25)
    out = []
    for line in base:
        out.append(" ".join(line))
        for _ in range(rng.randrange(3)):
            edited = list(line)
            for _ in range(rng.randrange(1, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(word)
            out.append("  ".join(edited).upper())
        out.append(" ".join(line + passage) if rng.random() < 0.3 else " ".join(line[:-1]))
    rng.shuffle(out)
    return out + ["", "   ", "Read more", "read  MORE", "more read"]


def shingles(line: str) -> frozenset:
    w = line.lower().split()
    return frozenset([tuple(w)] if len(w) < 5 else [tuple(w[i:i + 5]) for i in range(len(w) - 4)]) if w else frozenset()


def removed(texts: list[str]) -> dict[int, list[int]]:
    places = [(i, k, shingles(line)) for i, t in enumerate(texts) for k, line in enumerate(t.split("\n"))]
    group = list(range(len(places)))
    changed = True
    while changed:
        changed = False
        for x, (_, _, a) in enumerate(places):
            for y in range(x):
                b = places[y][2]
                if group[x] != group[y] and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[x] = group[y] = min(group[x], group[y])
                    changed = True
    out: dict[int, list[int]] = {}
    for x, (i, k, a) in enumerate(places):
        if a and group[x] != x:
            out.setdefault(i, []).append(k)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_removed_lines_equal_brute_force(spark, partitions):
    lines = made_lines()
    texts = ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions)
    found = docs.withColumn("key", line_key("doc_id", "text")).join(repeated_lines(docs), "key")
    want = removed(texts)
    assert len(want) > 20 and {r.doc_id: r.lines for r in found.collect()} == want


def test_filters_keep_exactly_the_sets_with_a_partner():
    rng = np.random.default_rng(4)
    for _ in range(400):
        sizes = rng.integers(1, 30, rng.integers(2, 9))
        rest = np.maximum(1, sizes - rng.integers(0, 6, len(sizes)))
        fit = 180 * np.minimum(rest[:, None], rest) >= 80 * (sizes[:, None] + sizes)
        np.fill_diagonal(fit, False)
        assert (_may_match(sizes, rest, 80) == fit.any(axis=1)).all()
