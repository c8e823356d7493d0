"""Exact Jaccard similarity of all sets that meet in a group, tile by tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.frames import key_groups

COLUMNS = 8192
Links = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of pairs with 100 * intersection >= percent * union, from whole sets of distinct values."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(fresh[shared]) - 1
    common = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        held = np.zeros((n, min(COLUMNS, int(column[b - 1]) - first + 1)), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _fitting(sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """Places of two or more sets with sizes close enough for a link, step by step."""
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(100 * sizes[order[:-1]] < percent * sizes[order[1:]]) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def links_in_groups(sets: DataFrame, members: DataFrame, group: str, links: Links, percent: int, block: int = 256) -> DataFrame:
    """(a, b) of linked ids for `sets` (id long, elements binary: distinct 64-bit values, and `group`).

    `members` has a row with `group` for each set, so that groups can be sized without reading the sets.
    Groups larger than `block` are dealt into blocks, and each pair of blocks is a tile of its own, so no
    task holds more than two blocks at once. `links(ids, matrix)` picks what to return for a tile; with a
    spanning forest or one link per id, the result grows with the sets and not with their pairs.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tiles = (sets.join(sizes.where("blocks > 0"), group)
             .select("id", "elements", group, own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
             .select("id", "elements", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("tile")))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, "tile"):
            tile, ids = rows["tile"].to_numpy(), rows["id"].to_numpy()
            elements = rows["elements"].combine_chunks()
            cuts = [0, *np.flatnonzero(np.diff(tile)) + 1, len(tile)]
            pairs = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in elements[a:b]]
                    for part in _fitting(np.array([len(s) for s in sets]), percent):
                        pairs.append(links(ids[a:b][part], similar([sets[i] for i in part], percent)))
            if pairs:
                left, right = (np.concatenate(x) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(found, "a long, b long")


def spanning_forest(ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the matrix connects."""
    left = np.ones(len(ids), dtype=bool)
    ends: tuple[list, list] = ([], [])
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root] = False
        front = [root]
        while front:
            i = front.pop()
            new = np.flatnonzero(near[i] & left)
            left[new] = False
            front += new.tolist()
            ends[0].extend([i] * len(new))
            ends[1].extend(new.tolist())
    return ids[np.array(ends[0], dtype=int)], ids[np.array(ends[1], dtype=int)]
