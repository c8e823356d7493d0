"""Exact nearest neighbours of a set of query vectors by a block matrix join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 127
SLICE = 1 << 16


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding", query_block: int = 2048, block: int = 2048) -> DataFrame:
    """The `k` rows of `vectors` nearest to each row of `queries` by cosine, without the query's own id.

    Returns (query_id, rank, id, score): rank from 1, ties to the smaller id, score in double precision
    on the original vectors. Both sides are dealt into blocks, and each pair of a query block and a
    block of vectors is one tile. A tile multiplies int8 codes of the unit vectors; the error of such
    a product is bounded by the vectors' rounding, so a pair whose upper bound is under the tile's k-th
    best lower bound is out. Only the others are recomputed from the original vectors. Heaps of k rows
    per query and tile are merged at the end, so no result is approximate.

    Vectors that are null, zero or hold a null or non-finite component take no part on either side, nor
    do null ids. Vectors of different lengths are never compared. Repeated rows count as rows.
    """
    left = _usable(queries, id_col, vector_col)
    right = _usable(vectors, id_col, vector_col)
    n_left = max(1, -(-left.count() // query_block))
    n_right = max(1, -(-right.count() // block))
    # Every vector block meets every query block: that is the work, and tiles share it out evenly.
    left = left.select(F.lit(True).alias("is_query"), "id", "v", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_left)).alias("q"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))).alias("b"))
    right = right.select(F.lit(False).alias("is_query"), "id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_left - 1).cast("long"))).alias("q"),
                         F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n_right)).alias("b"))

    def tile(rows: pa.Table) -> pa.Table:
        return _tile(rows, k)

    best = left.unionByName(right).groupBy("q", "b").applyInArrow(tile, "query_id long, id long, score double")
    # Each task keeps the k best rows of a query before they are shuffled.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col)
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & whole & F.exists("v", lambda x: x != 0))


def _tile(rows: pa.Table, k: int) -> pa.Table:
    ids = rows["id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    vectors = rows["v"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for size in np.unique(sizes[is_query]):
        a, b = np.flatnonzero(is_query & (sizes == size)), np.flatnonzero(~is_query & (sizes == size))
        if len(b):
            take = np.arange(size)
            out += _best(ids[a], flat[starts[a][:, None] + take], ids[b], flat[starts[b][:, None] + take], k)
    parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(parts, names=["query_id", "id", "score"])


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """int8 codes of each row, and the size of one step."""
    step = np.abs(x).max(axis=1) / LEVELS
    return np.rint(x / step[:, None]).astype(np.int8), step


def _best(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray,
          k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    unit_q, unit_v = (x / np.abs(x).max(axis=1)[:, None] for x in (q, v))
    unit_q, unit_v = (x / np.sqrt((x * x).sum(axis=1))[:, None] for x in (unit_q, unit_v))
    (code_q, step_q), (code_v, step_v) = _codes(unit_q), _codes(unit_v)
    # Products of int8 codes are whole numbers; float32 holds them exactly up to 2**24, so BLAS can add them.
    exact = np.float32 if q.shape[1] * LEVELS**2 < 2**24 else np.float64
    near = (code_q.astype(exact) @ code_v.astype(exact).T).astype(np.float64) * step_q[:, None] * step_v
    # |x.y - x'.y'| <= |x - x'||y| + |x'||y - y'|, with unit |y| and |x'| <= 1 + |x - x'|.
    off_q = np.sqrt(((unit_q - code_q * step_q[:, None]) ** 2).sum(axis=1))[:, None]
    off_v = np.sqrt(((unit_v - code_v * step_v[:, None]) ** 2).sum(axis=1))
    slack = off_q + (1 + off_q) * off_v + 1e-9
    other = query_ids[:, None] != ids
    low = np.where(other, near - slack, -np.inf)
    floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    row, col = np.nonzero(other & (near + slack >= floor[:, None]))
    size_q, size_v = np.sqrt((q * q).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
    score = np.empty(len(row))
    for i in range(0, len(row), SLICE):  # many equal vectors survive together
        r, c = row[i:i + SLICE], col[i:i + SLICE]
        score[i:i + SLICE] = (q[r] * v[c]).sum(axis=1) / (size_q[r] * size_v[c])
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    yield query_ids[row[keep]], ids[col[keep]], score[keep]
