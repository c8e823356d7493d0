"""Hard negatives for contrastive training, from exact integer scores by table look-ups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LARGEST = float(1 << 16)
LANES = 8
TABLE_BYTES = 1 << 25
SCORES_AT_ONCE = 1 << 21
Hits = tuple[np.ndarray, ...]


def packed_planes(codes: np.ndarray) -> np.ndarray:
    """Two's complement bit planes of integer vectors, highest first: (vector, plane, group of eight dimensions)."""
    width = int(np.abs(codes).max(initial=0)).bit_length() + 1
    bits = codes[:, None, :] >> np.arange(width)[::-1, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, every anchor's sum over the dimensions whose bit is set."""
    groups = -(-anchors.shape[1] // LANES)
    padded = np.zeros((groups * LANES, len(anchors)), dtype=np.int64)
    padded[:anchors.shape[1]] = anchors.T
    table = np.zeros((groups, 1, len(anchors)), dtype=np.int64)
    for lane in range(LANES):
        table = np.concatenate([table, table + padded[lane::LANES, None, :]], axis=1)
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products (vector, anchor): per plane, table rows picked by packed bytes are added, then shifted."""
    total = np.zeros((len(planes), table.shape[2]), dtype=np.int64)
    for plane in range(planes.shape[1]):
        total <<= 1
        part = sum(table[group][planes[:, plane, group]] for group in range(table.shape[0]))
        total += part if plane else -part  # the highest plane holds the sign
    return total


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        anchor_block: int = 512, block: int = 2048) -> DataFrame:
    """The nearest rows of other labels that are not nearer than a positive, for the rows that `anchors` selects.

    Components are scaled by 256 and rounded down; a score is the exact inner product of such vectors. An
    anchor's positives are its `positives` best rows of the same label; for each of them its negatives are the
    `negatives` best rows of other labels with `least_percent` * positive score <= 100 * score <= 100 * positive
    score. Higher scores come first, ties by smaller id. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score), rank from 1.

    Anchors and rows are dealt into blocks, and every pair of blocks is a tile with its own task. A tile builds
    tables of each anchor's subset sums for every eight dimensions, and rows look them up by the packed bytes
    of their bit planes. Tiles return a few rows per anchor, which are ranked over all tiles.

    Rows without an id or a label, and vectors that are null or empty or hold a component that is null, not
    finite or 65,536 or more in size, take no part. Vectors of different lengths are never compared. Repeated
    rows count as rows, except that equal anchors are one anchor; rows with an anchor's own id are never its
    partners.
    """
    v = F.col(vector_col)
    fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.where((F.size(v) > 0) & fit & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("v"), "_anchor")
    sides = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.col("_anchor"), 1)).alias("anchors")).first()
    n_rows, n_anchors = max(1, -(-sides["rows"] // block)), max(1, -(-sides["anchors"] // anchor_block))
    # An anchor is named by all it holds, so that different rows with one id stay apart.
    chosen = rows.where("_anchor").select(F.xxhash64("id", "label", "v"), "id", "label", "v").toDF(
        "anchor", "id", "label", "v").dropDuplicates(["anchor"])
    right = rows.select("id", "label", "v", _all_blocks(n_anchors).alias("q"), F.pmod(F.xxhash64("id", "v"), F.lit(n_rows)).alias("b"))

    def tiles(left: DataFrame) -> DataFrame:
        return left.withColumns({"q": F.pmod("anchor", F.lit(n_anchors)), "b": _all_blocks(n_rows)})

    def tiled(left: DataFrame, pick, schema: str) -> DataFrame:
        return tiles(left).groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(pick, schema)

    near = tiled(chosen, lambda a, b: _positives(a, b, positives), "anchor long, id long, score long")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))).where(
        F.col("place") <= positives)
    held = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("score", "place", "id"))).alias("positives"))
    found = tiled(chosen.join(held, "anchor"), lambda a, b: _negatives(a, b, negatives, least_percent),
                  "anchor long, anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _all_blocks(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _vectors(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and codes of the vectors of each length."""
    column = rows["v"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.flatten().to_numpy().astype(np.int64), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        some = np.flatnonzero(sizes == size)
        yield some, flat[starts[some][:, None] + np.arange(size)]


def _scored(left: pa.Table, right: pa.Table, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor places, row places, scores) of parts of a tile; `same_label` scores rows of the anchors' label only."""
    rows = {codes.shape[1]: (some, codes) for some, codes in _vectors(right)}
    labels = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    a_label, b_label = labels[:left.num_rows], labels[left.num_rows:]
    for a, codes in _vectors(left):
        if codes.shape[1] not in rows:
            continue
        b, others = rows[codes.shape[1]]
        planes = packed_planes(others)
        at_once = max(1, TABLE_BYTES // (8 * 256 * planes.shape[2]))
        for kind in np.unique(a_label[a]) if same_label else [None]:
            mine = np.arange(len(a)) if kind is None else np.flatnonzero(a_label[a] == kind)
            theirs = np.arange(len(b)) if kind is None else np.flatnonzero(b_label[b] == kind)
            for i in range(0, len(mine), at_once):
                part = mine[i:i + at_once]
                table = subset_sums(codes[part])
                step = max(1, SCORES_AT_ONCE // len(part))
                for j in range(0, len(theirs), step):
                    some = theirs[j:j + step]
                    found = scores(table, planes[some]).T
                    yield a[part], b[some], found


def _positives(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    own, ids, anchors = left["id"].to_numpy(), right["id"].to_numpy(), left["anchor"].to_numpy()
    out: list[Hits] = [(np.zeros(0, np.int64),) * 3]
    for a, b, score in _scored(left, right, same_label=True):
        score = np.where(own[a][:, None] != ids[b], score, np.iinfo(np.int64).min)
        floor = np.partition(score, -k, axis=1)[:, -k] if len(b) > k else np.full(len(a), np.iinfo(np.int64).min)
        row, col = np.nonzero((score >= floor[:, None]) & (own[a][:, None] != ids[b]))
        row, col = _first(row, score[row, col], ids[b[col]], col, k)
        out.append((anchors[a[row]], ids[b[col]], score[row, col]))
    return pa.table([np.concatenate(x) for x in zip(*out)], names=["anchor", "id", "score"])


def _first(row: np.ndarray, score: np.ndarray, ids: np.ndarray, col: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `k` entries of each row by falling score, then id."""
    order = np.lexsort((ids, -score, row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def _negatives(left: pa.Table, right: pa.Table, k: int, percent: int) -> pa.Table:
    own, ids, anchors = left["id"].to_numpy(), right["id"].to_numpy(), left["anchor"].to_numpy()
    labels, other = left["label"].to_numpy(zero_copy_only=False), right["label"].to_numpy(zero_copy_only=False)
    lists = left["positives"].combine_chunks()
    count = np.diff(lists.offsets.to_numpy())
    first = np.cumsum(count) - count
    limit, place, partner = (x.to_numpy() for x in lists.flatten().flatten())
    out: list[Hits] = [(np.zeros(0, np.int64),) * 7]
    for a, b, score in _scored(left, right, same_label=False):
        fit = (labels[a][:, None] != other[b]) & (own[a][:, None] != ids[b])
        for turn in range(int(count[a].max(initial=0))):
            some = np.flatnonzero(count[a] > turn)
            hit = first[a[some]] + turn
            most = limit[hit][:, None]
            row, col = np.nonzero(fit[some] & (score[some] <= most) & (100 * score[some] >= percent * most))
            row, col = _first(row, score[some[row], col], ids[b[col]], col, k)
            at = a[some[row]]
            out.append((anchors[at], own[at], place[hit[row]], partner[hit[row]], limit[hit[row]], ids[b[col]], score[some[row], col]))
    columns = [np.concatenate(x) for x in zip(*out)]
    columns[2] = columns[2].astype(np.int32)
    return pa.table(columns, names=["anchor", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])
