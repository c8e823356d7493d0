"""Toxicity scores from the nearest labelled examples in a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from llm.textarrays import ASCII_LOWER, prefix_hashes, range_hashes, text_blocks, word_spans
from llm.textarrays import _BYTE as BYTE_VALUES

STEMS = (4, 5, 6)
BLOCK = 64
PRIOR = 0.1
NEAR = 0.02  # distance at which a vote counts half
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Block:
    """Inverted lists of some examples: a column of weights for each term that any of them holds."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass
class ToxicityIndex:
    """Labelled examples as unit TF-IDF vectors, in blocks, with each block's largest weight per term."""

    vocabulary: np.ndarray
    idf: np.ndarray
    blocks: list[Block]
    largest: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    blank: float
    prior: float


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of each word and of its first letters, lower-cased; marks and spaces part words."""
    starts, ends = word_spans(data, offsets, _GAP)
    row = np.searchsorted(offsets, starts, side="right") - 1
    sums = prefix_hashes(BYTE_VALUES[ASCII_LOWER[data]])
    rows, terms = [row], [range_hashes(sums, starts, ends)]
    for size in STEMS:
        longer = ends - starts > size
        rows.append(row[longer])
        terms.append(range_hashes(sums, starts[longer], starts[longer] + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(terms)


def _counts(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """How often each text holds each term of the sorted vocabulary; the last column counts all its terms."""
    n, size = len(offsets) - 1, len(vocabulary)
    row, term = text_terms(data, offsets)
    place = np.searchsorted(vocabulary, term).clip(0, max(0, size - 1))
    hit = vocabulary[place] == term if size else np.zeros(len(term), dtype=bool)
    counts = np.bincount(row[hit] * (size + 1) + place[hit], minlength=n * (size + 1)).reshape(n, size + 1).astype(np.float32)
    counts[:, -1] = np.bincount(row, minlength=n)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of sqrt(tf) * idf, where tf is a term's share of the text.

    The last coordinate stands for all terms together, with tf and idf 1, so vectors of texts that hold
    a term now and then and of texts full of it point different ways.
    """
    x = np.sqrt(counts / np.maximum(counts[:, -1:], 1))
    x[:, :-1] *= idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def build_toxicity_index(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", most_examples: int = 4000, most_terms: int = 2048,
                         least_chi2: float = 30.0) -> ToxicityIndex:
    """Index labelled documents: about `most_examples` of each label, drawn by a hash of the id.

    The vocabulary is the `most_terms` terms whose presence depends most on the label among the examples
    (chi-square of at least `least_chi2`). Their document frequencies come from all of `docs`. Labels
    other than 0 and 1 and null ids or texts teach nothing.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)").distinct()
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    shares = np.array([min(1.0, most_examples / sizes.get(y, 1)) for y in (0, 1)])
    share = F.when(F.col("label") == 1, float(shares[1])).otherwise(float(shares[0]))
    # The draw bounds the rows, so each task can hold them beside its documents.
    drawn = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    examples = texts.join(drawn, "id")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            for a, _, data, offsets in text_blocks(batch.column(0)):
                row, term = text_terms(data, offsets)
                held = np.unique(np.stack([term, row.astype(np.uint64)]), axis=1) if len(row) else np.zeros((2, 0), np.uint64)
                toxic = label[a + held[1].astype(np.int64)]
                terms, at = np.unique(held[0], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.bincount(at, toxic, len(terms)).astype(np.int64)),
                     pa.array(np.bincount(at, minlength=len(terms)))], ["term", "toxic", "n"])

    size = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    n1, n0 = float(size.get(1, 0)), float(size.get(0, 0))
    n, a, b = n1 + n0, F.col("toxic"), F.col("n") - F.col("toxic")
    chi2 = F.lit(n) * F.pow(a * n0 - b * n1, 2) / (F.lit(max(1.0, n1 * n0)) * F.col("n") * F.greatest(F.lit(1.0), n - F.col("n")))
    terms = (examples.select("text", "label").mapInArrow(presence, "term long, toxic long, n long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
             .orderBy(F.desc("chi2"), "term").limit(most_terms).select("term").toPandas()["term"])
    vocabulary = np.sort(terms.to_numpy(np.int64).view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                total[1:] += (_counts(data, offsets, vocabulary)[:, :-1] > 0).sum(axis=0)
                total[0] += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "df"])

    counted = texts.select("text").mapInArrow(frequencies, "place long, df long").groupBy("place").agg(F.sum("df")).toPandas()
    df = np.zeros(len(vocabulary) + 1)
    df[counted.iloc[:, 0].to_numpy()] = counted.iloc[:, 1]
    idf = (np.log((1 + df[0]) / (1 + df[1:])) + 1).astype(np.float32)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_vectors(_counts(d, o, vocabulary), idf) for _, _, d, o in text_blocks(batch.column(2))]
            rows = [(np.flatnonzero(x).astype(np.int32), x[x > 0]) for part in parts for x in part]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([t.tobytes() for t, _ in rows], pa.binary()),
                 pa.array([w.tobytes() for _, w in rows], pa.binary())], ["id", "label", "terms", "weights"])

    rows = examples.select("id", "label", "text").mapInArrow(
        vectors, "id long, label int, terms binary, weights binary").toPandas()
    return _index(rows, vocabulary, idf, shares)


def _index(rows, vocabulary: np.ndarray, idf: np.ndarray, shares: np.ndarray) -> ToxicityIndex:
    weight = 1 / shares[rows["label"].to_numpy(np.int64)]
    toxic = weight * rows["label"].to_numpy()
    prior = float(toxic.sum() / max(1e-9, weight.sum())) if len(rows) else 0.0
    empty = (rows["terms"].str.len() <= 4).to_numpy(bool)  # at most the coordinate of all terms
    blank = float((toxic[empty].sum() + prior) / (weight[empty].sum() + 1))
    rows = rows[~empty].copy()
    vectors = [(np.frombuffer(t, np.int32), np.frombuffer(w, np.float32)) for t, w in zip(rows["terms"], rows["weights"])]
    # Examples with the same main term stand together, which keeps the bounds of other blocks low.
    rows["main"] = [int(t[w[:-1].argmax()]) for t, w in vectors]
    order = np.lexsort((rows["id"], rows["main"])) if len(rows) else np.zeros(0, int)
    blocks, largest = [], np.zeros((-(-len(order) // BLOCK), len(vocabulary) + 1), dtype=np.float32)
    for i in range(0, len(order), BLOCK):
        own = [vectors[j] for j in order[i:i + BLOCK]]
        terms = np.unique(np.concatenate([t for t, _ in own]))
        weights = np.zeros((len(terms), len(own)), dtype=np.float32)
        for j, (t, w) in enumerate(own):
            weights[np.searchsorted(terms, t), j] = w
        blocks.append(Block(terms, weights))
        largest[i // BLOCK, terms] = weights.max(axis=1)
    return ToxicityIndex(vocabulary, idf, blocks, largest, rows["id"].to_numpy(np.int64)[order],
                         rows["label"].to_numpy(np.int64)[order], shares, blank, prior)


def nearest_examples(x: np.ndarray, index: ToxicityIndex, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the `k` examples nearest to each vector, exactly; unused places are -1.

    Blocks are visited from the highest bound down, one block per vector and pass, until no unvisited
    block can hold a nearer example.
    """
    place, cosine = np.full((len(x), k), -1), np.zeros((len(x), k), dtype=np.float32)
    bound = x @ index.largest.T
    order = np.argsort(-bound, axis=1, kind="stable")
    active = np.arange(len(x))
    for step in range(len(index.blocks)):
        block = order[active, step]
        go = bound[active, block] > cosine[active, -1]
        active, block = active[go], block[go]
        if not len(active):
            break
        by = np.argsort(block, kind="stable")
        for part in np.split(by, np.flatnonzero(np.diff(block[by])) + 1):
            number, who = int(block[part[0]]), active[part]
            own = index.blocks[number]
            score = x[np.ix_(who, own.terms)] @ own.weights
            both = np.concatenate([cosine[who], score], axis=1)
            spot = np.concatenate([place[who], np.broadcast_to(number * BLOCK + np.arange(score.shape[1]), score.shape)], axis=1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :k]
            cosine[who], place[who] = np.take_along_axis(both, best, 1), np.take_along_axis(spot, best, 1)
    place[cosine <= 0] = -1
    return place, cosine


def score_toxicity(docs: DataFrame, index: ToxicityIndex, k: int = 8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score, evidence) for every row; see `with_toxicity`."""
    return with_toxicity(docs.select(id_col, text_col), index, k, text_col).drop(text_col)


def with_toxicity(docs: DataFrame, index: ToxicityIndex, k: int = 8, text_col: str = "text") -> DataFrame:
    """`docs` with `score`, the chance of label 1, and `evidence`, the ids of the nearest examples.

    Each of the `k` nearest examples votes with a weight that falls with its cosine distance, over the
    share of its label that was drawn, so votes stand for all labelled rows. One weak vote of the overall
    rate is added. A text without any known term (also a null or empty one) gets the rate among examples
    without one. Columns named like the two new ones are replaced.
    """
    docs = docs.drop("score", "evidence")
    place = docs.columns.index(text_col)
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))])
    names = schema.names
    index_here = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = index_here.value
        for batch in batches:
            score, evidence = np.full(batch.num_rows, m.blank), np.empty(batch.num_rows, dtype=object)
            evidence[:] = [[]] * batch.num_rows
            for a, _, data, offsets in text_blocks(batch.column(place)) if m.blocks else ():
                counts = _counts(data, offsets, m.vocabulary)
                some = np.flatnonzero(counts[:, :-1].any(axis=1))
                near, cosine = nearest_examples(_vectors(counts[some], m.idf), m, k)
                vote = np.where(near >= 0, NEAR / (NEAR + 1 - cosine) / m.shares[m.labels[near]], 0)
                score[a + some] = ((vote * m.labels[near]).sum(axis=1) + PRIOR * m.prior) / (vote.sum(axis=1) + PRIOR)
                for i, own in zip(a + some, near):
                    evidence[i] = m.ids[own[own >= 0]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score.clip(0, 1)), pa.array(list(evidence), pa.list_(pa.int64()))], names)

    return docs.mapInArrow(scored, schema)
