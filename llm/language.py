"""Language identification by nearest centroids of TF-IDF letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.textarrays import ASCII_LOWER, text_blocks

DIMENSIONS = 1 << 13
UNKNOWN = "und"
# Letters stay (beyond ASCII: all bytes), anything else is a gap between words.
_LETTER = np.where([b > 127 or chr(b).isalpha() for b in range(256)], ASCII_LOWER, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """Centroids (unit vectors), the language of each, and the cosine under which it rejects a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of each text's hashed 3-byte grams, a row per text; grams of two gaps are left out."""
    n = len(offsets) - 1
    letters = _LETTER[data]
    if len(letters) < 3:
        return np.zeros((n, DIMENSIONS), dtype=np.float32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    good = (owner[:-2] == owner[2:]) & ((letters[:-2] != 32) | (letters[1:-1] != 32)) & ((letters[1:-1] != 32) | (letters[2:] != 32))
    cell = owner[:-2][good] * DIMENSIONS + (code[good] >> np.uint32(19)).astype(np.int64)
    return np.bincount(cell, minlength=n * DIMENSIONS).reshape(n, DIMENSIONS).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=-1, keepdims=True)), 1e-12)


def _vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(ngram_counts(data, offsets)) * idf)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       centroids: int = 4, most_rows: int = 2000, reject_share: float = 0.002) -> LanguageModel:
    """Learn from rows with a language: n-gram document frequencies over all of them, centroids from
    about `most_rows` rows of each language, drawn by a hash of the id.

    Each language's vectors are clustered by cosine into `centroids` centroids. A centroid's floor is
    the cosine that all but `reject_share` of the language's rows reach. Null texts and languages
    teach nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column(0)):
                total += (ngram_counts(data, offsets) > 0).sum(axis=0)
                n += b - a
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.insert(total, 0, n))], ["gram", "df"])

    counted = rows.select("text").mapInArrow(frequencies, "gram long, df long").groupBy("gram").agg(F.sum("df")).toPandas()
    df = np.zeros(DIMENSIONS + 1)
    df[counted.iloc[:, 0].to_numpy() + 1] = counted.iloc[:, 1]
    idf = np.log((1 + df[0]) / (1 + df[1:])).astype(np.float32) + 1

    sizes = rows.groupBy("lang").count()
    chance = F.least(F.lit(1.0), F.lit(float(most_rows)) / F.col("count"))
    # One row per language, as in the model itself. So the draw comes before texts are shuffled.
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < chance * (1 << 20))

    def cluster(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("text", "ascending")])
        x = np.concatenate([_vectors(d, o, idf) for _, _, d, o in text_blocks(group["text"])])
        found = _spherical_kmeans(x, centroids)
        floor = float(np.quantile((x @ found.T).max(axis=1), reject_share))
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(found)), "centroid": [c.tobytes() for c in found],
                         "floor": [floor] * len(found)})

    found = sorted(drawn.select("id", "text", "lang").groupBy("lang").applyInArrow(
        cluster, "lang string, centroid binary, floor double").collect())
    return LanguageModel(idf, np.array([np.frombuffer(r.centroid, np.float32) for r in found]).reshape(-1, DIMENSIONS),
                         [r.lang for r in found], np.array([r.floor for r in found]))


def _spherical_kmeans(x: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Unit centroids of the rows by cosine; each next seed is the row farthest from those before."""
    seeds = [_unit(x.mean(axis=0))]
    while len(seeds) < min(k, len(x)):
        seeds.append(x[(x @ np.array(seeds).T).max(axis=1).argmin()])
    centres = np.array(seeds)
    for _ in range(passes):
        owner = (x @ centres.T).argmax(axis=1)
        centres = np.array([_unit(x[owner == i].mean(axis=0)) if (owner == i).any() else centres[i] for i in range(len(centres))])
    return centres.astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, rejected) for every row: the language of the nearest centroid.

    `score` is the cosine to it. `rejected` marks texts farther from it than nearly all it was learned
    from. Texts that are null or hold no letter are `und` with score 0, as is all if nothing was learned.
    """
    rows = docs.select(id_col, text_col)
    model_here = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model_here.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for batch in batches:
            if not batch.num_rows:
                continue
            best, score = np.full(batch.num_rows, len(m.languages)), np.zeros(batch.num_rows)
            if m.languages:
                for a, b, data, offsets in text_blocks(batch.column(1)):
                    near = _vectors(data, offsets, m.idf) @ m.centroids.T
                    best[a:b], score[a:b] = near.argmax(axis=1), near.max(axis=1)
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[~lettered], score[~lettered] = len(m.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score.clip(0, 1)),
                 pa.array(score < np.append(m.floors, np.inf)[best])], [id_col, "lang_pred", "score", "rejected"])

    return rows.mapInArrow(predict, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, lang_pred string, "
                                    "score double, rejected boolean")
