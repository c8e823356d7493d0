"""Near-duplicate documents by one-permutation min-hashing, confirmed on their whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.frames import settled
from llm.overlaps import links_in_groups, spanning_forest
from llm.sketches import band_hashes, one_permutation_sketches
from llm.textarrays import mix, text_blocks, text_shingles


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles, ascending."""
    hashes, counts = text_shingles(data, offsets, width)
    out = []
    for part in np.split(hashes, np.cumsum(counts)[:-1]):
        part.sort()
        out.append(part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) else part)
    return out


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, bins: int = 256, bands: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row; documents that are linked, also by way of others,
    share a component, named by its smallest id.

    A text's set is its distinct runs of `width` lower-cased words; two are linked if 100 * intersection
    >= `percent` * union. Equal sets become one class. A class has a sketch of one hash per shingle,
    densified so that small sets have whole sketches too. Classes that agree in a band of a sketch meet in a bucket, and every
    member of a bucket is tied to the smallest one, so candidate ties are at most `bands` per class
    however full a bucket is. What hangs together by ties is compared on whole sets, in tiles, so links
    between members that are far from the centre of their star are found as well. With the defaults a
    pair at the threshold misses all buckets with a chance of about 2e-9.

    Null and empty texts are linked with nothing. Rows with one id are one document; a null id is left
    alone and has a null component. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column(1)):
                sets = _sets(data, offsets, width)
                full = [s for s in sets if len(s)]
                made: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    ends = np.cumsum([len(s) for s in full])
                    found = band_hashes(one_permutation_sketches(np.concatenate(full), ends, bins), bands).view(np.int64)
                    for i, x in zip(np.flatnonzero([len(s) > 0 for s in sets]), found):
                        made[i] = x
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                     pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                     pa.array(made, pa.list_(pa.int64()))], ["id", "n", "k1", "k2", "bands"])

    seen = settled(rows.mapInArrow(sketch, "id long, n long, k1 long, k2 long, bands array<long>"))
    classes = seen.where("n > 0 and id is not null").groupBy("n", "k1", "k2").agg(
        F.min("id").alias("class"), F.any_value("bands").alias("bands"))
    buckets = classes.select("class", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("class").alias("centre"), F.max("class").alias("last")).where("centre <> last")
    ties = buckets.join(centres, "bucket").where("class <> centre").select("class", "centre")
    tied = settled(connected_components(ties, "class", "centre"))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                     pa.array([s.tobytes() for s in _sets(data, offsets, width)], pa.binary())], ["id", "tied", "elements"])

    members = rows.join(tied.select(F.col("node").alias("id"), F.col("component").alias("tied")), "id")
    sets = members.select("id", "tied", "text").mapInArrow(elements, "id long, tied long, elements binary")
    links = links_in_groups(sets, tied.select(F.col("component").alias("tied")), "tied", spanning_forest, percent)
    found = connected_components(links, "a", "b").withColumnRenamed("node", "class")
    named = classes.select("n", "k1", "k2", "class").join(found, "class", "left").select(
        "n", "k1", "k2", F.coalesce("component", "class").alias("component_id"))
    return seen.join(named, ["n", "k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
