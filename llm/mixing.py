"""Sampling of documents so that token shares meet targets in several dimensions at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from llm.frames import settled, stored
from llm.textarrays import ASCII_LOWER, span_hashes, text_blocks, word_spans

TOPIC_BITS = 3
CONTENT_BYTES = 6


def with_topics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `topic` (0 to 7) and `words`, the number of words; a null text has topic 0 and none.

    A topic is the side of three random planes on which the counts of the text's longer words lie.
    """
    place = docs.columns.index(text_col)
    schema = StructType([*docs.schema.fields, StructField("topic", LongType()), StructField("words", LongType())])
    names = schema.names

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, words = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            for a, b, data, offsets in text_blocks(batch.column(place)):
                starts, ends = word_spans(data, offsets)
                row = np.searchsorted(offsets, starts, side="right") - 1
                words[a:b] = np.bincount(row, minlength=b - a)
                long = ends - starts >= CONTENT_BYTES
                hashes = span_hashes(data, starts[long], ends[long], ASCII_LOWER)
                for bit in range(TOPIC_BITS):
                    side = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.float64) * 2 - 1
                    topic[a:b] += (np.bincount(row[long], side, b - a) > 0).astype(np.int64) << bit
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topic), pa.array(words)], names)

    return docs.mapInArrow(made, schema)


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """(column, target): shares of tokens raised to `power`, so that small groups gain and large ones lose."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("target").alias("all")))).select(column, (F.col("target") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 20, tolerance: float = 0.001) -> DataFrame:
    """`cells` (one row per combination, with tokens) and `weight`, their tokens fitted to the targets.

    Iterative proportional fitting: weights are scaled to the targets of one dimension after the other
    until a whole sweep finds every dimension within `tolerance` of its targets, or `sweeps` are done, as
    when combinations that the targets need do not occur.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for column, target in targets.items():
            sums = cells.groupBy(column).agg(F.sum("weight").alias("sum"))
            scale = sums.join(target, column).select(column, (F.col("target") * total / F.col("sum")).alias("scale"))
            cells = cells.join(scale, column).withColumns({
                "weight": F.col("weight") * F.col("scale"), "off": F.greatest("off", F.abs(F.col("scale") - 1))}).drop("scale")
        cells = stored(cells)
        if (cells.agg(F.max("off")).first()[0] or 0) < tolerance:
            break
    return cells.drop("off")


def mix_to_targets(docs: DataFrame, tokens: Column, columns: list[str], power: float = 0.7, keep: float = 0.8,
                   id_col: str = "doc_id") -> DataFrame:
    """`docs` with `copies`, `probability` and `sampled`: a draw whose token shares meet tempered targets.

    Targets are the shares of each of `columns` (source, language, topic, ...) raised to `power`. Raked
    weights become rates, the expected copies of a document, scaled so that the copies are expected to
    hold `keep` times the tokens of `docs`. A document of a scarce group can have a rate above 1 and is
    then drawn more than once: `copies` is the rate rounded up or down at random, `sampled` tells whether
    there are any, and `probability` is the chance of that. Shares meet the targets when each document
    counts `copies` times. The draw depends on the id alone, so it is the same in every run. Null values
    are a group of their own. Documents without tokens have the rate of their group, or 1 if it has no
    tokens.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("\0none")).alias(f"_{c}") for c in columns]
    docs = docs.withColumns({f"_{c}": x for c, x in zip(columns, named)}).withColumn("_tokens", tokens)
    keys = [f"_{c}" for c in columns]
    cells = settled(docs.groupBy(*keys).agg(F.sum("_tokens").alias("tokens")).where("tokens > 0"))
    raked = rake(cells, {c: settled(tempered(cells, c, power)) for c in keys})
    # Raked weights add up to all tokens.
    rates = raked.select(*keys, (F.col("weight") / F.col("tokens") * keep).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.coalesce("_rate", F.lit(1.0))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return docs.join(rates, keys, "left").withColumns(
        {"copies": copies, "probability": F.least(F.lit(1.0), rate), "sampled": copies > 0}).drop(*keys, "_tokens", "_rate")
