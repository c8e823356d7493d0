"""Steps of the corpus pipeline: each applies one operator's decisions to a table of documents.

All take (spark, docs, folder) and work on the whole of `docs`; `folder` holds the tables beside it.
All but the last return the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.lines import repeated_lines, without_lines
from llm.mixing import mix_to_targets, with_topics
from llm.near_duplicates import near_duplicates
from llm.packing import pack_documents
from llm.queries import TOKENIZER_FILE, TOXIC_FROM, table
from llm.toxicity import build_toxicity_index, with_toxicity


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with all but the `used` columns renamed, so that none clashes with a made one, and how to get them back."""
    names = {c: c if c in used else f"_own{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())), [F.col(name).alias(c) for c, name in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, judged from all labelled documents, is under the limit."""
    index = build_toxicity_index(docs, table(spark, folder, "labels"))
    rows, own = _set_aside(docs, "doc_id", "text")
    return with_toxicity(rows, index).where(F.col("score") < TOXIC_FROM).select(*own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line matches; those with nothing left go."""
    cut = without_lines(docs, repeated_lines(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Documents go by id and text: rows equal in both are one document, and rows that only share an id, or
    have none, are compared like any others.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(keyed, percent=80, id_col="_key").where("_key = component_id").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares of words.

    A document of a scarce group can be drawn, and stand in the result, more than once.
    """
    rows, own = _set_aside(docs, "doc_id", "text", "source", "lang")
    mixed = mix_to_targets(with_topics(rows), F.col("words"), ["source", "lang", "topic"])
    return mixed.where("sampled").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*own)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents: which ids of which document lie where."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
