"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder), where docs is what the stage before kept and folder holds the
tables beside it, and returns a DataFrame. `run` writes every stage's result as Parquet in the shared
state folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from llm import stages
from reachlens.session import state_root

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return STAGES[-1][1](spark, docs, folder)
