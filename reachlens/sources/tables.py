"""Read the named input tables of one data folder with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reachlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, required: Iterable[str] = ()) -> DataFrame:
    """Read table ``name`` from ``root``.

    Known tables are read with their declared schema, so no footer inference
    runs and column pruning reaches the scan; other tables are read as stored.
    A declared column that is not stored would read as NULL, so the job fails
    when one of the ``required`` columns is missing from the files.
    """
    required = list(required)
    if required:
        stored = spark.read.parquet(table_path(root, name)).columns
        missing = [c for c in required if c not in stored]
        if missing:
            raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).ad_report``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
