"""Parquet tables that are updated one partition at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachlens.sinks import fs


class PartitionedTable:
    """A table with one folder per value of ``key``; a write replaces just the folders it has rows for.

    Writing the same rows again therefore changes nothing, which makes a repeated or restarted run safe.
    A write may read the partitions it replaces: the new files are complete before the old ones go.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = key

    def read(self) -> DataFrame:
        """All rows, or none if nothing was written yet."""
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def keys(self) -> set:
        """The values of ``key`` that have a partition."""
        return {r[0] for r in self.read().select(self.key).distinct().collect()}

    def replace(self, rows: DataFrame, dealt: bool = False) -> None:
        """Write ``rows``; partitions they do not mention stay as they are.

        Rows that are ``dealt`` by key already are written where they lie, without another shuffle.
        """
        rows = rows.to(self.schema)
        ((rows if dealt else rows.hint("rebalance", self.key)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.key).parquet(self.path))
