"""Read the previous post snapshot that the organic refresh carries tags from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.schemas import POST_SNAPSHOT_STORED, SNAPSHOT_COLUMNS
from reachlens.sinks import fs
from reachlens.sinks.versioned import VersionedTable


def read_json_snapshot(spark: SparkSession, path: str, array_form: bool = False,
                       ignore_corrupt: bool = False) -> DataFrame:
    """Snapshot records stored as JSON at ``path`` (stored types, date as text).

    A folder of published versions is read at its current one.
    A missing snapshot is an empty table. A truncated or otherwise unreadable
    one fails the job when read (``FAILFAST``) unless ``ignore_corrupt`` is
    set, in which case it is treated as empty; silently reading it would turn
    it into all-NULL rows and lose every tag. ``array_form`` reads a file
    holding one JSON array instead of JSON Lines.
    """
    empty = spark.createDataFrame([], POST_SNAPSHOT_STORED)
    if not fs.exists(spark, path):
        return empty
    version = VersionedTable(spark, path).current_version()
    if version is not None:
        path = VersionedTable(spark, path).version_path(version)
    reader = (spark.read.schema(POST_SNAPSHOT_STORED).option("mode", "FAILFAST")
              .option("multiLine", str(array_form).lower()))
    df = reader.json(path)
    if ignore_corrupt:
        try:
            df.count()
        except Exception:
            return empty
    return df


def normalize_snapshot(stored: DataFrame) -> DataFrame:
    """Stored snapshot rows typed for use: ISO date parsed (invalid -> NULL),
    NULL product and permalink as ``''``. No row is dropped."""
    cols = []
    for c in SNAPSHOT_COLUMNS:
        if c == "date":
            cols.append(F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"))
        elif c in ("product", "permalink"):
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return stored.select(*cols)
