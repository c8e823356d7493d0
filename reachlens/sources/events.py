"""Scan of the sharded web-event log with a declared nested schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reachlens.schemas import WEB_EVENTS
from reachlens.functions.dates import INTRADAY_PREFIX
from reachlens.sinks import fs
from reachlens.sources.tables import table_path

PARTITION = "shard="


def scan_event_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read every daily and intraday shard under ``path`` as one table.

    ``path`` is either one parquet table holding a ``shard`` column, or a
    folder laid out as ``shard=<suffix>/`` partitions. In both cases the
    nested ``event_params`` schema is declared, and a predicate on ``shard``
    skips old shards at the scan (partition pruning for folders, row-group
    statistics for a single table).
    """
    reader = spark.read.schema(WEB_EVENTS)
    return reader.parquet(path)


def newest_partition(spark: SparkSession, root: str) -> dt.date | None:
    """Day of the newest shard by the names of the event log's folders, or None if it has no folder per shard."""
    names = fs.list_names(spark, table_path(root, "web_events"))
    days = {n.removeprefix(PARTITION).removeprefix(INTRADAY_PREFIX) for n in names if n.startswith(PARTITION)}
    return max((dt.datetime.strptime(d, "%Y%m%d").date() for d in days if d.isdigit() and len(d) == 8), default=None)


def read_web_events(spark: SparkSession, root: str) -> DataFrame:
    """The ``web_events`` table of a data folder."""
    return scan_event_shards(spark, table_path(root, "web_events"))
