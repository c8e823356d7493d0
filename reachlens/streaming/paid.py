"""Streaming upsert of ad-report lines into the current paid-fact table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reachlens.plans.paid import LATEST_COLUMNS, STORED_FACTS, ad_lines, upsert_latest_facts
from reachlens.schemas import AD_REPORT
from reachlens.session import state_dir
from reachlens.sinks.partitioned import PartitionedTable
from reachlens.sources.tables import Tables
from reachlens.streaming.common import run_until_caught_up, stream_source


def fold_ad_lines(spark: SparkSession, store_path: str, aliases: DataFrame):
    """``foreachBatch`` function merging a batch of ad-report lines into the store.

    The merge keeps, per (date, ad_id), the line of the newest workbook, and
    stored rows carry their workbook time, so batches may arrive in any order
    and a replayed batch changes nothing.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_facts(spark, store_path, ad_lines(batch, aliases))
    return fold


def paid_ad_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume ``ad_report`` as a stream until caught up; return the current facts."""
    t = Tables(spark, root)
    path = state_dir(spark, "paid_latest_stream", root)
    store = os.path.join(path, "facts")
    run_until_caught_up(spark, stream_source(root, "ad_report"), AD_REPORT,
                        fold_ad_lines(spark, store, t.ad_aliases), os.path.join(path, "checkpoint"))
    return PartitionedTable(spark, store, STORED_FACTS, "date").read().select(*LATEST_COLUMNS)
