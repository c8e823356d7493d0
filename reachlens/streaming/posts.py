"""Post-export lines as a stream, kept as a history of every post's metrics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans.post_metrics import LATEST_COLUMNS, PostHistory, latest_metrics
from reachlens.schemas import POST_EXPORT
from reachlens.session import state_dir
from reachlens.sources.tables import Tables
from reachlens.streaming.common import run_until_caught_up, stream_source


def fold_post_lines(history: PostHistory):
    """``foreachBatch`` function that stores a batch; a replayed batch replaces its own rows."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        history.store(batch, F.lit(f"batch-{batch_id:012d}"))
    return fold


def post_metrics_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume ``post_export`` as a stream until caught up; return current post metrics."""
    t = Tables(spark, root)
    path = state_dir(spark, "post_latest_stream", root)
    history = PostHistory(spark, path)
    run_until_caught_up(spark, stream_source(root, "post_export"), POST_EXPORT, fold_post_lines(history),
                        os.path.join(path, "checkpoint"))
    return latest_metrics(history.read(t.export_files)).select(*LATEST_COLUMNS)
