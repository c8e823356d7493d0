"""The next row of a large table in the order of an id, without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, id_col: str, value_col: str, buckets: int) -> DataFrame:
    """Rows with `bucket`, `place` in it, `next_value`, and `is_last` of its bucket.

    `next_value` is `value_col` of the row after it, by ascending id (null first), then value; after the
    last row comes the first. Ids are dealt into `buckets` ranges of about equal numbers of rows; only
    the first row of each range is looked up across ranges.
    """
    edges = sorted({*rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("double").alias("id")).approxQuantile(
        "id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)}) if buckets > 1 else []
    dealt = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_id", outputCol="_bucket", handleInvalid="keep")
    rows = dealt.transform(rows.withColumn("_id", F.col(id_col).cast("double"))).withColumn(
        "bucket", F.when(F.col(id_col).isNull(), -1).otherwise(F.col("_bucket").cast("int"))).drop("_id", "_bucket")
    heads = rows.groupBy("bucket").agg(F.min(id_col).alias("_first"))
    # One row per range, however large the table is.
    first = rows.join(F.broadcast(heads), "bucket").where(F.col(id_col).eqNullSafe(F.col("_first"))).groupBy("bucket").agg(
        F.min(value_col).alias("_value"))
    ring = Window.orderBy("bucket")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = first.select("bucket", F.when(F.lead("bucket").over(ring).isNull(), F.first("_value").over(whole)).otherwise(
        F.lead("_value").over(ring)).alias("_after"))
    order = Window.partitionBy("bucket").orderBy(id_col, value_col)
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("next_value", F.lead(value_col).over(order)).withColumn(
        "is_last", F.lead(F.lit(True)).over(order).isNull())
    return placed.join(after, "bucket", "left").withColumn(
        "next_value", F.when(F.col("is_last"), F.col("_after")).otherwise(F.col("next_value"))).drop("_after")
