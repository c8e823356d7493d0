"""Lookup joins: small lookups are broadcast, large ones are not."""

from pyspark.sql import functions as F

from reachlens.operators.lookups import estimated_size_bytes, lookup_join, small_side


def test_only_small_lookups_are_broadcast(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).select(F.col("id").alias("key"), F.col("id").cast("string").alias("name"))
    assert 0 < estimated_size_bytes(small) < 10_000

    def plan(lookup):
        return lookup_join(facts, lookup, F.col("k"), "key")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(small)
    assert "broadcast" not in plan(spark.range(10 ** 9).withColumnRenamed("id", "key"))
    assert small_side(small, limit=1) is small
