"""Shards of bounded size by extendible hashing, with DataFrame operations alone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.frames import settled

ADDRESS_BITS = 128


def _bits(number: Column) -> Column:
    return F.lpad(F.bin(number), 64, "0")


def assign_shards(rows: DataFrame, key: str, n_bytes: Column, max_bytes: int) -> DataFrame:
    """Give every row a shard of at most `max_bytes`: (`key`, n_bytes, shard, shard_depth).

    A row's address is the hash of its key, followed by a hash that also takes the row's own
    number. A shard is named by the leading address bits its rows share. All rows start in one shard
    (the empty prefix); a shard over the limit splits on its next bit and the others stay whole, so
    the shards together form the directory of an extendible hash table. Rows that share a key, null
    included, part only when the key's own bits are used up, so a hot key is spread too.

    A row larger than the limit gets a shard of its own. Null sizes count as 0. An empty table gives
    an empty result. Other columns of `rows` are not read.
    """
    numbered = F.monotonically_increasing_id()
    left = settled(rows.select(
        F.col(key), F.coalesce(n_bytes.cast("long"), F.lit(0)).alias("n_bytes"),
        F.concat(_bits(F.xxhash64(F.col(key))), _bits(F.xxhash64(F.col(key), numbered))).alias("address")))
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(ADDRESS_BITS, 3 + max(0, math.ceil(math.log2(max(1, total / max_bytes)))))
    placed = None
    while True:
        directory = settled(_directory(left, low, high, max_bytes))
        found = left.join(directory, F.substring("address", 1, high) == F.col("cell"), "left")
        here = found.where("shard is not null").select(key, "n_bytes", "shard", F.length("shard").alias("shard_depth"))
        placed = here if placed is None else placed.unionByName(here)
        if high == ADDRESS_BITS or directory.where("shard is null").isEmpty():
            return placed
        left = settled(found.where("shard is null").select(key, "n_bytes", "address"))
        low, high = high + 1, min(ADDRESS_BITS, high + 8)


def _directory(rows: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """(cell, shard): the shortest prefix of `low` to `high` bits that fits, for each `high`-bit cell.

    `shard` is null where even the whole cell is over the limit. With all address bits used a cell is
    a shard whatever its size.
    """
    cells = rows.groupBy(F.substring("address", 1, high).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    prefixes = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")).withColumn(
        "prefix", F.expr("substring(cell, 1, depth)"))
    fits = (F.sum("n_bytes") <= max_bytes) | (F.sum("n") == 1) | F.lit(high == ADDRESS_BITS)
    whole = prefixes.groupBy("prefix").agg(fits.alias("fits"))
    return prefixes.join(whole, "prefix").groupBy("cell").agg(
        F.min_by(F.when(F.col("fits"), F.col("prefix")),
                 F.when(F.col("fits"), F.col("depth"))).alias("shard"))
