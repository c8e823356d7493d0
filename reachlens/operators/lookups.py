"""Joins to small lookup tables, broadcast only when their size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, by Catalyst's size estimate, that is shipped to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` after column pruning; very large if nothing is known."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its estimated size is at most ``limit``.

    Beyond the limit the hint is left off and Spark plans a shuffle join,
    which adaptive execution may still turn into a broadcast once real sizes
    are known.
    """
    return F.broadcast(df) if estimated_size_bytes(df) <= limit else df


def unique_lookup(df: DataFrame, key: str, *values: str) -> DataFrame:
    """Project a lookup to ``key`` and ``values`` with one row per key.

    Lookup keys are meant to be unique; de-duplicating here guarantees that a
    lookup join can never multiply fact rows.
    """
    cols = [key, *values]
    return df.select(*cols).where(F.col(key).isNotNull()).dropDuplicates([key])


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key, lookup_key: str,
                how: str = "left") -> DataFrame:
    """Join ``facts`` to a de-duplicated lookup on ``fact_key == lookup_key``."""
    side = small_side(lookup)
    cond = (fact_key if not isinstance(fact_key, str) else facts[fact_key]) == side[lookup_key]
    return facts.join(side, cond, how)
