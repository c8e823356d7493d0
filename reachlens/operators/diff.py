"""Multiset difference of two tables in one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(old: DataFrame, new: DataFrame, columns: Sequence[str],
                  change_col: str = "change") -> DataFrame:
    """Rows added to or removed from ``old`` to give ``new``, compared as multisets.

    A row present m times in ``new`` and n times in ``old`` yields max(m-n, 0)
    ``added`` rows and max(n-m, 0) ``removed`` rows; NULLs compare equal.
    Both sides are tagged, unioned and counted per distinct row, so the plan
    has one shuffle instead of the two of a pair of ``exceptAll``.
    """
    cols = list(columns)
    tagged = (old.select(*cols, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
              .unionByName(new.select(*cols, F.lit(1).alias("_new"), F.lit(0).alias("_old"))))
    counted = tagged.groupBy(*cols).agg(F.sum("_new").alias("_m"), F.sum("_old").alias("_n"))
    changes = counted.select(
        *cols,
        F.array_repeat(F.lit("added"), F.greatest(F.col("_m") - F.col("_n"), F.lit(0)).cast("int")).alias("_added"),
        F.array_repeat(F.lit("removed"), F.greatest(F.col("_n") - F.col("_m"), F.lit(0)).cast("int")).alias("_removed"),
    )
    return changes.select(F.explode(F.concat("_added", "_removed")).alias(change_col), *cols)
