"""Pick one row per key by an ordering, without a window over whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                   values: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys`` holding ``values`` from the row with the greatest ``order``.

    Implemented as ``max_by`` over a struct, which aggregates partially on the
    map side: a hot key is reduced to one candidate per task before the
    shuffle, so skew cannot pile a whole group into one task.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_pick")
    out = df.groupBy(*keys).agg(picked, *extra_aggs)
    return out.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values],
                      *[c for c in out.columns if c not in set(keys) | {"_pick"}])
