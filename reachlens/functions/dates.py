"""Date parsing for event days, ad-report days and post publish times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTRADAY_PREFIX = "intraday_"


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text to a date; invalid text gives NULL."""
    return F.try_to_date(c, "yyyyMMdd")


def shard_day_text(shard: Column) -> Column:
    """The ``yyyyMMdd`` part of a shard name, without an ``intraday_`` prefix."""
    return F.regexp_replace(shard, f"^{INTRADAY_PREFIX}", "")


def shard_day(shard: Column) -> Column:
    """Day a shard covers, as a date."""
    return parse_compact_date(shard_day_text(shard))


def is_intraday(shard: Column) -> Column:
    return shard.startswith(INTRADAY_PREFIX)


def ad_day_is_valid(day: Column) -> Column:
    """True for ``yyyy-MM-dd`` or ``yyyy-MM-dd 00:00:00`` naming a real date."""
    shaped = day.rlike(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$")
    return shaped & F.try_to_date(F.substring(day, 1, 10), "yyyy-MM-dd").isNotNull()


def parse_ad_day(day: Column) -> Column:
    """Ad-report day (``yyyy-MM-dd`` with or without `` 00:00:00``) as a date.

    NULL and malformed text give NULL; malformed lines are reported and
    quarantined by the ad-report validation job.
    """
    return F.when(ad_day_is_valid(day), F.try_to_date(F.substring(day, 1, 10), "yyyy-MM-dd"))


def parse_publish_date(publish_time: Column) -> Column:
    """Month-first ``M/d/yyyy H:m`` publish time (padding optional) as a date.

    Invalid values (impossible dates, seconds, other layouts) give NULL and
    the row stays.
    """
    return F.to_date(F.try_to_timestamp(publish_time, F.lit("M/d/yyyy H:m")))


def week_start(d: Column) -> Column:
    """Monday on or before date ``d``."""
    return F.next_day(F.date_sub(d, 7), "Mon")
