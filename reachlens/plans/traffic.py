"""Creator traffic from nested web events: the daily report and its rollups.

The daily report counts, per event day, UTM source (``creator``) and UTM
campaign, the distinct visitors that started a session and the purchase
events with their revenue, for events whose own ``medium`` parameter is
exactly ``influencer`` in a lookback window of shards.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.dates import INTRADAY_PREFIX, parse_compact_date, shard_day, week_start
from reachlens.functions.params import first_param, unrepeated_params, visitor_key
from reachlens.schemas import TRAFFIC_REPORT
from reachlens.session import state_dir
from reachlens.sinks.json import write_json_document
from reachlens.sources.events import newest_partition, read_web_events

INFLUENCER = "influencer"
LOOKBACK_DAYS = 180
# As a report date with a lookback of 0 days, it keeps every shard.
ALL_SHARDS = dt.date(1970, 1, 1)
REPORT_FILE = "creator_traffic.json"
# Parameters that must occur at most once in an event the report reads.
REPORT_PARAMS = ("source", "medium", "campaign", "value")


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def newest_shard_day(events: DataFrame) -> dt.date:
    """Day of the newest shard (intraday included); the default report date.

    Shard names sort as their days, so the largest daily and the largest
    intraday name give the answer with two plain string maxima. Only when
    one of them is not a readable day does the scan parse every shard.
    """
    intraday = F.col("shard").startswith(INTRADAY_PREFIX)
    row = events.agg(F.max(F.when(~intraday, F.col("shard"))).alias("daily"),
                     F.max(F.when(intraday, F.col("shard"))).alias("intraday")).first()
    days = []
    for text in (row["daily"], row["intraday"]):
        if text is None:
            continue
        try:
            days.append(dt.datetime.strptime(text.removeprefix(INTRADAY_PREFIX), "%Y%m%d").date())
        except ValueError:
            days = None
            break
    if days is None:
        days = [events.select(F.max(shard_day(F.col("shard")))).first()[0]]
        days = [d for d in days if d is not None]
    if not days:
        raise ValueError("web events hold no readable shard")
    return max(days)


def shard_cutoff(as_of, days: int) -> str:
    """Oldest shard suffix kept: ``yyyyMMdd`` of ``as_of`` minus ``days`` (inclusive)."""
    return (to_date(as_of) - dt.timedelta(days=days)).strftime("%Y%m%d")


def in_window(events: DataFrame, as_of, days: int) -> DataFrame:
    """Shards on or after the cutoff, compared as text.

    A plain comparison on the ``shard`` column is pushed to the scan (or
    prunes partitions when shards are folders); ``intraday_`` suffixes sort
    after digits and always pass, as in the warehouse the data comes from.
    """
    return events.where(F.col("shard") >= F.lit(shard_cutoff(as_of, days)))


def report_events(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                  medium: str = INFLUENCER, event_names=None) -> DataFrame:
    """Window events tagged with ``medium``, with their parameters extracted.

    Columns: date, creator (UTM source), campaign, medium, revenue (double
    slot of ``value``), event_name, user_pseudo_id, stream_id, platform,
    event_timestamp, event_params, shard. Fails if a report parameter repeats.
    """
    p = F.col("event_params")
    # The repeat check comes first, so every event in the window is checked,
    # not only those that the tests of medium and name keep.
    e = in_window(events, as_of, days).where(unrepeated_params(p, REPORT_PARAMS)
                                             & (first_param(p, "medium", "string_value") == F.lit(medium)))
    if event_names is not None:
        e = e.where(F.col("event_name").isin(list(event_names)))
    return e.select(
        parse_compact_date(F.col("event_date")).alias("date"),
        first_param(p, "source", "string_value").alias("creator"),
        first_param(p, "campaign", "string_value").alias("campaign"),
        first_param(p, "medium", "string_value").alias("medium"),
        first_param(p, "value", "double_value").alias("revenue"),
        "event_name", "user_pseudo_id", "stream_id", "platform", "event_timestamp",
        "event_params", "shard",
    )


def _sessions_purchases(e: DataFrame, keys: list[str], purchase_match: Column,
                        keep: Column | None = None) -> DataFrame:
    is_start = F.col("event_name") == "session_start"
    is_purchase = (F.col("event_name") == "purchase") & purchase_match
    out = e.groupBy(*keys).agg(
        F.count_if(is_start).alias("_starts"),
        F.count_distinct(F.when(is_start, visitor_key(F.col("user_pseudo_id"), F.col("stream_id"))))
        .alias("sessions"),
        F.count_if(is_purchase).alias("transactions"),
        F.sum(F.when(is_purchase, F.coalesce(F.col("revenue"), F.lit(0.0)))).alias("_revenue"),
    )
    out = out.where(F.col("_starts") > 0 if keep is None else keep)
    return out.select(*keys, "sessions", "transactions",
                      F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"))


def traffic_report(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                   medium: str = INFLUENCER) -> DataFrame:
    """Daily creator-traffic report (date, creator, campaign, sessions, transactions, revenue).

    One row per session group: (day, source, campaign) with at least one
    ``session_start``; NULL source or campaign forms its own group. Purchases
    count only when a session group with equal, non-NULL keys exists, so the
    session/purchase left join collapses into one aggregation over one scan:
    purchases are counted only where every key is non-NULL and groups without
    a session start are dropped. Repeated rows and repeated transaction ids
    count every time.
    """
    e = report_events(events, as_of, days, medium)
    matchable = F.col("date").isNotNull() & F.col("creator").isNotNull() & F.col("campaign").isNotNull()
    return _sessions_purchases(e, ["date", "creator", "campaign"], matchable)


def order_report(report: DataFrame) -> DataFrame:
    """Newest day first, then creator and campaign ascending (NULLs first)."""
    return report.orderBy(F.col("date").desc_nulls_last(), F.col("creator").asc_nulls_first(),
                          F.col("campaign").asc_nulls_first())


def report_envelope(report: DataFrame, lookback_days: int, updated_at: str | None = None) -> DataFrame:
    """One-row published document: updated_at, lookback_days and the ordered rows.

    The rows are a report-sized aggregate, gathered with ``collect_list`` and
    ordered by ``sort_array`` on a sort key; an empty report gives ``[]``.
    """
    if updated_at is None:
        updated_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    row = F.struct("date", "creator", "campaign", "sessions", "transactions", "revenue")
    key = F.struct(F.col("date").isNull().alias("k0"),
                   (-F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))).alias("k1"),
                   F.col("creator").alias("k2"), F.col("campaign").alias("k3"),
                   row.alias("row"))
    rows = F.transform(F.sort_array(F.collect_list(key)), lambda k: k["row"])
    return report.agg(rows.alias("rows")).select(
        F.lit(updated_at).alias("updated_at"),
        F.lit(lookback_days).cast("int").alias("lookback_days"),
        "rows")


def creator_totals(report: DataFrame) -> DataFrame:
    """Whole-window totals per creator source from the daily report."""
    return report.groupBy("creator").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("campaign").alias("campaigns"),
        F.count_distinct("date").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def weekly_campaign_traffic(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                            medium: str = INFLUENCER) -> DataFrame:
    """Per (Monday week, campaign): distinct visitors over the week, purchases, revenue."""
    e = report_events(events, as_of, days, medium, ("session_start", "purchase"))
    e = e.withColumn("week", week_start(F.col("date")))
    return _sessions_purchases(e, ["week", "campaign"], F.lit(True))


def platform_traffic(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                     medium: str = INFLUENCER) -> DataFrame:
    """Per (day, platform) having a session start or purchase: sessions, purchases, revenue."""
    e = report_events(events, as_of, days, medium, ("session_start", "purchase"))
    return _sessions_purchases(e, ["date", "platform"], F.lit(True), keep=F.lit(True))


def deduplicated_purchases(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                           medium: str = INFLUENCER) -> DataFrame:
    """Influencer purchases per (day, source, campaign), each transaction id once.

    First aggregates per transaction id inside each group (keeping the value
    of its earliest event), then per group; rows without an id count singly.
    """
    e = report_events(events, as_of, days, medium, ("purchase",))
    e = e.withColumn("tid", first_param(F.col("event_params"), "transaction_id", "string_value"))
    keys = ["date", "creator", "campaign"]
    per_tid = e.groupBy(*keys, "tid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.coalesce(F.col("revenue"), F.lit(0.0)), F.col("event_timestamp")).alias("first_value"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("all_value"),
    )
    no_id = F.col("tid").isNull()
    return per_tid.groupBy(*keys).agg(
        F.sum("n").alias("raw_transactions"),
        F.sum(F.when(no_id, F.col("n")).otherwise(F.lit(1))).cast("bigint").alias("transactions"),
        F.sum(F.when(no_id, F.col("all_value")).otherwise(F.col("first_value"))).alias("revenue"),
    )


def approx_visitors(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                    medium: str = INFLUENCER, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per (day, campaign) with HLL sketches.

    ``hll_sketch_agg`` keeps exact coupon lists for small groups and a
    fixed-size sketch (2^lg_k buckets, ~0.8% standard error at 14) for large
    ones, and it merges partially on the map side.
    """
    e = report_events(events, as_of, days, medium)
    v = visitor_key(F.col("user_pseudo_id"), F.col("stream_id"))
    return e.groupBy("date", "campaign").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)), F.lit(0)).cast("bigint").alias("visitors"),
        F.count(F.lit(1)).alias("events"),
    )


def campaign_engagement_median(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median engagement time per campaign over all user_engagement events."""
    e = events.where(F.col("event_name") == "user_engagement").select(
        first_param(F.col("event_params"), "engagement_time_msec", "int_value").alias("msec"),
        first_param(F.col("event_params"), "campaign", "string_value").alias("campaign"),
    ).where(F.col("msec").isNotNull())
    return e.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("msec", 0.5, accuracy).cast("bigint").alias("median_msec"),
    )


def top_campaigns(events: DataFrame, k: int = 10, medium: str = INFLUENCER) -> DataFrame:
    """Heavy-hitter campaigns by influencer session starts over all shards.

    Counts are combined per task before the shuffle (one partial count per
    campaign and task), which bounds the shuffle by the number of campaigns;
    the counts are exact, so they meet any heavy-hitter error bound. The
    top ``k`` is taken with a bounded per-partition top-k, not a full sort.
    """
    e = events.where(F.col("event_name") == "session_start").select(
        first_param(F.col("event_params"), "medium", "string_value").alias("medium"),
        first_param(F.col("event_params"), "campaign", "string_value").alias("campaign"),
    ).where(F.col("medium") == F.lit(medium))
    counts = e.groupBy("campaign").agg(F.count(F.lit(1)).alias("sessions_est"))
    top = counts.orderBy(F.col("sessions_est").desc(), F.col("campaign").asc_nulls_first()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "campaign", "sessions_est")


def _rank_window():
    from pyspark.sql import Window
    # Applied to at most k rows after the top-k limit.
    return Window.orderBy(F.col("sessions_est").desc(), F.col("campaign").asc_nulls_first())


# Jobs over a data folder -------------------------------------------------

def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_web_events(spark, root)


def report_day(spark: SparkSession, root: str, as_of=None) -> dt.date:
    """``as_of``, or the day of the newest shard: by the folders' names if the log has one per shard."""
    if as_of is not None:
        return to_date(as_of)
    newest = newest_partition(spark, root)
    return newest_shard_day(_events(spark, root)) if newest is None else newest


def daily_traffic(spark: SparkSession, root: str, as_of=None, days: int = LOOKBACK_DAYS,
                  medium: str = INFLUENCER) -> DataFrame:
    """The daily creator-traffic report of a data folder, not published."""
    return traffic_report(_events(spark, root), report_day(spark, root, as_of), days, medium)


def publish_report(report: DataFrame, days: int, path: str) -> DataFrame:
    """Write the report as one JSON document at ``path``; returns the document as stored there."""
    spark = report.sparkSession
    write_json_document(spark, report_envelope(report, days), path)
    rows = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in TRAFFIC_REPORT.fields)
    return spark.read.schema(f"updated_at string, lookback_days int, rows array<struct<{rows}>>").option("multiLine", True).json(path)


def _report_path(spark: SparkSession, root: str, publish_root: str | None) -> str:
    return os.path.join(publish_root or state_dir(spark, "traffic_report", root), REPORT_FILE)


def traffic_attribution(spark: SparkSession, root: str, as_of=None, days: int = LOOKBACK_DAYS,
                        medium: str = INFLUENCER, publish_root: str | None = None) -> DataFrame:
    """Publish the daily creator-traffic report as one JSON document and return its rows in order.

    ``as_of`` defaults to the newest shard's day, ``publish_root`` to the job's state folder.
    """
    report = daily_traffic(spark, root, as_of, days, medium)
    return order_report(publish_report(report, days, _report_path(spark, root, publish_root)).select(F.inline("rows")))


def traffic_report_envelope(spark: SparkSession, root: str, as_of=None, days: int = LOOKBACK_DAYS,
                            medium: str = INFLUENCER, publish_root: str | None = None) -> DataFrame:
    """Publish the traffic document and return it as a one-row DataFrame."""
    return publish_report(daily_traffic(spark, root, as_of, days, medium), days, _report_path(spark, root, publish_root))


def creator_lifetime_traffic(spark: SparkSession, root: str, as_of=None,
                             days: int = LOOKBACK_DAYS) -> DataFrame:
    return creator_totals(daily_traffic(spark, root, as_of, days))


def campaign_weekly_traffic(spark: SparkSession, root: str, as_of=None,
                            days: int = LOOKBACK_DAYS) -> DataFrame:
    return weekly_campaign_traffic(_events(spark, root), report_day(spark, root, as_of), days)


def traffic_by_platform(spark: SparkSession, root: str, as_of=None,
                        days: int = LOOKBACK_DAYS) -> DataFrame:
    return platform_traffic(_events(spark, root), report_day(spark, root, as_of), days)


def daily_purchases_deduplicated(spark: SparkSession, root: str, as_of=None,
                                 days: int = LOOKBACK_DAYS) -> DataFrame:
    return deduplicated_purchases(_events(spark, root), report_day(spark, root, as_of), days)


def approx_daily_visitors(spark: SparkSession, root: str, as_of=None,
                          days: int = LOOKBACK_DAYS) -> DataFrame:
    return approx_visitors(_events(spark, root), report_day(spark, root, as_of), days)


def approx_engagement_time(spark: SparkSession, root: str) -> DataFrame:
    return campaign_engagement_median(_events(spark, root))


def approx_top_campaigns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_campaigns(_events(spark, root), k)
