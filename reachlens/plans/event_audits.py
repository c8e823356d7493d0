"""Validation and profiling of the web-event log.

These jobs size problems the traffic report is exposed to: late rows,
intraday shards, medium spellings that miss the exact match, purchases fired
twice, repeated parameter keys, crawler-like visitors and visitors that span
several data streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.dates import is_intraday, parse_compact_date, shard_day
from reachlens.functions.params import SLOTS, first_param, param_keys
from reachlens.sources.events import read_web_events

INFLUENCER = "influencer"


def shard_profile(events: DataFrame) -> DataFrame:
    """Per shard: rows, late rows, NULL-visitor rows and the range of event days."""
    day = parse_compact_date(F.col("event_date"))
    return events.groupBy("shard").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(day < shard_day(F.col("shard"))).alias("late_events"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_user_events"),
        F.min(day).alias("first_event_date"),
        F.max(day).alias("last_event_date"),
    ).select("shard", is_intraday(F.col("shard")).alias("intraday"), "events", "late_events",
             "null_user_events", "first_event_date", "last_event_date")


def arrival_delays(events: DataFrame) -> DataFrame:
    """Rows per event day by days between the event and its shard's day."""
    day = parse_compact_date(F.col("event_date"))
    e = events.select(day.alias("event_date"),
                      F.datediff(shard_day(F.col("shard")), day).cast("int").alias("delay"),
                      "event_name", "shard")
    return e.groupBy("event_date", "delay").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count_if(is_intraday(F.col("shard"))).alias("intraday"))


def medium_variants(events: DataFrame, medium: str = INFLUENCER) -> DataFrame:
    """Raw medium texts equal to ``medium`` after trimming spaces/tabs and lower-casing."""
    m = first_param(F.col("event_params"), "medium", "string_value")
    e = events.select(m.alias("medium"), "event_name").where(
        F.lower(F.trim(F.col("medium"), F.lit(" \t"))) == F.lit(medium))
    return e.groupBy("medium").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "session_start").alias("session_starts"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
    ).select("medium", (F.col("medium") == F.lit(medium)).alias("kept"), "events", "session_starts",
             "purchases")


def repeated_transactions(events: DataFrame) -> DataFrame:
    """Purchase transaction ids fired more than once, with time spread and value."""
    p = events.where(F.col("event_name") == "purchase").select(
        first_param(F.col("event_params"), "transaction_id", "string_value").alias("transaction_id"),
        first_param(F.col("event_params"), "value", "double_value").alias("value"),
        first_param(F.col("event_params"), "campaign", "string_value").alias("campaign"),
        "event_timestamp").where(F.col("transaction_id").isNotNull())
    g = p.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("firings"),
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
        F.min_by(F.struct("value", "campaign"), "event_timestamp").alias("_first"),
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("_total"),
    ).where(F.col("firings") >= 2)
    return g.select("transaction_id", "firings", "first_time", "last_time",
                    F.col("_first.value").alias("value"),
                    (F.col("_total") - F.coalesce(F.col("_first.value"), F.lit(0.0))).alias("extra_value"),
                    F.col("_first.campaign").alias("campaign"))


def param_usage(events: DataFrame) -> DataFrame:
    """Per (parameter key, event name): elements, filled value slots, empty
    elements and events where the key repeats.

    Repeats are found inside each event's own list with array functions on
    its key list (a row-local expression), so no event id or shuffle by
    event is needed: an element is the key's first occurrence when
    ``array_position`` points at it, and the key's count is the list size
    minus the size after ``array_remove``.
    """
    keys = param_keys(F.col("event_params"))
    nulls = F.size(keys) - F.size(F.array_compact(keys))
    per_event = events.select(
        "event_name", "event_params", keys.alias("_keys"),
        # Only lists holding a NULL key need the per-element search for it.
        F.when(nulls > 0, F.array_position(F.transform(keys, lambda k: k.isNull()), True))
        .alias("_first_null"),
        nulls.alias("_nulls"))
    e = per_event.select("event_name", "_keys", "_first_null", "_nulls",
                         F.posexplode("event_params").alias("pos", "p"))
    key = F.col("p.key")
    first = F.when(key.isNull(), F.col("_first_null") == F.col("pos") + 1).otherwise(
        F.array_position(F.col("_keys"), key) == F.col("pos") + 1)
    count = F.when(key.isNull(), F.col("_nulls")).otherwise(
        F.size(F.col("_keys")) - F.size(F.array_remove(F.col("_keys"), key)))
    filled = {s: F.col(f"p.value.{s}").isNotNull() for s in SLOTS}
    empty = ~(filled["string_value"] | filled["int_value"] | filled["float_value"] | filled["double_value"])
    return e.groupBy(key.alias("key"), "event_name").agg(
        F.count(F.lit(1)).alias("params"),
        F.count_if(filled["string_value"]).alias("string_slot"),
        F.count_if(filled["int_value"]).alias("int_slot"),
        F.count_if(filled["float_value"]).alias("float_slot"),
        F.count_if(filled["double_value"]).alias("double_slot"),
        F.count_if(empty).alias("empty"),
        F.count_if(first & (count > 1)).alias("repeated_events"))


def heaviest_visitors(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitors with most events, their share of all rows and stream count."""
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("stream_id").alias("streams"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_pseudo_id")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("events").desc(), F.col("user_pseudo_id"))  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_pseudo_id", "events",
                      (F.col("events") / total).alias("share"), "streams")


def shared_stream_visitors(events: DataFrame) -> DataFrame:
    """Pairs of streams sharing visitors: how many, and all their rows on either stream.

    Rows are first counted per (visitor, stream); each visitor then yields the
    pairs of its own streams (bounded by the number of streams, not by rows).
    """
    per_stream = events.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", "stream_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_user = per_stream.groupBy("user_pseudo_id").agg(
        F.array_sort(F.collect_list(F.struct("stream_id", "n"))).alias("s")).where(F.size("s") > 1)
    pairs = per_user.select(F.explode(F.flatten(F.transform(
        F.col("s"), lambda a, i: F.transform(F.slice(F.col("s"), i + 2, F.size(F.col("s"))),
                                             lambda b: F.struct(a["stream_id"].alias("stream_a"),
                                                                b["stream_id"].alias("stream_b"),
                                                                (a["n"] + b["n"]).alias("events")))))).alias("p"))
    return pairs.groupBy(F.col("p.stream_a").alias("stream_a"), F.col("p.stream_b").alias("stream_b")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("p.events").cast("bigint").alias("events"))


def event_shard_profile(spark: SparkSession, root: str) -> DataFrame:
    return shard_profile(read_web_events(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return arrival_delays(read_web_events(spark, root))


def medium_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    return medium_variants(read_web_events(spark, root))


def duplicate_purchase_audit(spark: SparkSession, root: str) -> DataFrame:
    return repeated_transactions(read_web_events(spark, root))


def event_param_audit(spark: SparkSession, root: str) -> DataFrame:
    return param_usage(read_web_events(spark, root))


def top_visitors_by_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return heaviest_visitors(read_web_events(spark, root), k)


def cross_stream_visitors(spark: SparkSession, root: str) -> DataFrame:
    return shared_stream_visitors(read_web_events(spark, root))
