"""Visitor-level views of the event log: sessions, first touch, multi-touch credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.dates import parse_compact_date
from reachlens.functions.params import first_param, has_param
from reachlens.functions.text import strip
from reachlens.plans.traffic import INFLUENCER, LOOKBACK_DAYS, in_window, report_day
from reachlens.session import state_root
from reachlens.sources.events import read_web_events


def sessions(events: DataFrame) -> DataFrame:
    """One row per (visitor, stream, ga_session_id): time span, events, page views,
    distinct purchases and the campaign/medium of its earliest tagged event."""
    p = F.col("event_params")
    e = events.select(
        "user_pseudo_id", "stream_id", "event_date", "event_timestamp", "event_name",
        first_param(p, "ga_session_id", "int_value").alias("ga_session_id"),
        first_param(p, "transaction_id", "string_value").alias("tid"),
        has_param(p, "campaign").alias("tagged"),
        first_param(p, "campaign", "string_value").alias("campaign"),
        first_param(p, "medium", "string_value").alias("medium"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    g = e.groupBy("user_pseudo_id", "stream_id", "ga_session_id").agg(
        F.min_by("event_date", "event_timestamp").alias("date"),
        F.min("event_timestamp").alias("start"),
        F.max("event_timestamp").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_distinct(F.when(F.col("event_name") == "purchase", F.col("tid"))).alias("purchases"),
        F.min_by(F.struct("campaign", "medium"),
                 F.when(F.col("tagged"), F.col("event_timestamp"))).alias("_landing"))
    return g.select("user_pseudo_id", "stream_id", "ga_session_id", "date", "start", "end", "events",
                    "page_views", "purchases", F.col("_landing.campaign").alias("campaign"),
                    F.col("_landing.medium").alias("medium"))


def first_touch(events: DataFrame, medium: str = INFLUENCER) -> DataFrame:
    """Visitors whose first-touch medium is ``medium`` (trimmed, any case), per
    first-touch name, with the purchases those visitors' events hold."""
    ts = F.col("traffic_source")
    e = events.where(F.col("user_pseudo_id").isNotNull()
                     & (F.lower(strip(ts["medium"])) == F.lit(medium))).select(
        ts["name"].alias("first_touch_name"), "user_pseudo_id", "event_name", "event_timestamp",
        first_param(F.col("event_params"), "value", "double_value").alias("value"))
    is_purchase = F.col("event_name") == "purchase"
    return e.groupBy("first_touch_name").agg(
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.coalesce(F.col("value"), F.lit(0.0)))), F.lit(0.0)).alias("revenue"),
        F.min("event_timestamp").alias("first_seen"))


SESSION_KEYS = ("user_pseudo_id", "stream_id", "ga_session_id")
# Steps of the shop funnel after a session starts, in order.
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def landing_candidate(params: Column) -> Column:
    """An event's bid to be its session's landing: the smallest of these
    structs over a session's events with a campaign parameter is the landing
    (earliest time, ties broken by campaign, medium, source, then day)."""
    return F.struct(F.col("event_timestamp").alias("ts"),
                    first_param(params, "campaign", "string_value").alias("campaign"),
                    first_param(params, "medium", "string_value").alias("medium"),
                    first_param(params, "source", "string_value").alias("source"),
                    parse_compact_date(F.col("event_date")).alias("date"))


def session_attribution(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                        medium: str = INFLUENCER) -> DataFrame:
    """Traffic credited by the campaign a session landed on.

    The daily report credits a purchase only when the purchase event itself
    carries the creator tags. Here each session (visitor, stream,
    ``ga_session_id``) inherits the tags of its landing event, the earliest
    event carrying a campaign parameter (ties broken by campaign, medium,
    source, then day), and every purchase in the session is credited to that
    landing. Sessions whose landing medium is exactly ``medium`` count; the
    day is the landing event's ``event_date``.

    Purchases count each transaction id once per session, valued by the
    double slot of its earliest firing; purchases without an id count singly.
    One scan feeds two partially aggregated levels, per (session,
    transaction id) and per session, and only tagged and purchase events are
    shuffled, so a session with very many events is combined on the map side.

    Columns: date, creator (landing source), campaign, sessions,
    purchasing_sessions, transactions, revenue.
    """
    p = F.col("event_params")
    e = in_window(events, as_of, days).select(
        "user_pseudo_id", "stream_id",
        first_param(p, "ga_session_id", "int_value").alias("ga_session_id"),
        (F.col("event_name") == "purchase").alias("_buy"),
        has_param(p, "campaign").alias("_tagged"),
        landing_candidate(p).alias("_landing"),
        F.struct(F.col("event_timestamp").alias("ts"),
                 F.coalesce(first_param(p, "value", "double_value"), F.lit(0.0)).alias("value")).alias("_sale"),
        first_param(p, "transaction_id", "string_value").alias("tid"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
            & (F.col("_buy") | F.col("_tagged")))
    loose = F.col("_buy") & F.col("tid").isNull()
    per_tid = e.groupBy(*SESSION_KEYS, F.when(F.col("_buy"), F.col("tid")).alias("_tid")).agg(
        F.min(F.when(F.col("_tagged"), F.col("_landing"))).alias("_landing"),
        F.min(F.when(F.col("_buy") & F.col("tid").isNotNull(), F.col("_sale")))["value"].alias("_first_value"),
        F.count_if(loose).alias("_loose"),
        F.sum(F.when(loose, F.col("_sale.value"))).alias("_loose_value"))
    per_session = per_tid.groupBy(*SESSION_KEYS).agg(
        F.min("_landing").alias("_landing"),
        (F.count("_tid") + F.sum("_loose")).alias("transactions"),
        (F.coalesce(F.sum("_first_value"), F.lit(0.0))
         + F.coalesce(F.sum("_loose_value"), F.lit(0.0))).alias("revenue"))
    landed = per_session.where(F.col("_landing.medium") == F.lit(medium))
    return landed.groupBy(F.col("_landing.date").alias("date"), F.col("_landing.source").alias("creator"),
                          F.col("_landing.campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("transactions") > 0).alias("purchasing_sessions"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue").alias("revenue"))


def funnel_by_campaign(events: DataFrame, as_of, days: int = LOOKBACK_DAYS,
                    medium: str = INFLUENCER) -> DataFrame:
    """Shop funnel of the sessions each creator campaign brought in.

    Sessions (visitor, stream, ``ga_session_id``) are credited to their
    landing event as in :func:`session_attribution`; a session reaches a
    step when it holds at least one event of that name. Only tagged events
    and funnel-step events are shuffled, and each session is reduced to one
    row (combined on the map side) before the per-campaign totals.

    Columns: creator (landing source), campaign, sessions, viewed_item,
    added_to_cart, began_checkout, purchased (sessions reaching each step)
    and conversion (purchased / sessions).
    """
    p = F.col("event_params")
    steps = list(FUNNEL_STEPS)
    e = in_window(events, as_of, days).select(
        "user_pseudo_id", "stream_id", "event_name",
        first_param(p, "ga_session_id", "int_value").alias("ga_session_id"),
        has_param(p, "campaign").alias("_tagged"),
        landing_candidate(p).alias("_landing"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
            & (F.col("_tagged") | F.col("event_name").isin(steps)))
    per_session = e.groupBy(*SESSION_KEYS).agg(
        F.min(F.when(F.col("_tagged"), F.col("_landing"))).alias("_landing"),
        *[F.max((F.col("event_name") == F.lit(step)).cast("int")).alias(step) for step in steps])
    landed = per_session.where(F.col("_landing.medium") == F.lit(medium))
    out = landed.groupBy(F.col("_landing.source").alias("creator"), F.col("_landing.campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("view_item").cast("bigint").alias("viewed_item"),
        F.sum("add_to_cart").cast("bigint").alias("added_to_cart"),
        F.sum("begin_checkout").cast("bigint").alias("began_checkout"),
        F.sum("purchase").cast("bigint").alias("purchased"))
    return out.withColumn("conversion", F.col("purchased") / F.col("sessions"))


def latest_touch_before(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """``purchases`` with ``_last``: the latest ``touches.ts`` of the same visitor
    at or before ``bought_at`` (null when there is none).

    An as-of lookup in two bounded levels. Inside the purchase's own minute a
    window over (visitor, minute) finds the latest touch not after it; from
    earlier minutes, a running maximum over one summary row per (visitor,
    minute) carries the latest touch forward. No group holds more than one
    visitor-minute of touches or one row per active minute of a visitor, so a
    visitor with a very large share of the events never lands whole in one task.
    """
    minute = F.date_trunc("minute", F.col("ts"))
    p = purchases.withColumn("ts", F.col("bought_at")).withColumn("_m", minute)
    t = touches.select("user_pseudo_id", "ts").withColumn("_m", minute)
    keys = ["user_pseudo_id", "_m"]
    # Level 1: touches that share a minute with a purchase of the same visitor.
    near = t.join(p.select(*keys).distinct(), keys, "left_semi")
    in_minute = Window.partitionBy(*keys).orderBy("ts", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (near.withColumn("_kind", F.lit(0))
              .unionByName(p.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
              .withColumn("_in", F.max(F.when(F.col("_kind") == 0, F.col("ts"))).over(in_minute))
              .where(F.col("_kind") == 1).drop("_kind"))
    # Level 2: the latest touch of any earlier minute.
    minute_secs = F.unix_seconds(F.col("_m"))
    summary = t.groupBy(*keys).agg(F.max("ts").alias("_mx"))
    earlier = Window.partitionBy("user_pseudo_id").orderBy(minute_secs).rangeBetween(
        Window.unboundedPreceding, -1)
    carry = (summary.unionByName(p.select(*keys).distinct(), allowMissingColumns=True)
             .withColumn("_carry", F.max("_mx").over(earlier))
             .groupBy(*keys).agg(F.max("_carry").alias("_carry")))
    return (within.join(carry, keys, "left")
            .withColumn("_last", F.greatest("_in", "_carry"))
            .drop("ts", "_m", "_in", "_carry"))


def multi_touch(events: DataFrame, as_of, days: int = LOOKBACK_DAYS, window_days: int = 30,
                medium: str = INFLUENCER) -> DataFrame:
    """Linear multi-touch credit of purchases to creator campaigns.

    A touch is an event tagged with ``medium`` and a campaign. A purchase
    (each transaction id once, at its first firing; purchases without an id
    count singly) credits every campaign the same visitor touched in the
    ``window_days`` before it, each getting an equal share of the purchase
    and its value. Touches are reduced to one row per (visitor, campaign,
    day) before the join, so a crawler with millions of touches contributes
    at most one row per campaign and day, and no pairs of raw rows are formed.

    Columns: campaign, touched_purchases (purchases the campaign shares in),
    credited_purchases and credited_revenue (its linear shares), and
    last_touch_purchases (purchases whose latest touch at or before the
    purchase was this campaign; campaigns touched at that same instant
    each count it).
    """
    e = in_window(events, as_of, days).where(F.col("user_pseudo_id").isNotNull())
    p = F.col("event_params")
    e = e.select("user_pseudo_id", "event_name", "event_timestamp",
                 first_param(p, "medium", "string_value").alias("medium"),
                 first_param(p, "campaign", "string_value").alias("campaign"),
                 first_param(p, "transaction_id", "string_value").alias("tid"),
                 first_param(p, "value", "double_value").alias("value"))
    is_touch = (F.col("medium") == F.lit(medium)) & F.col("campaign").isNotNull()
    # Touches and purchases are cut from one scan of the events and written
    # once to the shared checkpoint folder; the branches below (touch days,
    # the two as-of levels, the last-touch lookup, purchases) read that small
    # table instead of scanning the events again, and a lost executor
    # recomputes nothing upstream of it.
    state_root(events.sparkSession)
    e = e.where(is_touch | (F.col("event_name") == "purchase")).checkpoint()
    touch_rows = (e.where(is_touch)
                  .select("user_pseudo_id", "campaign", F.col("event_timestamp").alias("ts")))
    touches = (touch_rows.groupBy("user_pseudo_id", "campaign", F.to_date("ts").alias("_day"))
               .agg(F.min("ts").alias("first_touch")))
    buys = e.where(F.col("event_name") == "purchase")
    keyed = buys.where(F.col("tid").isNotNull()).groupBy("user_pseudo_id", "tid").agg(
        F.min_by(F.coalesce(F.col("value"), F.lit(0.0)), "event_timestamp").alias("value"),
        F.min("event_timestamp").alias("bought_at"), F.lit(1).cast("bigint").alias("n"))
    # Purchases without an id are all counted; identical ones are carried once with a multiplicity.
    unkeyed = buys.where(F.col("tid").isNull()).groupBy(
        "user_pseudo_id", F.col("event_timestamp").alias("bought_at"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("tid", F.lit(None).cast("string"))
    purchases = latest_touch_before(keyed.unionByName(unkeyed), touch_rows).withColumn(
        "purchase_id", F.struct("user_pseudo_id", "tid", "bought_at", "value"))
    # The day a touch happened is part of the equi-join key: each purchase is
    # repeated once per day it can credit (its own day and ``window_days``
    # before), so the join meets only (visitor, day) pairs that can match and a
    # visitor with very many events is spread over its days, not one task.
    buy_day = F.to_date(F.col("bought_at"))
    purchase_days = purchases.withColumn(
        "_day", F.explode(F.sequence(F.date_sub(buy_day, window_days), buy_day)))
    t = touches.alias("t")
    b = purchase_days.alias("b")
    cond = ((F.col("t.user_pseudo_id") == F.col("b.user_pseudo_id"))
            & (F.col("t._day") == F.col("b._day"))
            & (F.col("t.first_touch") <= F.col("b.bought_at")))
    hits = b.join(t, cond).groupBy("b.purchase_id", "t.campaign").agg(
        F.first("b.value").alias("value"),
        F.first("b.n").alias("n"),
        F.first("b._last").alias("_last"))
    # A campaign is the last touch when it was touched at the purchase's latest touch instant.
    at_last = touch_rows.distinct().select(
        "user_pseudo_id", "campaign", F.col("ts").alias("_last"), F.lit(True).alias("is_last"))
    hits = (hits.withColumn("user_pseudo_id", F.col("purchase_id.user_pseudo_id"))
            .join(at_last, ["user_pseudo_id", "campaign", "_last"], "left"))
    per_purchase = Window.partitionBy("purchase_id")
    shares = hits.select(
        "campaign", "value", "n", "is_last",
        (F.lit(1.0) / F.count(F.lit(1)).over(per_purchase)).alias("share"))
    return shares.groupBy("campaign").agg(
        F.sum("n").alias("touched_purchases"),
        F.sum(F.col("share") * F.col("n")).alias("credited_purchases"),
        F.sum(F.col("share") * F.col("value") * F.col("n")).alias("credited_revenue"),
        F.sum(F.when(F.col("is_last"), F.col("n")).otherwise(F.lit(0))).alias("last_touch_purchases"))


def session_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    return sessions(read_web_events(spark, root))


def first_touch_visitors(spark: SparkSession, root: str) -> DataFrame:
    return first_touch(read_web_events(spark, root))


def multi_touch_attribution(spark: SparkSession, root: str, as_of=None, days: int = LOOKBACK_DAYS,
                            window_days: int = 30) -> DataFrame:
    return multi_touch(read_web_events(spark, root), report_day(spark, root, as_of), days, window_days)


def session_attributed_traffic(spark: SparkSession, root: str, as_of=None,
                               days: int = LOOKBACK_DAYS) -> DataFrame:
    return session_attribution(read_web_events(spark, root), report_day(spark, root, as_of), days)


def campaign_funnel(spark: SparkSession, root: str, as_of=None,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    return funnel_by_campaign(read_web_events(spark, root), report_day(spark, root, as_of), days)
