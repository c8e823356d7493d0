"""The event log flattened once, and the audiences that creator campaigns share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.dates import parse_compact_date
from reachlens.functions.params import first_param
from reachlens.plans.traffic import INFLUENCER
from reachlens.session import state_dir
from reachlens.sinks.partitioned import PartitionedTable
from reachlens.sources.events import read_web_events

# Parameters that become columns, and the slot each is read from.
FLAT_PARAMS = {
    "source": "string_value", "medium": "string_value", "campaign": "string_value",
    "page_location": "string_value", "transaction_id": "string_value",
    "ga_session_id": "int_value", "engagement_time_msec": "int_value", "value": "double_value",
}
FACT_COLUMNS = ["date", "event_timestamp", "event_name", "platform", "stream_id", "user_pseudo_id", *FLAT_PARAMS,
                "copies"]
# Events of a day that one task compares and writes.
EVENTS_A_PIECE = 1 << 18
SLOT_TYPES = {"string_value": "string", "int_value": "bigint", "double_value": "double"}
STORED_EVENTS = ("date date, event_timestamp timestamp, event_name string, platform string, stream_id string, user_pseudo_id string, "
                 + ", ".join(f"{key} {SLOT_TYPES[slot]}" for key, slot in FLAT_PARAMS.items()) + ", copies bigint")


def _digest(columns: list[str]) -> Column:
    """128 bits of the SHA-256 of the given columns, equal where their values are."""
    p = F.col("event_params")
    zero = F.array_contains(p["value"]["double_value"], 0.0) | F.array_contains(p["value"]["float_value"], 0.0)
    # As text, -0.0 and 0.0 differ; adding 0.0 makes them one.
    plain = F.transform(p, lambda x: x.withField("value.double_value", x["value"]["double_value"] + F.lit(0.0))
                        .withField("value.float_value", x["value"]["float_value"] + F.lit(0.0)))
    values = [F.when(zero, plain).otherwise(p).alias(c) if c == "event_params" else F.col(c) for c in columns]
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)), 1, 16)


def flat_events(events: DataFrame, pieces: int = 1) -> DataFrame:
    """One typed row per event; rows equal in all columns but ``shard`` are copies of one event.

    So exact repeats count once, and so do intraday rows that return in a daily shard. Rows are flattened
    before they are compared: a digest stands for the columns that are not kept, so that the nested
    parameters are never shuffled. The result lies by day, each day in up to ``pieces`` tasks.
    """
    kept = ["event_timestamp", "event_name", "platform", "stream_id", "user_pseudo_id"]
    values = [first_param(F.col("event_params"), key, slot).alias(key) for key, slot in FLAT_PARAMS.items()]
    others = [c for c in events.columns if c not in ("shard", *kept)]
    flat = events.select(parse_compact_date(F.col("event_date")).alias("date"), *kept, *values, _digest(others).alias("_others"),
                         F.pmod(F.xxhash64("event_timestamp", "user_pseudo_id"), F.lit(pieces)).cast("int").alias("_piece"))
    once = flat.repartition("date", "_piece").groupBy(*flat.columns).agg(F.count(F.lit(1)).alias("copies"))
    return once.select(*FACT_COLUMNS)


def web_event_facts(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Bring the stored table of flattened events up to date and return it.

    A day is written again only if the log holds other events for it than the table, as it does when a new
    shard brings late rows; all other days stay as they are stored.
    """
    events = read_web_events(spark, root)
    table = PartitionedTable(spark, store_path or state_dir(spark, "web_event_facts", root), STORED_EVENTS, "date")
    # Events are told apart by time, name and visitor; equal sums mean equal events.
    mark = F.xxhash64("event_timestamp", "event_name", "user_pseudo_id", "stream_id").cast("decimal(28, 0)")
    held = events.groupBy(parse_compact_date(F.col("event_date")).alias("date")).agg(F.struct(F.count(F.lit(1)).alias("events"), F.sum(mark).alias("marks")).alias("n"))
    stored = table.read().groupBy(F.col("date").alias("day")).agg(
        F.struct(F.sum("copies").alias("events"), F.sum(mark * F.col("copies")).cast("decimal(38, 0)").alias("marks")).alias("was"))
    changed = held.join(stored, F.col("date").eqNullSafe(F.col("day")), "left").where(~F.col("n").eqNullSafe(F.col("was")))
    sizes = dict(map(tuple, changed.select("date", "n.events").collect()))  # one row per day
    if days := list(sizes):
        day = parse_compact_date(F.col("event_date"))
        known = day.isin([d for d in days if d is not None])
        pieces = -(-max(sizes.values()) // EVENTS_A_PIECE)
        table.replace(flat_events(events.where(F.coalesce(known, F.lit(None in days))), pieces), dealt=True)
    return table.read()


def audience_overlap(events: DataFrame, medium: str = INFLUENCER) -> DataFrame:
    """Pairs of campaigns with a common visitor: the size of both audiences and of what they share.

    Visitors with the same set of campaigns are counted together before pairs are made, so the pairs
    grow with the different sets of campaigns and not with the visitors.
    """
    p = F.col("event_params")
    seen = events.where((first_param(p, "medium", "string_value") == medium) & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", first_param(p, "campaign", "string_value").alias("campaign")).where("campaign is not null")
    sets = seen.groupBy("user_pseudo_id").agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
    sets = sets.groupBy("campaigns").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.select(F.explode("campaigns").alias("campaign"), "n").groupBy("campaign").agg(F.sum("n").alias("visitors"))
    pairs = (sets.where(F.size("campaigns") > 1).select("campaigns", "n", F.posexplode("campaigns").alias("place", "campaign_a"))
             .select("campaign_a", "n", F.explode(F.expr("slice(campaigns, place + 2, size(campaigns))")).alias("campaign_b"))
             .groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared")))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("campaign").alias(f"campaign_{side}"), F.col("visitors").alias(f"visitors_{side}")),
                           f"campaign_{side}")
    return pairs.select("campaign_a", "campaign_b", "visitors_a", "visitors_b", "shared")


def campaign_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which creator campaigns reach the same visitors."""
    return audience_overlap(read_web_events(spark, root))
