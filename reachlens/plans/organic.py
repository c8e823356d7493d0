"""Organic creator posts: from the newest post export to the post snapshot.

A refresh picks the newest readable post export in the export folder, drops
the brand's own accounts, enriches each creator post (display name, handle,
paid flag, tier, content type, clipped caption) and carries the hand-entered
product tag of each permalink over from the previous snapshot.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.dates import parse_publish_date
from reachlens.functions.formatting import safe_ratio
from reachlens.functions.text import (clean_username, clip_text, content_type, handle,
                                      is_blank, metric_cell)
from reachlens.functions.tiers import classify_tier, tier_of_rank, tier_rank
from reachlens.operators.diff import multiset_diff
from reachlens.operators.ids import assign_gap_free_ids
from reachlens.operators.lookups import lookup_join, unique_lookup
from reachlens.schemas import POST_REQUIRED_HEADERS, POST_SNAPSHOT_STORED, SNAPSHOT_COLUMNS
from reachlens.session import state_dir
from reachlens.sinks.bucketed import BucketedTable
from reachlens.sinks.versioned import VersionedTable
from reachlens.sources.snapshot import normalize_snapshot
from reachlens.sources.tables import Tables

log = logging.getLogger(__name__)

# Words that disclose an advertising or gift relationship in a caption.
DISCLOSURES = ["ad", "advert", "advertisement", "advertising", "affiliate", "gifted", "paid partnership", "paid promotion",
               "sponsor", "sponsored"]
READABLE_SUFFIXES = ["csv", "xlsx", "xls"]
# Snapshot metric -> export column.
SNAPSHOT_METRICS = {"reach": "reach", "impressions": "views", "likes": "likes",
                    "comments": "comments", "saves": "saves"}


class NoCreatorPosts(RuntimeError):
    """The chosen export holds no creator post; the previous snapshot is kept."""


# Export discovery -----------------------------------------------------------

def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _top_level(path: Column) -> Column:
    """Files directly in the export folder (exactly one '/' in the relative path)."""
    return F.size(F.split(path, "/")) == 2


def classify_exports(files: DataFrame, required=POST_REQUIRED_HEADERS) -> DataFrame:
    """One verdict per top-level file: suffix, readable, post export, missing columns."""
    name = _file_name(F.col("path"))
    suffix = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    req = F.array(*[F.lit(c) for c in required])
    readable = F.col("header").isNotNull() & suffix.isin(READABLE_SUFFIXES)
    missing = F.when(readable, F.filter(req, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))).otherwise(req)
    out = files.where(_top_level(F.col("path"))).select(
        "path", "modified", suffix.alias("suffix"), readable.alias("readable"), missing.alias("missing"))
    return out.select("path", "modified", "suffix", "readable",
                      (F.col("readable") & (F.size("missing") == 0)).alias("is_post_export"), "missing")


def suffix_rank(path: Column) -> Column:
    """0 for .csv, 1 for .xlsx, 2 for .xls (exact lower-case suffix), else NULL."""
    return (F.when(path.endswith(".csv"), 0).when(path.endswith(".xlsx"), 1)
            .when(path.endswith(".xls"), 2))


def latest_export(files: DataFrame, required=POST_REQUIRED_HEADERS) -> DataFrame:
    """The post export a refresh reads: newest readable file with every required
    column; ties go to .csv, then .xlsx, then .xls, then path. Zero or one row."""
    has_all = F.lit(True)
    for c in required:
        has_all = has_all & F.coalesce(F.array_contains(F.col("header"), F.lit(c)), F.lit(False))
    candidates = files.where(_top_level(F.col("path")) & suffix_rank(F.col("path")).isNotNull()
                             & F.col("header").isNotNull() & has_all)
    return (candidates.orderBy(F.col("modified").desc(), suffix_rank(F.col("path")), F.col("path"))
            .limit(1).select("path", "modified"))


def chosen_export_path(files: DataFrame) -> str | None:
    """Path of :func:`latest_export` (a single value fetched to the driver)."""
    row = latest_export(files).first()
    return None if row is None else row["path"]


def chosen_lines(tables: Tables) -> tuple[str | None, DataFrame]:
    """Path of the chosen export and its lines, filtered by a literal path so
    the predicate reaches the post-export scan."""
    path = chosen_export_path(tables.export_files)
    lines = tables.post_export
    if path is None:
        return None, lines.limit(0)
    return path, lines.where(F.col("export_file") == F.lit(path))


# Post facts -------------------------------------------------------------------

def not_owned(lines: DataFrame, owned: DataFrame) -> DataFrame:
    """Lines whose raw username is not an owned account (exact match; NULL kept)."""
    return lookup_join(lines, unique_lookup(owned, "username"), F.col("account_username"),
                       "username", "left_anti")


def strict_metric(cell: Column, name: str) -> Column:
    """Metric cell as a whole number; a cell that is not a number fails the job."""
    value, bad = metric_cell(cell)
    return F.when(bad, F.raise_error(F.concat(F.lit(f"non-numeric {name} cell: "), cell))).otherwise(value)


def carried_tags(snapshot: DataFrame) -> DataFrame:
    """Product tag per permalink of the previous snapshot: the record with the
    highest id wins, even when its tag is empty; NULL reads as ''."""
    keyed = snapshot.where(F.col("permalink").isNotNull() & (F.col("permalink") != ""))
    return keyed.groupBy("permalink").agg(
        F.max_by(F.coalesce(F.col("product"), F.lit("")), F.col("id")).alias("product"))


def post_facts(lines: DataFrame, owned: DataFrame, directory: DataFrame, roster: DataFrame,
               tags: DataFrame) -> DataFrame:
    """Snapshot rows for the creator lines of one export, ids 1..N in line order.

    Ids are numbered on the lines themselves, before the lookups, so no lookup join runs twice.
    """
    posts = assign_gap_free_ids(not_owned(lines, owned), "row_pos")
    posts = posts.withColumn("_u", clean_username(F.col("account_username")))
    roster_marks = unique_lookup(roster, "username").withColumn("_paid", F.lit(True))
    posts = lookup_join(posts, roster_marks, F.col("_u"), "username").drop("username")
    names = unique_lookup(directory, "username", "creator").withColumnRenamed("creator", "_dir_creator")
    posts = lookup_join(posts, names, F.col("_u"), "username").drop("username")
    # Stories have no permalink; a key of their own spreads them over the join's tasks.
    link = F.when(F.col("permalink") != "", F.col("permalink")).otherwise(F.concat(F.lit("\n"), F.col("row_pos")))
    posts = posts.join(tags.withColumnRenamed("permalink", "_tag_permalink"), link == F.col("_tag_permalink"), "left")
    paid = F.coalesce(F.col("_paid"), F.lit(False))
    metrics = {k: strict_metric(F.col(v), v) for k, v in SNAPSHOT_METRICS.items()}
    enriched = posts.select(
        "id",
        F.coalesce(F.col("_dir_creator"),
                   F.when(~is_blank(F.col("account_name")), F.col("account_name")),
                   F.col("_u")).alias("creator"),
        F.lit("Instagram").alias("platform"),
        handle(F.col("_u")).alias("handle"),
        parse_publish_date(F.col("publish_time")).alias("date"),
        content_type(F.col("post_type")).alias("content_type"),
        F.coalesce(F.col("product"), F.lit("")).alias("product"),
        *[m.alias(k) for k, m in metrics.items()],
        clip_text(F.col("description")).alias("description"),
        F.coalesce(F.col("permalink"), F.lit("")).alias("permalink"),
        (~paid).alias("gifted"),
        paid.alias("paid"),
    )
    enriched = enriched.withColumn(
        "tier", classify_tier(F.col("reach"), F.col("likes") + F.col("comments") + F.col("saves"),
                              F.col("paid")))
    return enriched.select(*SNAPSHOT_COLUMNS)


def ownership_split(lines: DataFrame, owned: DataFrame) -> DataFrame:
    """Total lines, lines of owned accounts (raw exact match) and creator lines."""
    marks = unique_lookup(owned, "username").withColumn("_owned", F.lit(True))
    j = lookup_join(lines, marks, F.col("account_username"), "username")
    return j.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("_owned").isNotNull()).alias("owned")).select(
        "total", "owned", (F.col("total") - F.col("owned")).alias("creator"))


def snapshot_changes(old_stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Rows a refresh adds to or removes from the snapshot (multiset, NULLs equal,
    dates compared as ``yyyy-MM-dd`` text)."""
    def as_text(df: DataFrame, date_is_text: bool) -> DataFrame:
        d = F.col("date") if date_is_text else F.date_format(F.col("date"), "yyyy-MM-dd")
        return df.select(*[d.alias("date") if c == "date" else F.col(c) for c in SNAPSHOT_COLUMNS])

    changes = multiset_diff(as_text(old_stored, True), as_text(new_facts, False), SNAPSHOT_COLUMNS)
    return changes.select("change", *[F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date")
                                      if c == "date" else F.col(c) for c in SNAPSHOT_COLUMNS])


def tag_conflicts(snapshot: DataFrame) -> DataFrame:
    """Permalinks recorded with different tags, with their record count, tags,
    highest id and whether that id is shared by two records."""
    keyed = snapshot.where(F.col("permalink").isNotNull() & (F.col("permalink") != ""))
    per_id = keyed.groupBy("permalink", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.coalesce(F.col("product"), F.lit(""))).alias("tags"))
    per_link = per_id.groupBy("permalink").agg(
        F.sum("n").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"),
        F.max("id").alias("top_id"),
        F.max_by("n", "id").alias("_top_n"))
    return per_link.where(F.size("tags") > 1).select(
        "permalink", "records", "tags", "top_id", (F.col("_top_n") > 1).alias("id_tie"))


def creator_summary(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("creator").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["reach", "impressions", "likes", "comments", "saves"]],
        F.bool_or("paid").alias("paid"),
        F.max(tier_rank(F.col("tier"))).alias("_top"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return out.select("creator", "posts", "reach", "impressions", "likes", "comments", "saves", "paid",
                      tier_of_rank(F.col("_top")).alias("top_tier"), "first_date", "last_date")


def tier_spread(facts: DataFrame) -> DataFrame:
    total = facts.select(F.count(F.lit(1))).scalar()
    out = facts.groupBy("tier").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("creator").alias("creators"),
        F.count_if("paid").alias("paid_posts"),
        F.sum("reach").cast("bigint").alias("reach"))
    return out.withColumn("share", F.col("posts") / total)


def roster_line(facts: DataFrame) -> DataFrame:
    """Number of distinct creators and their names sorted by code point, comma-joined."""
    creators = facts.select("creator").distinct()
    return creators.agg(F.count(F.lit(1)).alias("creators"),
                        F.coalesce(F.array_join(F.array_sort(F.collect_list("creator")), ", "),
                                   F.lit("")).alias("roster"))


# Refresh with a stored snapshot -------------------------------------------

class PostSnapshots:
    """Published post snapshots, and the product tags of each in buckets of their permalink.

    A refresh joins an export with the tags of the current snapshot. Their side of that join is read bucket
    by bucket as it was stored, so only the export is shuffled.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.records = VersionedTable(spark, path, "json")
        self._tags = BucketedTable(spark, f"{path}-tags", "permalink STRING, product STRING", "permalink", buckets)

    def read(self) -> DataFrame | None:
        """The current snapshot, or None before the first one."""
        return self.records.read(POST_SNAPSHOT_STORED)

    def tags(self) -> DataFrame | None:
        version = self.records.current_version()
        return None if version is None else self._tags.read(version)

    def stage(self, facts: DataFrame) -> int:
        """Write the next snapshot without switching readers to it; returns its version.

        Fails with :class:`NoCreatorPosts` when there is no creator post.
        """
        version = self.records.stage(facts.withColumn("date", F.date_format("date", "yyyy-MM-dd")))
        if not self.records.rows:
            raise NoCreatorPosts("no creator posts in the chosen export; snapshot left unchanged")
        return version

    def staged(self, version: int) -> DataFrame:
        return self.records.read_version(version, POST_SNAPSHOT_STORED)

    def publish(self, version: int) -> None:
        """Store the tags of a staged snapshot, then switch readers to it."""
        self._tags.write(carried_tags(self.staged(version)), version)
        self.records.publish(version)


def publish_snapshot(spark: SparkSession, store_path: str, facts: DataFrame) -> int:
    """Write the new snapshot as the next version and switch readers to it; returns the version.

    When it fails, as it does without a creator post, the current version stays.
    """
    store = PostSnapshots(spark, store_path)
    version = store.stage(facts)
    store.publish(version)
    return version


# Jobs over a data folder -------------------------------------------------

def _facts(t: Tables) -> DataFrame:
    path, lines = chosen_lines(t)
    if path is None:
        raise FileNotFoundError("no readable post export with the required columns")
    facts = post_facts(lines, t.owned_accounts, t.creator_directory, t.paid_roster,
                       carried_tags(t.post_snapshot))
    return facts


def organic_post_facts(spark: SparkSession, root: str, publish_path: str | None = None) -> DataFrame:
    """Publish the snapshot of the chosen export and return it; fails if it has no creator post.

    The numbers of lines, of owned accounts' lines and of creators' lines are logged.
    """
    path = publish_path or state_dir(spark, "post_snapshot", root)
    publish_snapshot(spark, path, _facts(Tables(spark, root)))
    for row in ownership_counts(spark, root).collect():  # one row
        log.info("%s: %s lines, %s of owned accounts, %s of creators", *row)
    return normalize_snapshot(PostSnapshots(spark, path).read())


def discover_exports(spark: SparkSession, root: str) -> DataFrame:
    return classify_exports(Tables(spark, root).export_files)


def latest_matching_export(spark: SparkSession, root: str) -> DataFrame:
    return latest_export(Tables(spark, root).export_files)


def ownership_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path, lines = chosen_lines(t)
    if path is None:
        return spark.createDataFrame([], "path string, total bigint, owned bigint, creator bigint")
    return ownership_split(lines, t.owned_accounts).select(F.lit(path).alias("path"), "*")


def carry_forward_tags(spark: SparkSession, root: str) -> DataFrame:
    return carried_tags(Tables(spark, root).post_snapshot)


def count_preserved_tags(spark: SparkSession, root: str) -> DataFrame:
    tags = carried_tags(Tables(spark, root).post_snapshot)
    return tags.agg(F.count_if(F.col("product") != "").alias("preserved_tags"))


def creator_roster(spark: SparkSession, root: str) -> DataFrame:
    return roster_line(_facts(Tables(spark, root)))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snapshot_changes(t.post_snapshot, _facts(t))


def snapshot_tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return tag_conflicts(Tables(spark, root).post_snapshot)


def read_prior_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return normalize_snapshot(Tables(spark, root).post_snapshot)


def creator_organic_summary(spark: SparkSession, root: str) -> DataFrame:
    return creator_summary(_facts(Tables(spark, root)))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return tier_spread(_facts(Tables(spark, root)))


def directory_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Creator usernames of the chosen export missing from the creator directory."""
    t = Tables(spark, root)
    _, lines = chosen_lines(t)
    posts = not_owned(lines, t.owned_accounts).withColumn("username", clean_username(F.col("account_username")))
    posts = posts.where(F.col("username") != "")
    gaps = lookup_join(posts, unique_lookup(t.creator_directory, "username").withColumnRenamed("username", "_dir"),
                       F.col("username"), "_dir", "left_anti")
    return gaps.groupBy("username").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set(F.when(~is_blank(F.col("account_name")), F.col("account_name"))))
        .alias("account_names"))


def undisclosed_lines(lines: DataFrame, owned: DataFrame, roster: DataFrame, words=DISCLOSURES) -> DataFrame:
    """Creator lines whose whole caption holds none of the disclosure ``words`` as words of their own.

    Letter case is ignored; a letter, digit or underscore next to a word makes it another word.
    """
    pattern = rf"(?i)(?<![\p{{L}}\p{{Nd}}_])({'|'.join(words)})(?![\p{{L}}\p{{Nd}}_])"
    posts = not_owned(lines, owned).where(~F.coalesce(F.col("description"), F.lit("")).rlike(pattern))
    posts = posts.select("row_pos", clean_username(F.col("account_username")).alias("_user"), "post_type", "permalink")
    marks = unique_lookup(roster, "username").withColumnRenamed("username", "_paid")
    return lookup_join(posts, marks, F.col("_user"), "_paid").select(
        "row_pos", F.col("_user").alias("username"), "post_type", "permalink", F.col("_paid").isNotNull().alias("paid"))


def undisclosed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Creator posts of the chosen export that name no advertising or gift relationship."""
    t = Tables(spark, root)
    return undisclosed_lines(chosen_lines(t)[1], t.owned_accounts, t.paid_roster)


def paid_roster_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Paid-roster usernames without a directory entry or without a post in the chosen export."""
    t = Tables(spark, root)
    _, lines = chosen_lines(t)
    posts = (lines.select(clean_username(F.col("account_username")).alias("_u"))
             .groupBy("_u").agg(F.count(F.lit(1)).alias("posts")))
    roster = unique_lookup(t.paid_roster, "username")
    marks = unique_lookup(t.creator_directory, "username").select(F.col("username").alias("_dir"))
    j = roster.join(marks, roster["username"] == marks["_dir"], "left").join(
        posts, roster["username"] == posts["_u"], "left")
    out = j.select("username", F.col("_dir").isNotNull().alias("in_directory"),
                   F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"))
    return out.where(~F.col("in_directory") | (F.col("posts") == 0))


def creator_marketing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Organic post totals and paid-ad totals side by side, per creator name."""
    from reachlens.plans import paid

    organic = creator_organic_summary(spark, root).select(
        F.col("creator").alias("_o_name"), "posts", F.col("reach").alias("organic_reach"))
    paid_totals = paid.creator_paid_totals(spark, root).select(
        F.col("creator_name").alias("_p_name"), "spend", "conversion_value")
    organic = organic.where(F.col("_o_name").isNotNull() & (F.col("_o_name") != ""))
    paid_totals = paid_totals.where(F.col("_p_name").isNotNull() & (F.col("_p_name") != ""))
    j = organic.join(paid_totals, organic["_o_name"] == paid_totals["_p_name"], "full_outer")
    spend = F.coalesce(F.col("spend"), F.lit(0.0))
    value = F.coalesce(F.col("conversion_value"), F.lit(0.0))
    return j.select(
        F.coalesce(F.col("_o_name"), F.col("_p_name")).alias("creator"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce(F.col("organic_reach"), F.lit(0)).cast("bigint").alias("organic_reach"),
        spend.alias("spend"), value.alias("conversion_value"),
        safe_ratio(value, spend).alias("roas"),
        F.col("_o_name").isNotNull().alias("in_organic"),
        F.col("_p_name").isNotNull().alias("in_paid"))
