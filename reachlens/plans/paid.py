"""Paid ads: ad-report workbook lines to per-ad daily facts and summaries.

The creator behind an ad is recovered from the ad name (see
``functions.text.clean_ad_name``) and resolved through an alias table.
Weekly workbooks overlap (each covers the previous 28 days and may revise
figures), so the merged view keeps, per ad and day, the line of the newest
workbook.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.dates import ad_day_is_valid, parse_ad_day
from reachlens.functions.formatting import kpi_line, safe_ratio
from reachlens.functions.text import clean_ad_name
from reachlens.operators.latest import latest_per_key
from reachlens.operators.lookups import lookup_join, unique_lookup
from reachlens.session import state_dir
from reachlens.sinks.json import write_json_records
from reachlens.sinks.partitioned import PartitionedTable
from reachlens.sinks.versioned import VersionedTable
from reachlens.sources.tables import Tables, read_table

log = logging.getLogger(__name__)

# Ad-report columns the facts are built from.
REQUIRED_AD_COLUMNS = ["day", "campaign_name", "ad_name", "reach", "clicks_all", "purchases",
                       "purchases_conversion_value", "amount_spent_gbp"]
FACT_COLUMNS = ["export_file", "row_pos", "date", "creator_name", "campaign", "ad_name", "reach",
                "clicks", "purchases", "conversion_value", "spend"]
LATEST_COLUMNS = ["ad_id", "export_file", "date", "creator_name", "campaign", "ad_name", "reach",
                  "clicks", "purchases", "conversion_value", "spend"]
STORED_FACTS = ("ad_id bigint, export_file string, date date, creator_name string, campaign string, ad_name string, reach bigint, "
                "clicks bigint, purchases bigint, conversion_value double, spend double, exported_at timestamp, row_pos bigint")
INFLUENCER_AD_PREFIX = "c3_influencer_"


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"ad report lacks required columns: {', '.join(missing)}")


def _zero_if_missing(c, zero):
    """NULL (and NaN, which spreadsheets produce for blanks) become ``zero``."""
    if isinstance(zero, float):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    return F.coalesce(c, F.lit(zero).cast("bigint"))


def ad_lines(ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every ad-report line as a fact row, keeping ad_id and exported_at for merging."""
    require_columns(ads, REQUIRED_AD_COLUMNS)
    cleaned = ads.withColumn("_cleaned", clean_ad_name(F.col("ad_name")))
    lookup = unique_lookup(aliases, "alias", "creator_name").withColumnRenamed("creator_name", "_alias_creator")
    joined = lookup_join(cleaned, lookup, F.col("_cleaned"), "alias")
    return joined.select(
        "export_file", "row_pos",
        F.col("exported_at") if "exported_at" in ads.columns else F.lit(None).cast("timestamp").alias("exported_at"),
        F.col("ad_id") if "ad_id" in ads.columns else F.lit(None).cast("bigint").alias("ad_id"),
        parse_ad_day(F.col("day")).alias("date"),
        F.coalesce(F.col("_alias_creator"), F.col("_cleaned")).alias("creator_name"),
        F.col("campaign_name").alias("campaign"),
        "ad_name",
        F.col("reach").cast("bigint").alias("reach"),
        F.col("clicks_all").cast("bigint").alias("clicks"),
        _zero_if_missing(F.col("purchases").cast("bigint"), 0).alias("purchases"),
        _zero_if_missing(F.col("purchases_conversion_value").cast("double"), 0.0).alias("conversion_value"),
        F.col("amount_spent_gbp").cast("double").alias("spend"),
    )


def paid_facts(ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """One fact row per ad-report line (repeats kept), in the published column order."""
    return ad_lines(ads, aliases).select(*FACT_COLUMNS)


def workbook_totals(ads: DataFrame) -> DataFrame:
    """Per workbook: line count, spend, purchase value and ROAS (ratio of the sums)."""
    out = ads.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount_spent_gbp"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("purchases_conversion_value"), F.lit(0.0)).alias("value"),
    )
    return out.withColumn("roas", safe_ratio(F.col("value"), F.col("spend")))


def workbook_kpis(ads: DataFrame) -> DataFrame:
    """Printable KPI line per workbook."""
    t = workbook_totals(ads)
    return t.select("export_file", kpi_line(F.col("spend"), F.col("value")).alias("line"))


def _newest_line_order():
    # Newest workbook first, ties to the greater file name, then the last line in it.
    return F.struct("exported_at", "export_file", "row_pos")


def latest_facts(lines: DataFrame) -> DataFrame:
    """One current row per (date, ad_id) from the newest workbook holding it."""
    dated = lines.where(F.col("date").isNotNull())
    values = [c for c in LATEST_COLUMNS if c not in ("date", "ad_id")] + ["exported_at", "row_pos"]
    return latest_per_key(dated, ["date", "ad_id"], _newest_line_order(), values)


def upsert_latest_facts(spark: SparkSession, store_path: str, lines: DataFrame) -> DataFrame:
    """Merge new workbook lines into the stored current facts; returns them all.

    The table has a partition per day, and only the days of the new lines are
    written. Stored rows keep their workbook time, so a workbook older than the
    stored figures never overwrites them.
    """
    store = PartitionedTable(spark, store_path, STORED_FACTS, "date")
    days = [r[0] for r in lines.where("date is not null").select("date").distinct().collect()]  # 28 a workbook
    rows = store.read().where(F.col("date").isin(days)).unionByName(lines.select(*store.schema.names))
    store.replace(latest_facts(rows))
    return store.read().select(*LATEST_COLUMNS)


def creator_daily(latest: DataFrame) -> DataFrame:
    out = latest.groupBy("date", "creator_name").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.coalesce(F.sum("reach"), F.lit(0)).cast("bigint").alias("reach"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("conversion_value"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
    )
    return out.withColumn("roas", safe_ratio(F.col("conversion_value"), F.col("spend")))


def creator_totals(latest: DataFrame) -> DataFrame:
    """Whole-period totals per creator, ranked by spend (dense rank, ties share).

    The rank window runs over the per-creator aggregate, one row per creator.
    """
    out = latest.groupBy("creator_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("conversion_value"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
    )
    out = out.withColumn("roas", safe_ratio(F.col("conversion_value"), F.col("spend")))
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("spend").desc())).cast("int"))


def campaign_totals(latest: DataFrame) -> DataFrame:
    out = latest.groupBy("campaign").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("creator_name").alias("creators"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("conversion_value"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
    )
    return out.withColumn("roas", safe_ratio(F.col("conversion_value"), F.col("spend")))


def unmatched_aliases(ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned creator names of influencer ads that no alias matches."""
    lines = ads.where(F.col("ad_name").isNotNull() & F.col("ad_name").contains(INFLUENCER_AD_PREFIX))
    lines = lines.withColumn("cleaned_name", clean_ad_name(F.col("ad_name")))
    misses = lookup_join(lines, unique_lookup(aliases, "alias"), F.col("cleaned_name"), "alias", "left_anti")
    return misses.groupBy("cleaned_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ad_id").alias("ads"),
        F.coalesce(F.sum("amount_spent_gbp"), F.lit(0.0)).alias("spend"),
        F.min(parse_ad_day(F.col("day"))).alias("first_day"),
        F.max(parse_ad_day(F.col("day"))).alias("last_day"),
    )


def metric_revisions(ads: DataFrame) -> DataFrame:
    """Ad-days whose figures differ between the workbooks that report them."""
    lines = ads.withColumn("date", parse_ad_day(F.col("day"))).where(F.col("date").isNotNull())
    per_book = latest_per_key(
        lines, ["date", "ad_id", "export_file"], F.col("row_pos"),
        ["exported_at", "reach", "purchases", "purchases_conversion_value", "amount_spent_gbp"])
    figures = F.struct("reach", "purchases", "purchases_conversion_value", "amount_spent_gbp")
    book = F.struct("exported_at", "export_file")
    out = per_book.groupBy("date", "ad_id").agg(
        F.count(F.lit(1)).alias("workbooks"),
        F.count_distinct(figures).alias("_versions"),
        F.min_by(figures, book).alias("_first"),
        F.max_by(figures, book).alias("_last"),
    ).where((F.col("workbooks") >= 2) & (F.col("_versions") >= 2))
    return out.select(
        "date", "ad_id", "workbooks",
        F.col("_first.amount_spent_gbp").alias("first_spend"),
        F.col("_last.amount_spent_gbp").alias("last_spend"),
        F.col("_first.purchases_conversion_value").alias("first_value"),
        F.col("_last.purchases_conversion_value").alias("last_value"),
        F.col("_first.purchases").alias("first_purchases"),
        F.col("_last.purchases").alias("last_purchases"),
    )


def bad_day_lines(ads: DataFrame) -> DataFrame:
    """Lines whose non-NULL day is malformed or not a real date, with all raw cells."""
    return ads.where(F.col("day").isNotNull() & ~ad_day_is_valid(F.col("day")))


def validate_workbooks(ads: DataFrame) -> DataFrame:
    """Per workbook: lines, NULL and bad days, days outside the report range,
    lines with negative figures and verbatim repeated lines."""
    day = parse_ad_day(F.col("day"))
    starts = F.try_to_date(F.col("reporting_starts"), "yyyy-MM-dd")
    ends = F.try_to_date(F.col("reporting_ends"), "yyyy-MM-dd")
    negative = F.lit(False)
    for c in ["reach", "impressions", "clicks_all", "purchases", "purchases_conversion_value",
              "amount_spent_gbp"]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    content = F.struct(*[c for c in ads.columns if c not in ("row_pos",)])
    return ads.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("day").isNull()).alias("null_day"),
        F.count_if(F.col("day").isNotNull() & ~ad_day_is_valid(F.col("day"))).alias("bad_day"),
        F.count_if(day.isNotNull() & ((day < starts) | (day > ends))).alias("out_of_range"),
        F.count_if(negative).alias("negative"),
        (F.count(F.lit(1)) - F.count_distinct(content)).alias("repeated"),
    )


def newest_workbook_lines(ads: DataFrame) -> DataFrame:
    """Lines of the workbook with the latest export time (ties: greater file name)."""
    newest = ads.groupBy().agg(F.max(F.struct("exported_at", "export_file")).alias("_n"))
    # One-row key, joined on the file name.
    key = newest.select(F.col("_n.export_file").alias("_newest_file"))
    return ads.join(F.broadcast(key), ads["export_file"] == key["_newest_file"], "left_semi")


# Jobs over a data folder -------------------------------------------------

def stored_ads(t: Tables) -> DataFrame:
    """The ad-report lines; fails if a column the facts need is not stored."""
    return read_table(t.spark, t.root, "ad_report", REQUIRED_AD_COLUMNS)


def publish_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write paid facts as JSON records and log their totals, taken while writing; returns the stored records."""
    totals = Observation()
    counted = facts.observe(totals, F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("spend"), F.sum("conversion_value").alias("value"))
    stored = write_json_records(counted, path)
    spend, value = (totals.get.get(k) or 0.0 for k in ("spend", "value"))
    log.info("%s ad lines, spend %.2f, value %.2f, ROAS %s", totals.get.get("rows", 0), spend, value, f"{value / spend:.2f}" if spend else "n/a")
    return stored


def paid_ad_facts(spark: SparkSession, root: str, publish_path: str | None = None) -> DataFrame:
    """Publish the facts of every workbook line as JSON records and return them."""
    t = Tables(spark, root)
    return publish_facts(paid_facts(stored_ads(t), t.ad_aliases), publish_path or state_dir(spark, "paid_facts", root))


def paid_totals_roas(spark: SparkSession, root: str) -> DataFrame:
    return workbook_totals(Tables(spark, root).ad_report).select("export_file", "rows", "spend", "value", "roas")


def format_kpis(spark: SparkSession, root: str) -> DataFrame:
    return workbook_kpis(Tables(spark, root).ad_report)


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """The newest figures per ad and day of all workbooks of a data folder."""
    t = Tables(spark, root)
    return latest_facts(ad_lines(stored_ads(t), t.ad_aliases)).select(*LATEST_COLUMNS)


def paid_ad_latest(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Merge the workbooks into the stored current facts and return those; days in no workbook any more stay."""
    t = Tables(spark, root)
    return upsert_latest_facts(spark, store_path or state_dir(spark, "paid_latest", root), ad_lines(stored_ads(t), t.ad_aliases))


def creator_paid_daily(spark: SparkSession, root: str) -> DataFrame:
    return creator_daily(current_facts(spark, root))


def creator_paid_totals(spark: SparkSession, root: str) -> DataFrame:
    return creator_totals(current_facts(spark, root))


def campaign_paid_totals(spark: SparkSession, root: str) -> DataFrame:
    return campaign_totals(current_facts(spark, root))


def unmatched_ad_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmatched_aliases(t.ad_report, t.ad_aliases)


def ad_metric_revisions(spark: SparkSession, root: str) -> DataFrame:
    return metric_revisions(Tables(spark, root).ad_report)


def ad_report_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Workbook validation summary; lines with a bad day become the next version of the
    table at ``quarantine_path`` (default: in the job's state folder)."""
    ads = Tables(spark, root).ad_report
    VersionedTable(spark, quarantine_path or state_dir(spark, "ad_report_quarantine", root)).write(bad_day_lines(ads))
    return validate_workbooks(ads)
