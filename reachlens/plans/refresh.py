"""The scheduled refresh: traffic report, paid facts and organic snapshot in turn.

Each output is compared with what was published last time, on data rows only
(never the refresh time), and re-published only when rows changed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.diff import multiset_diff
from reachlens.plans import organic, paid, traffic
from reachlens.schemas import SNAPSHOT_COLUMNS
from reachlens.session import state_dir
from reachlens.sinks.versioned import VersionedTable
from reachlens.sources.tables import Tables


def _creator_posts(t: Tables, tags: DataFrame | None) -> DataFrame:
    """The snapshot of the chosen export with ``tags``, or those of the given snapshot table."""
    path, lines = organic.chosen_lines(t)
    if path is None:
        raise FileNotFoundError("no readable post export with the required columns")
    return organic.post_facts(lines, t.owned_accounts, t.creator_directory, t.paid_roster,
                              organic.carried_tags(t.post_snapshot) if tags is None else tags)


def _newest_ads(t: Tables) -> DataFrame:
    return paid.paid_facts(paid.newest_workbook_lines(paid.stored_ads(t)), t.ad_aliases)


def output_row_counts(spark: SparkSession, root: str, as_of=None, days: int = traffic.LOOKBACK_DAYS,
                      publish_root: str | None = None) -> DataFrame:
    """Write the three reports of a refresh and tell how many rows each has, as counted while it was written."""
    publish_root = publish_root or state_dir(spark, "refresh_reports", root)
    t = Tables(spark, root)
    reports = {"traffic": traffic.daily_traffic(spark, root, as_of, days), "paid": _newest_ads(t), "organic": _creator_posts(t, None)}
    counts = []
    for name, rows in reports.items():
        table = VersionedTable(spark, os.path.join(publish_root, name), "json")
        table.write(rows)
        counts.append((name, table.rows))
    return spark.createDataFrame(counts, "output string, rows bigint")


def _changes(old: DataFrame | None, new: DataFrame, rows: int) -> tuple[int, int]:
    """How many rows ``new``, which has ``rows``, adds to ``old`` and how many it lacks."""
    if old is None:
        return rows, 0
    found = multiset_diff(old.select(*new.columns), new, new.columns).groupBy("change").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["change"]: r["n"] for r in found.collect()}
    return counts.get("added", 0), counts.get("removed", 0)


def weekly_refresh(spark: SparkSession, root: str, publish_root: str | None = None, as_of=None,
                   days: int = traffic.LOOKBACK_DAYS) -> DataFrame:
    """Run the three report jobs and publish those whose rows changed.

    Published under ``publish_root`` (default: a folder under the session's
    checkpoint dir for this input): the traffic document with its rows, the
    paid facts of the newest workbook, and the post snapshot, whose tags feed
    the next refresh. Each report is computed and counted once, while it is
    written beside the published version; readers switch only if rows changed.
    Returns one summary row per output.
    """
    publish_root = publish_root or state_dir(spark, "weekly_refresh", root)
    t = Tables(spark, root)
    summary = []

    for name, report in (("traffic", traffic.daily_traffic(spark, root, as_of, days)), ("paid", _newest_ads(t))):
        store = VersionedTable(spark, os.path.join(publish_root, f"{name}_rows"), "json")
        old, version = store.read(report.schema), store.stage(report)
        new = store.read_version(version, report.schema)
        added, removed = _changes(old, new, store.rows)
        changed = old is None or bool(added or removed)
        if changed:
            if name == "traffic":  # before the switch, so that a run stopped here publishes it next time
                traffic.publish_report(new, days, os.path.join(publish_root, traffic.REPORT_FILE))
            store.publish(version)
        summary.append((name, store.rows, added, removed, changed))

    snapshots = organic.PostSnapshots(spark, os.path.join(publish_root, "organic_posts"))
    old, version = snapshots.read(), snapshots.stage(_creator_posts(t, snapshots.tags()))
    added, removed = _changes(old, snapshots.staged(version).select(*SNAPSHOT_COLUMNS), snapshots.records.rows)
    changed = old is None or bool(added or removed)
    if changed:
        snapshots.publish(version)
    summary.append(("organic", snapshots.records.rows, added, removed, changed))

    ran_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame(
        [(o, int(r), int(a), int(d), bool(c), ran_at) for o, r, a, d, c in summary],
        "output string, rows bigint, added bigint, removed bigint, published boolean, ran_at timestamp")
