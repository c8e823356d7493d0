"""Organic post snapshot: ids, ownership, tags, refresh stability."""

import pytest
from pyspark.sql import functions as F

from reachlens.plans import organic, refresh, traffic
from reachlens.schemas import POST_EXPORT, POST_SNAPSHOT_STORED
from reachlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import rows


def line(pos, user, likes="1", permalink=None, name=None, reach="0"):
    """A made-up post-export line."""
    return {"export_file": "exports/a.csv", "row_pos": pos, "post_id": pos, "account_id": 1,
            "account_username": user, "account_name": name, "description": None, "duration_sec": None,
            "publish_time": "6/3/2024 5:07", "permalink": permalink, "post_type": "IG reel",
            "data_comment": None, "date_label": "Lifetime", "views": None, "reach": reach, "likes": likes,
            "shares": None, "follows": None, "comments": None, "saves": None}


def lookups(spark):
    owned = spark.createDataFrame([("house_brand",)], "username string")
    directory = spark.createDataFrame([(f"maker_{i}", f"Creator {i}") for i in range(3)],
                                      "username string, creator string")
    roster = spark.createDataFrame([("maker_1",)], "username string")
    return owned, directory, roster


def facts(spark, lines, snapshot_rows=()):
    owned, directory, roster = lookups(spark)
    snap = spark.createDataFrame(list(snapshot_rows), POST_SNAPSHOT_STORED)
    return organic.post_facts(spark.createDataFrame(lines, POST_EXPORT), owned, directory, roster,
                              organic.carried_tags(snap))


def test_ids_follow_line_order_after_owned_rows_drop(spark):
    lines = [line(5, "maker_0"), line(7, "house_brand"), line(9, "maker_1"), line(11, " house_brand"),
             line(12, None, name="Someone"), line(13, "   ")]
    got = [(r.id, r.handle, r.creator, r.paid) for r in facts(spark, lines).orderBy("id").collect()]
    assert got == [(1, "@maker_0", "Creator 0", False), (2, "@maker_1", "Creator 1", True),
                   (3, "@house_brand", "house_brand", False), (4, "", "Someone", False), (5, "", "", False)]


def test_bad_metric_fails(spark):
    with pytest.raises(Exception):
        facts(spark, [line(1, "maker_0", likes="lots")]).collect()


def snap_row(i, permalink, product):
    return (i, "c", "Instagram", "@c", "Micro", None, "Reel", product, 0, 0, 0, 0, 0, "", permalink, True, False)


def test_tags_last_record_wins_and_empty_permalinks_never_match(spark):
    snapshot = [snap_row(1, "p1", "sofa"), snap_row(2, "p1", ""), snap_row(3, "p2", "lamp"), snap_row(4, "", "rug"),
                snap_row(5, "p3", None)]
    lines = [line(1, "maker_0", permalink="p1"), line(2, "maker_0", permalink="p2"),
             line(3, "maker_0", permalink=None), line(4, "maker_0", permalink="p3")]
    got = {r.permalink: r.product for r in facts(spark, lines, snapshot).collect()}
    assert got == {"p1": "", "p2": "lamp", "": "", "p3": ""}


def test_refresh_of_own_output_has_empty_diff(spark, scratch):
    t = Tables(spark, data_dir())
    first = organic._facts(t)
    store = f"{scratch}/snapshot"
    organic.publish_snapshot(spark, store, first)
    prior = organic.PostSnapshots(spark, store).read()
    path, lines = organic.chosen_lines(t)
    second = organic.post_facts(lines, t.owned_accounts, t.creator_directory, t.paid_roster,
                                organic.carried_tags(prior))
    assert organic.snapshot_changes(prior, second).count() == 0


def test_chosen_export_skips_newer_decoys(spark):
    req = ["Account username", "Post type", "Publish time", "Likes", "Saves"]
    files = spark.createDataFrame([
        ("exports/corrupt.csv", "2026-01-05 00:00:00", 1, None),
        ("exports/decoy.csv", "2026-01-04 00:00:00", 1, ["Publish time", "Post type"]),
        ("exports/a.xlsx", "2026-01-03 00:00:00", 1, req),
        ("exports/a.csv", "2026-01-03 00:00:00", 1, req),
        ("exports/b.csv", "2026-01-02 00:00:00", 1, req),
        ("exports/sub/new.csv", "2026-01-09 00:00:00", 1, req),
    ], "path string, modified string, length bigint, header array<string>").withColumn(
        "modified", F.to_timestamp("modified"))
    assert organic.chosen_export_path(files) == "exports/a.csv"
    verdicts = {r.path: (r.readable, r.is_post_export, r.missing) for r in organic.classify_exports(files).collect()}
    assert verdicts["exports/corrupt.csv"] == (False, False, req)
    assert verdicts["exports/decoy.csv"] == (True, False, ["Account username", "Likes", "Saves"])
    assert "exports/sub/new.csv" not in verdicts


def test_tags_of_a_snapshot_are_joined_without_shuffling_them(spark, scratch):
    t = Tables(spark, data_dir())
    organic.publish_snapshot(spark, scratch + "/posts", organic._facts(t))
    name = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        tags = organic.PostSnapshots(spark, scratch + "/posts").tags()
        _, lines = organic.chosen_lines(t)
        joined = lines.select("permalink").join(tags, "permalink", "left")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert rows(tags) == rows(organic.carried_tags(organic.PostSnapshots(spark, scratch + "/posts").read()))
    finally:
        spark.conf.set(name, limit)
    for row in spark.catalog.listTables():  # as in a session that did not write the table
        if row.name.startswith("bucketed_"):
            spark.sql(f"DROP TABLE {row.name}")
    assert organic.PostSnapshots(spark, scratch + "/posts").tags().count() == tags.count()


def test_ids_are_numbered_before_the_lookups(spark):
    t = Tables(spark, data_dir())
    plan = organic._facts(t)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("post_snapshot") <= 1 and plan.count("_tag_permalink") <= 4
    assert plan.count("Join LeftOuter") == 3  # the roster, the directory and the tags, once each


def test_refresh_publishes_only_changes(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.output: r for r in refresh.weekly_refresh(spark, root, scratch).collect()}
    again = {r.output: r for r in refresh.weekly_refresh(spark, root, scratch).collect()}
    assert all(r.published and r.added == r.rows for r in first.values())
    assert not any(r.published or r.added or r.removed for r in again.values())
    counted = {r.output: r["rows"] for r in refresh.output_row_counts(spark, root, publish_root=scratch + "/counted").collect()}
    assert counted == {name: r["rows"] for name, r in first.items()}
    assert counted["traffic"] == traffic.daily_traffic(spark, root).count()
    assert counted["organic"] == organic.organic_post_facts(spark, root, scratch + "/own").count()
