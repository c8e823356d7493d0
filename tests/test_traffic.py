"""Daily creator-traffic report: edge cases, ordering, plan shape."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reachlens.plans import traffic
from reachlens.sources.events import newest_partition, read_web_events
from tests.conftest import data_dir
from tests.helpers import event, events_df, param, rows, tagged

AS_OF = "2024-07-08"  # cutoff 20240110


def report(spark, evs):
    return traffic.traffic_report(events_df(spark, evs), AS_OF, 180)


def test_sessions_are_distinct_visitor_keys(spark):
    evs = [tagged("20240115", "session_start", user="u1", stream="1"),
           tagged("20240115", "session_start", user="u1", stream="1"),
           tagged("20240115", "session_start", user="u1", stream="2"),
           tagged("20240115", "session_start", user="1", stream="23", campaign="k"),
           tagged("20240115", "session_start", user="12", stream="3", campaign="k")]
    got = {(r.campaign, r.sessions) for r in report(spark, evs).collect()}
    assert got == {("c1", 2), ("k", 1)}


def test_null_users_and_unmatched_purchases(spark):
    evs = [tagged("20240115", "session_start", user=None, campaign="nulls"),
           tagged("20240116", "purchase", value=5.0),  # no session group that day
           tagged("20240117", "session_start", campaign=None),
           tagged("20240117", "purchase", campaign=None, value=9.0),
           tagged("20240118", "session_start"),
           tagged("20240118", "purchase", value_int=40)]
    got = rows(report(spark, evs))
    assert got == rows([
        (dt.date(2024, 1, 15), "social", "nulls", 0, 0, 0.0),
        (dt.date(2024, 1, 17), "social", None, 1, 0, 0.0),
        (dt.date(2024, 1, 18), "social", "c1", 1, 1, 0.0)])


def test_medium_and_window(spark):
    evs = [tagged("20240115", "session_start", medium="Influencer"),
           tagged("20240115", "session_start", medium=None, campaign="x"),
           tagged("20240109", "session_start", campaign="old"),
           tagged("20240110", "session_start", campaign="edge"),
           tagged("intraday_20230101", "session_start", campaign="intra", date="20240120")]
    got = {r.campaign for r in report(spark, evs).collect()}
    assert got == {"edge", "intra"}


def test_repeated_parameter_fails(spark):
    ev = event("20240115", "session_start", [param("medium", s="influencer"), param("medium", s="influencer")])
    with pytest.raises(PySparkException):
        report(spark, [ev]).collect()


def test_page_location_repeats_are_fine(spark):
    ev = tagged("20240115", "session_start")
    ev["event_params"] += [param("page_location", s="a"), param("page_location", s="b")]
    assert report(spark, [ev]).count() == 1


def test_envelope_orders_rows(spark):
    evs = [tagged("20240115", "session_start", source=None),
           tagged("20240116", "session_start", source="b"),
           tagged("20240116", "session_start", source="a"),
           tagged("20240116", "session_start", source="a", campaign=None)]
    env = traffic.report_envelope(report(spark, evs), 180, updated_at="2024-07-08T00:00:00Z").first()
    keys = [(r.date, r.creator, r.campaign) for r in env.rows]
    assert keys == [(dt.date(2024, 1, 16), "a", None), (dt.date(2024, 1, 16), "a", "c1"),
                    (dt.date(2024, 1, 16), "b", "c1"), (dt.date(2024, 1, 15), None, "c1")]
    assert env.lookback_days == 180


def test_empty_envelope_has_empty_rows(spark):
    env = traffic.report_envelope(report(spark, [tagged("20240101", "session_start")]), 180).first()
    assert env.rows == []


def test_one_pass_equals_join_form(spark):
    events = read_web_events(spark, data_dir())
    as_of = traffic.newest_shard_day(events)
    e = traffic.report_events(events, as_of, 180)
    key = F.concat("user_pseudo_id", "stream_id")
    s = e.where(F.col("event_name") == "session_start").groupBy("date", "creator", "campaign").agg(
        F.count_distinct(key).alias("sessions"))
    p = e.where(F.col("event_name") == "purchase").groupBy("date", "creator", "campaign").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue"))
    j = s.join(p, ["date", "creator", "campaign"], "left").select(
        "date", "creator", "campaign", "sessions", F.coalesce("transactions", F.lit(0)).alias("t"),
        F.coalesce("revenue", F.lit(0.0)).alias("r"))
    assert rows(traffic.traffic_report(events, as_of, 180)) == rows(j)


def test_plan_prunes_shards_and_scans_once(spark):
    df = traffic.daily_traffic(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(shard,20260101)" in plan
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    events = read_web_events(spark, data_dir())
    as_of = traffic.newest_shard_day(events)
    a = traffic.traffic_report(events, as_of, 180)
    b = traffic.traffic_report(events.repartition(3, "user_pseudo_id"), as_of, 180)
    assert rows(a) == rows(b)


def test_published_report_equals_the_rows_it_returns(spark, scratch):
    root = data_dir("sf0.001")
    got = traffic.traffic_attribution(spark, root, publish_root=scratch).collect()
    with open(f"{scratch}/{traffic.REPORT_FILE}", encoding="utf-8") as file:
        document = json.load(file)
    assert document["lookback_days"] == 180 and document["updated_at"].endswith("Z")
    assert [(str(r.date), r.creator, r.campaign, r.sessions, r.transactions, r.revenue) for r in got] == [
        tuple(r[c] for c in ("date", "creator", "campaign", "sessions", "transactions", "revenue")) for r in document["rows"]]
    assert rows(got) == rows(traffic.daily_traffic(spark, root)) and len(got) > 100


def test_repeated_parameter_of_any_event_fails(spark):
    scroll = event("20240115", "scroll", [param("source", s="a"), param("source", s="b")])
    with pytest.raises(PySparkException):
        report(spark, [tagged("20240115", "session_start"), scroll]).collect()


def test_report_day_comes_from_the_folders_of_the_log(spark, scratch):
    made = [tagged("20240115", "session_start"), tagged("intraday_20240116", "session_start")]
    events_df(spark, made).write.partitionBy("shard").parquet(f"{scratch}/web_events.parquet")
    assert newest_partition(spark, scratch) == traffic.report_day(spark, scratch) == dt.date(2024, 1, 16)
    assert traffic.daily_traffic(spark, scratch).count() == 2
    assert newest_partition(spark, data_dir()) is None
