"""Flattened events, shared audiences, weekly performance, disclosures and the refresh from files."""

import os

import pytest
from pyspark.sql import functions as F

from reachlens.plans import event_facts, organic, paid
from reachlens.schemas import POST_EXPORT
from reachlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import events_df, tagged


def test_flat_events_merge_copies(spark):
    again = tagged("intraday_20240120", "purchase", value=5.0, date="20240120")
    made = [again, dict(again, shard="20240120"), tagged("20240120", "purchase", value=6.0, user=None)]
    got = event_facts.flat_events(events_df(spark, made)).select("value", "copies", "campaign").collect()
    assert sorted(map(tuple, got)) == [(5.0, 2, "c1"), (6.0, 1, "c1")]
    facts = event_facts.web_event_facts(spark, data_dir("sf0.001"))
    assert facts.agg(F.sum("copies")).first()[0] == Tables(spark, data_dir("sf0.001")).web_events.count()
    assert facts.columns == event_facts.FACT_COLUMNS


def test_flat_events_shuffle_no_nested_values(spark):
    # Made-up events: copies but for the sign of a zero, and one that differs only in a parameter no column shows.
    made = [tagged("20240120", "purchase", value=v, date="20240120") for v in (0.0, -0.0)]
    other = dict(made[0], event_params=[*made[0]["event_params"], {"key": "unseen", "value": {"int_value": 1}}])
    facts = event_facts.flat_events(events_df(spark, [*made, other]))
    assert sorted(r.copies for r in facts.collect()) == [1, 2]
    plan = facts._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert moved and not any("event_params" in line or "traffic_source" in line for line in moved)


def test_event_facts_rewrite_only_changed_days(spark, scratch):
    first = [tagged(f"2024012{i}", "page_view", user="a", date=f"2024012{i}") for i in range(3)]
    late = tagged("20240123", "page_view", user="b", date="20240120")

    def run(made):
        events_df(spark, made).write.mode("overwrite").parquet(f"{scratch}/web_events.parquet")
        facts = event_facts.web_event_facts(spark, scratch, f"{scratch}/facts")
        files = {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/facts") for f in names if f.endswith(".parquet")}
        return facts.agg(F.sum("copies")).first()[0], files

    n, before = run(first)
    again, same = run(first)
    more, after = run([*first, late])
    assert (n, again, more) == (3, 3, 4) and same == before
    assert {f.split("/date=")[1][:10] for f in before - after} == {"2024-01-20"}


def test_audience_overlap_equals_brute_force(spark):
    seen = {"a": "uvw", "b": "vw", "": "w", "c": "x"}  # made-up campaigns and their visitors
    made = [tagged("20240120", "page_view", campaign=c, user=u) for c, users in seen.items() for u in users * 2]
    made += [tagged("20240120", "page_view", campaign="d", user="w", medium="Influencer"),
             tagged("20240120", "page_view", campaign=None, user="w"), tagged("20240120", "page_view", campaign="c", user=None)]
    expected = sorted((a, b, len(seen[a]), len(seen[b]), len(set(seen[a]) & set(seen[b])))
                      for a in seen for b in seen if a < b and set(seen[a]) & set(seen[b]))
    assert sorted(map(tuple, event_facts.audience_overlap(events_df(spark, made)).collect())) == expected


def test_disclosures_are_words_of_their_own(spark):
    captions = ["AD | new", "look #ad", "(Gifted)", "Paid Partnership with", "x" * 300 + " ad",
                "adore", "read", "ad_hoc", "éad", None, ""]
    lines = spark.createDataFrame([{"row_pos": i, "account_username": " maker ", "description": c} for i, c in enumerate(captions)],
                                  POST_EXPORT)
    names = spark.createDataFrame([("maker",)], "username string")
    got = organic.undisclosed_lines(lines, names, names).orderBy("row_pos").collect()
    assert [r.row_pos for r in got] == [5, 6, 7, 8, 9, 10] and got[0].username == "maker" and got[0].paid
