"""Sessions and multi-touch credit against brute-force versions on small made-up events."""

import datetime as dt

import pandas as pd

from reachlens.plans import visitors
from tests.helpers import event, events_df, param, rows, tagged

T0 = dt.datetime(2024, 1, 15, 10, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def touch(user, campaign, minutes, medium="influencer"):
    return tagged("20240115", "page_view", campaign=campaign, medium=medium, user=user, ts=at(minutes))


def buy(user, minutes, value, tid=None):
    params = [param("value", d=value)] + ([param("transaction_id", s=tid)] if tid else [])
    return event("20240115", "purchase", params, user=user, ts=at(minutes))


EVENTS = [
    touch("a", "c1", 0), touch("a", "c2", 5), buy("a", 10, 100.0, "t1"), buy("a", 11, 100.0, "t1"),
    touch("a", "c3", 20),                       # after the purchase: no credit
    touch("b", "c1", 0), touch("b", "c1", 1), buy("b", 2, 30.0), buy("b", 2, 30.0),  # two id-less purchases
    touch("c", "c9", 0, medium="cpc"), buy("c", 3, 7.0, "t9"),                         # no influencer touch
    touch("d", "c4", -60 * 24 * 40), buy("d", 0, 5.0, "t4"),                           # touch too old
    # c5 touches before and after the purchase on the same day; c6 sits between its first two touches.
    touch("e", "c5", 0), touch("e", "c6", 30), touch("e", "c5", 45), buy("e", 50, 9.0, "t5"),
    touch("e", "c5", 55),
    touch("f", "c7", 0.5), touch("f", "c8", 0.5), buy("f", 0.5, 4.0, "t6"),             # tie at the purchase instant
    touch("g", "c1", -60 * 24 * 3), touch("g", "c2", -1.5), buy("g", 0.25, 2.0, "t7"),  # latest touch in an earlier minute
    touch("g", "c1", 0.75),
]


def brute_force(events, window_days=30):
    """Per purchase, every campaign touched earlier that day or within the window, equal shares."""
    e = pd.DataFrame(events)
    out = {}
    purchases = e[e.event_name == "purchase"]
    seen = set()
    for _, p in purchases.iterrows():
        tid = next((x["value"]["string_value"] for x in p.event_params if x["key"] == "transaction_id"), None)
        value = next(x["value"]["double_value"] for x in p.event_params if x["key"] == "value")
        if tid is not None:
            if (p.user_pseudo_id, tid) in seen:
                continue
            seen.add((p.user_pseudo_id, tid))
        touches = {}
        for _, t in e[e.user_pseudo_id == p.user_pseudo_id].iterrows():
            ps = {x["key"]: x["value"]["string_value"] for x in t.event_params}
            if ps.get("medium") == "influencer" and ps.get("campaign") and t.event_timestamp <= p.event_timestamp \
                    and t.event_timestamp.date() >= p.event_timestamp.date() - dt.timedelta(days=window_days):
                touches[ps["campaign"]] = max(touches.get(ps["campaign"], t.event_timestamp), t.event_timestamp)
        latest = max(touches.values(), default=None)
        for c, last in touches.items():
            n, cp, cr, lt = out.get(c, (0, 0.0, 0.0, 0))
            out[c] = (n + 1, cp + 1 / len(touches), cr + value / len(touches), lt + (last == latest))
    return out


def test_multi_touch_matches_brute_force(spark):
    got = {r.campaign: (r.touched_purchases, round(r.credited_purchases, 9), round(r.credited_revenue, 9),
                        r.last_touch_purchases)
           for r in visitors.multi_touch(events_df(spark, EVENTS), "2024-07-08").collect()}
    want = {c: (n, round(a, 9), round(b, 9), lt) for c, (n, a, b, lt) in brute_force(EVENTS).items()}
    assert got == want
    assert got["c5"][3] == 1 and got["c6"][3] == 0          # c5's touch at 45 is the latest; the one at 55 is too late
    assert got["c7"][3] == 1 and got["c8"][3] == 1          # a touch at the purchase instant counts, ties share it


def test_sessions_take_landing_campaign_of_earliest_tagged_event(spark):
    sid = [param("ga_session_id", i=77)]
    evs = [event("20240115", "page_view", sid, ts=at(1)),
           event("20240115", "page_view", sid + [param("campaign", s="late"), param("medium", s="m2")], ts=at(3)),
           event("20240115", "session_start", sid + [param("campaign", s="first"), param("medium", s="m1")], ts=at(2)),
           event("20240115", "purchase", sid + [param("transaction_id", s="x")], ts=at(4)),
           event("20240115", "purchase", sid + [param("transaction_id", s="x")], ts=at(5)),
           event("20240115", "page_view", [param("ga_session_id", s="not-int")], ts=at(6))]
    got = rows(visitors.sessions(events_df(spark, evs)))
    assert got == rows([("u1", "1", 77, "20240115", at(1), at(5), 5, 2, 1, "first", "m1")])


def test_session_attribution_credits_purchases_to_the_landing_campaign(spark):
    def sid(n, *extra):
        return [param("ga_session_id", i=n), *extra]
    tags = [param("source", s="ig"), param("medium", s="influencer"), param("campaign", s="c1")]
    evs = [
        event("20240115", "session_start", sid(1, *tags), ts=at(0)),
        event("20240115", "page_view", sid(1, param("campaign", s="c2"), param("medium", s="cpc")), ts=at(1)),
        event("20240115", "purchase", sid(1, param("transaction_id", s="t1"), param("value", d=10.0)), ts=at(2)),
        event("20240115", "purchase", sid(1, param("transaction_id", s="t1"), param("value", d=99.0)), ts=at(3)),
        event("20240115", "purchase", sid(1, param("value", d=1.5)), ts=at(4)),
        event("20240115", "purchase", sid(1, param("value", i=7)), ts=at(5)),          # value in the int slot
        event("20240115", "session_start", sid(2, *tags), user="u2", ts=at(0)),       # no purchase
        event("20240115", "session_start", sid(3, param("campaign", s="c9"), param("medium", s="cpc")),
              user="u3", ts=at(0)),
        event("20240115", "purchase", sid(3, param("transaction_id", s="t3")), user="u3", ts=at(1)),
        event("20240115", "purchase", sid(4, param("transaction_id", s="t4")), user="u4", ts=at(1)),  # untagged
        event("20240115", "session_start", tags, user="u5", ts=at(0)),                # no session id
    ]
    got = rows(visitors.session_attribution(events_df(spark, evs), "2024-01-20"))
    assert got == rows([(dt.date(2024, 1, 15), "ig", "c1", 2, 1, 3, 11.5)])


def test_visitor_jobs_do_not_depend_on_partitioning(spark):
    from reachlens.sources.events import read_web_events
    from tests.conftest import data_dir
    events = read_web_events(spark, data_dir("sf0.001"))
    shuffled = events.repartition(3, "user_pseudo_id")
    assert rows(visitors.sessions(events)) == rows(visitors.sessions(shuffled))
    assert rows(visitors.session_attribution(events, "2026-06-30")) == \
        rows(visitors.session_attribution(shuffled, "2026-06-30"))
    assert rows(visitors.multi_touch(events, "2026-06-30")) == rows(visitors.multi_touch(shuffled, "2026-06-30"))


def test_funnel_counts_sessions_reaching_each_step(spark):
    tags = [param("source", s="ig"), param("medium", s="influencer"), param("campaign", s="c1")]

    def sid(n, *extra):
        return [param("ga_session_id", i=n), *extra]
    evs = [
        event("20240115", "session_start", sid(1, *tags), ts=at(0)),
        event("20240115", "view_item", sid(1), ts=at(1)),
        event("20240115", "view_item", sid(1), ts=at(2)),                        # counted once per session
        event("20240115", "add_to_cart", sid(1), ts=at(3)),
        event("20240115", "purchase", sid(1, param("transaction_id", s="t")), ts=at(4)),
        event("20240115", "session_start", sid(2, *tags), user="u2", ts=at(0)),
        event("20240115", "view_item", sid(2), user="u2", ts=at(1)),
        event("20240115", "session_start", sid(3, param("medium", s="cpc"), param("campaign", s="c9")),
              user="u3", ts=at(0)),
        event("20240115", "purchase", sid(3), user="u3", ts=at(1)),               # landed on another medium
    ]
    got = rows(visitors.funnel_by_campaign(events_df(spark, evs), "2024-01-20"))
    assert got == rows([("ig", "c1", 2, 2, 1, 0, 1, 0.5)])


def test_multi_touch_reads_its_checkpoint_not_the_event_files(spark):
    from reachlens.sources.events import read_web_events
    from tests.conftest import data_dir
    df = visitors.multi_touch(read_web_events(spark, data_dir("sf0.001")), "2026-06-30")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
