"""Column functions on edge-case values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.functions.dates import parse_publish_date, week_start
from reachlens.functions.text import (clean_ad_name, clean_username, clip_text, content_type, handle,
                                      metric_cell)

AD_NAMES = [
    ("c3_influencer_maker_one_PA", "maker one"),
    ("c3_influencer_maker PA", "maker PA"),
    ("c3_influencer_maker – Copy", "maker"),
    ("c3_influencer_maker - Copy", "maker - Copy"),
    ("c3_influencer_maker_PA – Copy 2", "maker 2"),
    ("c3_influencer_big_PARTY", "bigRTY"),
    ("c3_influencer_PAT", "PAT"),
    ("_maker_", "maker"),
    (None, None),
]


def test_clean_ad_name(spark):
    df = spark.createDataFrame([(a,) for a, _ in AD_NAMES], "a string")
    got = [r[0] for r in df.select(clean_ad_name(F.col("a"))).collect()]
    assert got == [b for _, b in AD_NAMES]


def test_publish_dates(spark):
    df = spark.createDataFrame([("6/3/2024 5:07",), ("02/30/2024 05:07",), ("06/03/2024 05:07:09",),
                                ("12/29/2025 04:04",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_publish_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 6, 3), None, None, dt.date(2025, 12, 29), None]


def test_metric_cells(spark):
    df = spark.createDataFrame([("12.9",), ("",), ("N/A",), (None,), (" 7 ",), ("-3.5",), ("abc",), ("nan",)],
                               "c string")
    value, bad = metric_cell(F.col("c"))
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    assert got == [(12, False), (0, False), (0, False), (0, False), (7, False), (-3, False), (None, True),
                   (0, False)]


def test_usernames_and_handles(spark):
    df = spark.createDataFrame([(" house_brand",), (None,), ("   ",), ("maker\t",)], "u string")
    u = clean_username(F.col("u"))
    got = [tuple(r) for r in df.select(u, handle(u)).collect()]
    assert got == [("house_brand", "@house_brand"), ("", ""), ("", ""), ("maker", "@maker")]


def test_clip_counts_code_points(spark):
    text = "🛋" * 201
    df = spark.createDataFrame([(text,), (None,)], "d string")
    got = [r[0] for r in df.select(clip_text(F.col("d"))).collect()]
    assert got == ["🛋" * 200, ""]


def test_content_types(spark):
    df = spark.createDataFrame([("IG reel",), ("IG live",), (None,), ("IG Reel",)], "t string")
    got = [r[0] for r in df.select(content_type(F.col("t"))).collect()]
    assert got == ["Reel", "IG live", "", "IG Reel"]


def test_week_start(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 28),), (dt.date(2026, 6, 22),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [dt.date(2026, 6, 22)] * 2


def test_parameter_reads_on_odd_lists(spark):
    from pyspark.errors import PySparkException

    from reachlens.functions.params import first_param, has_param, unrepeated_params
    from reachlens.schemas import WEB_EVENTS
    el = WEB_EVENTS["event_params"].dataType

    def p(key, s=None, d=None):
        return {"key": key, "value": {"string_value": s, "int_value": None, "float_value": None, "double_value": d}}

    lists = [None, [], [p(None, "x"), p("source", "a"), p("page_location", "u"), p("page_location", "v")],
             [p("value", d=2.5), p("source", "b")]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("p", el)]))
    got = df.orderBy("i").select(first_param(F.col("p"), "source", "string_value"),
                                 first_param(F.col("p"), "value", "double_value"),
                                 has_param(F.col("p"), "source"),
                                 unrepeated_params(F.col("p"), ["source", "value"])).collect()
    assert [tuple(r) for r in got] == [(None, None, False, True), (None, None, False, True),
                                       ("a", None, True, True), ("b", 2.5, True, True)]
    twice = spark.createDataFrame([(0, [p("value", d=1.0), p("source", "a"), p("value", d=2.0)])],
                                  T.StructType([T.StructField("i", T.IntegerType()), T.StructField("p", el)]))
    with pytest.raises(PySparkException):
        twice.where(unrepeated_params(F.col("p"), ["source", "value"])).collect()
