"""Incremental and streaming jobs end equal to the batch jobs."""

import datetime as dt
import os

from reachlens.plans import paid
from reachlens.schemas import AD_REPORT
from tests.helpers import rows


def test_ad_upsert_writes_only_the_days_it_touches(spark, scratch):
    def lines(*days):
        made = [{"export_file": "w", "row_pos": i, "day": d, "ad_id": 1, "ad_name": "x"} for i, d in enumerate(days)]
        return paid.ad_lines(spark.createDataFrame(made, AD_REPORT), spark.createDataFrame([("a", "b")], "alias string, creator_name string"))

    paid.upsert_latest_facts(spark, scratch, lines("2026-01-01", "2026-01-02", None))
    first = {f: os.stat(f).st_mtime_ns for f in stored_files(scratch) if "2026-01-01" in f}
    out = paid.upsert_latest_facts(spark, scratch, lines("2026-01-02", "2026-01-03"))
    assert sorted(str(r.date) for r in out.collect()) == ["2026-01-01", "2026-01-02", "2026-01-03"]
    assert first and all(os.stat(f).st_mtime_ns == t for f, t in first.items())


def stored_files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
