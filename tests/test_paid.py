"""Paid facts, totals and the merged current-fact table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reachlens.plans import paid
from reachlens.schemas import AD_REPORT
from reachlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import rows


def ad(file, pos, day, name, spend, value=None, purchases=None, exported=None, ad_id=1, reach=None):
    """A made-up ad-report line."""
    return {"export_file": file, "row_pos": pos, "exported_at": exported or dt.datetime(2026, 1, 5),
            "reporting_starts": "2025-12-01", "reporting_ends": "2026-01-04", "campaign_id": 1,
            "campaign_name": "camp", "ad_set_id": 1, "ad_set_name": "set", "ad_id": ad_id, "ad_name": name,
            "day": day, "reach": reach, "impressions": None, "clicks_all": None, "purchases": purchases,
            "purchases_conversion_value": value, "amount_spent_gbp": spend}


def test_totals_skip_missing_spend(spark):
    ads = spark.createDataFrame([ad("w", 0, "2026-01-01", "x", 10.0, 50.0), ad("w", 1, "2026-01-01", "x", None, 10.0),
                                 ad("w", 2, "2026-01-01", "x", 30.0, None)], AD_REPORT)
    r = paid.workbook_totals(ads).first()
    assert (r.rows, r.spend, r.value, r.roas) == (3, 40.0, 60.0, 1.5)
    zero = spark.createDataFrame([ad("z", 0, "2026-01-01", "x", 0.0, 5.0)], AD_REPORT)
    assert paid.workbook_totals(zero).first().roas is None


def test_facts_keep_every_line_and_resolve_aliases(spark):
    t = Tables(spark, data_dir())
    facts = paid.paid_facts(t.ad_report, t.ad_aliases)
    assert facts.count() == t.ad_report.count()
    aliases = spark.createDataFrame([("maker one", "Creator One")], "alias string, creator_name string")
    ads = spark.createDataFrame([ad("w", 0, "2026-01-01 00:00:00", "c3_influencer_maker_one_PA", 1.0),
                                 ad("w", 1, None, "c3_influencer_other", 1.0),
                                 ad("w", 2, "2026-01-02", None, 1.0)], AD_REPORT)
    got = [(r.date, r.creator_name, r.purchases, r.conversion_value)
           for r in paid.paid_facts(ads, aliases).orderBy("row_pos").collect()]
    assert got == [(dt.date(2026, 1, 1), "Creator One", 0, 0.0), (None, "other", 0, 0.0),
                   (dt.date(2026, 1, 2), None, 0, 0.0)]


def test_missing_required_column_fails(spark):
    t = Tables(spark, data_dir())
    try:
        paid.paid_facts(t.ad_report.drop("amount_spent_gbp"), t.ad_aliases)
    except ValueError as e:
        assert "amount_spent_gbp" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_stored_table_without_a_required_column_fails(spark, scratch):
    t = Tables(spark, data_dir())
    t.ad_report.drop("amount_spent_gbp").write.parquet(f"{scratch}/ad_report.parquet")
    t.ad_aliases.write.parquet(f"{scratch}/ad_aliases.parquet")
    with pytest.raises(ValueError, match="amount_spent_gbp"):
        paid.paid_ad_facts(spark, scratch)


def test_upsert_is_order_independent(spark, scratch):
    t = Tables(spark, data_dir())
    lines = paid.ad_lines(t.ad_report, t.ad_aliases)
    files = sorted(r[0] for r in lines.select("export_file").distinct().collect())
    expected = rows(paid.latest_facts(lines).select(*paid.LATEST_COLUMNS))
    store = f"{scratch}/facts"
    # Newest workbooks first, then the older ones, and one replayed.
    for batch in [files[len(files) // 2:], files[: len(files) // 2], files[-1:]]:
        out = paid.upsert_latest_facts(spark, store, lines.where(F.col("export_file").isin(batch)))
    assert rows(out) == expected


def test_newest_workbook_lines(spark):
    t = Tables(spark, data_dir())
    newest = paid.newest_workbook_lines(t.ad_report)
    assert newest.select("export_file").distinct().count() == 1
    top = t.ad_report.agg(F.max(F.struct("exported_at", "export_file"))).first()[0]
    assert newest.first().export_file == top.export_file
