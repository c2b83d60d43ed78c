"""Laws the reports satisfy on the given tables."""

import math

import pytest

from adlens.plans import reports

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_reconciliation(spark, data_root, data):
    folder = str(data_root / data)
    t = reports.reconcile_totals(spark, folder).first()
    assert t.impression_rows == t.summary_impressions
    assert t.accepted_clicks == t.matched_clicks + t.orphan_clicks
    assert math.isclose(t.accepted_revenue, t.matched_revenue + t.orphan_revenue, rel_tol=1e-9, abs_tol=1e-9)
    assert t.summary_clicks >= t.matched_clicks
    if reports.segment_conflicts(spark, folder).isEmpty():
        assert t.summary_clicks == t.matched_clicks


@pytest.mark.parametrize("data", DATA)
def test_both_reports_cover_the_same_segments(spark, data_root, data):
    folder = str(data_root / data)
    summary = {(r.app_id, r.country_code) for r in reports.segment_summary(spark, folder).collect()}
    recs = {(r.app_id, r.country_code) for r in reports.recommend_advertisers(spark, folder).collect()}
    assert summary == recs
    rollup = reports.summary_rollup(spark, folder).where("level = 'total'").first()
    assert rollup.impressions == spark.read.parquet(f"{folder}/impression_log.parquet").count()
