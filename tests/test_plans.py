"""Physical plans: no Python in batch jobs, no cartesian products, pruned scans."""

import pytest

from adlens.plans import reports

BATCH = ["segment_summary", "recommend_advertisers", "advertiser_rates", "segment_conflicts", "top_clicked_ids",
         "approx_revenue_quantiles", "reconcile_totals", "summary_rollup", "clicks_before_impressions",
         "recommendations_as_of_week_end", "deduplicate_impression_log", "hourly_click_revenue"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.clicks_per_impression(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "click_log" in line][0]
    assert "ReadSchema: struct<impression_id:string,revenue:string>" in scan


def test_filters_reach_the_scan(spark, small_dir):
    clicks = _plan(reports.clean_clicks(spark, small_dir))
    assert "PushedFilters: [IsNotNull(impression_id), IsNotNull(revenue)]" in clicks
    detail = _plan(reports.segment_detail(spark, small_dir))
    assert "EqualTo(country_code,US)" in detail


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.top_advertisers(spark, small_dir))
    assert "WindowGroupLimit" in plan
