"""Sketch-based reports against exact counts and brute-force ranks."""

import math

import pytest
from pyspark.sql import functions as F

from adlens.plans import reports

SEG = ["app_id", "country_code"]


def _by_segment(df, value):
    return {(r.app_id, r.country_code): r[value] for r in df.collect()}


def _within(estimate, exact):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, data):
    folder = str(data_root / data)
    exact_ids = _by_segment(reports.id_duplication(spark, folder), "distinct_ids")
    approx_ids = _by_segment(reports.approx_distinct_ids_per_segment(spark, folder), "approx_ids")
    assert approx_ids.keys() == exact_ids.keys()
    assert all(_within(approx_ids[k], exact_ids[k]) for k in exact_ids)
    exact_adv = _by_segment(reports.advertiser_coverage(spark, folder), "distinct_advertisers")
    approx_adv = _by_segment(reports.approx_distinct_advertisers_per_segment(spark, folder), "approx_advertisers")
    assert all(_within(approx_adv[k], exact_adv[k]) for k in exact_adv)


def test_daily_reach(spark, medium_dir):
    from adlens.functions.time import utc_day

    imps = reports.clean_impressions(spark, medium_dir)
    clicks = reports.clean_clicks(spark, medium_dir)
    exact_i = {r.day: r.n for r in imps.groupBy(utc_day("landed_at").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    exact_c = {r.day: r.n for r in clicks.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count_distinct("impression_id").alias("n")).collect()}
    days = {r.day for r in reports.daily_landing_volumes(spark, medium_dir).collect()}
    reach = reports.approx_daily_reach(spark, medium_dir).collect()
    assert {r.day for r in reach} == days
    for r in reach:
        assert _within(r.approx_impression_ids, exact_i.get(r.day, 0))
        assert _within(r.approx_clicked_ids, exact_c.get(r.day, 0))


def test_revenue_quantiles_rank(spark, medium_dir):
    imps = reports.clean_impressions(spark, medium_dir)
    clicks = reports.clean_clicks(spark, medium_dir)
    seg_ids = imps.where(F.col("id").isNotNull()).select(*SEG, "id").distinct()
    joined = seg_ids.join(clicks, seg_ids["id"] == clicks["impression_id"])
    values = {}
    for r in joined.groupBy(*SEG).agg(F.sort_array(F.collect_list("revenue")).alias("v")).collect():
        values[(r.app_id, r.country_code)] = r.v
    rows = reports.approx_revenue_quantiles(spark, medium_dir).collect()
    assert {(r.app_id, r.country_code) for r in rows} == set(values)
    for r in rows:
        v = values[(r.app_id, r.country_code)]
        n = len(v)
        assert r.clicks == n
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_revenue_quantiles_with_shared_ids(spark):
    # Made-up rows for the test: "s" occurs in two segments, "u" in one.
    imps = spark.createDataFrame(
        [("s", 1, "US"), ("s", 2, "DE"), ("u", 1, "US"), ("u", 1, "US"), (None, 3, "IT")],
        "id string, app_id int, country_code string")
    clicks = spark.createDataFrame([("s", float(i)) for i in range(1, 6)] + [("u", 10.0), ("x", 99.0)],
                                   "impression_id string, revenue double")
    rows = {(r.app_id, r.country_code): (r.clicks, r.p50, r.p99)
            for r in reports.approx.approx_revenue_quantiles(imps, clicks).collect()}
    assert rows == {(1, "US"): (6, 3.0, 10.0), (2, "DE"): (5, 3.0, 5.0)}
