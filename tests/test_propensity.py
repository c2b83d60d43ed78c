import math

import pytest

from adlens.operators import propensity


def test_shrinkage_formula(spark):
    stats = spark.createDataFrame(
        [(1, "US", 10, 100, 10, 5.0), (1, "US", 11, 1, 1, 2.0), (1, "DE", 12, 9, 0, 0.0), (2, "US", 13, 10, 0, 0.0)],
        "app_id int, country_code string, advertiser_id int, impressions bigint, clicked bigint, revenue double",
    )
    m = 10.0
    got = {r.advertiser_id: r.click_probability for r in propensity.fit(stats, m).collect()}
    p_global = 11 / 120
    p_app1 = (11 + m * p_global) / (110 + m)
    p_seg_us = (11 + m * p_app1) / (101 + m)
    assert got[11] == pytest.approx((1 + m * p_seg_us) / (1 + m))
    p_seg_de = (0 + m * p_app1) / (9 + m)
    assert got[12] == pytest.approx((0 + m * p_seg_de) / (9 + m))
    p_app2 = (0 + m * p_global) / (10 + m)
    assert got[13] == pytest.approx((0 + m * ((0 + m * p_app2) / (10 + m))) / (10 + m))


def test_held_out_loss_not_worse_than_flat_rate(spark, medium_dir):
    from pyspark.sql import functions as F

    from adlens.operators.clean import clean_clicks, clean_impressions
    from adlens.sources.tables import click_log, impression_log

    imps = clean_impressions(impression_log(spark, medium_dir))
    cut = propensity.holdout_cutoff(imps)
    labelled = propensity.labelled_impressions(imps, clean_clicks(click_log(spark, medium_dir)), cut)
    train = propensity.triple_stats(labelled.where(~F.col("held_out")))
    held = propensity.triple_stats(labelled.where(F.col("held_out")))
    base = train.agg(F.sum("clicked") / F.sum("impressions")).first()[0]
    flat = propensity.log_loss(train.select(*propensity.TRIPLE, F.lit(base).alias("click_probability")), held, base)
    model = propensity.log_loss(propensity.fit(train, 10.0), held, base)
    assert not math.isnan(model) and model <= flat


def test_grid_scoring_equals_single_scoring(spark):
    train = spark.createDataFrame(
        [(1, "US", 10, 100, 10, 5.0), (1, None, 11, 5, 1, 2.0), (2, "US", None, 10, 0, 0.0)],
        "app_id int, country_code string, advertiser_id int, impressions bigint, clicked bigint, revenue double",
    )
    held = spark.createDataFrame(
        [(1, "US", 10, 20, 3, 1.0), (1, None, 11, 4, 0, 0.0), (3, "DE", 5, 7, 1, 1.0)], train.schema)
    grid = (1.0, 10.0, 100.0)
    losses = propensity.grid_log_loss(train, held, grid)
    p_global = 11 / 115
    for m in grid:
        assert losses[m] == pytest.approx(propensity.log_loss(propensity.fit(train, m), held, p_global))


def test_expected_revenue_recommendations(spark):
    model = spark.createDataFrame(
        [(1, "US", 10, 0.5), (1, "US", 11, 0.7), (1, "US", None, 0.9), (1, "US", 12, 0.7), (2, None, 13, None)],
        "app_id int, country_code string, advertiser_id int, expected_revenue double")
    rows = {(r.app_id, r.country_code): r.recommended_advertiser_ids
            for r in propensity.recommend_by_expected_revenue(model, k=3).collect()}
    assert rows == {(1, "US"): [11, 12], (2, None): [13]}


def test_registered_jobs_run_end_to_end(spark, small_dir):
    from adlens.plans import reports

    model = reports.click_propensity_model(spark, small_dir)
    rows = model.collect()
    assert len(rows) == reports.advertiser_rates(spark, small_dir).count()
    assert len({r.prior_strength for r in rows}) == 1 and rows[0].prior_strength in propensity.PRIOR_GRID
    assert all(0 <= r.click_probability <= 1 for r in rows)
    lists = reports.propensity_recommendations(spark, small_dir).collect()
    assert len(lists) == len({(r.app_id, r.country_code) for r in rows})
    assert max(len(r.recommended_advertiser_ids) for r in lists) <= 5


def test_ids_without_clicks_are_only_counted(spark):
    imps = spark.createDataFrame([(id_, 1, "IT", 7) for id_ in ("a", "a", "b", "c", None)], "id string, app_id int, country_code string, advertiser_id int")
    labelled = propensity.labelled_impressions(imps, spark.createDataFrame([("a", 0.5), ("a", 1.0), ("x", 9.0)], "impression_id string, revenue double"))
    assert sorted((r.id or "", r.n, r.k, r.revenue) for r in labelled.collect()) == [("", 5, 0, 0.0), ("a", 0, 2, 1.5)]
    assert [tuple(r) for r in propensity.triple_stats(labelled).collect()] == [(1, "IT", 7, 5, 2, 1.5)]


def test_figures_of_several_parts_in_one_row(spark):
    from pyspark.sql import functions as F

    rows = [(1, "IT", 7, None, False, 3, 0, 0.0), (1, "IT", 7, None, True, 2, 0, 0.0), (1, "IT", 7, "a", False, 0, 1, 1.5), (1, "IT", 7, "a", True, 0, 2, 1.5)]
    labelled = spark.createDataFrame(rows, "app_id int, country_code string, advertiser_id int, id string, held_out boolean, n long, k long, revenue double")
    stats = propensity.triple_stats(labelled, {"": F.lit(True), "train_": ~F.col("held_out")})
    assert [tuple(r) for r in stats.collect()] == [(1, "IT", 7, 5, 3, 1.5, 3, 1, 1.5)]
