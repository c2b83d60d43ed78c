"""The worked report case: impressions and clicks built by hand."""

import pytest

from adlens.operators import attribution, recommend, summary
from adlens.plans import reports

IMPRESSIONS = [
    ("a1", 1, "US", 10, 1), ("a1", 1, "US", 10, 2), ("a2", 1, "US", 11, 3), ("a3", 1, "US", 12, 4),
    ("a4", 1, "US", 13, 5), ("a5", 1, "US", 14, 6), ("a6", 1, "US", 15, 7),
    ("b1", 2, None, 20, 8), ("b1", 2, None, 21, 9),
    ("c1", 3, "DE", None, 10), (None, 3, "DE", 30, 11), (None, 4, "IT", 40, 12), ("d1", None, "UK", 50, 13),
]
CLICKS = [("a1", 1.0), ("a1", 2.0), ("a2", 2.0), ("a3", 1.5), ("a4", -0.5), ("b1", 4.0), ("c1", 0.25), ("zz", 9.0)]


@pytest.fixture(scope="module")
def frames(spark):
    import datetime as dt

    imps = spark.createDataFrame(
        [(i, a, c, adv, "f1", n, dt.datetime(2026, 3, 1, 0, n)) for i, a, c, adv, n in IMPRESSIONS],
        "id string, app_id int, country_code string, advertiser_id int, source_file string, record_no bigint, "
        "landed_at timestamp",
    )
    clicks = spark.createDataFrame(CLICKS, "impression_id string, revenue double")
    return imps, clicks


def test_summary(frames):
    imps, clicks = frames
    rows = {(r.app_id, r.country_code): (r.impressions, r.clicks, r.revenue)
            for r in summary.segment_summary(imps, clicks).collect()}
    assert rows == {(1, "US"): (7, 5, 6.0), (2, None): (2, 1, 4.0), (3, "DE"): (2, 1, 0.25),
                    (4, "IT"): (1, 0, 0.0), (None, "UK"): (1, 0, 0.0)}


@pytest.mark.parametrize("k, first", [(5, [11, 10, 12, 13, 14]), (4, [11, 10, 12, 13]), (1, [11])])
def test_recommendations(frames, k, first):
    imps, clicks = frames
    rows = {(r.app_id, r.country_code): r.recommended_advertiser_ids
            for r in recommend.recommend_advertisers(imps, clicks, k).collect()}
    assert rows[(1, "US")] == first
    assert rows[(2, None)] == [20, 21][:k]
    assert rows[(3, "DE")] == ([] if k == 1 else [30])
    assert rows[(4, "IT")] == [40]
    assert rows[(None, "UK")] == [50]


def test_last_row_attribution(frames):
    imps, clicks = frames
    rows = {(r.app_id, r.country_code): (r.impressions, r.clicks)
            for r in summary.summary_by_last_row(imps, clicks).collect()}
    assert rows[(3, "DE")] == (1, 1)
    assert rows[(4, "IT")] == (2, 0)
    assert sum(v[0] for v in rows.values()) == 13


def test_repeated_impression_leaves_clicks_alone(frames, spark):
    imps, clicks = frames
    doubled = imps.unionByName(imps)
    once = {(r.app_id, r.country_code): (r.clicks, r.revenue) for r in summary.segment_summary(imps, clicks).collect()}
    twice = {(r.app_id, r.country_code): (r.clicks, r.revenue)
             for r in summary.segment_summary(doubled, clicks).collect()}
    assert once == twice


def test_id_in_two_segments_counts_in_both(frames, spark):
    imps, clicks = frames
    extra = spark.createDataFrame([("a2", 9, "US", 11, "f2", 1, None)], imps.schema)
    rows = {(r.app_id, r.country_code): r.clicks for r in summary.segment_summary(imps.unionByName(extra), clicks).collect()}
    assert rows[(9, "US")] == 1 and rows[(1, "US")] == 5


def test_partitioning_changes_no_ranking(frames):
    imps, clicks = frames
    base = sorted(map(tuple, recommend.recommend_advertisers(imps, clicks).collect()), key=repr)
    shuffled = sorted(map(tuple, recommend.recommend_advertisers(imps.repartition(7), clicks.repartition(3)).collect()),
                      key=repr)
    assert base == shuffled


def test_orphan_clicks_count_nowhere(frames):
    imps, clicks = frames
    facts = attribution.attribute_clicks(imps, clicks).collect()
    assert all(r.id != "zz" for r in facts)


def test_week_ends_are_the_given_days(spark, tmp_path):
    # Made-up log for the test: it covers one week only, and each week end still has its list.
    spark.sql("""select 'a' id, '1' app_id, '10' advertiser_id, 'US' country_code, 'f' source_file, 1L record_no,
        timestamp'2026-03-03T00:00:00Z' landed_at""").write.parquet(f"{tmp_path}/impression_log.parquet")
    spark.sql("""select 'a' impression_id, '2.5' revenue, 'f' source_file, 1L record_no,
        timestamp'2026-03-04T00:00:00Z' landed_at""").write.parquet(f"{tmp_path}/click_log.parquet")
    rows = reports.recommendations_as_of_week_end(spark, str(tmp_path)).selectExpr(
        "date_format(as_of, 'dd') day", "recommended_advertiser_ids ids").collect()
    assert sorted((r.day, r.ids) for r in rows) == [(day, [10]) for day in ("08", "15", "22", "29")]
