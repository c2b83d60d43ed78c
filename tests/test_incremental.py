import datetime as dt

import pytest

from adlens.plans import incremental, reports
from tests.compare import _close, normalise


def test_restart_and_rerun(spark, small_dir, tmp_path):
    table = str(tmp_path / "summary")
    days = incremental.landing_days(spark, small_dir)
    incremental.merge_days(spark, small_dir, table, until=days[len(days) // 2])
    assert list(incremental.merged_days(spark, table)) == days[: len(days) // 2 + 1]
    incremental.merge_days(spark, small_dir, table)
    first = normalise([tuple(r) for r in incremental.read_summary(spark, table).collect()])
    incremental.merge_days(spark, small_dir, table)
    again = normalise([tuple(r) for r in incremental.read_summary(spark, table).collect()])
    assert first == again
    batch = normalise([tuple(r) for r in reports.segment_summary(spark, small_dir).collect()])
    assert len(first) == len(batch)
    assert all(_close(a[:5], b) for a, b in zip(first, batch))
    assert all(isinstance(r[5], dt.date) for r in first)


def test_rows_landing_after_a_days_merge_are_counted(spark, tmp_path):
    utc = dt.timezone.utc
    imps, clicks = [], []

    def land(rows, name, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    def merge():
        land(imps, "impression_log", "id string, app_id string, advertiser_id string, country_code string, source_file string, record_no bigint, landed_at timestamp")
        land(clicks, "click_log", "impression_id string, revenue string, source_file string, record_no bigint, landed_at timestamp")
        incremental.merge_days(spark, str(tmp_path), str(tmp_path / "table"))
        return {(r.app_id, r.country_code): (r.impressions, r.clicks, r.revenue, r.updated_day) for r in incremental.read_summary(spark, str(tmp_path / "table")).collect()}

    first, second = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    at = lambda day, hour: dt.datetime(day.year, day.month, day.day, hour, tzinfo=utc)
    imps += [("a", "1", "7", "DE", "f", 1, at(first, 8)), ("b", "2", "7", "DE", "f", 2, at(first, 8))]
    assert merge() == {(1, "DE"): (1, 0, 0.0, first), (2, "DE"): (1, 0, 0.0, first)}
    imps.append(("a", "1", "7", "DE", "g", 1, at(first, 15)))
    clicks.append(("a", "0.5", "c", 1, at(second, 1)))
    expected = {(1, "DE"): (2, 1, 0.5, second), (2, "DE"): (1, 0, 0.0, first)}
    assert merge() == expected
    assert merge() == expected  # nothing landed since
    imps.append(("b", "2", "7", "DE", "late", 1, at(first, 3)))
    with pytest.raises(ValueError):
        merge()


def test_additions_of_several_steps_at_once(spark):
    imps = spark.createDataFrame([(1, "IT", "a", 1), (1, "IT", "a", 2), (2, "IT", "b", 0), (1, "IT", None, 0)], "app_id int, country_code string, id string, step int")
    clicks = spark.createDataFrame([("a", 0.5, 0), ("a", 1.0, 2), ("b", 2.0, 1), ("old", 4.0, 1), ("c", 8.0, 1)], "impression_id string, revenue double, step int")
    old_pairs = spark.createDataFrame([(3, None, "old")], incremental.PAIRS_SCHEMA)
    old_clicks = spark.createDataFrame([("old", 5, 5.0), ("b", 2, 1.0)], incremental.CLICKS_SCHEMA)
    added = incremental._additions(imps, clicks, old_pairs, old_clicks).collect()
    assert sorted(map(tuple, added), key=str) == [
        (0, 1, "IT", 1, 0, 0.0), (0, 2, "IT", 1, 2, 1.0), (1, 1, "IT", 1, 1, 0.5), (1, 2, "IT", 0, 1, 2.0), (1, 3, None, 0, 1, 4.0), (2, 1, "IT", 1, 1, 1.0)]


def test_every_step_leaves_a_full_summary(spark):
    old, days = dt.date(2026, 3, 1), [dt.date(2026, 3, day) for day in (2, 3, 4)]
    before = spark.createDataFrame([(1, None, 5, 1, 0.5, old), (2, "IT", 1, 0, 0.0, old)], incremental.SUMMARY_SCHEMA)
    deltas = spark.createDataFrame([(0, 1, None, 1, 0, 0.0), (2, 1, None, 0, 2, 1.0), (1, 3, "DE", 4, 0, 0.0)], "step int, app_id int, country_code string, d_imp long, d_clicks long, d_rev double")
    states = incremental._states(before, deltas, days).collect()
    assert sorted(map(tuple, states), key=str) == [
        (0, 1, None, 6, 1, 0.5, days[0]), (0, 2, "IT", 1, 0, 0.0, old),
        (1, 1, None, 6, 1, 0.5, days[0]), (1, 2, "IT", 1, 0, 0.0, old), (1, 3, "DE", 4, 0, 0.0, days[1]),
        (2, 1, None, 6, 3, 1.5, days[2]), (2, 2, "IT", 1, 0, 0.0, old), (2, 3, "DE", 4, 0, 0.0, days[1])]
