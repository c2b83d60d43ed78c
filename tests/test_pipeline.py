import datetime as dt
import json

import pytest

from adlens.plans import pipeline

# Made-up landed files for the test.
IMPRESSION_FILE = json.dumps([
    {"id": "a1", "app_id": 1, "country_code": "US", "advertiser_id": 10},
    {"id": "a1", "app_id": 1, "country_code": "US", "advertiser_id": 10},
    {"id": "a2", "app_id": "1", "country_code": "US", "advertiser_id": 11},
    {"id": "b1", "app_id": 2, "country_code": None, "advertiser_id": 20},
    "junk",
])
CLICK_FILE = json.dumps([{"impression_id": "a2", "revenue": 2.0}, {"impression_id": "b1", "revenue": "1.5"},
                         {"impression_id": "zz", "revenue": 9}])


def _write_tables(spark, folder, files):
    rows = [(p, k, dt.datetime(2026, 3, 2, h), b) for h, (p, k, b) in enumerate(files)]
    spark.createDataFrame(rows, "path string, kind string, landed_at timestamp, body string").write.parquet(
        f"{folder}/feed_files.parquet")


def test_run_reports_writes_both_files(spark, tmp_path):
    _write_tables(spark, str(tmp_path / "t"), [("i/1.json", "impressions", IMPRESSION_FILE),
                                               ("c/1.json", "clicks", CLICK_FILE)])
    out = tmp_path / "reports"
    rows = {(r.app_id, r.country_code): (r.impressions, r.clicks, r.revenue, r.recommended_advertiser_ids)
            for r in pipeline.run_reports(spark, str(tmp_path / "t"), str(out)).collect()}
    assert rows == {(1, "US"): (3, 1, 2.0, [11, 10]), (2, None): (1, 1, 1.5, [20])}
    summary = json.loads((out / "summary.json").read_text())
    assert {"app_id": 2, "country_code": "-", "impressions": 1, "clicks": 1, "revenue": 1.5} in summary
    recs = json.loads((out / "recommendations.json").read_text())
    assert {"app_id": 2, "country_code": "null", "recommended_advertiser_ids": [20]} in recs


def test_rejected_elements_are_set_aside(spark, tmp_path):
    _write_tables(spark, str(tmp_path / "t"), [("i/1.json", "impressions", IMPRESSION_FILE),
                                               ("c/1.json", "clicks", '[{"impression_id": "a2"}]')])
    rejects = str(tmp_path / "rejects")
    pipeline.run_reports(spark, str(tmp_path / "t"), str(tmp_path / "out"), rejects_dir=rejects)
    assert {tuple(r) for r in spark.read.parquet(rejects).collect()} == {
        ("impressions", "i/1.json", 5, "not_object", '"junk"'),
        ("clicks", "c/1.json", 1, "missing_field", '{"impression_id":"a2"}')}


def test_conflict_fails_before_writing(spark, tmp_path):
    conflicting = json.dumps([{"id": "a1", "app_id": 1, "country_code": "US"},
                              {"id": "a1", "app_id": 1, "country_code": "DE"}])
    _write_tables(spark, str(tmp_path / "t"), [("i/1.json", "impressions", conflicting),
                                               ("c/1.json", "clicks", CLICK_FILE)])
    out = tmp_path / "reports"
    with pytest.raises(ValueError, match="more than one app and country"):
        pipeline.run_reports(spark, str(tmp_path / "t"), str(out))
    assert not (out / "summary.json").exists() and not (out / "recommendations.json").exists()


def test_rerun_replaces_reports(spark, tmp_path):
    _write_tables(spark, str(tmp_path / "t"), [("i/1.json", "impressions", IMPRESSION_FILE),
                                               ("c/1.json", "clicks", CLICK_FILE)])
    out = tmp_path / "reports"
    for _ in range(2):
        pipeline.run_reports(spark, str(tmp_path / "t"), str(out)).count()
    assert sorted(p.name for p in out.iterdir() if not p.name.endswith(".crc")) == [
        "recommendations.json", "summary.json"]
