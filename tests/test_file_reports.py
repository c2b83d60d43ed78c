"""Continuous reports over deliveries that are made up for the test: corrections, repeats, conflicts and late clicks."""

import datetime as dt

import pytest

from adlens.plans.pipeline import run_reports_on_feed
from adlens.streaming import ingest
from adlens.streaming.file_reports import read_reports, report_continuously

FEED = "path string, kind string, landed_at timestamp, body string"


def impression(id_, app, advertiser=1, country="IT"):
    return f'{{"id":"{id_}","app_id":{app},"country_code":"{country}","advertiser_id":{advertiser}}}'


DELIVERIES = [
    ("c1", "clicks", 1, '[{"impression_id":"a","revenue":1.5},{"impression_id":"b","revenue":"x"}]'),  # before its impression
    ("i1", "impressions", 2, f'[{impression("a", 1)},{impression("b", 1, 2)},5,{impression("g", 9)}]'),
    ("i2", "impressions", 2, f'[{impression("a", 2)}]'),  # a conflict that the correction below removes
    ("i1", "impressions", 2, f'[{impression("a", 1)},{impression("b", 1, 2)},5,{impression("g", 9)}]'),
    ("i2", "impressions", 3, f'[{impression("d", 2)},{impression("NA", 2)}]'),
    ("c2", "clicks", 3, '[{"impression_id":"b","revenue":4},{"impression_id":"d","revenue":2},{"impression_id":"zz","revenue":9}]'),
    ("i1", "impressions", 4, f'[{impression("a", 1)},{impression("b", 3, 2)}]'),  # segment 9 disappears, b moves
    ("c1", "clicks", 5, "[{"),  # cut: all its clicks are taken back
    ("c3", "clicks", 6, '[{"impression_id":"d","revenue":0.25}]'),
]


def frame(spark, rows):
    return spark.createDataFrame([(path, kind, dt.datetime(2026, 3, day), body) for path, kind, day, body in rows], FEED)


def test_reports_follow_corrections(spark, tmp_path):
    results = {}
    for size in (2, 9):  # deliveries that land before each run
        landing, out = str(tmp_path / f"landing{size}"), str(tmp_path / f"out{size}")
        for start in range(0, len(DELIVERIES), size):
            frame(spark, DELIVERIES[start : start + size]).coalesce(1).write.mode("append").parquet(landing)
            if 3 <= start + size <= 4:  # the conflict has landed, its correction has not
                with pytest.raises(ValueError, match="more than one app and country"):
                    report_continuously(spark, landing, out)
            else:
                report_continuously(spark, landing, out)
        results[size] = sorted(map(repr, read_reports(spark, out).collect()))
    wanted = run_reports_on_feed(spark, frame(spark, DELIVERIES))
    assert results[2] == results[9] == sorted(map(repr, wanted.collect()))
    assert len(results[2]) == 3
    assert {r.problem for r in ingest.read_invalid_deliveries(spark, out).collect()} == {"malformed"}
