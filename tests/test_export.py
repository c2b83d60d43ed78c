import json

from adlens.sources import export


def test_summary_round_trip(spark, tmp_path):
    # Made-up rows for the test, with a null country and awkward text.
    rows = [(1, "US", 3, 1, 2.5), (2, None, 1, 0, 0.0), (None, 'q"uote\\', 2, 2, -1.0), (3, "-", 1, 0, 0.0)]
    df = spark.createDataFrame(rows, export.SUMMARY_SCHEMA)
    path = str(tmp_path / "out" / "summary.json")
    export.write_summary(df, path)
    text = open(path, encoding="utf-8").read()
    parsed = json.loads(text)
    assert {"app_id": None, "country_code": 'q"uote\\', "impressions": 2, "clicks": 2, "revenue": -1.0} in parsed
    back = sorted(map(tuple, export.read_json_array(spark, path, export.SUMMARY_SCHEMA).collect()), key=repr)
    assert back == sorted([(1, "US", 3, 1, 2.5), (2, "-", 1, 0, 0.0), (None, 'q"uote\\', 2, 2, -1.0),
                           (3, "-", 1, 0, 0.0)], key=repr)


def test_recommendations_replace_earlier_file(spark, tmp_path):
    path = str(tmp_path / "recommendations.json")
    first = spark.createDataFrame([(1, None, [3, 2])], export.RECOMMENDATIONS_SCHEMA)
    export.write_recommendations(first, path)
    assert json.loads(open(path).read()) == [{"app_id": 1, "country_code": "null", "recommended_advertiser_ids": [3, 2]}]
    second = spark.createDataFrame([(4, "DE", [])], export.RECOMMENDATIONS_SCHEMA)
    export.write_recommendations(second, path)
    assert json.loads(open(path).read()) == [{"app_id": 4, "country_code": "DE", "recommended_advertiser_ids": []}]
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")) == ["recommendations.json"]


def test_empty_result_is_empty_array(spark, tmp_path):
    path = str(tmp_path / "empty.json")
    export.write_summary(spark.createDataFrame([], export.SUMMARY_SCHEMA), path)
    assert json.loads(open(path).read()) == []
    assert export.read_json_array(spark, path, export.SUMMARY_SCHEMA).count() == 0
