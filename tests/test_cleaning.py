from pyspark.sql import functions as F

from adlens.functions.cleaning import null_if_marker, strict_decimal, strict_int
from adlens.operators import clean


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_markers(spark):
    values = ["", "NULL", "null", "Null", "NA", "na", "nA", " NA", "n/a", "-", "None", "US", None]
    assert _apply(spark, values, null_if_marker) == [
        None, None, None, None, None, None, None, " NA", "n/a", "-", "None", "US", None]


def test_strict_int(spark):
    values = ["17", "+17", "017", "-1", " 17", "17 ", "17.0", "#17", "2147483647", "2147483648",
              "-2147483648", "1e2", "１７", "", None, "17\n"]
    assert _apply(spark, values, strict_int) == [
        17, 17, 17, -1, None, None, None, None, 2147483647, None, -2147483648, None, None, None, None, None]


def test_strict_decimal(spark):
    values = ["1.25", " 1.25 ", "-0.5", "0", "1e2", "3.084e-01", ".5", "5.", "1,5", "$1.9", "NaN", "Infinity",
              "-Infinity", "1e400", "NA", "", None, "0.68abc"]
    assert _apply(spark, values, strict_decimal) == [
        1.25, 1.25, -0.5, 0.0, 100.0, 0.3084, 0.5, 5.0, None, None, None, None, None, None, None, None, None, None]


def test_clicks_split_into_accepted_and_rejected(spark):
    # Made-up click rows for the test, odd values included.
    rows = [("a", "1.5"), ("A", "2"), ("a ", "-1"), ("NULL", "1"), (None, "1"), ("b", "NaN"), ("b", None),
            ("c", "1,5"), ("c", "1.5"), ("c", "1.5")]
    log = spark.createDataFrame(rows, "impression_id string, revenue string")
    accepted = sorted(tuple(r) for r in clean.clean_clicks(log).collect())
    assert accepted == [("A", 2.0), ("a", 1.5), ("a ", -1.0), ("c", 1.5), ("c", 1.5)]
    rejects = sorted((r.impression_id or "", r.reason) for r in clean.click_rejects(log).collect())
    assert rejects == [("", "invalid_impression_id"), ("NULL", "invalid_impression_id"),
                       ("b", "invalid_revenue"), ("b", "invalid_revenue"), ("c", "invalid_revenue")]


def test_impressions_never_dropped(spark):
    rows = [(None, None, None, None), ("", "", "", ""), ("x", "oops", "us", "+3"), ("x", "4", "NA", "4.0")]
    log = spark.createDataFrame(rows, "id string, app_id string, country_code string, advertiser_id string")
    out = [tuple(r) for r in clean.clean_impressions(log).collect()]
    assert out == [(None, None, None, None), (None, None, None, None), ("x", None, "us", 3), ("x", 4, None, None)]


def test_cluster_settings_scale_with_input():
    from adlens.session import cluster_settings

    small = cluster_settings(1 << 30, cores=8)
    big = cluster_settings(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"
