import pytest
from pyspark.sql import functions as F

from adlens.operators import recommend


def test_smoothed_rates_shrink_toward_segment(spark):
    rates = spark.createDataFrame(
        [(1, "US", 10, 1, 5.0), (1, "US", 11, 1000, 100.0), (1, "US", 12, 10, None)],
        "app_id int, country_code string, advertiser_id int, impressions bigint, revenue double",
    ).withColumn("rate", F.col("revenue") / F.col("impressions"))
    out = {r.advertiser_id: r for r in recommend.smoothed_advertiser_rates(rates, prior_impressions=100).collect()}
    seg_rate = 105.0 / 1011
    assert out[10].smoothed_rate == pytest.approx((5.0 + 100 * seg_rate) / 101)
    assert out[12].smoothed_rate == pytest.approx((0.0 + 100 * seg_rate) / 110)
    # Raw rates 5.0, 0.1 and null shrink to about 0.152, 0.100 and 0.094.
    assert out[11].smoothed_rate == pytest.approx((100.0 + 100 * seg_rate) / 1100)
    assert {a: out[a].rank for a in (10, 11, 12)} == {10: 1, 11: 2, 12: 3}
