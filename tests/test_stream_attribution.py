"""Continuous attribution where one id holds a third of all rows, in many segments."""

import random
from pathlib import Path

from adlens.operators.clean import clean_clicks, clean_impressions
from adlens.operators.recommend import recommend_advertisers
from adlens.operators.summary import segment_summary
from adlens.streaming import attribution
from adlens.streaming.sources import CLICK_LOG_SCHEMA, IMPRESSION_LOG_SCHEMA


def test_hot_id_in_any_order(spark, tmp_path):
    import datetime as dt

    draw = random.Random(1)
    # made-up rows; "hot" stands for an id that broken producers share
    id_ = lambda: draw.choice(["hot", f"id{draw.randrange(300)}", f"id{draw.randrange(300)}"])
    when = lambda: dt.datetime(2026, 3, draw.randrange(1, 4), draw.randrange(24), tzinfo=dt.timezone.utc)
    shown = [(draw.choice([id_(), None]), str(draw.randrange(4)), str(draw.randrange(6)), draw.choice(["IT", "DE", None]), "f", n, when()) for n in range(1500)]
    clicked = [(id_(), str(draw.randrange(-2, 9)), "f", n, when()) for n in range(600)]
    parts = [(shown[:200], clicked[:500]), (shown[200:], []), ([], clicked[500:])]
    folders = [str(tmp_path / name) for name in ("impressions", "clicks", "out")]
    for imps, clks in parts:
        for rows, schema, folder in ((imps, IMPRESSION_LOG_SCHEMA, folders[0]), (clks, CLICK_LOG_SCHEMA, folders[1])):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        attribution.attribute_continuously(spark, *folders)
    imps, clks = clean_impressions(spark.createDataFrame(shown, IMPRESSION_LOG_SCHEMA)), clean_clicks(spark.createDataFrame(clicked, CLICK_LOG_SCHEMA))
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(attribution.read_segment_summary(spark, folders[2])) == rows(segment_summary(imps, clks))
    assert rows(attribution.read_recommendations(spark, folders[2])) == rows(recommend_advertisers(imps, clks))


def test_only_clicked_ids_are_looked_up(spark):
    places = spark.createDataFrame([("a", 1, "IT", 7, 2, 0), ("a", 1, "IT", 7, 1, 3), ("b", 1, "IT", 7, 9, 3), (None, 1, "IT", 7, 9, 3)], attribution.PLACES_SCHEMA + ", batch_id long")
    clicks = spark.createDataFrame([("a", 0, 1, 0.5, 2), ("c", 0, 1, 0.5, 3), (None, 0, 1, 0.5, 3)], attribution.CLICKS_SCHEMA + ", batch_id long")
    assert [tuple(r) for r in attribution._clicked_places(places, clicks).collect()] == [("a", 1, "IT", 7, 0)]


def test_ids_without_clicks_are_left_out_before_the_lookup(spark):
    places = spark.range(20_000).selectExpr("concat('id', id) as id", "1 as app_id", "'IT' as country_code", "7 as advertiser_id", "1L as impressions", "0L as batch_id")
    clicks = spark.range(0, 20_000, 10).selectExpr("concat('id', id) as id", "0L as window_start", "1L as clicks", "0.5D as revenue", "0L as batch_id")
    left = {r.id for r in attribution._perhaps_clicked(places, clicks).collect()}
    assert {f"id{i}" for i in range(0, 20_000, 10)} <= left and len(left) < 2_100


def test_finished_writes_remove_their_shuffle_files(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folders = [str(tmp_path / name) for name in ("impressions", "clicks", "out")]
    spark.createDataFrame([("a", "1", "7", "IT", "f", 1, at)], IMPRESSION_LOG_SCHEMA).write.parquet(folders[0])
    spark.createDataFrame([("a", "0.5", "f", 1, at)], CLICK_LOG_SCHEMA).write.parquet(folders[1])
    files = lambda: {path.name for path in Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]).rglob("shuffle_*.data")}
    before = files()
    attribution.attribute_continuously(spark, *folders)
    # only the cached lookup of clicked ids may keep its own
    assert len(files() - before) <= 3
