import datetime as dt

from adlens.streaming.dedup import deduplicate_continuously, read_deduplicated
from adlens.streaming.sources import IMPRESSION_LOG_SCHEMA


def test_rows_days_behind_are_kept_and_copies_dropped(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(name, day):
        row = ("a", "1", "7", "DE", name, 1, dt.datetime(2026, 3, day, 9, tzinfo=dt.timezone.utc))
        spark.createDataFrame([row, row], IMPRESSION_LOG_SCHEMA).write.mode("append").parquet(landing)
        deduplicate_continuously(spark, landing, out)

    land("new", 10)
    land("late", 5)
    land("new", 10)
    assert spark.read.parquet(f"{out}/elements").count() == 2
    assert sorted(r.source_file for r in read_deduplicated(spark, out).collect()) == ["late", "new"]
