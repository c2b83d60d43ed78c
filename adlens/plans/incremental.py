"""A persistent summary table, merged one landing day at a time.

Each UTC landing day is merged in order. The day's (segment, id) pairs pick up
the clicks their id already had, and the day's clicks go to every segment their
id occurs in, so the table after day D equals the summary over everything landed
up to D. What all pending days add is worked out together, so the logs are not
read again for each day. Each merge's folder (its pairs, its clicks per id, the
full summary and a note of the rows merged) appears in one atomic rename, and
nothing is rewritten.

A day may still be open when it is merged. The note tells how many of its
rows were there and when the last one landed; the next run merges the rows
that landed since as a further part of the day, and skips days without any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.time import utc_day
from adlens.operators.attribution import of_clicked_ids
from adlens.operators.clean import clean_clicks, clean_impressions
from adlens.session import materialize, work_dir
from adlens.sources.atomic import write_series_once
from adlens.sources.tables import click_log, impression_log

PAIRS_SCHEMA = "app_id int, country_code string, id string"
CLICKS_SCHEMA = "impression_id string, clicks bigint, revenue double"
SUMMARY_SCHEMA = "app_id int, country_code string, impressions bigint, clicks bigint, revenue double, updated_day date"
NOTE_SCHEMA = "day date, n bigint, last bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _merges(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the committed merges, in order."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return [f"{table_dir}/{name}" for name in sorted(names) if name.startswith("merge=")]


def _landed(after: int | None, upto: int, day: dt.date) -> Column:
    """Rows landed on a UTC day after one moment and up to another, as a range on landed_at with constant bounds.

    Unlike a filter on a computed date, the range reaches the Parquet scan,
    so row groups (or date partitions) of other days are skipped.
    """
    start = F.timestamp_micros(F.lit(_micros(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))))
    later = F.col("landed_at") >= start if after is None else F.col("landed_at") > F.timestamp_micros(F.lit(after))
    return later & (F.col("landed_at") <= F.timestamp_micros(F.lit(upto)))


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _additions(imps: DataFrame, clicks: DataFrame, old_pairs: DataFrame, old_clicks: DataFrame) -> DataFrame:
    """What each ``step`` of new rows adds to each segment.

    A click counts in a segment from the step in which both it and its id's
    first impression there have landed, so one join serves all steps.
    """
    before = F.lit(-1).alias("step")
    pairs = imps.select(*SEGMENT, "id", "step").unionByName(old_pairs.select(*SEGMENT, "id", before))
    per_id = clicks.select("impression_id", "step", F.lit(1).cast("bigint").alias("clicks"), "revenue").unionByName(
        old_clicks.select("impression_id", before, "clicks", "revenue"))
    per_id = per_id.groupBy("impression_id", F.col("step").alias("clicked")).agg(F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue"))
    first = of_clicked_ids(pairs, per_id).groupBy(*SEGMENT, "id").agg(F.min("step").alias("shown"))
    counted = first.join(per_id, first["id"] == per_id["impression_id"]).select(
        F.greatest("shown", "clicked").alias("step"), *SEGMENT, F.lit(0).cast("bigint").alias("impressions"), "clicks", "revenue")
    shown = imps.groupBy("step", *SEGMENT).agg(F.count(F.lit(1)).alias("impressions"))
    return shown.withColumn("clicks", F.lit(0).cast("bigint")).withColumn("revenue", F.lit(0.0)).unionByName(counted.where("step >= 0")).groupBy(
        "step", *SEGMENT).agg(F.sum("impressions").alias("d_imp"), F.sum("clicks").alias("d_clicks"), F.sum("revenue").alias("d_rev"))


def _states(before: DataFrame, deltas: DataFrame, days: list[dt.date]) -> DataFrame:
    """The full summary after each ``step``, from the one before them and what each adds; step n merges rows of ``days[n]``."""
    day = F.element_at(F.array(*[F.lit(day) for day in days]), F.col("step") + 1)
    rows = before.withColumn("step", F.lit(-1)).unionByName(deltas.select(
        "step", *SEGMENT, F.col("d_imp").alias("impressions"), F.col("d_clicks").alias("clicks"), F.col("d_rev").alias("revenue"), day.alias("updated_day")))
    in_order = Window.partitionBy(*SEGMENT).orderBy("step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a segment's figures hold until the step before the next one that changes them
    until = F.lead("step", 1, len(days)).over(in_order) - 1
    sums = rows.select("step", *SEGMENT, *[F.sum(name).over(so_far).alias(name) for name in ("impressions", "clicks", "revenue")], "updated_day", until.alias("until"))
    steps = F.explode(F.sequence(F.greatest("step", F.lit(0)), "until")).alias("step")
    return sums.where("until >= 0").select(steps, *SEGMENT, "impressions", "clicks", "revenue", "updated_day")


def _landings(spark: SparkSession, tables_dir: str) -> dict[dt.date, tuple[int, int]]:
    """For each UTC landing day of both logs, in order: its rows, and when the last one landed (one small aggregation)."""
    rows = impression_log(spark, tables_dir).select("landed_at").unionByName(click_log(spark, tables_dir).select("landed_at"))
    days = rows.groupBy(utc_day("landed_at").alias("day")).agg(F.count("*").alias("n"), F.unix_micros(F.max("landed_at")).alias("last"))
    return {r.day: (r.n, r["last"]) for r in days.orderBy("day").collect()}


def landing_days(spark: SparkSession, tables_dir: str) -> list[dt.date]:
    """UTC landing days of both logs, in order."""
    return list(_landings(spark, tables_dir))


def merged_days(spark: SparkSession, table_dir: str) -> dict[dt.date, tuple[int, int]]:
    """For each merged day: the rows merged so far, and when the last of them landed."""
    notes = _read(spark, [f"{merge}/note" for merge in _merges(spark, table_dir)], NOTE_SCHEMA)
    days = notes.groupBy("day").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return {r.day: (r.n, r["last"]) for r in days.orderBy("day").collect()}


def merge_days(spark: SparkSession, tables_dir: str, table_dir: str, until: dt.date | None = None) -> None:
    """Merge all rows not yet in the table that landed up to the day ``until``, inclusive.

    Raises ``ValueError`` if a day's rows changed other than by later
    landings, as the table could not be brought in line any more.
    """
    logs = impression_log(spark, tables_dir), click_log(spark, tables_dir)
    merged = merged_days(spark, table_dir)
    pending = []
    for day, (rows, last) in _landings(spark, tables_dir).items():
        known, after = merged.get(day, (0, None))
        if (until is not None and day > until) or rows == known:
            continue
        landed = _landed(after, last, day)
        if known and sum(log.where(landed).count() for log in logs) != rows - known:
            raise ValueError(f"rows landed on {day} before its last merge have been added or removed since")
        pending.append((day, landed, (day, rows - known, last)))
    if not pending:
        return
    step = F.coalesce(*[F.when(landed, F.lit(i)) for i, (_, landed, _) in enumerate(pending)])
    imps, clicks = (rows.withColumn("step", step).where("step is not null") for rows in (clean_impressions(logs[0]), clean_clicks(logs[1])))
    done = _merges(spark, table_dir)
    old_pairs, old_clicks = (_read(spark, [f"{merge}/{name}" for merge in done], schema) for name, schema in (("pairs", PAIRS_SCHEMA), ("clicks", CLICKS_SCHEMA)))
    deltas = materialize(_additions(imps, clicks, old_pairs, old_clicks), "additions")
    notes = [(i, *note) for i, (_, _, note) in enumerate(pending)]
    tables = {
        "pairs": imps.where("id is not null").select("step", *SEGMENT, "id"),
        "clicks": clicks.groupBy("step", "impression_id").agg(F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")),
        "summary": _states(read_summary(spark, table_dir), deltas, [day for day, _, _ in pending]),
        "note": spark.createDataFrame(notes, f"step int, {NOTE_SCHEMA}"),
    }
    write_series_once(spark, tables, "step", [f"{table_dir}/merge={len(done) + i:06d}" for i in range(len(pending))])


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its last merge."""
    done = _merges(spark, table_dir)
    return _read(spark, [f"{merge}/summary" for merge in done[-1:]], SUMMARY_SCHEMA)


def read_summary_as_of(spark: SparkSession, table_dir: str, day: dt.date) -> DataFrame:
    """The table as it stood once all rows landed up to ``day`` were merged.

    Every merge left a full summary, so this is the last one of a day up to
    ``day``. Raises ``ValueError`` if rows of such a day were only merged
    after those of a later one, as no merge holds that state.
    """
    done = _merges(spark, table_dir)
    number = F.regexp_extract("_metadata.file_path", r"merge=(\d+)/note/", 1).cast("int")
    known = dict(_read(spark, [f"{merge}/note" for merge in done], NOTE_SCHEMA).select(number, "day").collect()) if done else {}
    notes = [(merge, known[i]) for i, merge in enumerate(done)]
    upto = [merge for merge, merged in notes if merged <= day]
    if upto != [merge for merge, _ in notes[: len(upto)]]:
        raise ValueError(f"rows landed up to {day} were merged after later ones")
    return _read(spark, [f"{merge}/summary" for merge in upto[-1:]], SUMMARY_SCHEMA)


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Segments whose impressions or clicks differ between two states of the summary."""
    b, a = before.alias("b"), after.alias("a")
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in SEGMENT]
    value = lambda side, name: F.coalesce(F.col(f"{side}.{name}"), F.lit(0.0 if name == "revenue" else 0))
    changed = (value("b", "impressions") != value("a", "impressions")) | (value("b", "clicks") != value("a", "clicks"))
    # segments never disappear, so the later state has them all
    return a.join(b, same, "left").where(changed).select(
        *[F.col(f"a.{c}") for c in SEGMENT],
        *[value(side, name).alias(f"{name}_{label}") for name in ("impressions", "clicks", "revenue")
          for side, label in (("b", "before"), ("a", "after"))])


def summary_snapshot_diff(spark: SparkSession, tables_dir: str, from_day: dt.date = dt.date(2026, 3, 14),
                          to_day: dt.date = dt.date(2026, 3, 21), table_dir: str | None = None) -> DataFrame:
    """Segments whose figures changed between two landing days, from the persistent summary table.

    Days up to ``to_day`` that the table does not have yet are merged first.
    """
    table_dir = table_dir or work_dir(spark, "summary-table")
    merge_days(spark, tables_dir, table_dir, until=to_day)
    return summary_changes(read_summary_as_of(spark, table_dir, from_day), read_summary_as_of(spark, table_dir, to_day))


def incremental_summary_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landing days into the summary table and return it."""
    table_dir = table_dir or work_dir(spark, "summary-table")
    merge_days(spark, tables_dir, table_dir)
    return read_summary(spark, table_dir)
