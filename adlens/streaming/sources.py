"""Landing folders read as streams.

A landing folder receives Parquet files as deliveries arrive. Reading it as a
file stream processes each file once, in arrival order, with the offsets in
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IMPRESSION_LOG_SCHEMA = (
    "id string, app_id string, advertiser_id string, country_code string, "
    "source_file string, record_no bigint, landed_at timestamp"
)
CLICK_LOG_SCHEMA = "impression_id string, revenue string, source_file string, record_no bigint, landed_at timestamp"
FEED_FILES_SCHEMA = "path string, kind string, landed_at timestamp, body string"


def landing_stream(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Files of a landing folder (searched recursively) as a stream.

    ``max_files`` caps the files of one micro-batch; by default a trigger
    takes everything that has landed, which keeps the fixed cost per batch
    (state commits, sink writes) low.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB rather than in executor memory."""
    return _setting(spark, STATE_STORE, ROCKSDB)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside remove the shuffle files of each write when it ends, so that they do not pile up on disk."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")
