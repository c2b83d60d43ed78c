"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins into broadcasts
# only when the runtime size of a side is below the broadcast threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(input_bytes: int, partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of landed data.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    of the largest shuffle (aggregated impressions are at most the size of the
    input), never fewer than twice the cores; adaptive execution then
    coalesces small partitions and splits skewed ones. Scans read splits of
    the same size, and joins are broadcast only below 64 MB at runtime.
    """
    partitions = max(2 * (cores or 8), -(-input_bytes // partition_bytes))
    size = f"{partition_bytes >> 20}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * (partition_bytes >> 20)}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("adlens")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, as a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="adlens-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python functions inside tasks (Pandas stateful operators)
    need the package on the executors; a zip of it is distributed with
    ``addPyFile`` unless the application already did so.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="adlens-py-"), "adlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once, and later readers get column pruning and predicate pushdown on the
    written table. A lost executor then costs a re-read, not a recompute.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself with ``work_dir`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
