"""Session settings and the shared working folder.

Jobs that write (stream checkpoints, sink folders, lineage cuts) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, by path or by address (``hdfs://``,
``s3a://``, ``file://``).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch conversions, adaptive execution for skew
# and partition coalescing, Arrow for the few pandas steps. Sensor tables take about ten bytes a
# row, so Spark's usual 128 MB of a file, or 64 MB of a shuffle, would be millions of rows in one task.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Rows for a few outputs are written as they come. Otherwise each task sorts them by output first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riverkit") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder, or address, that driver and executors share: ``spark.checkpoint.dir``.

    Where it is unset, a session whose tasks run inside the driver gets a fresh temporary
    folder, because one machine shares its own disk. A cluster has to name the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage that every executor reaches"
            )
        path = tempfile.mkdtemp(prefix="riverkit-shared-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return re.sub(r"^file:/(?!/)", "file:///", path).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    name = "-".join(p for p in parts if p)
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, as ``--py-files`` would, once per
    application: the driver zips it on its own disk and Spark sends the zip to every executor.
    Functions and classes that run inside tasks are then found by name."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="riverkit-")), "riverkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(target)
    _shipped.add(context.applicationId)
