"""Stored tables written by the jobs: panel CSV, dataset, quarantine, reports.

Panels, datasets and models are published in versions: a new one is written
beside the others and becomes the current one by a single step at the end. A
job that stops midway leaves the last copy as it was, and readers of it are
not disturbed. Reports are derived tables and simply overwritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spikelens import schemas
from spikelens.workspace import materialise


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` (any Hadoop-supported scheme), and the path for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _files(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _files(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of every data file at ``path``, in order."""
    fs, hpath = _files(spark, path)
    listed, found = fs.listFiles(hpath, True), []
    while listed.hasNext():
        f = listed.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest that changes when a file at ``paths`` is added, changed or removed."""
    return hashlib.sha256(repr([input_files(spark, p) for p in paths]).encode()).hexdigest()[:16]


def _markers(spark: SparkSession, path: str) -> list[str]:
    """Names ``<number>-<version>`` of all finished versions, oldest first."""
    fs, hpath = _files(spark, f"{path}/current")
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the version of ``path`` that was finished last, None if there is none."""
    markers = _markers(spark, path)
    return f"{path}/versions/{markers[-1].partition('-')[2]}" if markers else None


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new version of ``path``, then make it the current one."""
    version, last = uuid.uuid4().hex, (_markers(spark, path) or ["0"])[-1]
    write(f"{path}/versions/{version}")
    # The marker's name says it all, so it is there completely or not at all.
    fs, marker = _files(spark, f"{path}/current/{int(last.partition('-')[0]) + 1:012d}-{version}")
    fs.mkdirs(marker)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_panel_csv(panel: DataFrame, path: str) -> DataFrame:
    """Publish the panel as CSV with a header.

    Fails before writing anything if the panel is empty. The panel is
    checkpointed first so the emptiness check and the write share one
    computation, and returned as read back from the checkpoint.
    """
    stable = materialise(panel)
    if stable.isEmpty():
        raise ValueError("the panel is empty; nothing was written")
    publish(panel.sparkSession, path, lambda version: stable.write.option("header", True).csv(version))
    return stable


def read_panel_csv(spark: SparkSession, path: str, schema=schemas.PANEL) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(current_version(spark, path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_quarantine(rejected: DataFrame, path: str, batch: str) -> None:
    """Store rejected rows of one batch under ``batch=<batch>``; rewriting a batch replaces it."""
    rejected.write.mode("overwrite").parquet(f"{path}/batch={batch}")
