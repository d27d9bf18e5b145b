"""Unpacked daily event files: plain text, one ``yyyyMMdd.export.CSV`` per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = "*.export.CSV"


def file_day(name: Column) -> Column:
    """The day in a file's name, null if the name does not fit."""
    raw = F.regexp_extract(name, r"\A([0-9]{8})\.export\.CSV\z", 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyyMMdd"))


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, day, landed_at`` of every event file in ``folder``; ``path`` is its name there.

    The folder is listed as Spark lists its inputs, but with empty files, which Spark's readers skip.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{PATTERN}")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(f.getPath().getName(), f.getModificationTime()) for f in system.globStatus(pattern)]
    return spark.createDataFrame(found, "path string, millis long").select(
        "path", file_day(F.col("path")).alias("day"), F.timestamp_millis("millis").cast("timestamp_ntz").alias("landed_at")
    )


def event_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, day, landed_at, line`` of every line, whole: no header, quotes or separators.

    A line ends at a line feed, a carriage return or both, or with the file. Long files are split
    among tasks.
    """
    lines = spark.read.option("pathGlobFilter", PATTERN).text(folder)
    return lines.select(
        F.col("_metadata.file_name").alias("path"),
        file_day(F.col("_metadata.file_name")).alias("day"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
    )
