"""Stored raw event lines with a record of which file supplies every day.

Lines are kept in one folder per day and landing. A landing first writes its
lines and then adds its files to the manifest; only what the manifest lists
counts, so a landing that stops midway changes nothing and can simply be run
again. For every day the manifest names the newest usable file, and the store
shows that file's lines alone, none if it has none. So a day that comes again
never shows old lines, and landings may arrive in any order.

Days without a usable file show the base lines, if the store has any; base
files are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.functions import member_name
from spikelens.sources.stores import path_exists
from spikelens.workspace import materialise

#: Every file that was landed or refused: its day, when it arrived, and how many lines it has.
MANIFEST = "path string, day date, landed_at timestamp_ntz, reason string, n_lines long, batch string"
STORED = "path string, landed_at timestamp_ntz, reason string, n_lines long, line string, day date, batch string"


def describe(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Usable ``files`` with the number of their ``lines``: ``path, day, landed_at, reason, n_lines``."""
    keys = ["path", "day", "landed_at"]
    counts = lines.groupBy(*keys).agg(F.count("*").alias("n"))
    return files.join(counts, keys, "left").select(
        *keys, F.lit("ok").alias("reason"), F.coalesce("n", F.lit(0)).alias("n_lines")
    )


class EventStore:
    """Raw lines ``(file_name, archive_day, value)``: base lines overlaid by landed days."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, path: str):
        self.spark = spark
        self.base = base
        self.path = path.rstrip("/")

    def land(self, rows: DataFrame, files: DataFrame | None = None) -> None:
        """Add files and their lines: ``path, day, landed_at, line``, and ``reason, n_lines`` of files.

        Files are the rows without a line, unless ``files`` has them; ``reason`` is ``ok`` if one is usable.
        ``files`` without ``n_lines`` are usable, and their lines are counted as stored, which spares reading
        the source again. Rows without a day are left out.
        """
        batch = uuid.uuid4().hex
        (
            rows.where("day IS NOT NULL")
            .withColumn("batch", F.lit(batch))
            .write.mode("append")
            .partitionBy("day", "batch")
            .parquet(f"{self.path}/lines")
        )
        if files is None:
            files = self._stored().where((F.col("batch") == batch) & F.col("reason").isNotNull())
        elif "n_lines" not in files.columns:
            files = describe(files, self._stored().where(F.col("batch") == batch))
        files.where("day IS NOT NULL").select(
            "path", "day", "landed_at", "reason", "n_lines", F.lit(batch).alias("batch")
        ).write.mode("append").parquet(f"{self.path}/manifest")

    def replace_days(self, landed: DataFrame, path: str = "") -> None:
        """Land ``(day, line)`` rows as the newest lines of their days."""
        rows = landed.select(F.lit(path).alias("path"), "day", F.localtimestamp().alias("landed_at"), "line")
        rows = materialise(rows)
        self.land(rows, describe(rows.select("path", "day", "landed_at").distinct(), rows))

    def manifest(self) -> DataFrame:
        """One row per landed or refused file; a file landed twice counts once."""
        if not path_exists(self.spark, f"{self.path}/manifest"):
            return self.spark.createDataFrame([], MANIFEST)
        files = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        return files.groupBy("path", "day", "landed_at").agg(
            F.max_by(F.struct("reason", "n_lines", "batch"), "batch").alias("file")
        ).select("path", "day", "landed_at", "file.*")

    def new_files(self, files: DataFrame, landed_at: str = "modification_time") -> DataFrame:
        """Rows of ``files`` whose path and time the manifest doesn't list yet."""
        known = self.manifest().select("path", F.col("landed_at").alias(landed_at))
        return files.join(known, ["path", landed_at], "left_anti")

    def sources(self) -> DataFrame:
        """Per landed day the file whose lines count: the newest usable one, ties to the greater path."""
        newest = F.max(F.struct("landed_at", "path", "batch", "n_lines")).alias("file")
        return self.manifest().where("reason = 'ok'").groupBy("day").agg(newest).select("day", "file.*")

    def landed_lines(self) -> DataFrame:
        """``day, line`` of all landed days."""
        if not path_exists(self.spark, f"{self.path}/lines"):
            return self.spark.createDataFrame([], "day date, line string")
        chosen = self.sources().select("day", "batch", "path", "landed_at")
        lines = self._stored().where("line IS NOT NULL")
        # One row per calendar day at most is broadcast, and prunes the folders that are read.
        return lines.join(F.broadcast(chosen), ["day", "batch", "path", "landed_at"], "left_semi").select("day", "line")

    def lines(self) -> DataFrame:
        """All lines as they count now, repeats kept."""
        fresh = self.landed_lines().select(
            member_name(F.col("day")).alias("file_name"),
            F.col("day").alias("archive_day"),
            F.col("line").alias("value"),
        )
        if self.base is None:
            return fresh
        landed_days = F.broadcast(self.sources().select(F.col("day").alias("archive_day")))
        kept = self.base.select("file_name", "archive_day", "value").join(landed_days, "archive_day", "left_anti")
        return kept.unionByName(fresh)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(f"{self.path}/lines")
