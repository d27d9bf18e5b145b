"""Extend the stored dataset with newly arrived inputs without rebuilding its history.

State kept between runs, all under the workspace:

* a ledger of the input files already used, with the number of rows each had
  per month;
* the observation store (current value per series and date), upserted only
  with the fetches of those files and months that are new;
* news-volume parts: KOR line counts per (archive month, event date). A run
  recounts only the archive months in which files were added, changed or
  removed, however old these months are, and never rescans others;
* the dataset itself, partitioned by month.

After the state is updated the features are recomputed from the two small
per-date tables (observations and volume), compared with the stored rows,
and only months holding a changed, new or revised row are rewritten. A
revised value or a late line changes its own row and the rows that use it
as a lag (up to five panel rows later); all of them are found by the
comparison. Re-running the same update finds no difference and writes
nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.functions import extract_field, parse_yyyymmdd
from spikelens.operators import events as ev
from spikelens.operators import features as feat
from spikelens.operators import observations as obs
from spikelens.operators.panel import build_panel
from spikelens.plans.dataset import FEATURES, TARGET
from spikelens.sources import tables
from spikelens.sources.observation_store import ObservationStore
from spikelens.sources.stores import (
    committed,
    current_version,
    overwrite_partitions,
    path_exists,
    publish,
    write_parquet,
)
from spikelens.workspace import Workspace, materialise

CUTOFF = "2026-01-01"
COLUMNS = ["date", *FEATURES, "label", TARGET]
STORED_SCHEMA = ", ".join(
    ["date date"]
    + [f"{c} {'bigint' if c.startswith('NewsVolume_lag') else 'double'}" for c in FEATURES]
    + ["label double", f"{TARGET} double", "month string"]
)


def _month(col: str) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def _in_months(day: str, months: list[str]) -> F.Column:
    """Whether ``day`` lies in one of ``months``, as plain date ranges that reach the scan.

    Months in a row make one range: hundreds of comparisons a row would cost more than reading it.
    """
    ranges: list[list[dt.date]] = []
    for start in sorted(dt.date.fromisoformat(f"{m}-01") for m in months):
        end = (start + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return reduce(or_, [(F.col(day) >= F.lit(s)) & (F.col(day) < F.lit(e)) for s, e in ranges], F.lit(False))


class FileLedger:
    """The files of an input table that earlier runs used, by part: name, time and number of rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @staticmethod
    def parts(rows: DataFrame, part: F.Column) -> DataFrame:
        """Only ``part``'s columns are read."""
        return rows.groupBy(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("time"),
            part.alias("part"),
        ).agg(F.count("*").alias("n"))

    def changed(self, parts: DataFrame) -> DataFrame:
        """Parts that differ from the recorded ones: ``file, time, part, n``, gone ones included."""
        known = current_version(self.spark, self.path)
        if known is None:
            return parts
        old = self.spark.read.parquet(known)
        return parts.exceptAll(old).unionByName(old.exceptAll(parts))

    def record(self, parts: DataFrame) -> None:
        publish(self.spark, self.path, parts.write.parquet)


class IncrementalDataset:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.observations = ObservationStore(spark, f"{root}/observations")
        self.volume_path = f"{root}/volume_parts"
        self.dataset_path = f"{root}/dataset"
        self.seen_fetches = FileLedger(spark, f"{root}/seen_fetches")
        self.seen_lines = FileLedger(spark, f"{root}/seen_lines")

    def started(self) -> bool:
        return committed(self.spark, self.dataset_path)

    def take_in(self, fetches: DataFrame, lines: DataFrame) -> None:
        """Bring observations and volumes up to date with the given inputs."""
        month = F.coalesce(_month("fetched_at"), F.lit("none"))
        files = materialise(FileLedger.parts(fetches, month))
        self.observations.upsert(obs.clean_observations(self.new_fetches(fetches, month, files)))
        self.seen_fetches.record(files)

        parts = materialise(FileLedger.parts(lines, _month("archive_day")))
        months = sorted(r.part for r in self.seen_lines.changed(parts).select("part").distinct().collect())
        self.recount_volume(lines, months)
        self.seen_lines.record(parts)

    def new_fetches(self, fetches: DataFrame, month: F.Column, files: DataFrame) -> DataFrame:
        """Fetches of the files and months in ``files`` that differ from those used before."""
        new = self.seen_fetches.changed(files).select(F.col("file").alias("_file"), F.col("part").alias("_month")).distinct()
        # One short row per file and month, so the documents stay where they are read.
        return fetches.withColumns({"_file": F.col("_metadata.file_path"), "_month": month}).join(
            F.broadcast(new), ["_file", "_month"], "left_semi"
        )

    def recount_volume(self, lines: DataFrame, months: list[str]) -> None:
        """Recount KOR lines of the archive months in ``months`` and replace their parts."""
        if not months:
            return
        scoped = lines.where(_in_months("archive_day", months)).withColumn("archive_month", _month("archive_day"))
        # A row without a date for every month, so that one without lines is emptied too.
        emptied = self.spark.createDataFrame([(m, None, 0) for m in months], "archive_month string, date date, volume long")
        # One file for each month.
        parts = _volume_parts(scoped).unionByName(emptied).repartition("archive_month")
        overwrite_partitions(parts, self.volume_path, ["archive_month"])

    def volume(self) -> DataFrame:
        if not path_exists(self.spark, self.volume_path):
            return self.spark.createDataFrame([], "date date, volume bigint")
        parts = self.spark.read.schema("date date, volume bigint, archive_month string").parquet(
            self.volume_path
        )
        return parts.groupBy("date").agg(F.sum("volume").cast("bigint").alias("volume"))

    def compute(self, catalog: DataFrame) -> DataFrame:
        panel = build_panel(catalog, self.observations.current())
        rows = feat.label_and_features(feat.attach_signal(panel, self.volume()), TARGET)
        return rows.select(*COLUMNS, _month("date").alias("month"))

    def stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.dataset_path)

    def write_all(self, rows: DataFrame) -> None:
        write_parquet(rows, self.dataset_path, ["month"])

    def write_changed(self, rows: DataFrame) -> None:
        """Rewrite only the months where ``rows`` differ from the stored dataset."""
        old = self.stored()
        same = F.lit(True)
        for c in COLUMNS[1:]:
            same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        joined = rows.alias("n").join(old.alias("o"), F.col("n.date") == F.col("o.date"), "full")
        changed = joined.where(
            F.col("n.date").isNull() | F.col("o.date").isNull() | ~same
        ).select(F.coalesce(F.col("n.month"), F.col("o.month")).alias("month"))
        months = changed.distinct()
        # Materialised first: the write below replaces files that the comparison reads.
        to_write = materialise(rows.join(months, "month", "left_semi"))
        if not to_write.isEmpty():
            overwrite_partitions(to_write, self.dataset_path, ["month"])


def _volume_parts(lines: DataFrame) -> DataFrame:
    """(archive_month, date, volume): KOR lines per event date within each archive month."""
    raw = ev.filter_keyword(lines).select(
        "archive_month", extract_field("value", 1).alias("raw_date")
    )
    per_text = raw.groupBy("archive_month", "raw_date").agg(F.count("*").alias("volume"))
    return (
        per_text.select("archive_month", parse_yyyymmdd("raw_date").alias("date"), "volume")
        .where(F.col("date").isNotNull())
        .groupBy("archive_month", "date")
        .agg(F.sum("volume").cast("bigint").alias("volume"))
    )


def incremental_dataset_update(
    spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Start from inputs before ``cutoff`` (once), then apply whatever came since; return the stored rows."""
    ws = Workspace.for_inputs(spark, tables_dir)
    state = IncrementalDataset(spark, ws.path("incremental", cutoff))
    catalog = tables.series_catalog(spark, tables_dir)
    fetches = tables.series_fetches(spark, tables_dir)
    lines = tables.event_lines(spark, tables_dir)
    cut_ts = F.lit(cutoff).cast("timestamp_ntz")
    cut_day = F.lit(cutoff).cast("date")

    if not state.started():
        state.take_in(fetches.where(F.col("fetched_at") < cut_ts), lines.where(F.col("archive_day") < cut_day))
        state.write_all(state.compute(catalog))

    state.take_in(fetches, lines)
    state.write_changed(state.compute(catalog))
    return state.stored().select(*COLUMNS)
