"""Streaming versions of the daily news volume, the observation merge and scoring."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens import schemas
from spikelens.functions import extract_field, parse_yyyymmdd
from spikelens.operators import observations as obs
from spikelens.operators.events import KEYWORD, filter_keyword
from spikelens.plans.dataset import build_dataset
from spikelens.plans.training import final_model
from spikelens.sources import tables
from spikelens.sources.observation_store import ObservationStore
from spikelens.sources.stores import (
    current_version,
    is_directory,
    overwrite_partitions,
    path_exists,
    write_parquet,
    write_quarantine,
)
from spikelens.workspace import Workspace, materialise


def _stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the Parquet files of a table folder, or a single Parquet file by name."""
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def volume_stream(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Running KOR line counts per event date; no date is ever closed."""
    dated = filter_keyword(lines, keyword).select(
        parse_yyyymmdd(extract_field("value", 1)).alias("date")
    )
    return dated.groupBy("date").agg(F.count("*").alias("volume"))


def run_daily_volume(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Process newly arrived event lines and republish the counts table after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete result is small (one row per event date) and replaces
        # the table, so replaying a batch after a failure is harmless.
        write_parquet(batch, table)

    query = (
        volume_stream(_stream(spark, source, schemas.EVENT_LINES))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select("date", F.col("volume").cast("bigint"))


def streaming_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep KOR volume per event date current as event lines arrive."""
    ws = Workspace.for_inputs(spark, tables_dir)
    return run_daily_volume(
        spark,
        tables.table_path(tables_dir, "event_lines"),
        ws.path("streams", "daily_volume", "table"),
        ws.path("streams", "daily_volume", "checkpoint"),
    )


def run_observation_merge(
    spark: SparkSession, source: str, store_path: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Validate and upsert every arriving batch of fetches into the observation store."""
    store = ObservationStore(spark, store_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_quarantine(obs.validate_fetches(batch), quarantine, batch=str(batch_id))
            store.upsert(obs.clean_observations(batch))
        finally:
            batch.unpersist()

    query = (
        _stream(spark, source, schemas.SERIES_FETCHES)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.current()


def streaming_observation_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert fetched documents into the current-observation table as they arrive."""
    ws = Workspace.for_inputs(spark, tables_dir)
    return run_observation_merge(
        spark,
        tables.table_path(tables_dir, "series_fetches"),
        ws.path("streams", "observations", "store"),
        ws.path("streams", "observations", "quarantine"),
        ws.path("streams", "observations", "checkpoint"),
    )


def run_scoring(spark: SparkSession, model, source: str, table: str, checkpoint: str) -> DataFrame:
    """Score dataset rows with ``model`` as their files arrive; a date that comes again replaces its row.

    ``source`` may be a pattern of folders, one for each version of the dataset; of rows that arrive
    together the newest file's counts. The table has a folder per year.
    """
    schema = "date date, label double, prediction double, year int"

    def replace(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("date").agg(F.max_by(F.struct("label", "prediction"), "time").alias("row"))
        rows = materialise(newest.select("date", "row.*", F.year("date").alias("year")))
        if path_exists(spark, table):
            years = rows.select("year").distinct()
            kept = spark.read.schema(schema).parquet(table).join(years, "year", "left_semi")
            # Materialised first: the write below replaces files that this reads.
            rows = materialise(kept.join(rows, "date", "left_anti").select(rows.columns).unionByName(rows))
        overwrite_partitions(rows, table, ["year"])

    arriving = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    scored = model.transform(arriving.withColumn("time", F.col("_metadata.file_modification_time")))
    query = (
        scored.select("date", "label", "prediction", "time")
        .writeStream.foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table).select("date", "label", "prediction")


def streaming_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dataset and score its rows with the saved forest as they land.

    Each model has a table of its own, so a new one scores every row again. Dates that the dataset no
    longer has are left out.
    """
    ws = Workspace.for_inputs(spark, tables_dir)
    dates = build_dataset(spark, tables_dir).select("date")
    model = final_model(spark, tables_dir)
    folder = ws.path("streams", "scoring", posixpath.basename(current_version(spark, ws.model)))
    scored = run_scoring(spark, model, f"{ws.dataset}/versions/*", f"{folder}/table", f"{folder}/checkpoint")
    return scored.join(dates, "date", "left_semi")
