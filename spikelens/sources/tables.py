"""Read the input tables of a collection folder with their declared schemas.

A collection folder holds one Parquet dataset per table, named
``<table>.parquet``. Column pruning and filter pushdown reach the Parquet
scan because every reader is a plain ``spark.read.schema(...).parquet``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from spikelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog", schemas.SERIES_CATALOG)


def series_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_fetches", schemas.SERIES_FETCHES)


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_lines", schemas.EVENT_LINES)


def event_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_archives", schemas.EVENT_ARCHIVES)


def window_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_archives", schemas.EVENT_ARCHIVES)


def daily_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_fetches", schemas.SERIES_FETCHES)


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log", schemas.PREDICTION_LOG)
