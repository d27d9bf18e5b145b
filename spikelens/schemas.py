"""Declared schemas of the inputs and of the stored tables.

Inputs are always read with these schemas, never inferred, so that a dirty
file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("first_date", T.DateType()),
    ]
)

SERIES_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("observation_start", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("observations", T.ArrayType(OBSERVATION)),
    ]
)

EVENT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("archive_day", T.DateType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

PANEL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("USDKRW", T.DoubleType()),
        T.StructField("WTI", T.DoubleType()),
        T.StructField("DXY", T.DoubleType()),
    ]
)

# Current value per series and date, as kept by the observation store.
CURRENT_OBSERVATION = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# Rows of the prediction log table written by the inference jobs.
LOGGED_PREDICTION = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("class_name", T.StringType()),
    ]
)
