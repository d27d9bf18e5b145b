"""The appended prediction log: parse lines, pick current predictions, find revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.functions import CLASS_NAMES, LOG_CAPTION, LOG_NAMES

LINE_PATTERN = (
    r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2})\] " + LOG_CAPTION + r": (.+) \(Class: ([0-9]\.[0-9])\)\z"
)


def clean_line(value) -> F.Column:
    """The line without one leading byte-order mark and without trailing white space."""
    no_bom = F.regexp_replace(value, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"\s+\z", "")


def parse_prediction_log(log: DataFrame) -> DataFrame:
    """(run_id, logged_at, valid, date, prediction, class_name, line) of every logged run."""
    line = clean_line(F.col("value"))
    parts = log.select("run_id", "logged_at", "value", line.alias("line")).select(
        "*",
        F.when(F.col("line").rlike(LINE_PATTERN), F.regexp_extract("line", LINE_PATTERN, 1)).alias("d"),
        F.regexp_extract("line", LINE_PATTERN, 2).alias("name"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("c"),
    )
    pair_ok = F.lit(False)
    for cls, name in LOG_NAMES.items():
        pair_ok = pair_ok | ((F.col("name") == F.lit(name)) & (F.col("c") == F.lit(f"{cls:.1f}")))
    parsed_date = F.try_to_date(F.col("d"), "yyyy-MM-dd")
    valid = F.coalesce(F.col("d").isNotNull() & pair_ok & parsed_date.isNotNull(), F.lit(False))
    class_name = F.lit(None).cast("string")
    for cls, name in CLASS_NAMES.items():
        class_name = F.when(F.col("c") == F.lit(f"{cls:.1f}"), F.lit(name)).otherwise(class_name)
    return parts.select(
        "run_id",
        "logged_at",
        valid.alias("valid"),
        F.when(valid, parsed_date).alias("date"),
        F.when(valid, F.col("c").cast("double")).alias("prediction"),
        F.when(valid, class_name).alias("class_name"),
        "value",
    )


def latest_prediction_per_date(parsed: DataFrame) -> DataFrame:
    """One row per date: the valid run logged last (ties to the greater run_id)."""
    best = F.max(
        F.struct("logged_at", "run_id", "prediction", "class_name")
    ).alias("best")
    agg = parsed.where("valid").groupBy("date").agg(best, F.count("*").alias("n_runs"))
    return agg.select(
        "date",
        F.col("best.prediction").alias("prediction"),
        F.col("best.class_name").alias("class_name"),
        F.col("best.run_id").alias("run_id"),
        F.col("best.logged_at").alias("logged_at"),
        "n_runs",
    )


def prediction_revisions(parsed: DataFrame) -> DataFrame:
    """Dates whose logged class changed: runs, distinct classes, first and last class."""
    key = F.struct("logged_at", "run_id")
    agg = parsed.where("valid").groupBy("date").agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("prediction").alias("n_classes"),
        F.min(F.struct(key.alias("k"), F.col("prediction"))).alias("first"),
        F.max(F.struct(key.alias("k"), F.col("prediction"))).alias("last"),
    )
    return agg.where(F.col("n_classes") >= 2).select(
        "date",
        "n_runs",
        "n_classes",
        F.col("first.prediction").alias("first_prediction"),
        F.col("last.prediction").alias("last_prediction"),
    )
