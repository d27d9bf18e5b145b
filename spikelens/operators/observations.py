"""Fetched series documents: flatten, validate, clean and merge into current values.

A series is fetched many times with overlapping ranges, and recent values
are revised by later fetches. The current value of a (series, date) is the
numeric entry of the newest fetch (by fetched_at, then fetch_id, then list
position). The merge is an associative, commutative maximum, so batches can
be merged in any order and any grouping with the same result -- which is
what makes the stored and streaming upserts safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikelens.functions import is_decimal_text, parse_iso_date, strip_blanks

OK_STATUS = 200
MISSING_MARKER = "."


def scan_observations(fetches: DataFrame) -> DataFrame:
    """One row per listed observation: fetch_id, series_id, fetched_at, pos, date, value.

    Text is kept exactly; a null or empty list gives no rows. No shuffle: a
    generator over each document.
    """
    return fetches.select(
        "fetch_id",
        "series_id",
        "fetched_at",
        F.posexplode("observations").alias("pos", "obs"),
    ).select(
        "fetch_id",
        "series_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("obs.date").alias("date"),
        F.col("obs.value").alias("value"),
    )


def _classified_entries(fetches: DataFrame) -> DataFrame:
    """Entries of successful documents with their parsed date and trimmed value."""
    entries = scan_observations(fetches.where(F.col("status") == OK_STATUS))
    trimmed = strip_blanks("value")
    return entries.select(
        "*",
        parse_iso_date("date").alias("parsed_date"),
        trimmed.alias("trimmed"),
    ).select(
        "*",
        (
            F.col("trimmed").isNull()
            | (F.col("trimmed") == "")
            | (F.col("trimmed") == MISSING_MARKER)
        ).alias("is_missing"),
        is_decimal_text("trimmed").alias("is_number"),
    )


def clean_observations(fetches: DataFrame) -> DataFrame:
    """Numeric entries of successful fetches, typed; markers and junk dropped; repeats kept."""
    e = _classified_entries(fetches)
    return e.where(F.col("parsed_date").isNotNull() & F.col("is_number")).select(
        "fetch_id",
        "pos",
        "series_id",
        "fetched_at",
        F.col("parsed_date").alias("date"),
        F.col("trimmed").cast("double").alias("value"),
    )


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Rejected fetches and entries with a reason: status, no_list, bad_date or bad_value."""
    failed = fetches.where(
        (F.col("status") != OK_STATUS) | F.col("observations").isNull()
    ).select(
        "fetch_id",
        "series_id",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("string").alias("value"),
        F.when(F.col("status") != OK_STATUS, F.lit("status"))
        .otherwise(F.lit("no_list"))
        .alias("reason"),
    )
    e = _classified_entries(fetches)
    reason = F.when(F.col("parsed_date").isNull(), F.lit("bad_date")).when(
        ~F.col("is_missing") & ~F.col("is_number"), F.lit("bad_value")
    )
    entries = (
        e.select("fetch_id", "series_id", "pos", "date", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return failed.unionByName(entries)


def current_observations(candidates: DataFrame, keep_pos: bool = False) -> DataFrame:
    """One row per (series_id, date): the candidate of the newest fetch.

    A struct maximum is a plain aggregate, so Spark combines it map-side
    before the shuffle; a hot series only sends one row per date and task.
    """
    best = F.max(
        F.struct(
            F.col("fetched_at"), F.col("fetch_id"), F.col("pos"), F.col("value")
        )
    ).alias("best")
    merged = candidates.groupBy("series_id", "date").agg(best)
    cols = [
        "series_id",
        "date",
        F.col("best.value").alias("value"),
        F.col("best.fetch_id").alias("fetch_id"),
        F.col("best.fetched_at").alias("fetched_at"),
    ]
    if keep_pos:
        cols.append(F.col("best.pos").alias("pos"))
    return merged.select(*cols)


def merge_observations(fetches: DataFrame) -> DataFrame:
    """Current value per series and date over all fetches (newest fetch wins)."""
    return current_observations(clean_observations(fetches))


def observation_revisions(fetches: DataFrame) -> DataFrame:
    """Series days whose value changed between fetches: first and final value, versions."""
    c = clean_observations(fetches)
    key = F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("pos"))
    agg = c.groupBy("series_id", "date").agg(
        F.count_distinct("value").alias("n_versions"),
        F.min(F.struct(key.alias("k"), F.col("value"), F.col("fetched_at"))).alias("first"),
        F.max(F.struct(key.alias("k"), F.col("value"), F.col("fetched_at"))).alias("last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "series_id",
        "date",
        "n_versions",
        F.col("first.value").alias("first_value"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.value").alias("final_value"),
        F.col("last.fetched_at").alias("final_fetched_at"),
    )


def observation_quality(fetches: DataFrame) -> DataFrame:
    """Per series: failed fetches, empty documents and kinds of unusable or repeated entries."""
    per_fetch = fetches.groupBy("series_id").agg(
        F.count_if(F.col("status") != OK_STATUS).alias("failed_fetches"),
        F.count_if((F.col("status") == OK_STATUS) & F.col("observations").isNull()).alias(
            "empty_documents"
        ),
    )
    e = _classified_entries(fetches)
    # Two-level aggregate (document and date text, then series): an entry
    # repeats when its date text already appeared earlier in the same document.
    per_date = e.groupBy("series_id", "fetch_id", "date").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("is_missing")).alias("n_missing"),
        F.count_if(F.col("parsed_date").isNull()).alias("n_bad_dates"),
        F.count_if(
            F.col("parsed_date").isNotNull() & ~F.col("is_missing") & ~F.col("is_number")
        ).alias("n_bad_values"),
    )
    per_entry = per_date.groupBy("series_id").agg(
        F.sum("n").alias("entries"),
        F.sum("n_missing").alias("missing"),
        F.sum("n_bad_dates").alias("bad_dates"),
        F.sum("n_bad_values").alias("bad_values"),
        F.sum(F.col("n") - 1).alias("repeated_dates"),
    )
    counts = ["entries", "missing", "bad_dates", "bad_values", "repeated_dates"]
    return (
        per_fetch.join(per_entry, "series_id", "left")
        .fillna(0, subset=counts)
        .select("series_id", "failed_fetches", "empty_documents", *counts)
    )


def series_coverage(fetches: DataFrame) -> DataFrame:
    """Per series: first and last valued date, valued days, largest gap, usable fetches."""
    current = merge_observations(fetches)
    w = Window.partitionBy("series_id").orderBy("date")
    gaps = current.select(
        "series_id", "date", F.date_diff("date", F.lag("date").over(w)).alias("gap")
    )
    span = gaps.groupBy("series_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )
    usable = (
        fetches.where((F.col("status") == OK_STATUS) & F.col("observations").isNotNull())
        .groupBy("series_id")
        .agg(F.count("*").alias("n_fetches"))
    )
    return (
        span.join(usable, "series_id", "left")
        .fillna(0, subset=["n_fetches"])
        .select("series_id", "first_date", "last_date", "n_days", "max_gap_days", "n_fetches")
    )
