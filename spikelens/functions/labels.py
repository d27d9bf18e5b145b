"""Move labels, class names and the rendered prediction line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class codes of a daily move and their short English names.
CLASS_NAMES = {0.0: "Plunge", 1.0: "Sideways", 2.0: "Spike"}

# Caption and class names of the human-readable prediction log line:
# "[yyyy-MM-dd] 예측 결과: <name> (Class: <c>)".
LOG_CAPTION = "예측 결과"
LOG_NAMES = {
    2.0: "급등 (Spike)",
    0.0: "급락 (Plunge)",
    1.0: "보합 (Sideways) - 환율 안정 예상",
}


def pct_change(value: Column, previous: Column) -> Column:
    """``(value - previous) / previous * 100`` in that order; null when previous is 0 or null."""
    return F.try_divide(value - previous, previous) * F.lit(100.0)


def label_moves(change: Column, up: float = 0.5, down: float = -0.5) -> Column:
    """2.0 above ``up``, 0.0 below ``down``, else 1.0 (a null change is 1.0)."""
    return (
        F.when(change > F.lit(up), F.lit(2.0))
        .when(change < F.lit(down), F.lit(0.0))
        .otherwise(F.lit(1.0))
    )


def decode_class(prediction: Column) -> Column:
    """Spike for 2.0, Plunge for 0.0, anything else Sideways."""
    return (
        F.when(prediction == F.lit(2.0), F.lit(CLASS_NAMES[2.0]))
        .when(prediction == F.lit(0.0), F.lit(CLASS_NAMES[0.0]))
        .otherwise(F.lit(CLASS_NAMES[1.0]))
    )


def log_name(prediction: Column) -> Column:
    """The log line's class name, by the same rule as ``decode_class``."""
    return (
        F.when(prediction == F.lit(2.0), F.lit(LOG_NAMES[2.0]))
        .when(prediction == F.lit(0.0), F.lit(LOG_NAMES[0.0]))
        .otherwise(F.lit(LOG_NAMES[1.0]))
    )


def format_prediction(date: Column, prediction: Column) -> Column:
    """``[yyyy-MM-dd] 예측 결과: <name> (Class: <c>)``, the class with one decimal."""
    return F.format_string(
        f"[%s] {LOG_CAPTION}: %s (Class: %.1f)",
        F.date_format(date, "yyyy-MM-dd"),
        log_name(prediction),
        prediction,
    )


def archive_name(day: Column, suffix: str = ".export.CSV.zip") -> Column:
    """Name of a daily event archive: ``yyyyMMdd`` plus ``suffix``."""
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit(suffix))


def member_name(day: Column) -> Column:
    """Name of the event file inside a daily archive."""
    return archive_name(day, ".export.CSV")
