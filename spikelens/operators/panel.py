"""Daily panels: pick series, align them on date and forward-fill.

A panel is one row per date with one value column per series. The long
form ``(keys..., series, date, value)`` is aligned with a single grouped
conditional aggregate -- one shuffle however many series are aligned --
instead of a chain of outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.operators.windows import drop_incomplete, forward_fill

PANEL_ALIASES = ("USDKRW", "WTI", "DXY")
DRIVER_ALIASES = ("WTI", "DXY")
HISTORY_START = "2015-01-01"


def select_series(
    catalog: DataFrame,
    current: DataFrame,
    aliases: Sequence[str] = PANEL_ALIASES,
    start: str = HISTORY_START,
) -> DataFrame:
    """Current observations of the series whose catalog alias is in ``aliases``, from ``start``.

    Returns ``(series, date, value)`` with ``series`` the alias.
    """
    picked = catalog.where(F.col("alias").isin(list(aliases))).select(
        "series_id", F.col("alias").alias("series")
    )
    obs = current.where(F.col("date") >= F.lit(start).cast("date"))
    return obs.join(picked, "series_id").select("series", "date", "value")


def align_series(
    long_df: DataFrame,
    series: Sequence[str],
    keys: Sequence[str] = (),
    name_col: str = "series",
) -> DataFrame:
    """One row per (keys, date) with any value; one column per series, null where absent."""
    cols = [
        F.max(F.when(F.col(name_col) == F.lit(s), F.col("value"))).alias(s) for s in series
    ]
    return long_df.groupBy(*keys, "date").agg(*cols)


def fill_panel(
    aligned: DataFrame, series: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each series in date order, then drop dates before all have started."""
    filled = forward_fill(aligned, series, keys)
    return drop_incomplete(filled, series)


def build_panel(
    catalog: DataFrame,
    current: DataFrame,
    aliases: Sequence[str] = PANEL_ALIASES,
    start: str = HISTORY_START,
) -> DataFrame:
    """Aligned, forward-filled ``(date, <alias>...)`` panel of the chosen series."""
    long_df = select_series(catalog, current, aliases, start)
    return fill_panel(align_series(long_df, aliases), aliases).select("date", *aliases)


def build_panels_by_target(
    catalog: DataFrame,
    current: DataFrame,
    drivers: Sequence[str] = DRIVER_ALIASES,
    start: str = HISTORY_START,
) -> DataFrame:
    """One panel per target series: ``(series_id, date, target, <driver>...)``.

    Each target lists its drivers by alias and is equi-joined to the
    drivers' observations on that alias; the output (every driver date for
    every target) is the panel itself. The window that fills the panels is
    partitioned by target, so targets are filled in parallel and apart.
    """
    obs = current.where(F.col("date") >= F.lit(start).cast("date")).select(
        "series_id", "date", "value"
    )
    targets = catalog.where(F.col("role") == "target").select(
        F.col("series_id").alias("target_id")
    )
    driver_ids = catalog.where(F.col("alias").isin(list(drivers))).select(
        F.col("series_id").alias("driver_id"), F.col("alias").alias("series")
    )
    # Each target names its drivers by alias (a generator, not a join) ...
    pairing = targets.select(
        "target_id", F.explode(F.array(*[F.lit(d) for d in drivers])).alias("series")
    )
    # ... and each driver's observations are fetched once, then joined by alias.
    driver_obs = obs.join(driver_ids, obs.series_id == driver_ids.driver_id).select(
        "series", "date", "value"
    )
    driver_rows = pairing.join(driver_obs, "series").select(
        F.col("target_id").alias("series_id"), "series", "date", "value"
    )
    target_rows = obs.join(targets, obs.series_id == targets.target_id).select(
        F.col("target_id").alias("series_id"),
        F.lit("target").alias("series"),
        "date",
        "value",
    )
    names = ["target", *drivers]
    aligned = align_series(target_rows.unionByName(driver_rows), names, keys=["series_id"])
    return fill_panel(aligned, names, keys=["series_id"]).select("series_id", "date", *names)


def panel_calendar_gaps(panel: DataFrame) -> DataFrame:
    """Weekdays between the first and last panel date that are not panel dates.

    Each gap day carries ``prev_date`` and ``next_date``, the nearest panel
    dates around it. The calendar is generated from consecutive panel dates,
    so the work is proportional to the span, not to a cross product.
    """
    from spikelens.operators.windows import blocked_select, ordered

    pairs = (
        blocked_select(
            panel.select("date"),
            lambda wk: [F.lead("date").over(ordered(wk)).alias("next_date")],
            before=0,
            after=1,
        )
        .select(F.col("date").alias("prev_date"), "next_date")
        .where(F.date_diff("next_date", "prev_date") > 1)
    )
    days = pairs.select(
        "prev_date",
        "next_date",
        F.explode(
            F.sequence(F.date_add("prev_date", 1), F.date_sub("next_date", 1))
        ).alias("day"),
    )
    return days.where(F.dayofweek("day").between(2, 6)).select("day", "prev_date", "next_date")
