"""Spikes and event-study windows: the largest rises and the days around them.

Top-k selection is ``row_number() <= k`` over (keys, change desc, date);
Spark plans it as a per-partition group limit followed by a final window,
so only k candidate rows per key and task reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikelens.functions import archive_name, member_name
from spikelens.operators.windows import pct_change

K = 15
LOOKBACK_DAYS = 5
AS_OF = "2026-06-30"


def changes(panel: DataFrame, target: str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., date, change) of ``target`` from the previous panel row."""
    return pct_change(panel.select(*keys, "date", target), target, "change", keys).select(
        *keys, "date", "change"
    )


def top_spikes(
    changes_df: DataFrame, k: int = K, keys: Sequence[str] = (), change: str = "change"
) -> DataFrame:
    """(keys..., rank, date, change): the k largest signed changes, ties to the earlier date."""
    valid = changes_df.where(F.col(change).isNotNull() & ~F.isnan(change))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(
        F.desc(change), F.asc("date")
    )
    ranked = valid.select(*keys, "date", change, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        *keys, F.col("rank").cast("int").alias("rank"), "date", change
    )


def expand_lookback(anchors: DataFrame, days: int = LOOKBACK_DAYS, col: str = "date") -> DataFrame:
    """Each anchor date becomes the calendar days ``anchor - days`` .. ``anchor`` (column ``day``)."""
    others = [c for c in anchors.columns if c != col]
    return anchors.select(
        *others, F.explode(F.sequence(F.date_sub(col, days), F.col(col))).alias("day")
    )


def spike_window(spikes: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """(rank, offset, day): the calendar days 0 to ``days`` before every spike."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("offset")
    return spikes.select("rank", "date", offsets).select("rank", "offset", F.date_sub("date", F.col("offset")).alias("day"))


def plan_days(spikes: DataFrame, as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct days covering every spike's look-back and the run date's, with file names."""
    anchors = spikes.select("date").unionByName(
        spikes.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("date"))
    )
    planned = expand_lookback(anchors, days).distinct()
    return planned.select(
        "day", archive_name(F.col("day")).alias("archive_name"), member_name(F.col("day")).alias("member_name")
    )


def plan_days_by_target(
    spikes: DataFrame, as_of: str = AS_OF, days: int = LOOKBACK_DAYS, key: str = "series_id"
) -> DataFrame:
    """(day, n_targets): the union of every target's look-backs, with how many targets need each day."""
    recent = spikes.select(key).distinct().select(key, F.lit(as_of).cast("date").alias("date"))
    anchors = spikes.select(key, "date").unionByName(recent)
    per_target = expand_lookback(anchors, days).distinct()
    return per_target.groupBy("day").agg(F.count("*").alias("n_targets"))


def spike_event_study(
    spikes: DataFrame,
    volume: DataFrame,
    panel_dates: DataFrame,
    max_offset: int = LOOKBACK_DAYS,
) -> DataFrame:
    """(offset, mean_volume, baseline): mean volume ``offset`` days before the spikes.

    ``baseline`` is the mean daily volume over every calendar day of the
    panel's span (days without lines count as 0); it is a scalar subquery.
    """
    dated = volume.where(F.col("date").isNotNull()).select(
        F.col("date").alias("day"), F.col("volume")
    )
    offsets = spikes.select(
        F.col("date"), F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("offset")
    ).select("offset", F.date_sub("date", F.col("offset")).alias("day"))
    study = (
        offsets.join(dated, "day", "left")
        .groupBy("offset")
        .agg(F.avg(F.coalesce("volume", F.lit(0))).alias("mean_volume"))
    )
    lo = panel_dates.select(F.min("date")).scalar()
    hi = panel_dates.select(F.max("date")).scalar()
    baseline = (
        dated.where((F.col("day") >= lo) & (F.col("day") <= hi))
        .select(
            F.try_divide(
                F.coalesce(F.sum("volume"), F.lit(0)).cast("double"), F.date_diff(hi, lo) + 1
            )
        )
        .scalar()
    )
    return study.select(F.col("offset").cast("int").alias("offset"), "mean_volume", baseline.alias("baseline"))
