"""Labelled feature rows: daily move label plus lag, mean and volatility features.

For each panel row (in date order, per series key): the target's percent
change from the previous row, its 3-class label, and for every feature
source the values on the 5 previous rows, their mean and their sample
standard deviation. The first rows of each series lack a full history and
are dropped. No feature uses the row's own day, so a row's features never
see the move they are labelled with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.functions import label_moves, pct_change
from spikelens.operators.windows import (
    blocked_select,
    drop_incomplete,
    feature_columns,
    lag_features,
    ordered,
)

FEATURE_SOURCES = ("WTI", "DXY", "NewsVolume")
N_LAGS = 5
FEATURE_COLUMNS = feature_columns(FEATURE_SOURCES, N_LAGS)
UP = 0.5
DOWN = -0.5


def attach_signal(
    panel: DataFrame,
    signal: DataFrame,
    name: str = "NewsVolume",
    keys: Sequence[str] = (),
    fill: int = 0,
) -> DataFrame:
    """Left-join a daily signal ``(keys..., date, volume)`` onto the panel; missing days get ``fill``.

    Signal days that are not panel dates are dropped by the join.
    """
    sig = signal.where(F.col("date").isNotNull()).select(
        *keys, "date", F.col("volume").alias(name)
    )
    return panel.join(sig, [*keys, "date"], "left").fillna({name: fill})


def label_and_features(
    df: DataFrame,
    target: str,
    keys: Sequence[str] = (),
    sources: Sequence[str] = FEATURE_SOURCES,
    n: int = N_LAGS,
    up: float = UP,
    down: float = DOWN,
) -> DataFrame:
    """Change, label and the lag/mean/stddev features, incomplete rows dropped.

    Returns ``(keys..., date, <features...>, label, <target>)``. All window
    columns share one partitioning and order, so Spark runs a single sort;
    without keys the rows are windowed in blocks (``blocked_select``).
    """
    names = feature_columns(sources, n)

    def build(window_keys):
        w = ordered(window_keys)
        change = pct_change(F.col(target), F.lag(target, 1).over(w))
        return [change.alias("change"), *lag_features(sources, n, window_keys)]

    base = df.select(*keys, "date", target, *sources)
    if keys:
        rows = base.select(*keys, "date", target, *build(list(keys)))
    else:
        # One long series: evaluate the row frames block by block, in parallel.
        rows = blocked_select(base, build, before=n).select("date", target, "change", *names)
    rows = drop_incomplete(rows, [*names, "change"])
    return rows.select(
        *keys, "date", *names, label_moves(F.col("change"), up, down).alias("label"), target
    )
