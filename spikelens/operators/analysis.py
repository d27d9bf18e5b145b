"""Questions asked of the labelled dataset and the panel.

Each answer is a grouped aggregate over the dataset (one row per class,
year or lag), computed map-side first, so its cost is one pass over the
rows whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.operators.windows import blocked_select, ordered

CUTOFF = "2024-01-01"


def label_balance(dataset: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """(year, label, split, n): class counts per year and side of the train/test cutoff."""
    rows = dataset.select(
        F.year("date").cast("int").alias("year"),
        "label",
        F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("test").alias("split"),
    )
    return rows.groupBy("year", "label", "split").agg(F.count("*").alias("n"))


def target_lags(
    panel: DataFrame, dataset_dates: DataFrame, target: str = "USDKRW", n: int = 5
) -> DataFrame:
    """Lags 1..n of the target itself, on the dataset's dates."""
    lags = blocked_select(
        panel.select("date", target),
        lambda wk: [F.lag(target, i).over(ordered(wk)).alias(f"{target}_lag{i}") for i in range(1, n + 1)],
        before=n,
    ).drop(target)
    return lags.join(dataset_dates.select("date"), "date", "left_semi")


def next_day_target(
    panel: DataFrame, target: str = "USDKRW", up: float = 0.5, keys: Sequence[str] = ()
) -> DataFrame:
    """(date, change, next_change, target): 1 when the next row's change is above ``up``."""
    from spikelens.functions import pct_change

    base = panel.select(*keys, "date", target)
    with_change = blocked_select(
        base,
        lambda wk: [pct_change(F.col(target), F.lag(target).over(ordered(wk))).alias("change")],
        before=1,
        keys=keys,
    ).drop(target)
    nxt = blocked_select(
        with_change,
        lambda wk: [F.lead("change").over(ordered(wk)).alias("next_change")],
        before=0,
        after=1,
        keys=keys,
    )
    return nxt.select(
        *keys,
        "date",
        "change",
        "next_change",
        F.when(F.col("next_change").isNotNull(), (F.col("next_change") > F.lit(up)).cast("int")).alias(
            "target"
        ),
    )


def feature_means_by_label(dataset: DataFrame, features: Sequence[str]) -> DataFrame:
    """(label, feature, n, mean): per class, the mean of every feature."""
    per_label = dataset.groupBy("label").agg(
        F.count("*").alias("n"), *[F.avg(f).alias(f) for f in features]
    )
    return per_label.unpivot(["label", "n"], list(features), "feature", "mean").select(
        "label", "feature", "n", "mean"
    )


def oil_lag_correlation(
    panel: DataFrame, fx: str = "USDKRW", oil: str = "WTI", max_lag: int = 5
) -> DataFrame:
    """(lag, n, corr): Pearson correlation of the rate's change with oil's change ``lag`` rows earlier."""
    from spikelens.functions import pct_change

    ch = blocked_select(
        panel.select("date", fx, oil),
        lambda wk: [
            pct_change(F.col(fx), F.lag(fx).over(ordered(wk))).alias("fx_change"),
            pct_change(F.col(oil), F.lag(oil).over(ordered(wk))).alias("oil_change"),
        ],
        before=1,
    ).select("date", "fx_change", "oil_change")
    lagged = blocked_select(
        ch,
        lambda wk: [
            F.lag("oil_change", lag).over(ordered(wk)).alias(f"oil_{lag}")
            for lag in range(max_lag + 1)
        ],
        before=max_lag,
    )
    pairs = lagged.select(
        "fx_change",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(lag).alias("lag"), F.col(f"oil_{lag}").alias("oil"))
                    for lag in range(max_lag + 1)
                ]
            )
        ),
    )
    valid = pairs.where(
        F.col("fx_change").isNotNull()
        & ~F.isnan("fx_change")
        & F.col("oil").isNotNull()
        & ~F.isnan("oil")
    )
    agg = valid.groupBy("lag").agg(
        F.count("*").alias("n"),
        F.corr("fx_change", "oil").alias("r"),
        F.stddev_pop("fx_change").alias("sx"),
        F.stddev_pop("oil").alias("so"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("so") > 0) & ~F.isnan("r"), F.col("r")
    )
    lags = panel.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return lags.join(agg, "lag", "left").select(
        "lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), corr.alias("corr")
    )


def yesterday_baseline(dataset: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Test rows with the previous dataset row's label as the prediction."""
    prev = blocked_select(
        dataset.select("date", "label"),
        lambda wk: [F.lag("label").over(ordered(wk)).alias("prediction")],
        before=1,
    )
    return prev.where(
        (F.col("date") >= F.lit(cutoff).cast("date")) & F.col("prediction").isNotNull()
    )
