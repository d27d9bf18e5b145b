"""Exact statistics of many columns on two sides of a date, to see whether their distributions moved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikelens.workspace import materialise

PERCENTS = (5, 25, 50, 75, 95)
#: Ranges that the values of a column are counted in before the ones around a quantile are ranked.
RANGES = 1000


def exact_quantiles(values: DataFrame, keys: Sequence[str], percents: Sequence[int] = PERCENTS) -> DataFrame:
    """``keys, percent, value``: the value at rank ``percent * n / 100``, rounded up, repeats included.

    ``values`` has ``keys`` and ``value``. Distinct values are counted, then counted in equal ranges
    between the smallest and the greatest. Only ranges that hold a wanted rank are sorted.
    """
    keys = list(keys)
    counts = materialise(values.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count("*").alias("n")))
    span = counts.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("n").alias("total"))
    share = F.try_divide(F.col("value") - F.col("lo"), F.col("hi") - F.col("lo"))
    placed = counts.join(span, keys).withColumn("range", F.coalesce(F.floor(share * RANGES), F.lit(0)))

    up_to = Window.partitionBy(*keys).orderBy("range")
    ranges = placed.groupBy(*keys, "range", "total").agg(F.sum("n").alias("size")).select(
        *keys, "range", "total", "size", (F.sum("size").over(up_to) - F.col("size")).alias("before")
    )
    percent = F.explode(F.array(*map(F.lit, percents))).alias("percent")
    wanted = ranges.select("*", percent).withColumn("rank", F.expr("(percent * total + 99) div 100"))
    wanted = wanted.where("rank > before AND rank <= before + size").select(*keys, "range", "percent", "rank", "before")

    within = Window.partitionBy(*keys, "range").orderBy("value")
    hit = placed.join(wanted.select(*keys, "range").distinct(), [*keys, "range"], "left_semi")
    ranked = hit.select(*keys, "range", "value", F.sum("n").over(within).alias("reached"))
    return ranked.join(wanted, [*keys, "range"]).where("before + reached >= rank").groupBy(*keys, "percent").agg(
        F.min("value").alias("value")
    )


def compare_sides(rows: DataFrame, columns: Sequence[str], is_train: Column) -> DataFrame:
    """``feature, statistic, train, test``: mean, sample deviation and exact quantiles on both sides."""
    named = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    long = rows.select(is_train.alias("train"), F.inline(F.array(*named)))
    means = long.groupBy("feature", "train").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    of_mean = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in ("mean", "stddev")])
    quantiles = exact_quantiles(long, ["feature", "train"]).select(
        "feature", "train", F.format_string("p%02d", "percent").alias("statistic"), "value"
    )
    found = means.select("feature", "train", F.inline(of_mean)).unionByName(quantiles)
    # Every feature and statistic has its row, also where a side is empty.
    statistics = ["mean", "stddev", *[f"p{p:02d}" for p in PERCENTS]]
    grid = rows.sparkSession.createDataFrame([(c, s) for c in columns for s in statistics], "feature string, statistic string")
    side = lambda train: F.max(F.when(F.col("train") == train, F.col("value")))
    sides = found.groupBy("feature", "statistic").agg(side(True).alias("train"), side(False).alias("test"))
    return grid.join(sides, ["feature", "statistic"], "left")
