"""Blocked windows equal plain windows on series with gaps, whatever the block size."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikelens.operators import windows as W


def series(spark, n=400, seed=7):
    rng = random.Random(seed)
    day = dt.date(2014, 12, 20)
    rows = []
    for _ in range(n):
        day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 3, 40]))
        rows.append((day, None if rng.random() < 0.3 else round(rng.uniform(90, 110), 2), float(rng.randint(0, 4))))
    return spark.createDataFrame(rows, "date date, x double, v double")


def test_blocked_lags_and_frames_equal_plain(spark):
    df = series(spark)

    def build(keys):
        w = W.ordered(keys)
        return [
            F.lag("v", 1).over(w).alias("lag1"),
            F.lag("v", 5).over(w).alias("lag5"),
            F.avg("v").over(w.rowsBetween(-5, -1)).alias("ma"),
            F.stddev_samp("v").over(w.rowsBetween(-5, -1)).alias("sd"),
            F.lead("v", 1).over(w).alias("next"),
        ]

    plain = df.select(*df.columns, *build([]))
    for block in (5, 7, 64):
        got = W.blocked_select(df, build, before=5, after=1, block_rows=block)
        a = sorted(map(tuple, plain.collect()))
        b = sorted(map(tuple, got.select(*plain.columns).collect()))
        assert a == b


def test_bucketed_forward_fill_equals_plain(spark):
    df = series(spark, n=600, seed=3)
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("date", F.last("x", ignorenulls=True).over(w).alias("x"), "v")
    got = W.forward_fill_blocked(df, ["x"])
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, got.select("date", "x", "v").collect()))


def test_unkeyed_features_only_gather_the_bucket_summary(spark):
    from spikelens.operators.features import label_and_features

    df = series(spark).select("date", F.col("v").alias("USDKRW"), F.col("v").alias("WTI"),
                              F.col("v").alias("DXY"), F.col("v").alias("NewsVolume"))
    out = label_and_features(df, "USDKRW")
    out.collect()
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-task step is the one-row-per-year summary of row counts.
    for i in gathered:
        below = " ".join(lines[i + 1 : i + 4])
        assert "keys=[_bucket" in below
    assert any("Window" in line and "_blk" in line for line in lines)
