"""Jobs that question the classifier and its data: replayed runs, reaction times, drift and backtests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import model as ml
from spikelens.operators.analysis import CUTOFF
from spikelens.operators.drift import compare_sides
from spikelens.operators.metrics import summary_metrics
from spikelens.operators.reaction import coded_volume, reaction_times, target_keywords
from spikelens.operators.replay import replay_runs
from spikelens.plans.dataset import FEATURES, compute_dataset
from spikelens.plans.panel import build_panels_by_target
from spikelens.plans.training import FIXED, dataset_vectors
from spikelens.sources import tables
from spikelens.sources.stores import write_parquet
from spikelens.workspace import Workspace, materialise


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest day of every past daily run, as that run saw it and as later fetches left it."""
    return replay_runs(tables.series_catalog(spark, tables_dir), tables.daily_fetches(spark, tables_dir))


def news_reaction_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every target's moves with the news 0 to 5 panel rows earlier, by event code."""
    catalog = tables.series_catalog(spark, tables_dir)
    volumes = coded_volume(catalog, tables.event_lines(spark, tables_dir))
    return reaction_times(build_panels_by_target(spark, tables_dir), target_keywords(catalog), volumes)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, deviation and quantiles of every feature before the train/test cutoff and from it on."""
    rows = materialise(compute_dataset(spark, tables_dir))
    return compare_sides(rows, FEATURES, F.col("date") < F.lit(CUTOFF).cast("date"))


def backtest(rows: DataFrame, first_day: str = CUTOFF, settings: ml.ForestSettings = FIXED, parallelism: int = 4) -> DataFrame:
    """``date, quarter_start, train_rows, label, prediction``: every quarter by a forest of all earlier rows.

    ``rows`` have ``date, features, label``. Quarters from ``first_day`` on are fitted side by side, each
    as a distributed job. Quarters without an earlier row give no rows.
    """
    dated = rows.withColumn("quarter_start", F.trunc("date", "quarter"))
    tested = dated.where(F.col("date") >= F.lit(first_day).cast("date"))
    starts = sorted(r.quarter_start for r in tested.select("quarter_start").distinct().collect())

    def score_quarter(start) -> DataFrame | None:
        train = dated.where(F.col("date") < F.lit(start))
        n = train.count()
        if not n:
            return None
        scored = ml.score(ml.train_forest(train, settings), tested.where(F.col("quarter_start") == F.lit(start)))
        return scored.select("date", "quarter_start", F.lit(n).cast("long").alias("train_rows"), "label", "prediction")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        quarters = [part for part in pool.map(score_quarter, starts) if part is not None]
    empty = tested.limit(0).select(
        "date", "quarter_start", F.lit(0).cast("long").alias("train_rows"), "label", F.lit(0.0).alias("prediction")
    )
    return reduce(DataFrame.unionByName, quarters, empty)


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier refitted every quarter on all earlier days; accuracy and F1 per quarter are stored."""
    ws = Workspace.for_inputs(spark, tables_dir)
    scored = materialise(backtest(dataset_vectors(spark, tables_dir)))
    counts = scored.groupBy(
        "quarter_start", F.col("label").alias("actual"), F.col("prediction").alias("predicted")
    ).agg(F.count("*").alias("n"))
    write_parquet(summary_metrics(counts, ["quarter_start"]), ws.path("reports", "walk_forward"))
    return scored
