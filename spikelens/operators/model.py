"""Random-forest classifiers of the daily move, on Spark ML.

Fits are distributed Spark ML jobs. Reproducibility needs more than a seed:
the forest's bootstrap samples depend on how rows are laid out across
partitions, so training rows are first hash-partitioned on date into a fixed
number of partitions and sorted within them. The same rows then always give
the same model, whatever the input's own layout.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators.metrics import confusion_counts, summary_metrics
from spikelens.sources.stores import current_version, publish

SEED = 42
TRAIN_PARTITIONS = 8
#: Rows that one partition takes where many small forests are fitted side by side.
PARTITION_ROWS = 20_000
# Inclusive integer ranges searched by the tuner.
SEARCH_SPACE = {"num_trees": (50, 200), "max_depth": (5, 10), "min_rows_per_leaf": (1, 5)}
TRIALS = 10


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 50
    max_depth: int = 5
    min_rows_per_leaf: int = 1


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack ``cols`` into one vector column in that order (names kept in its metadata)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fixed_layout(df: DataFrame, n: int = TRAIN_PARTITIONS, keys: Sequence[str] = ()) -> DataFrame:
    """Hash-partition on (keys, date) into ``n`` partitions and sort inside them."""
    return df.repartition(n, *keys, "date").sortWithinPartitions(*keys, "date")


def small_layout(n_rows: int) -> int:
    """Partitions for one of many forests: every further one costs a set of statistics for all nodes."""
    return max(1, -(-n_rows // PARTITION_ROWS))


# Execution settings of the tuner's fits: larger node batches per pass and
# cached node ids cut the number of passes over the rows for deep forests.
TUNING_EXECUTION = {"maxMemoryInMB": 1024, "cacheNodeIds": True}


def forest(
    settings: ForestSettings, seed: int = SEED, label: str = "label", **execution
) -> RandomForestClassifier:
    """A multiclass forest with the given settings; everything else at Spark's defaults."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        seed=seed,
        **execution,
    )


def train_forest(
    train: DataFrame, settings: ForestSettings = ForestSettings(), seed: int = SEED, label: str = "label"
) -> RandomForestClassificationModel:
    """Fit one forest on rows that carry a ``features`` vector and ``label``."""
    return forest(settings, seed, label).fit(fixed_layout(train))


def score(model, df: DataFrame) -> DataFrame:
    """Add ``rawPrediction``, ``probability`` and ``prediction``."""
    return model.transform(df)


def class_probabilities(n_classes: int = 3) -> list:
    """Columns p0..p<n-1> unpacked from the ``probability`` vector."""
    arr = vector_to_array("probability")
    return [arr[i].alias(f"p{i}") for i in range(n_classes)]


def draw_settings(trials: int = TRIALS, seed: int = SEED, space=SEARCH_SPACE) -> list[ForestSettings]:
    """``trials`` settings drawn uniformly from the inclusive integer ranges of ``space``."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        out.append(
            ForestSettings(
                num_trees=rng.randint(*space["num_trees"]),
                max_depth=rng.randint(*space["max_depth"]),
                min_rows_per_leaf=rng.randint(*space["min_rows_per_leaf"]),
            )
        )
    return out


def tune_forest(
    train: DataFrame,
    valid: DataFrame,
    trials: int = TRIALS,
    seed: int = SEED,
    space=SEARCH_SPACE,
    parallelism: int = TRIALS,
    partitions: int = TRAIN_PARTITIONS,
):
    """Seeded random search for the best weighted F1 on ``valid``.

    Trials are fitted and scored concurrently, each by distributed jobs of its
    own on the cached rows. Returns ``(best_model, trials_df)``; the best trial
    has the highest score, ties going to the lowest trial number. The best
    model was fitted on ``train`` only, so it is kept as the final model.
    """
    settings = draw_settings(trials, seed, space)
    laid_out = fixed_layout(train, partitions).cache()
    valid_rows = valid.select("date", "features", "label").coalesce(partitions).cache()
    try:
        laid_out.count()

        def fit(s: ForestSettings):
            model = forest(s, seed, **TUNING_EXECUTION).fit(laid_out)
            # One job for all trials would send every forest to each of its tasks.
            return model, confusion_counts(score(model, valid_rows)).collect()  # a row per pair of classes

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            models, counts = zip(*pool.map(fit, settings))
        scores = summary_metrics(_counts_by_trial(train.sparkSession, counts), ["trial"]).select(
            "trial", F.coalesce("weighted_f1", F.lit(0.0)).alias("score")
        )
        rows = scores.collect()  # one row per trial
    finally:
        laid_out.unpersist()
        valid_rows.unpersist()
    by_trial = {r.trial: r.score for r in rows}
    best_trial = min(by_trial, key=lambda t: (-by_trial[t], t))
    spark = train.sparkSession
    table = spark.createDataFrame(
        [
            (
                i,
                s.num_trees,
                s.max_depth,
                s.min_rows_per_leaf,
                float(by_trial.get(i, 0.0)),
                i == best_trial,
            )
            for i, s in enumerate(settings, start=1)
        ],
        "trial int, num_trees int, max_depth int, min_rows_per_leaf int, score double, best boolean",
    )
    return models[best_trial - 1], table


def _counts_by_trial(spark: SparkSession, counts: Sequence[Sequence]) -> DataFrame:
    """The confusion counts of all trials, numbered from 1, in one table."""
    rows = [(i, r.actual, r.predicted, r.n) for i, found in enumerate(counts, start=1) for r in found]
    return spark.createDataFrame(rows, "trial int, actual double, predicted double, n long").coalesce(1)


def rank_importances(model, names: Sequence[str], digits: int = 4) -> DataFrame:
    """(rank, feature, importance): descending importance, ties in vector order, rounded."""
    spark = _session_of(model)
    imp = model.featureImportances.toArray().tolist()
    rows = [(slot, names[slot], float(v)) for slot, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "slot int, feature string, raw double")
    from pyspark.sql.window import Window

    w = Window.orderBy(F.desc("raw"), "slot")
    return df.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        F.round("raw", digits).alias("importance"),
    )


def importances(model, names: Sequence[str]) -> DataFrame:
    """Unrounded (slot, feature, importance)."""
    spark = _session_of(model)
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(i, names[i], float(v)) for i, v in enumerate(imp)],
        "slot int, feature string, importance double",
    )


def _session_of(model):
    return SparkSession.active()  # also on threads of a pool


def save_model(model, path: str) -> None:
    """Publish ``model`` at ``path``; the last one stays until the new one is complete."""
    publish(_session_of(model), path, model.save)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(current_version(SparkSession.active(), path))
