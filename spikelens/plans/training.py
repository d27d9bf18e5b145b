"""Jobs that train, tune, evaluate, save and apply the move classifier."""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import analysis as an
from spikelens.operators import model as ml
from spikelens.operators.metrics import confusion_matrix, metrics, summary_metrics
from spikelens.plans.dataset import (
    FEATURES,
    compute_dataset,
    compute_dataset_by_target,
    vector_rows,
)
from spikelens.plans.panel import main_panel
from spikelens.sources.stores import committed, current_version, write_parquet
from spikelens.workspace import Workspace, checkpoint_dir, materialise

CUTOFF = an.CUTOFF
FIXED = ml.ForestSettings(num_trees=50, max_depth=5, min_rows_per_leaf=1)


def split(rows: DataFrame, cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` train, rows on or after it test; nothing is shuffled."""
    day = F.lit(cutoff).cast("date")
    return rows.where(F.col("date") < day), rows.where(F.col("date") >= day)


def dataset_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset with its feature vector, checkpointed so that fits reuse one computation."""
    return materialise(vector_rows(compute_dataset(spark, tables_dir)))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 50-tree, depth-5 forest on the training rows; test rows with class probabilities."""
    rows = dataset_vectors(spark, tables_dir)
    train, test = split(rows)
    model = ml.train_forest(train, FIXED)
    scored = ml.score(model, test)
    return scored.select("date", "label", "prediction", *ml.class_probabilities())


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeded trials; the best forest is kept as the tuned model."""
    rows = dataset_vectors(spark, tables_dir)
    train, test = split(rows)
    best, trials = ml.tune_forest(train, test)
    ws = Workspace.for_inputs(spark, tables_dir)
    ml.save_model(best, ws.path("tuned_model"))
    write_parquet(trials, ws.path("reports", "tuning_trials"))
    return spark.read.parquet(ws.path("reports", "tuning_trials"))


def report(spark: SparkSession, model, scored: DataFrame, folder: str) -> None:
    """Store the evaluation report: metrics, ranked importances and the confusion matrix."""
    write_parquet(metrics(scored), f"{folder}/metrics")
    write_parquet(ml.rank_importances(model, FEATURES), f"{folder}/importances")
    write_parquet(confusion_matrix(scored), f"{folder}/confusion_matrix")


def fit_and_report(rows: DataFrame, model_path: str, reports_path: str) -> DataFrame:
    """Tune on rows before the cutoff, keep the best forest, save it and store its report.

    ``rows`` carry ``date``, ``features`` and ``label``; returns the scored test rows.
    """
    spark = rows.sparkSession
    train, test = split(rows)
    best, trials = ml.tune_forest(train, test)
    ml.save_model(best, model_path)
    scored = ml.score(best, test).select("date", "label", "prediction")
    write_parquet(scored, f"{reports_path}/test_predictions")
    scored = spark.read.parquet(f"{reports_path}/test_predictions")
    write_parquet(trials, f"{reports_path}/trials")
    report(spark, best, scored, reports_path)
    return scored


def train_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split by time, tune, keep the best forest, evaluate on the test rows and save it."""
    ws = Workspace.for_inputs(spark, tables_dir)
    return fit_and_report(dataset_vectors(spark, tables_dir), ws.model, ws.reports)


def final_model(spark: SparkSession, tables_dir: str):
    """The saved model of ``train_and_report``, training it first if none was finished."""
    ws = Workspace.for_inputs(spark, tables_dir)
    if current_version(spark, ws.model) is None:
        train_and_report(spark, tables_dir)
    return ml.load_model(ws.model)


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved forest applied to every dataset row."""
    model = final_model(spark, tables_dir)
    rows = vector_rows(compute_dataset(spark, tables_dir))
    return ml.score(model, rows).select("date", "label", "prediction")


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fixed-settings forest, reload it and predict every dataset row with both."""
    ws = Workspace.for_inputs(spark, tables_dir)
    rows = dataset_vectors(spark, tables_dir)
    train, _ = split(rows)
    model = ml.train_forest(train, FIXED)
    path = ws.path("round_trip_model")
    ml.save_model(model, path)
    loaded = ml.load_model(path)
    a = ml.score(model, rows).select("date", "prediction")
    b = ml.score(loaded, rows).select("date", F.col("prediction").alias("prediction_loaded"))
    return a.join(b, "date")


def rank_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final forest's importances ranked with their feature names."""
    return ml.rank_importances(final_model(spark, tables_dir), FEATURES)


def importance_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total importance of the WTI, DXY and NewsVolume features."""
    imp = ml.importances(final_model(spark, tables_dir), FEATURES)
    order = F.when(F.col("source") == "WTI", 0).when(F.col("source") == "DXY", 1).otherwise(2)
    by_source = imp.groupBy(F.regexp_extract("feature", r"^(.*)_[^_]+$", 1).alias("source")).agg(
        F.sum("importance").alias("importance")
    )
    from pyspark.sql.window import Window

    w = Window.orderBy(F.desc("importance"), order)
    return by_source.select(
        "source", "importance", F.row_number().over(w).cast("int").alias("share_rank")
    )


def oil_lag_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final forest's importance of each oil lag."""
    imp = ml.importances(final_model(spark, tables_dir), FEATURES)
    return imp.where(F.col("feature").rlike(r"^WTI_lag[0-9]+\z")).select(
        F.regexp_extract("feature", r"([0-9]+)$", 1).cast("int").alias("lag"), "importance"
    )


def train_next_day_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A binary forest for tomorrow's spike; test rows, the newest (unlabelled) one included."""
    target = an.next_day_target(main_panel(spark, tables_dir)).select("date", "target")
    rows = materialise(
        vector_rows(compute_dataset(spark, tables_dir))
        .join(target, "date")
        .withColumn("next_label", F.col("target").cast("double"))
    )
    train, test = split(rows)
    train = train.where(F.col("target").isNotNull())
    model = ml.forest(FIXED, ml.SEED, label="next_label").fit(ml.fixed_layout(train))
    scored = model.transform(test)
    return scored.select("date", "target", F.col("prediction").cast("int").alias("prediction"))


def target_folder(ws: Workspace, series_id: str) -> str:
    """Where a target's model, trials and test predictions lie; no two ids share a folder."""
    return ws.path("models_by_target", quote(series_id, safe=""))


#: Folders over which the rows of all targets are spread, so that a target's are found without reading all.
TARGET_FOLDERS = 1024


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` stored by ``part``, a number that follows from ``series_id``."""
    spark = rows.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "targets", uuid.uuid4().hex)
    parts = rows.withColumn("part", _part(F.col("series_id")))
    parts.repartition("part").write.partitionBy("part").parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


def _part(series_id) -> F.Column:
    return F.pmod(F.xxhash64(series_id), F.lit(TARGET_FOLDERS)).cast("int")


def _fingerprint(rows: DataFrame) -> dict[str, tuple[int, int, str]]:
    """Per target with rows on both sides of the cutoff: their numbers and a digest of all its rows."""
    day = F.lit(CUTOFF).cast("date")
    digest = F.sum(F.xxhash64("date", "label", F.col("features").cast("string")).cast("decimal(20,0)"))
    sides = rows.groupBy("series_id").agg(
        F.count_if(F.col("date") < day).alias("n_train"),
        F.count_if(F.col("date") >= day).alias("n_test"),
        digest.cast("string").alias("digest"),
    )
    found = sides.where("n_train > 0 AND n_test > 0").collect()  # one row a target
    return {r.series_id: (r.n_train, r.n_test, r.digest) for r in found}


TRIALS = "series_id string, trial int, num_trees int, max_depth int, min_rows_per_leaf int, score double, best boolean"


class TargetRun:
    """What one training run stored for its targets: test predictions and trials beside each model.

    A target is finished once both are published. A run that stopped midway goes on with the targets
    that are left; a run over other rows starts anew.
    """

    def __init__(self, spark: SparkSession, ws: Workspace, rows: DataFrame):
        self.spark, self.ws, self.rows = spark, ws, _spread(rows)
        self.targets = _fingerprint(self.rows)

    def _path(self, series_id: str, table: str) -> str:
        rows = "-".join(map(str, self.targets[series_id]))
        return f"{target_folder(self.ws, series_id)}/runs/{rows}/{table}"

    def rows_of(self, series_id: str) -> DataFrame:
        """The rows of one target; only their own folder is read."""
        return self.rows.where((F.col("part") == _part(F.lit(series_id))) & (F.col("series_id") == series_id)).drop("part")

    def train(self, series_id: str) -> None:
        """Tune, save and evaluate the forest of one target."""
        train, test = split(self.rows_of(series_id))
        partitions = ml.small_layout(self.targets[series_id][0])
        best, trials = ml.tune_forest(train, test, parallelism=3, partitions=partitions)
        ml.save_model(best, target_folder(self.ws, series_id))
        scored = ml.score(best, test).select("series_id", "date", "label", "prediction")
        write_parquet(scored, self._path(series_id, "predictions"))
        # Written last: its presence says that the target is finished.
        write_parquet(trials.select(F.lit(series_id).alias("series_id"), "*"), self._path(series_id, "trials"))

    def finish(self, parallelism: int = 6) -> list[str]:
        """Train the targets that are not finished yet, side by side; return which these were."""
        left = [t for t in sorted(self.targets) if not committed(self.spark, self._path(t, "trials"))]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(self.train, left))
        return left

    def table(self, name: str, schema: str) -> DataFrame:
        paths = [self._path(t, name) for t in sorted(self.targets)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def train_targets(spark: SparkSession, tables_dir: str, parallelism: int = 6) -> TargetRun:
    """One tuned forest per target with rows on both sides of the cutoff, from the current tables.

    Targets are independent Spark ML jobs run side by side from a thread pool.
    """
    ws = Workspace.for_inputs(spark, tables_dir)
    rows = vector_rows(compute_dataset_by_target(spark, tables_dir), "target", ["series_id"])
    run = TargetRun(spark, ws, rows)
    run.finish(parallelism)
    return run


def train_and_report_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate every target's forest; return the test predictions."""
    run = train_targets(spark, tables_dir)
    scored = run.table("predictions", "series_id string, date date, label double, prediction double")
    counts = scored.groupBy(
        "series_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted")
    ).agg(F.count("*").alias("n"))
    write_parquet(summary_metrics(counts, ["series_id"]), run.ws.path("reports", "metrics_by_target"))
    return scored


def trial_history_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuning trials behind every target's forest, with their settings and scores."""
    return train_targets(spark, tables_dir).table("trials", TRIALS)
