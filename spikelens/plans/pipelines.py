"""The two entry points: the training run and the daily inference run.

Each stage reads what the previous stage stored and writes its own output
under the run's folder. A run restarted after a stop, over the same input
files, resumes from the last stored stage. Once a run has finished, or when
an input file was added, changed or removed, the next one computes every
stage anew. A stage that fails raises, so no stage runs on stale files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import spikes as sp
from spikelens.plans.archives import day_status, land_archives
from spikelens.plans.dataset import dataset_rows, read_dataset, store_dataset
from spikelens.plans.inference import predict_and_log
from spikelens.plans.panel import main_panel
from spikelens.plans.training import fit_and_report, final_model
from spikelens.sources import tables
from spikelens.sources.event_store import EventStore
from spikelens.sources.stores import (
    committed,
    current_version,
    files_digest,
    path_exists,
    read_panel_csv,
    write_panel_csv,
    write_parquet,
)
from spikelens.workspace import Workspace

AS_OF = sp.AS_OF


INPUTS = ("series_catalog", "series_fetches", "event_lines", "event_archives")


class _Run:
    """The folder of the newest unfinished attempt at a run over the input files as they are now."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_id: str):
        paths = [tables.table_path(tables_dir, name) for name in INPUTS]
        self.spark = spark
        self.root = Workspace.for_inputs(spark, tables_dir).path("runs", run_id, files_digest(spark, paths))
        attempt = 1
        while path_exists(spark, f"{self.root}/{attempt}/finished"):
            attempt += 1
        self.base = f"{self.root}/{attempt}"

    def finish(self, report: DataFrame) -> DataFrame:
        write_parquet(report, f"{self.base}/finished")
        return self.spark.read.parquet(f"{self.base}/finished")


def _stage_panel(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    path = f"{base}/panel"
    if current_version(spark, path) is None:
        write_panel_csv(main_panel(spark, tables_dir), path)
    return read_panel_csv(spark, path)


def _stage_land(spark: SparkSession, tables_dir: str, base: str, days: DataFrame) -> EventStore:
    store = EventStore(spark, tables.event_lines(spark, tables_dir), f"{base}/event_store")
    land_archives(store, tables.event_archives(spark, tables_dir), f"{base}/reports", days)
    return store


def _stage_dataset(spark: SparkSession, base: str, panel: DataFrame, store: EventStore) -> DataFrame:
    path = f"{base}/dataset"
    if current_version(spark, path) is None:
        store_dataset(dataset_rows(panel, store.lines()), path)
    return read_dataset(spark, path)


def training_run(spark: SparkSession, tables_dir: str, run_id: str = "training") -> DataFrame:
    """Panel, event-day plan, landing of planned days, dataset, tuning, evaluation, saved model."""
    ws = Workspace.for_inputs(spark, tables_dir)
    run = _Run(spark, tables_dir, run_id)
    base = run.base
    panel = _stage_panel(spark, tables_dir, base)

    plan_path = f"{base}/event_day_plan"
    if not committed(spark, plan_path):
        spikes = sp.top_spikes(sp.changes(panel, "USDKRW"))
        write_parquet(sp.plan_days(spikes), plan_path)
    plan = spark.read.parquet(plan_path)

    store = _stage_land(spark, tables_dir, base, plan)
    status = day_status(store.manifest(), plan)
    write_parquet(status.where("status != 'found'"), f"{base}/reports/unlanded_days")
    rows = _stage_dataset(spark, base, panel, store)

    reports = f"{base}/reports/evaluation"
    if not committed(spark, f"{reports}/confusion_matrix"):
        fit_and_report(rows, ws.model, reports)
    return run.finish(spark.read.parquet(f"{reports}/test_predictions"))


def daily_inference(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, run_id: str | None = None
) -> DataFrame:
    """Refresh the panel and the last six days of events, rebuild features, classify, log."""
    run_id = run_id or f"daily-{as_of}"
    ws = Workspace.for_inputs(spark, tables_dir)
    run = _Run(spark, tables_dir, run_id)
    base = run.base
    panel = _stage_panel(spark, tables_dir, base)
    day = dt.date.fromisoformat(as_of)
    recent = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(day - dt.timedelta(days=sp.LOOKBACK_DAYS)), F.lit(day))
        ).alias("day")
    )
    store = _stage_land(spark, tables_dir, base, recent)
    rows = _stage_dataset(spark, base, panel, store)
    model = final_model(spark, tables_dir)
    return run.finish(predict_and_log(model, rows, run_id, ws.prediction_log))
