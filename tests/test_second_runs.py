"""Stateful jobs on their second run: after new, late and revised inputs they equal a fresh build."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from spikelens.operators import model as ml
from spikelens.operators import observations
from spikelens.plans import dataset, incremental, pipelines, training
from spikelens.sources import tables
from spikelens.sources.observation_store import ObservationStore
from spikelens.sources.stores import current_version, input_files, publish, read_panel_csv, write_panel_csv
from spikelens.streaming import jobs
from spikelens.workspace import Workspace

from tests.oracle import assert_same


@pytest.fixture()
def inputs(spark, sf0001, scratch_dir):
    """A copy of the tables whose event lines and fetches are folders that files can be added to."""
    folder = f"{scratch_dir}/tables"
    os.makedirs(folder)
    for name in ("series_catalog", "event_archives"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{sf0001}/event_lines.parquet")
    fetches = spark.read.parquet(f"{sf0001}/series_fetches.parquet")
    lines.where("pmod(hash(value), 3) > 0").coalesce(1).write.parquet(f"{folder}/event_lines.parquet")
    fetches.where("fetch_id % 4 != 2").coalesce(1).write.parquet(f"{folder}/series_fetches.parquet")

    def rest():
        """The lines and fetches that were missing arrive, old ones among them."""
        lines.where("pmod(hash(value), 3) = 0").coalesce(1).write.mode("append").parquet(f"{folder}/event_lines.parquet")
        fetches.where("fetch_id % 4 = 2").coalesce(1).write.mode("append").parquet(f"{folder}/series_fetches.parquet")

    return folder, rest


def test_incremental_update_counts_late_lines(spark, inputs, sf0001):
    folder, rest = inputs
    incremental.incremental_dataset_update(spark, folder, cutoff="2026-03-20")
    rest()
    got = incremental.incremental_dataset_update(spark, folder, cutoff="2026-03-20")
    assert_same(got, sf0001, dataset.BUILD_DATASET_SQL, rel=1e-7)


@pytest.fixture()
def small_model(spark, sf0001, inputs):
    """A small forest, fitted on the whole tables, as the saved model of the copied ones."""
    train, _ = training.split(training.dataset_vectors(spark, sf0001))
    ml.save_model(ml.train_forest(train, ml.ForestSettings(num_trees=3)), Workspace.for_inputs(spark, inputs[0]).model)


def test_streamed_scores_have_one_row_per_date_after_a_rebuild(spark, inputs, small_model):
    folder, rest = inputs
    jobs.streaming_scoring(spark, folder)
    rest()
    got = {r.date: (r.label, r.prediction) for r in jobs.streaming_scoring(spark, folder).collect()}
    want = training.score_rows(spark, folder).collect()
    assert jobs.streaming_scoring(spark, folder).count() == len(want) == len(got)
    assert {r.date: (r.label, r.prediction) for r in want} == got


def test_a_run_starts_anew_when_inputs_change(spark, inputs, small_model):
    folder, rest = inputs
    ws = Workspace.for_inputs(spark, folder)
    stages = lambda: {f for f, *_ in input_files(spark, ws.path("runs", "daily")) if "/dataset/versions/" in f and f.endswith("_SUCCESS")}
    pipelines.daily_inference(spark, folder, run_id="daily")
    first = stages()
    rest()
    pipelines.daily_inference(spark, folder, run_id="daily")
    assert len(first) == 1 and len(stages()) == 2


def test_stopped_training_resumes_with_the_targets_left(spark, sf0001, scratch_dir, monkeypatch):
    rows = training.vector_rows(dataset.compute_dataset_by_target(spark, sf0001), "target", ["series_id"])
    rows = rows.where("date >= '2023-06-01'")
    one = rows.select("series_id").first().series_id
    # Made-up ids that differ only in characters that are awkward in folder names.
    rows = rows.where(F.col("series_id") == one).drop("series_id").withColumn(
        "series_id", F.explode(F.array(F.lit("A/B"), F.lit("A_B"), F.lit("A B")))
    ).cache()
    monkeypatch.setattr(ml, "draw_settings", lambda *_: [ml.ForestSettings(2, 2, 1), ml.ForestSettings(3, 3, 2)])
    ws = Workspace(f"{scratch_dir}/ws")
    stopped = training.TargetRun(spark, ws, rows)
    stopped.train("A_B")
    model = current_version(spark, training.target_folder(ws, "A_B"))
    resumed = training.TargetRun(spark, ws, rows)
    assert resumed.finish() == ["A B", "A/B"] and resumed.finish() == []
    assert current_version(spark, training.target_folder(ws, "A_B")) == model

    trials = resumed.table("trials", training.TRIALS).collect()
    for series in ("A/B", "A_B", "A B"):
        mine = sorted((r for r in trials if r.series_id == series), key=lambda r: r.trial)
        best = min(mine, key=lambda r: (-r.score, r.trial))
        assert [r.trial for r in mine] == [1, 2] and [r.trial for r in mine if r.best] == [best.trial]
        saved = ml.load_model(training.target_folder(ws, series))
        assert saved.getNumTrees == best.num_trees and saved.getMaxDepth() == best.max_depth
    other = training.TargetRun(spark, ws, rows.where("date < '2026-01-01'"))
    assert len(other.finish()) == 3


def test_a_write_that_fails_midway_keeps_the_last_copy(spark, scratch_dir):
    path = f"{scratch_dir}/panel"
    panel = lambda rate: spark.sql(f"SELECT DATE '2024-01-02' AS date, {rate}D AS USDKRW, 1D AS WTI, 2D AS DXY")
    write_panel_csv(panel(1), path)

    def fail(version):
        panel(3).write.csv(version)
        raise OSError("stopped")

    with pytest.raises(OSError):
        publish(spark, path, fail)
    assert read_panel_csv(spark, path).first().USDKRW == 1
    with pytest.raises(ValueError):
        write_panel_csv(panel(4).limit(0), path)
    write_panel_csv(panel(2), path)
    assert read_panel_csv(spark, path).first().USDKRW == 2


def test_files_of_stored_observations_do_not_grow_with_the_series(spark, scratch_dir):
    store = ObservationStore(spark, f"{scratch_dir}/observations")
    # Made up for the test: 300 series, of which each has another value in the second batch.
    rows = spark.range(0, 600, 1, 4).selectExpr(
        "concat('S', id % 300) series_id", "date'2024-01-02' date", "double(id) value", "id fetch_id",
        "timestamp_ntz'2024-01-05 00:00:00' fetched_at", "0 pos",
    )
    store.upsert(rows.where("fetch_id < 300"))
    store.upsert(rows.where("fetch_id >= 300 AND series_id != 'S7'"))
    got = {r.series_id: r.value for r in store.current().collect()}
    assert got == {f"S{i}": float(i if i == 7 else i + 300) for i in range(300)}
    assert len([f for f, *_ in input_files(spark, store.path) if f.endswith(".parquet")]) <= 64


def test_incremental_update_merges_only_new_fetches(spark, sf0001, scratch_dir, monkeypatch):
    state = incremental.IncrementalDataset(spark, f"{scratch_dir}/state")
    fetches = tables.series_fetches(spark, sf0001)
    lines = tables.event_lines(spark, sf0001).where("archive_day < '2015-02-01'")
    merged, upsert = [], state.observations.upsert

    def watched(candidates):
        merged.append(candidates.agg(F.min("fetched_at")).first()[0])
        upsert(candidates)

    monkeypatch.setattr(state.observations, "upsert", watched)
    state.take_in(fetches.where("fetched_at < '2026-03-01'"), lines)
    state.take_in(fetches, lines)
    assert merged[0] < dt.datetime(2026, 3, 1) <= merged[1]
    want = {(r.series_id, r.date): r.value for r in observations.merge_observations(fetches).collect()}
    assert {(r.series_id, r.date): r.value for r in state.observations.current().collect()} == want
