"""Streaming jobs, sketches and the incremental update, checked against batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spikelens.plans import events, incremental, observations
from spikelens.streaming import jobs
from tests.oracle import assert_same, run_sql


def split_into_files(spark, tables_dir, name, folder, n=4):
    """Write a table as n separate files so that a stream sees several batches."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    df.repartition(n).write.parquet(folder)
    return folder


def test_streaming_volume_equals_batch(spark, sf001, scratch_dir):
    src = split_into_files(spark, sf001, "event_lines", f"{scratch_dir}/src")
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    first = jobs.run_daily_volume(spark, src, table, ckpt)
    assert_same(first, sf001, events.DAILY_VOLUME_SQL)
    again = jobs.run_daily_volume(spark, src, table, ckpt)  # a restart counts nothing twice
    assert_same(again, sf001, events.DAILY_VOLUME_SQL)


def test_streaming_merge_equals_batch(spark, sf001, scratch_dir):
    src = split_into_files(spark, sf001, "series_fetches", f"{scratch_dir}/src", n=5)
    got = jobs.run_observation_merge(
        spark, src, f"{scratch_dir}/store", f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt"
    )
    assert_same(got, sf001, observations.MERGE_OBSERVATIONS_SQL)
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").drop("batch")
    assert rejected.count() == run_sql(sf001, observations.VALIDATE_FETCHES_SQL).shape[0]


def test_incremental_update_equals_full_build(spark, sf001):
    from spikelens.plans.dataset import BUILD_DATASET_SQL

    # A cutoff inside the fetch span, so that both the start and the update do work.
    got = incremental.incremental_dataset_update(spark, sf001, cutoff="2026-03-20")
    assert_same(got, sf001, BUILD_DATASET_SQL, rel=1e-7)
    again = incremental.incremental_dataset_update(spark, sf001, cutoff="2026-03-20")
    assert_same(again, sf001, BUILD_DATASET_SQL, rel=1e-7)


def test_approx_distinct_events_within_bounds(spark, sf001):
    approx = {r.date: r.approx_events for r in events.approx_distinct_events(spark, sf001).collect()}
    exact = {r.date: r.events for r in events.distinct_event_volume(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    rel = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(rel) <= 0.15
    assert sum(r <= 0.10 for r in rel) >= 0.95 * len(rel)


def test_change_quantiles_are_close_in_rank(spark, sf001):
    changes = (
        observations.pct_change_by_series(spark, sf001)
        .where(F.col("change").isNotNull() & ~F.isnan("change"))
        .toPandas()
    )
    got = observations.change_quantiles(spark, sf001).toPandas()
    for (sid, q), grp in got.groupby(["series_id", "q"]):
        values = sorted(changes[changes.series_id == sid].change)
        n = len(values)
        v = grp.value.iloc[0]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, "the quantile must be one of the series' values"
        assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
    for sid, grp in got.sort_values("q").groupby("series_id"):
        assert list(grp.value) == sorted(grp.value)
