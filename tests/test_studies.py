"""Replayed runs, reaction times, drift and the walk-forward backtest against brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spikelens.operators import observations as obs
from spikelens.operators.drift import compare_sides
from spikelens.operators.reaction import coded_volume, reaction_times, target_keywords
from spikelens.operators.replay import replay_runs, run_days
from spikelens.plans import dataset, panel, studies, training
from spikelens.sources import tables

ALIASES = ["USDKRW", "WTI", "DXY"]


def label_of(change):
    return None if change is None else 2.0 if change > 0.5 else 0.0 if change < -0.5 else 1.0


def newest_row(values):
    """Newest date and rows of the panel made of ``values``, or None below two rows."""
    best = values.sort_values(["fetched_at", "fetch_id", "pos"]).groupby(["alias", "date"]).value.last()
    wide = best.unstack("alias").reindex(columns=ALIASES).sort_index().ffill().dropna()
    if len(wide) < 2:
        return None
    return wide.index[-1], wide


def change_at(wide, date):
    at = wide.index.get_loc(date)
    previous, rate = wide.USDKRW.iloc[at - 1], wide.USDKRW.iloc[at]
    return rate, None if previous == 0 else (rate - previous) / previous * 100


def test_replay_equals_one_panel_per_run_day(spark, sf0001):
    catalog, fetches = tables.series_catalog(spark, sf0001), tables.daily_fetches(spark, sf0001)
    values = obs.clean_observations(fetches).join(catalog.select("series_id", "alias"), "series_id").toPandas()
    values = values[values.alias.isin(ALIASES) & (values.date >= dt.date(2015, 1, 1))]
    values["day"] = values.fetched_at.dt.date
    days = sorted(r.run_day for r in run_days(fetches).collect())
    rows = {r.run_day: r for r in studies.replay_daily_runs(spark, sf0001).collect()}
    final = newest_row(values)[1]
    expected = {}
    for day in days:
        if found := newest_row(values[values.day <= day]):
            expected[day] = found[0], *change_at(found[1], found[0]), *change_at(final, found[0])
    assert set(rows) == set(expected) and len(rows) > 5
    for day, (date, rate, change, final_rate, final_change) in expected.items():
        r = rows[day]
        assert (r.date, r.rate, r.final_rate) == (date, rate, final_rate)
        assert r.change == pytest.approx(change) and r.final_change == pytest.approx(final_change)
        assert (r.label, r.final_label) == (label_of(change), label_of(final_change))
    last = rows[max(rows)]
    assert (last.rate, last.change, last.label) == (last.final_rate, last.final_change, last.final_label)


def test_replay_of_series_that_start_and_stop(spark):
    """Made-up fetches: a late driver, a rate that stops, a zero rate and a run that brings nothing."""
    catalog = spark.createDataFrame([("K", "USDKRW"), ("W", "WTI"), ("D", "DXY")], "series_id string, alias string")

    def fetch(n, series, day, *pairs, status=200):
        entries = [{"date": f"2024-01-{d:02d}", "value": v} for d, v in pairs]
        return n, series, dt.datetime(2024, 2, day), "2024-01-01", status, entries

    fetches = spark.createDataFrame(
        [
            fetch(1, "K", 1, (1, "0"), (2, "5")), fetch(2, "W", 1, (1, "1"), (2, "1")),
            fetch(3, "D", 2, (1, "1")), fetch(4, "D", 3), fetch(5, "D", 4, (5, "1"), (6, "2")),
            fetch(6, "K", 5, (2, "6"), (7, ".")), fetch(7, "K", 6, (9, "9"), status=500),
        ],
        "fetch_id long, series_id string, fetched_at timestamp_ntz, observation_start string, status int, "
        "observations array<struct<date: string, value: string>>",
    )
    rows = replay_runs(catalog, fetches).orderBy("run_day").collect()
    got = [(r.run_day.day, r.date.day, r.rate, r.change, r.label, r.final_rate) for r in rows]
    assert got == [(2, 2, 5.0, None, None, 6.0), (3, 2, 5.0, None, None, 6.0), (4, 6, 5.0, 0.0, 1.0, 6.0), (5, 6, 6.0, 0.0, 1.0, 6.0)]


def test_reaction_times(spark, sf0001):
    panels = panel.build_panels_by_target(spark, sf0001).toPandas().sort_values(["series_id", "date"])
    keywords = {r.series_id: r.keyword for r in tables.series_catalog(spark, sf0001).where("role = 'target'").collect()}
    lines = pd.read_parquet(os.path.join(sf0001, "event_lines.parquet")).value
    fields = [(v, v.split("\t")) for v in lines]
    dated = [
        (v, f[12], pd.to_datetime(f[1], format="%Y%m%d", errors="coerce"))
        for v, f in fields if len(f) > 12 and f[12] and re.fullmatch("[0-9]{8}", f[1])
    ]
    want = {}
    for series, rows in panels.groupby("series_id"):
        if keywords[series] is None:
            continue
        place = {d: i for i, d in enumerate(rows.date)}
        rate = rows.target.to_numpy()
        move = np.full(len(rate), np.nan)
        ok = rate[:-1] != 0
        move[1:][ok] = np.abs((rate[1:][ok] - rate[:-1][ok]) / rate[:-1][ok] * 100)
        volume = {}
        for value, code, date in dated:
            if keywords[series] in value and not pd.isna(date) and date.date() in place:
                volume.setdefault(code, np.zeros(len(rate)))[place[date.date()]] += 1
        for code, v in volume.items():
            for lag in range(6):
                x, y = move[lag:], v[: len(v) - lag]
                x, y = x[~np.isnan(x)], y[~np.isnan(x)]
                even = len(x) < 2 or x.min() == x.max() or y.min() == y.max()
                want[series, code, lag] = len(x), None if even else np.corrcoef(x, y)[0, 1]
    rows = {(r.series_id, r.code, r.lag): (r.n, r.corr) for r in studies.news_reaction_time(spark, sf0001).collect()}
    assert set(rows) == set(want) and want
    for key, (n, corr) in want.items():
        assert rows[key][0] == n and rows[key][1] == (None if corr is None else pytest.approx(corr, abs=1e-9))


def test_reaction_times_read_the_lines_once(spark, sf0001):
    plan = studies.news_reaction_time(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file_name#") == 1


def test_targets_with_the_same_keyword_share_their_volume(spark):
    # Made-up lines and targets: B is listed with two keywords, C twice with one, D without any.
    catalog = spark.createDataFrame(
        [("A", "target", "KOR"), ("A2", "target", "KOR"), ("B", "target", "KOR"), ("B", "target", "USA"),
         ("C", "target", "USA"), ("C", "target", "USA"), ("D", "target", None), ("E", "driver", "USA")],
        "series_id string, role string, keyword string",
    )
    found = [("20240102", "KOR"), ("20240103", "KOR"), ("20240103", "KOR USA"), ("20240105", "USA"), ("20249999", "KOR"), ("", "KOR")]
    lines = spark.createDataFrame(
        [("\t".join(["1", day, *[""] * 10, "04", text]),) for day, text in found]
        + [("\t".join(["1", "20240102", *[""] * 10, "", "KOR"]),), ("KOR",), ("",)], "value string"
    )
    volumes = coded_volume(catalog, lines)
    assert {(*json.loads(r.keywords), r.code, r.date.day): r.volume for r in volumes.collect()} == {
        ("KOR", "04", 2): 1, ("KOR", "04", 3): 2,
        ("KOR", "USA", "04", 2): 1, ("KOR", "USA", "04", 3): 3, ("KOR", "USA", "04", 5): 1,
        ("USA", "USA", "04", 3): 2, ("USA", "USA", "04", 5): 2,
    }

    rates = [100.0, 101.0, 104.0, 104.0, 98.0]
    panels = spark.createDataFrame(
        [(s, dt.date(2024, 1, 1 + i), rate) for s in ("A", "A2", "B", "C", "D") for i, rate in enumerate(rates)],
        "series_id string, date date, target double",
    )
    rows = {(r.series_id, r.lag): r for r in reaction_times(panels, target_keywords(catalog), volumes).collect()}
    assert set(rows) == {(s, lag) for s in ("A", "A2", "B", "C") for lag in range(6)}
    moves = [abs(b / a - 1) for a, b in zip(rates, rates[1:])]
    for series, volume in {"A": [1, 2, 0, 0], "A2": [1, 2, 0, 0], "B": [1, 3, 0, 1], "C": [0, 1, 0, 1]}.items():
        assert rows[series, 0].n == 4 and rows[series, 0].corr == pytest.approx(np.corrcoef(moves, volume)[0, 1])
    assert [rows["A", lag].n for lag in range(6)] == [4, 4, 3, 2, 1, 0]
    assert rows["A", 4].corr is None and rows["A", 5].corr is None


def statistics(values):
    values = sorted(values)
    if not values:
        return dict.fromkeys(["mean", "stddev", "p05", "p25", "p50", "p75", "p95"])
    ranks = {f"p{p:02d}": values[-(-p * len(values) // 100) - 1] for p in (5, 25, 50, 75, 95)}
    return {"mean": np.mean(values), "stddev": np.std(values, ddof=1) if len(values) > 1 else None, **ranks}


def same(rows, table, columns, train):
    assert len(rows) == 7 * len(columns)
    for column in columns:
        sides = [statistics(table[column][side].dropna().astype(float)) for side in (train, ~train)]
        for r in (r for r in rows if r.feature == column):
            for got, side in zip((r.train, r.test), sides):
                want = side[r.statistic]
                exact = r.statistic.startswith("p") or want is None
                assert got == (want if exact else pytest.approx(want))


def test_drift_of_the_dataset(spark, sf0001):
    table = dataset.build_dataset(spark, sf0001).toPandas()
    same(studies.feature_drift(spark, sf0001).collect(), table, dataset.FEATURES, table.date < dt.date(2024, 1, 1))


@pytest.mark.parametrize("n", [1, 2, 41, 100])
def test_drift_with_ties_nulls_and_an_empty_side(spark, n):
    table = pd.DataFrame({"a": [float(i * i % 7) for i in range(n)], "b": [None] + [3.0] * (n - 1), "day": range(n)})
    rows = spark.createDataFrame([tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in table.itertuples(index=False)], "a double, b double, day long")
    same(compare_sides(rows, ["a", "b"], F.col("day") >= 0).collect(), table, ["a", "b"], table.day >= 0)


def test_backtest_never_looks_ahead(spark, sf0001):
    rows = training.dataset_vectors(spark, sf0001)
    scored = {r.date: r for r in studies.walk_forward_backtest(spark, sf0001).collect()}
    dates = [r.date for r in rows.select("date").collect()]
    assert set(scored) == {d for d in dates if d >= dt.date(2024, 1, 1)}
    for r in scored.values():
        assert r.quarter_start == dt.date(r.date.year, (r.date.month - 1) // 3 * 3 + 1, 1)
        assert r.train_rows == sum(d < r.quarter_start for d in dates)
    fixed = {r.date: r.prediction for r in training.train_forest(spark, sf0001).collect()}
    assert all(scored[d].prediction == fixed[d] for d in scored if d < dt.date(2024, 4, 1))

    # Other labels from July 2024 on leave all earlier predictions as they were.
    turned = rows.withColumn("label", F.when(F.col("date") >= "2024-07-01", 2.0 - F.col("label")).otherwise(F.col("label")))
    again = {r.date: r.prediction for r in studies.backtest(turned.where("date < '2024-10-01'")).collect()}
    assert all(again[d] == scored[d].prediction for d in again) and again
