"""Archives, stores, the prediction log, and the model invariants."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from spikelens import schemas
from spikelens.operators import model as ml
from spikelens.operators import predictions as pr
from spikelens.sources import archives as ar
from spikelens.sources.event_store import EventStore

D = dt.date


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, body in members.items():
            zf.writestr(name, body)
    return buf.getvalue()


def archives_df(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 9, h), len(c), c) for p, h, c in rows], schemas.EVENT_ARCHIVES
    )


def test_only_complete_archives_with_their_member_are_usable(spark):
    good = make_zip({"20240102.export.CSV": b"a\tb\r\nc\td\n\ntail-without-newline"})
    corrupt = bytearray(good)
    corrupt[40] ^= 0xFF  # a flipped byte inside the compressed member, made up for the test
    rows = [
        ("landing/r1/20240102.export.CSV.zip", 1, good),
        ("landing/r2/20240103.export.CSV.zip", 1, b""),
        ("landing/r3/20240104.export.CSV.zip", 1, bytes(corrupt)),
        ("landing/r4/20240105.export.CSV.zip", 1, make_zip({"other.CSV": b"x\n"})),
        ("landing/r5/20240106.export.CSV.zip", 1, b"not a zip at all"),
    ]
    df = archives_df(spark, rows)
    got = {r.path.split("/")[1]: (r.reason, r.n_lines, r.usable) for r in ar.scan_archives(df).collect()}
    assert got == {
        "r1": ("ok", 3, True),
        "r2": ("empty", None, False),
        "r3": ("corrupt", None, False),
        "r4": ("no_member", None, False),
        "r5": ("corrupt", None, False),
    }
    lines = [r.line for r in ar.unpack_archives(df, df.select("path")).collect()]
    assert lines == ["a\tb", "c\td", ""]


def test_latest_usable_archive_wins_per_day(spark):
    older = make_zip({"20240102.export.CSV": b"old\n"})
    newer = make_zip({"20240102.export.CSV": b"new\n"})
    df = archives_df(
        spark,
        [
            ("landing/a/20240102.export.CSV.zip", 1, older),
            ("landing/b/20240102.export.CSV.zip", 5, newer),
            ("landing/c/20240102.export.CSV.zip", 9, b""),
        ],
    )
    winners = ar.winning_archives(ar.scan_archives(df), df).collect()
    assert [(w.day, w.path) for w in winners] == [(D(2024, 1, 2), "landing/b/20240102.export.CSV.zip")]


def test_landing_replaces_only_the_landed_day(spark, scratch_dir):
    base = spark.createDataFrame(
        [
            ("20240101.export.CSV", D(2024, 1, 1), "day1"),
            ("20240102.export.CSV", D(2024, 1, 2), "day2-old"),
        ],
        schemas.EVENT_LINES,
    )
    store = EventStore(spark, base, f"{scratch_dir}/landed")
    landed = spark.createDataFrame([(D(2024, 1, 2), "day2-new")], "day date, line string")
    store.replace_days(landed)
    store.replace_days(landed)  # a repeated landing changes nothing
    got = sorted((r.archive_day, r.value, r.file_name) for r in store.lines().collect())
    assert got == [
        (D(2024, 1, 1), "day1", "20240101.export.CSV"),
        (D(2024, 1, 2), "day2-new", "20240102.export.CSV"),
    ]


def test_prediction_log_lines(spark):
    # Made-up log lines for the test, including dirty variants.
    values = [
        "[2025-07-01] 예측 결과: 급락 (Plunge) (Class: 0.0)",
        "﻿[2025-07-02] 예측 결과: 급등 (Spike) (Class: 2.0)  \r",
        "[2025-07-03] 예측 결과: 보합 (Sideways) - 환율 안정 예상 (Class: 1.0)",
        "[2025-07-04] 예측 결과: 급등 (Spike) (Class: 0.0)",
        "[2025-02-30] 예측 결과: 급등 (Spike) (Class: 2.0)",
        "[2025-07-05] 예측 결과: 급등 (Spi",
        "",
    ]
    log = spark.createDataFrame(
        [(f"r{i}", dt.datetime(2025, 7, 9), v) for i, v in enumerate(values)], schemas.PREDICTION_LOG
    )
    got = [(r.valid, r.date, r.prediction, r.class_name) for r in pr.parse_prediction_log(log).orderBy("run_id").collect()]
    assert got == [
        (True, D(2025, 7, 1), 0.0, "Plunge"),
        (True, D(2025, 7, 2), 2.0, "Spike"),
        (True, D(2025, 7, 3), 1.0, "Sideways"),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
    ]


def test_rendered_line_round_trips_through_the_parser(spark):
    from spikelens.functions import format_prediction

    df = spark.createDataFrame([(D(2026, 6, 1), c) for c in (0.0, 1.0, 2.0)], "date date, prediction double")
    rendered = df.select(
        F.lit("r").alias("run_id"),
        F.lit(dt.datetime(2026, 6, 2)).cast("timestamp_ntz").alias("logged_at"),
        format_prediction(F.col("date"), F.col("prediction")).alias("value"),
    )
    parsed = pr.parse_prediction_log(rendered).collect()
    assert all(r.valid for r in parsed)
    assert sorted(r.prediction for r in parsed) == [0.0, 1.0, 2.0]


def planted(spark, n=240):
    """Rows whose label is decided by the first feature alone."""
    rows = []
    for i in range(n):
        x = float(i % 3)
        rows.append((D(2015, 1, 1) + dt.timedelta(days=i), x, float((i * 7) % 11), x))
    df = spark.createDataFrame(rows, "date date, a double, b double, label double")
    return ml.assemble_features(df, ["a", "b"])


def test_planted_signal_is_learned_and_reproducible(spark, scratch_dir):
    df = planted(spark)
    model = ml.train_forest(df, ml.ForestSettings(20, 3, 1))
    again = ml.train_forest(df.repartition(3), ml.ForestSettings(20, 3, 1))
    pred = ml.score(model, df)
    acc = pred.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc == 1.0
    assert model.featureImportances.toArray().sum() == pytest.approx(1.0)
    assert model.featureImportances[0] > model.featureImportances[1]
    assert model.toDebugString.split("\n", 1)[1] == again.toDebugString.split("\n", 1)[1]
    ml.save_model(model, f"{scratch_dir}/m")
    loaded = ml.load_model(f"{scratch_dir}/m")
    a = [r.prediction for r in ml.score(model, df).orderBy("date").collect()]
    b = [r.prediction for r in ml.score(loaded, df).orderBy("date").collect()]
    assert a == b


def test_tuning_keeps_the_best_trial(spark):
    df = planted(spark)
    train = df.where(F.col("date") < D(2015, 6, 1))
    valid = df.where(F.col("date") >= D(2015, 6, 1))
    best, trials = ml.tune_forest(train, valid, trials=3, space={"num_trees": (5, 10), "max_depth": (2, 3), "min_rows_per_leaf": (1, 2)})
    rows = trials.orderBy("trial").collect()
    assert [r.trial for r in rows] == [1, 2, 3]
    assert sum(r.best for r in rows) == 1
    top = max(r.score for r in rows)
    winner = [r for r in rows if r.best][0]
    assert winner.score == top and winner.trial == min(r.trial for r in rows if r.score == top)
    assert all(5 <= r.num_trees <= 10 and 2 <= r.max_depth <= 3 for r in rows)
    assert best.getNumTrees == winner.num_trees


def test_each_trial_is_scored_without_the_other_forests(spark, monkeypatch):
    df = planted(spark)
    scored, count = [], ml.confusion_counts

    def seen(rows):
        scored.append(rows._jdf.queryExecution().analyzed().toString())
        return count(rows)

    monkeypatch.setattr(ml, "confusion_counts", seen)
    ml.tune_forest(df, df, trials=3, space={"num_trees": (5, 10), "max_depth": (2, 3), "min_rows_per_leaf": (1, 2)})
    assert len(scored) == 3 and not any("Union" in plan for plan in scored)
