"""Hand-made rows with known answers: alignment, event lines, labels, look-backs, metrics."""

from __future__ import annotations

import datetime as dt

import pytest

from spikelens import schemas
from spikelens.operators import analysis as an
from spikelens.operators import events as ev
from spikelens.operators import features as feat
from spikelens.operators import metrics as mt
from spikelens.operators import observations as obs
from spikelens.operators import panel as pn
from spikelens.operators import spikes as sp

D = dt.date


def fetches(spark, docs):
    """docs: list of (fetch_id, series_id, fetched_at, status, [(date, value), ...] or None)."""
    rows = [
        (fid, sid, ts, "2015-01-01", status, None if obs_ is None else [{"date": d, "value": v} for d, v in obs_])
        for fid, sid, ts, status, obs_ in docs
    ]
    return spark.createDataFrame(rows, schemas.SERIES_FETCHES)


def catalog(spark):
    rows = [
        ("FX", "USDKRW", "target", "KOR", "fx", None, "D", None),
        ("OIL", "WTI", "driver", None, "oil", None, "D", None),
        ("USD", "DXY", "driver", None, "usd", None, "D", None),
    ]
    return spark.createDataFrame(rows, schemas.SERIES_CATALOG)


def test_alignment_and_forward_fill(spark):
    ts = dt.datetime(2024, 2, 1)
    docs = [
        (1, "FX", ts, 200, [("2024-01-01", "1000"), ("2024-01-02", "1001"), ("2024-01-03", "."), ("2024-01-04", "1004")]),
        (2, "OIL", ts, 200, [("2024-01-02", "70"), ("2024-01-03", "71"), ("2024-01-05", "73")]),
        (3, "USD", ts, 200, [("2024-01-01", "100"), ("2024-01-04", "101")]),
        (4, "USD", ts, 200, []),
    ]
    current = obs.merge_observations(fetches(spark, docs))
    panel = pn.build_panel(catalog(spark), current).orderBy("date").collect()
    assert [(r.date, r.USDKRW, r.WTI, r.DXY) for r in panel] == [
        (D(2024, 1, 2), 1001.0, 70.0, 100.0),
        (D(2024, 1, 3), 1001.0, 71.0, 100.0),
        (D(2024, 1, 4), 1004.0, 71.0, 101.0),
        (D(2024, 1, 5), 1004.0, 73.0, 101.0),
    ]


def test_merge_newest_fetch_wins_and_marker_never_erases(spark):
    docs = [
        (1, "FX", dt.datetime(2024, 1, 5), 200, [("2024-01-02", "1000"), ("2024-01-03", "1001")]),
        (2, "FX", dt.datetime(2024, 1, 9), 200, [("2024-01-02", " 999.5"), ("2024-01-03", "."), ("2024-01-02", "998")]),
        (3, "FX", dt.datetime(2024, 1, 10), 500, None),
        (4, "FX", dt.datetime(2024, 1, 8), 200, [("2024-01-03", "n/a"), ("2024-13-01", "5")]),
    ]
    df = fetches(spark, docs)
    rows = {r.date: (r.value, r.fetch_id) for r in obs.merge_observations(df).collect()}
    # Later position in the newest document wins; '.' keeps the older number.
    assert rows == {D(2024, 1, 2): (998.0, 2), D(2024, 1, 3): (1001.0, 1)}
    reasons = sorted((r.fetch_id, r.reason) for r in obs.validate_fetches(df).collect())
    assert reasons == [(3, "status"), (4, "bad_date"), (4, "bad_value")]


def test_merge_is_order_and_batch_independent(spark, scratch_dir):
    from spikelens.sources.observation_store import ObservationStore

    docs = [
        (1, "FX", dt.datetime(2024, 1, 5), 200, [("2024-01-02", "1"), ("2024-01-03", "2")]),
        (2, "FX", dt.datetime(2024, 1, 9), 200, [("2024-01-02", "3")]),
        (3, "OIL", dt.datetime(2024, 1, 1), 200, [("2024-01-02", "4")]),
    ]
    store = ObservationStore(spark, f"{scratch_dir}/store")
    # Newest fetch first, then the older ones, then a replay.
    store.upsert(obs.clean_observations(fetches(spark, [docs[1]])))
    store.upsert(obs.clean_observations(fetches(spark, [docs[0], docs[2]])))
    store.upsert(obs.clean_observations(fetches(spark, [docs[0]])))
    got = sorted((r.series_id, r.date, r.value) for r in store.current().collect())
    want = sorted(
        (r.series_id, r.date, r.value)
        for r in obs.merge_observations(fetches(spark, docs)).collect()
    )
    assert got == want == [("FX", D(2024, 1, 2), 3.0), ("FX", D(2024, 1, 3), 2.0), ("OIL", D(2024, 1, 2), 4.0)]


EVENT_LINES = [
    "1\t20240102\tKOR\tx",
    "2\t20240102\tUSA\tNORTH KOREA",
    "3\t20240103\tUSA\tkorea",
    "4\t20240106\tKOR\tx",
    "5\t20240108\tKOR\tKOR",
    "KOR",
    "7\tjunk\tKOR\tx",
]


def lines_df(spark, values, day=D(2024, 1, 9)):
    return spark.createDataFrame(
        [(day.strftime("%Y%m%d") + ".export.CSV", day, v) for v in values], schemas.EVENT_LINES
    )


def test_event_lines_volume(spark):
    vol = {r.date: r.volume for r in ev.daily_volume(lines_df(spark, EVENT_LINES)).collect()}
    assert vol == {D(2024, 1, 2): 2, D(2024, 1, 6): 1, D(2024, 1, 8): 1, None: 2}


def test_event_dates_are_strict(spark):
    values = [
        "1\t20240102",
        "2\t2024-01-02",
        "3\t20241345",
        "4\t",
        "5\t20240230\tx",
        "6\t20240102\r",
        "7\t20240103\tx\r",
    ]
    parsed = ev.parse_event_lines(lines_df(spark, values)).orderBy("value").collect()
    assert [(r.event_id, r.event_date) for r in parsed] == [
        ("1", D(2024, 1, 2)),
        ("2", None),
        ("3", None),
        ("4", None),
        ("5", None),
        ("6", None),
        ("7", D(2024, 1, 3)),
    ]


def labelled_panel(spark):
    rows = [
        (D(2024, 1, 2), 1000.0, 70.0, 100.0),
        (D(2024, 1, 3), 1005.0, 71.0, 100.0),
        (D(2024, 1, 4), 1000.0, 72.0, 100.0),
        (D(2024, 1, 5), 995.0, 73.0, 100.0),
        (D(2024, 1, 8), 1000.0, 74.0, 100.0),
        (D(2024, 1, 9), 995.0, 75.0, 100.0),
        (D(2024, 1, 10), 1010.0, 76.0, 101.0),
        (D(2024, 1, 11), 1000.0, 77.0, 102.0),
    ]
    return spark.createDataFrame(rows, schemas.PANEL)


def test_labels_and_features(spark):
    panel = labelled_panel(spark)
    volume = ev.daily_volume(lines_df(spark, EVENT_LINES))
    rows = feat.label_and_features(feat.attach_signal(panel, volume), "USDKRW").orderBy("date").collect()
    assert [(r.date, r.label) for r in rows] == [
        (D(2024, 1, 9), 1.0),
        (D(2024, 1, 10), 2.0),
        (D(2024, 1, 11), 0.0),
    ]
    first = rows[0]
    assert [first[f"NewsVolume_lag{i}"] for i in range(1, 6)] == [1, 0, 0, 0, 2]
    assert first.NewsVolume_MA5 == pytest.approx(0.6)
    assert first.NewsVolume_STD5 == pytest.approx(0.894427, abs=1e-6)
    assert first.WTI_MA5 == pytest.approx(72.0)
    assert first.WTI_STD5 == pytest.approx(1.581139, abs=1e-6)
    assert rows[2].DXY_MA5 == pytest.approx(100.2)
    assert rows[2].DXY_STD5 == pytest.approx(0.447214, abs=1e-6)


def test_exact_half_percent_is_sideways(spark):
    panel = labelled_panel(spark)
    ch = {r.date: r.change for r in sp.changes(panel, "USDKRW").collect()}
    assert ch[D(2024, 1, 3)] == 0.5
    assert ch[D(2024, 1, 5)] == -0.5


def test_next_day_target(spark):
    rows = an.next_day_target(labelled_panel(spark)).orderBy("date").collect()
    assert [r.target for r in rows] == [0, 0, 0, 1, 0, 1, 0, None]


def test_spike_lookbacks(spark):
    panel = labelled_panel(spark)
    spikes = sp.top_spikes(sp.changes(panel, "USDKRW"), k=2)
    assert [(r.rank, r.date) for r in spikes.orderBy("rank").collect()] == [
        (1, D(2024, 1, 10)),
        (2, D(2024, 1, 8)),
    ]
    days = sorted(r.day for r in sp.plan_days(spikes, as_of="2024-01-12", days=5).collect())
    assert days == [D(2024, 1, 3) + dt.timedelta(days=i) for i in range(10)]


def test_metrics_and_full_confusion_matrix(spark):
    scored = spark.createDataFrame(
        list(zip([0.0, 0.0, 1.0, 1.0, 1.0, 2.0], [1.0, 1.0, 1.0, 1.0, 2.0, 2.0])),
        "label double, prediction double",
    )
    m = mt.metrics(scored).collect()[0]
    assert m.n == 6
    assert m.accuracy == pytest.approx(0.5)
    assert m.weighted_f1 == pytest.approx(0.396825, abs=1e-6)
    cm = {(r.actual, r.predicted): r.n for r in mt.confusion_matrix(scored).collect()}
    assert len(cm) == 9
    assert cm[(0.0, 1.0)] == 2 and cm[(1.0, 1.0)] == 2 and cm[(1.0, 2.0)] == 1 and cm[(2.0, 2.0)] == 1
    assert cm[(0.0, 0.0)] == 0


def test_metrics_of_nothing_are_null(spark):
    m = mt.metrics(spark.createDataFrame([], "label double, prediction double")).collect()[0]
    assert m.n == 0 and m.accuracy is None and m.weighted_f1 is None


def test_weighted_f1_matches_spark_ml(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    scored = spark.createDataFrame(
        list(zip([0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 2.0, 0.0], [1.0, 0.0, 1.0, 2.0, 2.0, 2.0, 0.0, 0.0])),
        "label double, prediction double",
    )
    ours = mt.metrics(scored).collect()[0].weighted_f1
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert ours == pytest.approx(theirs)


def test_keyword_tagging_counts_each_keyword_once_per_line(spark):
    values = ["1\t20240102\tKOR USA", "2\t20240102\tNORTH KOREA", "3\t20240103\tusa", "4\tjunk\tUSA"]
    lines = lines_df(spark, values)
    whole = ev.daily_volume_by_keyword(lines, ["KOR", "USA"])
    chunked = ev.tag_keywords(lines, ["KOR", "USA"], chunk=1)
    got = {(r.keyword, r.date): r.volume for r in whole.collect()}
    assert got == {("KOR", D(2024, 1, 2)): 2, ("USA", None): 1, ("USA", D(2024, 1, 2)): 1}
    assert sorted((r.value, r.keyword) for r in chunked.collect()) == sorted(
        (r.value, r.keyword) for r in ev.tag_keywords(lines, ["KOR", "USA"]).collect()
    )
