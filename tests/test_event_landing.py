"""Landing of daily files and archives: newest file per day, replaced and emptied days, planned days only."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spikelens.plans import archives, spikes
from spikelens.sources import event_files
from spikelens.sources.event_store import EventStore
from spikelens.sources.stores import input_files

from tests.test_files_and_models import archives_df, make_zip

D = dt.date


def landed(store):
    return sorted((str(r.archive_day), r.value) for r in store.lines().collect())


def named(day, *lines):
    return make_zip({f"{day}.export.CSV": b"".join(line + b"\n" for line in lines)})


@pytest.fixture()
def batches(spark):
    return [
        archives_df(spark, [("a/20240102.export.CSV.zip", 1, named("20240102", b"old")), ("a/20240103.export.CSV.zip", 1, named("20240103", b"x", b"x"))]),
        archives_df(spark, [("b/20240102.export.CSV.zip", 5, named("20240102")), ("b/20240103.export.CSV.zip", 5, b"junk")]),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_landings_in_any_order_give_the_newest_usable_file(spark, scratch_dir, batches, order):
    base = spark.createDataFrame(
        [("f", D(2024, 1, 1), "kept"), ("f", D(2024, 1, 2), "base")], "file_name string, archive_day date, value string"
    )
    store = EventStore(spark, base, f"{scratch_dir}/store")
    for i in order:
        archives.land_archives(store, batches[i], f"{scratch_dir}/reports")
    # The newest archive of January 2 has no lines, so neither old ones nor base lines show.
    assert landed(store) == [("2024-01-01", "kept"), ("2024-01-03", "x"), ("2024-01-03", "x")]
    assert {(str(r.day), r.n_lines) for r in store.sources().collect()} == {("2024-01-02", 0), ("2024-01-03", 2)}
    assert store.manifest().count() == 4


def test_only_archives_of_planned_days_are_opened(spark, scratch_dir, batches):
    store = EventStore(spark, None, f"{scratch_dir}/store")
    plan = spark.createDataFrame([(D(2024, 1, 3),), (D(2024, 1, 9),)], "day date")
    everything = batches[0].union(batches[1])
    archives.land_archives(store, everything, f"{scratch_dir}/reports", plan)
    # The manifest lists every archive that was opened.
    assert {r.path[2:10] for r in store.manifest().collect()} == {"20240103"}
    status = archives.day_status(store.manifest(), plan).collect()
    assert {(str(r.day), r.status, r.path) for r in status} == {
        ("2024-01-03", "found", "a/20240103.export.CSV.zip"), ("2024-01-09", "missing", None)
    }


def test_the_archives_of_a_day_share_one_stored_file(spark, scratch_dir):
    store = EventStore(spark, None, f"{scratch_dir}/store")
    days = [(f"{i}/{day}.export.CSV.zip", i, named(day, b"%d" % i)) for i in range(1, 9) for day in ("20240102", "20240103")]
    archives.land_archives(store, archives_df(spark, days).repartition(8), f"{scratch_dir}/reports")
    files = [name for name, *_ in input_files(spark, f"{scratch_dir}/store/lines") if name.endswith(".parquet")]
    assert len(files) == 2
    assert landed(store) == [("2024-01-02", "8"), ("2024-01-03", "8")]


def test_a_landing_that_stopped_midway_changes_nothing(spark, scratch_dir, batches):
    store = EventStore(spark, None, f"{scratch_dir}/store")
    archives.land_archives(store, batches[0], f"{scratch_dir}/reports")
    before = landed(store)
    rows = "path string, landed_at timestamp_ntz, reason string, n_lines long, line string, day date, batch string"
    half = spark.createDataFrame([("z", dt.datetime(2025, 1, 1), None, None, "half", D(2024, 1, 3), "never listed")], rows)
    half.write.mode("append").partitionBy("day", "batch").parquet(f"{scratch_dir}/store/lines")
    assert landed(store) == before


def test_files_of_a_folder_replace_only_their_days(spark, scratch_dir):
    folder, store = f"{scratch_dir}/files", EventStore(spark, None, f"{scratch_dir}/store")
    os.makedirs(folder)

    def write(name, content, age):
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
        os.utime(f"{folder}/{name}", (1.7e9 + age, 1.7e9 + age))

    # Made-up lines with every kind of line end, blanks, repeats and no end at all.
    write("20240102.export.CSV", 'a\t"b\r\n\r\n x \rsame\nsame\nlast é'.encode(), 0)
    write("20240103.export.CSV", b"one\n", 0)
    write("20240104.export.CSV", b"two\n", 0)
    write("20241345.export.CSV", b"no such day\n", 0)
    write("notes.txt", b"not a daily file\n", 0)
    first = archives.ingest_event_files(spark, folder, store).collect()
    assert {r.file_name for r in first if r.archive_day == D(2024, 1, 2)} == {"20240102.export.CSV"}
    assert Counter(r.value for r in first) == Counter(['a\t"b', "", " x ", "same", "same", "last é", "one", "two"])

    write("20240103.export.CSV", b"", 60)
    write("20240104.export.CSV", b"three\n", 60)
    again = archives.ingest_event_files(spark, folder, store).collect()
    assert Counter(r.value for r in again) == Counter(['a\t"b', "", " x ", "same", "same", "last é", "three"])


def test_files_are_read_once_and_their_lines_counted(spark, scratch_dir, monkeypatch):
    folder, store = f"{scratch_dir}/files", EventStore(spark, None, f"{scratch_dir}/store")
    os.makedirs(folder)
    # Made-up files, one of them empty.
    for day, content in ((2, "a\na\n\nb"), (3, ""), (4, "c\n")):
        with open(f"{folder}/2024010{day}.export.CSV", "w") as f:
            f.write(content)
    read, lines_of = spark.sparkContext.accumulator(0), event_files.event_file_lines

    def seen(line):
        read.add(1)
        return True

    monkeypatch.setattr(event_files, "event_file_lines", lambda *a: lines_of(*a).where(F.udf(seen, "boolean")("line")))
    assert Counter(r.value for r in archives.ingest_event_files(spark, folder, store).collect()) == Counter(["a", "a", "", "b", "c"])
    assert read.value == 5
    assert {r.path[:8]: (r.reason, r.n_lines) for r in store.manifest().collect()} == {
        "20240102": ("ok", 4), "20240103": ("ok", 0), "20240104": ("ok", 1)
    }


def usable_lines(row):
    """Lines of an archive by the standard library alone, or None."""
    try:
        with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
            if archive.testzip() is None:
                text = archive.read(os.path.basename(row.path)[:-4]).decode()
                return [line.removesuffix("\r") for line in text.split("\n")[:-1]]
    except Exception:
        return None


@pytest.fixture(scope="module")
def window_files(sf0001):
    """Per day all its archives as (time, path, lines or None)."""
    days = defaultdict(list)
    for row in pd.read_parquet(os.path.join(sf0001, "window_archives.parquet")).itertuples():
        day = os.path.basename(row.path)[:8]
        days[D(int(day[:4]), int(day[4:6]), int(day[6:]))].append((row.modification_time, row.path, usable_lines(row)))
    return days


def test_landed_day_manifest(spark, sf0001, window_files):
    base = Counter(pd.read_parquet(os.path.join(sf0001, "event_lines.parquet")).archive_day)
    rows = {r.day: r for r in archives.landed_day_manifest(spark, sf0001).collect()}
    assert set(rows) == set(base) | set(window_files)
    for day, r in rows.items():
        best = max((f for f in window_files[day] if f[2] is not None), default=None, key=lambda f: f[:2])
        assert r.archives == len(window_files[day])
        if best:
            assert (r.source, r.path, r.landed_at, r.n_lines, r.replaced_lines) == ("archive", best[1], best[0], len(best[2]), base[day])
        else:
            assert (r.source, r.path, r.landed_at, r.n_lines, r.replaced_lines) == ("stored" if base[day] else "none", None, None, base[day], 0)


def test_spike_window_news(spark, sf0001, window_files):
    top = spikes.top_spikes(spark, sf0001).collect()
    plan = {r.day for r in spikes.plan_event_days(spark, sf0001).collect()}
    volume, tones = Counter(), defaultdict(list)
    for day in plan:
        best = max((f for f in window_files[day] if f[2] is not None), default=None, key=lambda f: f[:2])
        for fields in (line.split("\t") for line in (best[2] if best else []) if "KOR" in line):
            if len(fields) > 1 and re.fullmatch("[0-9]{8}", fields[1]):
                event = pd.to_datetime(fields[1], format="%Y%m%d", errors="coerce")
                volume[event.date()] += 1
                if len(fields) > 18 and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[18].strip(" ")):
                    tones[event.date()].append(float(fields[18]))
    rows = {(r.rank, r.offset): r for r in archives.spike_window_news(spark, sf0001).collect()}
    assert set(rows) == {(s.rank, offset) for s in top for offset in range(6)}
    for s in top:
        for offset in range(6):
            r, day = rows[s.rank, offset], s.date - dt.timedelta(days=offset)
            files = window_files[day]
            status = "found" if any(f[2] is not None for f in files) else "unusable" if files else "missing"
            assert (r.day, r.status, r.volume) == (day, status, volume[day])
            assert r.avg_tone == (pytest.approx(sum(tones[day]) / len(tones[day])) if tones[day] else None)
    assert sum(r.volume for r in rows.values()) > 0
