"""Damaged archives, texts that look like numbers, and stores written again with other rows."""

from __future__ import annotations

import datetime as dt
import os

from spikelens import schemas
from spikelens.operators import events as ev
from spikelens.plans import observations
from spikelens.sources import archives as ar
from tests.test_files_and_models import archives_df, make_zip
from tests.test_fixtures import fetches


def test_no_flipped_byte_fails_the_scan(spark):
    name = "20240102.export.CSV"
    good = make_zip({name: b"a\tb\n"})
    rows = []
    for i in range(len(good)):
        damaged = bytearray(good)  # corrupted for the test, one byte at a time
        damaged[i] ^= 0xFF
        rows.append((f"landing/{i}/{name}.zip", 1, bytes(damaged)))
    # The first flag bit marks a member as encrypted, in its own header and in the directory.
    flagged = bytearray(good)
    flagged[6] |= 1
    flagged[good.index(b"PK\x01\x02") + 8] |= 1
    rows.append((f"landing/flag/{name}.zip", 1, bytes(flagged)))
    found = {r.path: r for r in ar.scan_archives(archives_df(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[f"landing/flag/{name}.zip"].reason == "corrupt"


def test_scores_ignore_texts_that_only_start_as_numbers(spark):
    def line(tone):
        fields = ["1", "20240102", *["KOR"] * 12, "2.5", "", "", "", tone, "", "", ""]
        return ("20240102.export.CSV", dt.date(2024, 1, 2), "\t".join(fields))

    lines = spark.createDataFrame([line("5d"), line("-1.5"), line("")], schemas.EVENT_LINES)
    (got,) = ev.daily_event_scores(lines).collect()
    assert (got.avg_tone, got.avg_impact) == (-1.5, 2.5)


def test_rejections_of_clean_fetches_are_empty_after_a_dirty_run(spark, scratch_dir):
    store = lambda value: fetches(
        spark, [(1, "FX", dt.datetime(2024, 1, 5), 200, [("2024-01-02", value)])]
    ).write.mode("overwrite").parquet(os.path.join(scratch_dir, "series_fetches.parquet"))
    store("n/a")
    assert observations.validate_fetches(spark, scratch_dir).count() == 1
    store("1000")
    assert observations.validate_fetches(spark, scratch_dir).count() == 0
