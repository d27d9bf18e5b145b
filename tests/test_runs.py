"""End-to-end runs: training, daily inference, landing and the event store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spikelens.plans import archives


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return sf0001


def test_refresh_event_store_is_repeatable(spark, small):
    first = archives.refresh_event_store(spark, small)
    a = first.groupBy("archive_day").agg(F.count("*").alias("n"), F.sum(F.hash("value")).alias("h")).collect()
    second = archives.refresh_event_store(spark, small)
    b = second.groupBy("archive_day").agg(F.count("*").alias("n"), F.sum(F.hash("value")).alias("h")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    stored = second.collect()
    # Landing again rewrites the same day folders; results read before stay valid as lists.
    landed = archives.land_event_archives(spark, small).collect()
    for day in {r.day for r in landed}:
        from_store = sorted(r.value for r in stored if r.archive_day == day)
        from_landing = sorted(r.line for r in landed if r.day == day)
        assert from_store == from_landing
