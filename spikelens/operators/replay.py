"""What each past daily run knew: the newest panel row as of every run day, in one pass over the fetches.

A date is known from the day of the first fetch that valued it, and each of
its values holds from the day it was fetched until a later fetch revises it.
So the newest rows of all run days follow from running maxima and from joins
with those intervals, without building one panel per run day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikelens.functions import label_moves
from spikelens.functions import pct_change as change_of
from spikelens.operators import observations as obs
from spikelens.operators.panel import HISTORY_START, PANEL_ALIASES, build_panel
from spikelens.operators.windows import pct_change
from spikelens.workspace import materialise


def run_days(fetches: DataFrame) -> DataFrame:
    """``run_day``: the calendar days with a successful fetch that brought a list."""
    usable = fetches.where((F.col("status") == obs.OK_STATUS) & F.col("observations").isNotNull())
    return usable.select(F.to_date("fetched_at").alias("run_day")).distinct()


def _newest_two(known: DataFrame, newest: str, before: str) -> DataFrame:
    """Per ``run_day`` with new dates: the greatest two dates that were known by then.

    ``known`` has every ``date`` once with the ``run_day`` that brought it. Only two dates of a run day
    can matter. The second greatest of the dates so far is the greatest of what each left behind:
    itself or the greatest before it, whichever is smaller.
    """
    of_day = Window.partitionBy("run_day").orderBy(F.desc("date"))
    two = known.select("run_day", "date", F.row_number().over(of_day).alias("n")).where("n <= 2")
    order = Window.orderBy("run_day", "date")  # two rows a run day at most
    earlier = F.max("date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    behind = two.withColumn("behind", F.when(earlier.isNotNull(), F.least("date", earlier)))
    return behind.select(
        "run_day", F.max("date").over(order).alias(newest), F.max("behind").over(order).alias(before)
    ).groupBy("run_day").agg(F.max(newest).alias(newest), F.max(before).alias(before))


def replay_runs(
    catalog: DataFrame, fetches: DataFrame, aliases: Sequence[str] = PANEL_ALIASES, start: str = HISTORY_START
) -> DataFrame:
    """Per run day with two panel rows: the newest row as it was then, and as all fetches have it.

    ``run_day, date, rate, change, label, final_rate, final_change, final_label``; the first of
    ``aliases`` is the rate. Later fetches change the ``final_`` columns only.
    """
    target = aliases[0]
    series = catalog.where(F.col("alias").isin(list(aliases))).select("series_id", F.col("alias").alias("series"))
    values = obs.clean_observations(fetches).where(F.col("date") >= F.lit(start).cast("date"))
    newest = F.max(F.struct("fetched_at", "fetch_id", "pos", "value")).alias("newest")
    versions = materialise(
        values.join(series, "series_id")
        .groupBy("series", "date", F.to_date("fetched_at").alias("run_day"))
        .agg(newest)
        .select("series", "date", "run_day", "newest.value")
    )
    known = versions.groupBy("series", "date").agg(F.min("run_day").alias("run_day"))

    so_far = Window.orderBy("run_day")  # one row a run day
    starts = [F.min(F.when(F.col("series") == a, F.col("date"))).alias(f"start{i}") for i, a in enumerate(aliases)]
    runs = (
        run_days(fetches)
        .join(known.groupBy("run_day").agg(*starts), "run_day", "left")
        .join(_newest_two(known.groupBy("date").agg(F.min("run_day").alias("run_day")), "date", "before"), "run_day", "left")
        .join(_newest_two(known.where(F.col("series") == target), "rate_on", "rate_before"), "run_day", "left")
        .select(
            "run_day",
            *[F.max(c).over(so_far).alias(c) for c in ("date", "before", "rate_on", "rate_before")],
            *[F.min(f"start{i}").over(so_far).alias(f"start{i}") for i in range(len(aliases))],
        )
    )
    # A panel starts where every series has a value; comparing with a null leaves the run out.
    for i in range(len(aliases)):
        runs = runs.where(F.col("before") >= F.col(f"start{i}"))
    previous_on = F.when(F.col("rate_on") <= F.col("before"), F.col("rate_on")).otherwise(F.col("rate_before"))
    runs = runs.select("run_day", "date", "rate_on", previous_on.alias("previous_on"))

    then = Window.partitionBy("date").orderBy("run_day")
    held = versions.where(F.col("series") == target).select(
        "date", "value", F.col("run_day").alias("since"), F.lead("run_day").over(then).alias("until")
    )

    def as_of(runs: DataFrame, on: str, name: str) -> DataFrame:
        rates = held.select(F.col("date").alias(on), F.col("value").alias(name), "since", "until")
        valid = (F.col("since") <= F.col("run_day")) & (F.col("until").isNull() | (F.col("run_day") < F.col("until")))
        return runs.join(rates, on).where(valid).drop("since", "until")

    runs = as_of(as_of(runs, "rate_on", "rate"), "previous_on", "previous")
    final = pct_change(build_panel(catalog, obs.merge_observations(fetches), aliases, start), target).select(
        "date", F.col(target).alias("final_rate"), F.col("change").alias("final_change")
    )
    label = lambda change: F.when(F.col(change).isNotNull(), label_moves(F.col(change)))
    return (
        runs.withColumn("change", change_of(F.col("rate"), F.col("previous")))
        .join(final, "date")
        .select(
            "run_day", "date", "rate", "change", label("change").alias("label"),
            "final_rate", "final_change", label("final_change").alias("final_label"),
        )
    )
