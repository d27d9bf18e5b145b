"""Jobs that find spikes and plan the event files needed to study them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import events as ev
from spikelens.operators import spikes as sp
from spikelens.operators.panel import build_panels_by_target as panels_by_target
from spikelens.plans.observations import current_observations
from spikelens.plans.panel import PANEL_CTE, PANELS_BY_TARGET_CTE, main_panel
from spikelens.sources import tables
from spikelens.sources.stores import write_parquet
from spikelens.workspace import Workspace


def main_spikes(spark: SparkSession, tables_dir: str, k: int = sp.K) -> DataFrame:
    return sp.top_spikes(sp.changes(main_panel(spark, tables_dir), "USDKRW"), k)


def top_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest daily rises of the target rate."""
    return main_spikes(spark, tables_dir)


def spikes_by_series(spark: SparkSession, tables_dir: str, k: int = sp.K) -> DataFrame:
    catalog = tables.series_catalog(spark, tables_dir)
    panels = panels_by_target(catalog, current_observations(spark, tables_dir))
    return sp.top_spikes(sp.changes(panels, "target", ["series_id"]), k, ["series_id"])


def top_spikes_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest daily rises of every target rate."""
    return spikes_by_series(spark, tables_dir)


def planned_days(
    spark: SparkSession, tables_dir: str, as_of: str = sp.AS_OF, days: int = sp.LOOKBACK_DAYS
) -> DataFrame:
    return sp.plan_days(main_spikes(spark, tables_dir), as_of, days)


def plan_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event files needed around the target's spikes and before the run date.

    The plan is stored with a report of its size (the number of distinct days).
    """
    ws = Workspace.for_inputs(spark, tables_dir)
    plan = planned_days(spark, tables_dir)
    write_parquet(plan, ws.path("event_day_plan"))
    stored = spark.read.parquet(ws.path("event_day_plan"))
    write_parquet(stored.agg(F.count("*").alias("n_days")), ws.path("reports", "event_day_plan"))
    return stored


def plan_event_days_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One download plan covering every target's spikes and recent days."""
    return sp.plan_days_by_target(spikes_by_series(spark, tables_dir))


def spike_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean news volume 0..5 days before the spikes, against the daily baseline."""
    panel = main_panel(spark, tables_dir)
    spikes = sp.top_spikes(sp.changes(panel, "USDKRW"))
    volume = ev.daily_volume(tables.event_lines(spark, tables_dir))
    return sp.spike_event_study(spikes, volume, panel.select("date"))


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

SPIKES_CTE = PANEL_CTE + r""",
changes AS (
    SELECT date, CASE WHEN lag(USDKRW) OVER (ORDER BY date) = 0 THEN NULL
                      ELSE (USDKRW - lag(USDKRW) OVER (ORDER BY date))
                           / lag(USDKRW) OVER (ORDER BY date) * 100 END AS change
    FROM panel
),
spikes AS (
    SELECT CAST(row_number() OVER (ORDER BY change DESC, date) AS INTEGER) AS rank, date, change
    FROM changes WHERE change IS NOT NULL AND NOT isnan(change)
    QUALIFY rank <= 15
)"""

TOP_SPIKES_SQL = f"WITH {SPIKES_CTE} SELECT rank, date, change FROM spikes"

PLAN_EVENT_DAYS_SQL = f"""
WITH {SPIKES_CTE},
anchors AS (SELECT date FROM spikes UNION ALL SELECT DATE '2026-06-30'),
days AS (
    SELECT DISTINCT CAST(d AS DATE) AS day
    FROM anchors, generate_series(date - INTERVAL 5 DAY, date, INTERVAL 1 DAY) AS t(d)
)
SELECT day, strftime(day, '%Y%m%d') || '.export.CSV.zip' AS archive_name,
       strftime(day, '%Y%m%d') || '.export.CSV' AS member_name
FROM days
"""

SERIES_SPIKES_CTE = PANELS_BY_TARGET_CTE + r""",
t_changes AS (
    SELECT series_id, date,
           CASE WHEN lag(target) OVER w = 0 THEN NULL
                ELSE (target - lag(target) OVER w) / lag(target) OVER w * 100 END AS change
    FROM panels WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
t_spikes AS (
    SELECT series_id,
           CAST(row_number() OVER (PARTITION BY series_id ORDER BY change DESC, date) AS INTEGER) AS rank,
           date, change
    FROM t_changes WHERE change IS NOT NULL AND NOT isnan(change)
    QUALIFY rank <= 15
)"""

TOP_SPIKES_BY_SERIES_SQL = f"WITH {SERIES_SPIKES_CTE} SELECT series_id, rank, date, change FROM t_spikes"

PLAN_EVENT_DAYS_BY_TARGET_SQL = f"""
WITH {SERIES_SPIKES_CTE},
anchors AS (
    SELECT series_id, date FROM t_spikes
    UNION ALL SELECT DISTINCT series_id, DATE '2026-06-30' FROM t_spikes
),
days AS (
    SELECT DISTINCT series_id, CAST(d AS DATE) AS day
    FROM anchors, generate_series(date - INTERVAL 5 DAY, date, INTERVAL 1 DAY) AS t(d)
)
SELECT day, count(*) AS n_targets FROM days GROUP BY day
"""

SPIKE_EVENT_STUDY_SQL = f"""
WITH {SPIKES_CTE},
vol AS (
    SELECT CASE WHEN regexp_full_match(string_split(value, chr(9))[2], '[0-9]{{8}}')
                THEN CAST(try_strptime(string_split(value, chr(9))[2], '%Y%m%d') AS DATE) END AS day,
           count(*) AS volume
    FROM event_lines WHERE contains(value, 'KOR') GROUP BY 1
),
offsets AS (SELECT CAST(o AS INTEGER) AS "offset" FROM range(0, 6) AS t(o)),
study AS (
    SELECT o."offset", avg(coalesce(v.volume, 0)) AS mean_volume
    FROM spikes s CROSS JOIN offsets o
    LEFT JOIN vol v ON v.day = CAST(s.date - o."offset" AS DATE)
    GROUP BY o."offset"
),
base AS (
    SELECT coalesce((SELECT sum(volume) FROM vol
                     WHERE day BETWEEN (SELECT min(date) FROM panel) AND (SELECT max(date) FROM panel)), 0)
           / ((SELECT max(date) FROM panel) - (SELECT min(date) FROM panel) + 1) AS baseline
)
SELECT "offset", mean_volume, baseline FROM study, base
"""
