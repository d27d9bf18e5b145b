"""Jobs that build daily panels from the fetched series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import observations as obs
from spikelens.operators import panel as panel_ops
from spikelens.operators.windows import forward_fill as forward_fill_op
from spikelens.plans.observations import OBSERVATION_ENTRIES_CTE, current_observations
from spikelens.sources import tables
from spikelens.sources.stores import write_panel_csv
from spikelens.workspace import Workspace

ALIASES = panel_ops.PANEL_ALIASES


def main_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current observations of the three panel series only.

    The fetches are narrowed to the chosen series (a semi-join with the few
    catalog rows) before their documents are exploded and merged.
    """
    catalog = tables.series_catalog(spark, tables_dir)
    chosen = catalog.where(F.col("alias").isin(list(ALIASES))).select("series_id")
    fetches = tables.series_fetches(spark, tables_dir).join(chosen, "series_id", "left_semi")
    return obs.merge_observations(fetches)


def selected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = tables.series_catalog(spark, tables_dir)
    return panel_ops.select_series(catalog, main_current(spark, tables_dir), ALIASES)


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three panel series from 2015-01-01, long form under their aliases."""
    return selected_series(spark, tables_dir)


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per date with any of the three series; nulls where a series has no value."""
    return panel_ops.align_series(selected_series(spark, tables_dir), ALIASES).select(
        "date", *ALIASES
    )


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned rows with each series carried forward in date order."""
    return forward_fill_op(align_series(spark, tables_dir), ALIASES)


def main_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled main panel (date, USDKRW, WTI, DXY), computed, not stored."""
    catalog = tables.series_catalog(spark, tables_dir)
    return panel_ops.build_panel(catalog, main_current(spark, tables_dir), ALIASES)


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the main panel and store it as CSV; fails if it is empty."""
    ws = Workspace.for_inputs(spark, tables_dir)
    return write_panel_csv(main_panel(spark, tables_dir), ws.panel)


def build_panels_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filled panel per target series, each with the oil and dollar drivers."""
    catalog = tables.series_catalog(spark, tables_dir)
    return panel_ops.build_panels_by_target(catalog, current_observations(spark, tables_dir))


def panel_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays missing from the main panel, with the panel dates around them."""
    return panel_ops.panel_calendar_gaps(main_panel(spark, tables_dir).select("date"))


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

PANEL_CTE = OBSERVATION_ENTRIES_CTE + r""",
selected AS (
    SELECT c.alias AS series, o.date, o.value
    FROM cur o JOIN series_catalog c ON o.series_id = c.series_id
    WHERE c.alias IN ('USDKRW', 'WTI', 'DXY') AND o.date >= DATE '2015-01-01'
),
aligned AS (
    SELECT date,
           max(value) FILTER (WHERE series = 'USDKRW') AS USDKRW,
           max(value) FILTER (WHERE series = 'WTI') AS WTI,
           max(value) FILTER (WHERE series = 'DXY') AS DXY
    FROM selected GROUP BY date
),
filled AS (
    SELECT date,
           last_value(USDKRW IGNORE NULLS) OVER w AS USDKRW,
           last_value(WTI IGNORE NULLS) OVER w AS WTI,
           last_value(DXY IGNORE NULLS) OVER w AS DXY
    FROM aligned
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
panel AS (
    SELECT * FROM filled WHERE USDKRW IS NOT NULL AND WTI IS NOT NULL AND DXY IS NOT NULL
)"""

SELECT_SERIES_SQL = f"WITH {PANEL_CTE} SELECT series, date, value FROM selected"
ALIGN_SERIES_SQL = f"WITH {PANEL_CTE} SELECT date, USDKRW, WTI, DXY FROM aligned"
FORWARD_FILL_SQL = f"WITH {PANEL_CTE} SELECT date, USDKRW, WTI, DXY FROM filled"
BUILD_PANEL_SQL = f"WITH {PANEL_CTE} SELECT date, USDKRW, WTI, DXY FROM panel"

PANEL_CALENDAR_GAPS_SQL = f"""
WITH {PANEL_CTE},
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
)
SELECT day,
       (SELECT max(date) FROM panel WHERE date < day) AS prev_date,
       (SELECT min(date) FROM panel WHERE date > day) AS next_date
FROM days
WHERE isodow(day) <= 5 AND day NOT IN (SELECT date FROM panel)
"""

PANELS_BY_TARGET_CTE = OBSERVATION_ENTRIES_CTE + r""",
targets AS (SELECT series_id FROM series_catalog WHERE role = 'target'),
drivers AS (SELECT series_id, alias FROM series_catalog WHERE alias IN ('WTI', 'DXY')),
obs AS (SELECT * FROM cur WHERE date >= DATE '2015-01-01'),
long_rows AS (
    SELECT t.series_id, 'target' AS series, o.date, o.value
    FROM obs o JOIN targets t ON o.series_id = t.series_id
    UNION ALL
    SELECT t.series_id, d.alias AS series, o.date, o.value
    FROM targets t, obs o JOIN drivers d ON o.series_id = d.series_id
),
t_aligned AS (
    SELECT series_id, date,
           max(value) FILTER (WHERE series = 'target') AS target,
           max(value) FILTER (WHERE series = 'WTI') AS WTI,
           max(value) FILTER (WHERE series = 'DXY') AS DXY
    FROM long_rows GROUP BY series_id, date
),
t_filled AS (
    SELECT series_id, date,
           last_value(target IGNORE NULLS) OVER w AS target,
           last_value(WTI IGNORE NULLS) OVER w AS WTI,
           last_value(DXY IGNORE NULLS) OVER w AS DXY
    FROM t_aligned
    WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
panels AS (
    SELECT * FROM t_filled WHERE target IS NOT NULL AND WTI IS NOT NULL AND DXY IS NOT NULL
)"""

BUILD_PANELS_BY_TARGET_SQL = (
    f"WITH {PANELS_BY_TARGET_CTE} SELECT series_id, date, target, WTI, DXY FROM panels"
)
