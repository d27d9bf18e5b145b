"""Jobs over fetched series documents: flatten, validate, clean, merge, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import observations as obs
from spikelens.operators.windows import pct_change as pct_change_op
from spikelens.sources import tables
from spikelens.sources.observation_store import ObservationStore
from spikelens.sources.stores import write_quarantine
from spikelens.workspace import Workspace

CHANGE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def scan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed observation of every fetched document, text unchanged."""
    return obs.scan_observations(tables.series_fetches(spark, tables_dir))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, dated entries of successful fetches, typed; repeats kept."""
    return obs.clean_observations(tables.series_fetches(spark, tables_dir))


def validate_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected fetches and entries with their reason, also stored in the quarantine."""
    rejected = obs.validate_fetches(tables.series_fetches(spark, tables_dir))
    ws = Workspace.for_inputs(spark, tables_dir)
    write_quarantine(rejected, ws.path("quarantine", "fetches"), batch="full")
    return spark.read.schema(rejected.schema).parquet(ws.path("quarantine", "fetches", "batch=full"))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per series and date, computed from all fetches (no store)."""
    return obs.merge_observations(tables.series_fetches(spark, tables_dir))


def merge_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all fetches into the stored observation table and return its rows."""
    ws = Workspace.for_inputs(spark, tables_dir)
    store = ObservationStore(spark, ws.observation_store)
    store.upsert(obs.clean_observations(tables.series_fetches(spark, tables_dir)))
    return store.current()


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series days whose published value changed between fetches."""
    return obs.observation_revisions(tables.series_fetches(spark, tables_dir))


def observation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: failed fetches, empty documents, unusable and repeated entries."""
    return obs.observation_quality(tables.series_fetches(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: span, valued days, largest gap and usable fetches."""
    return obs.series_coverage(tables.series_fetches(spark, tables_dir))


def pct_change_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percent change of every series over its own valued dates."""
    current = current_observations(spark, tables_dir).select("series_id", "date", "value")
    from spikelens.operators.windows import previous

    with_prev = current.select(
        "series_id", "date", "value", previous("date", ["series_id"]).alias("prev_date")
    )
    return pct_change_op(with_prev, "value", "change", keys=["series_id"]).select(
        "series_id", "date", "value", "prev_date", "change"
    )


def change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each series' daily change (Greenwald-Khanna sketch).

    ``percentile_approx`` returns actual input values within a rank error of
    1/accuracy; 1000 keeps it inside 1% of each series' count.
    """
    changes = pct_change_by_series(spark, tables_dir).where(
        F.col("change").isNotNull() & ~F.isnan("change")
    )
    qs = list(CHANGE_QUANTILES)
    sketch = changes.groupBy("series_id").agg(
        F.percentile_approx("change", qs, 1000).alias("values")
    )
    return sketch.select(
        "series_id",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
        ),
    ).select("series_id", F.col("q").cast("double").alias("q"), F.col("value").alias("value"))


# Equivalent SQL (DuckDB dialect) over the input tables registered as views
# under their own names; used by the tests to check the jobs above.

OBSERVATION_ENTRIES_CTE = r"""
entries AS (
    SELECT fetch_id, series_id, fetched_at, status,
           CAST(generate_subscripts(observations, 1) - 1 AS INTEGER) AS pos,
           unnest(observations) AS o
    FROM series_fetches
    WHERE observations IS NOT NULL
),
classified AS (
    SELECT fetch_id, series_id, fetched_at, status, pos, o.date AS date, o.value AS value,
           CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) END AS parsed_date,
           regexp_replace(o.value, '^\s+|\s+$', '', 'g') AS trimmed
    FROM entries
),
flagged AS (
    SELECT *,
           (trimmed IS NULL OR trimmed = '' OR trimmed = '.') AS is_missing,
           coalesce(regexp_full_match(trimmed, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS is_number
    FROM classified
),
clean AS (
    SELECT fetch_id, pos, series_id, fetched_at, parsed_date AS date,
           CAST(trimmed AS DOUBLE) AS value
    FROM flagged
    WHERE status = 200 AND parsed_date IS NOT NULL AND is_number
),
cur AS (
    SELECT series_id, date, value, fetch_id, fetched_at
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY series_id, date
                               ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
)"""

SCAN_OBSERVATIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT fetch_id, series_id, fetched_at, pos, date, value FROM classified
"""

CLEAN_OBSERVATIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT fetch_id, pos, series_id, fetched_at, date, value FROM clean
"""

VALIDATE_FETCHES_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT fetch_id, series_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS date,
       CAST(NULL AS VARCHAR) AS value,
       CASE WHEN status <> 200 THEN 'status' ELSE 'no_list' END AS reason
FROM series_fetches WHERE status <> 200 OR observations IS NULL
UNION ALL
SELECT fetch_id, series_id, pos, date, value,
       CASE WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM flagged
WHERE status = 200 AND (parsed_date IS NULL OR (NOT is_missing AND NOT is_number))
"""

MERGE_OBSERVATIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT series_id, date, value, fetch_id, fetched_at FROM cur
"""

OBSERVATION_REVISIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE},
ranked AS (
    SELECT series_id, date, value, fetched_at,
           row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, fetch_id, pos) AS r_first,
           row_number() OVER (PARTITION BY series_id, date
                              ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS r_last,
           count(DISTINCT value) OVER (PARTITION BY series_id, date) AS n_versions
    FROM clean
)
SELECT f.series_id, f.date, f.n_versions,
       f.value AS first_value, f.fetched_at AS first_fetched_at,
       l.value AS final_value, l.fetched_at AS final_fetched_at
FROM ranked f JOIN ranked l ON f.series_id = l.series_id AND f.date = l.date
WHERE f.r_first = 1 AND l.r_last = 1 AND f.n_versions >= 2
"""

OBSERVATION_QUALITY_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE},
per_fetch AS (
    SELECT series_id,
           count(*) FILTER (WHERE status <> 200) AS failed_fetches,
           count(*) FILTER (WHERE status = 200 AND observations IS NULL) AS empty_documents
    FROM series_fetches GROUP BY series_id
),
ok AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, date ORDER BY pos) AS occurrence
    FROM flagged WHERE status = 200
),
per_entry AS (
    SELECT series_id, count(*) AS entries,
           count(*) FILTER (WHERE is_missing) AS missing,
           count(*) FILTER (WHERE parsed_date IS NULL) AS bad_dates,
           count(*) FILTER (WHERE parsed_date IS NOT NULL AND NOT is_missing AND NOT is_number) AS bad_values,
           count(*) FILTER (WHERE occurrence > 1) AS repeated_dates
    FROM ok GROUP BY series_id
)
SELECT p.series_id, p.failed_fetches, p.empty_documents,
       coalesce(e.entries, 0) AS entries, coalesce(e.missing, 0) AS missing,
       coalesce(e.bad_dates, 0) AS bad_dates, coalesce(e.bad_values, 0) AS bad_values,
       coalesce(e.repeated_dates, 0) AS repeated_dates
FROM per_fetch p LEFT JOIN per_entry e USING (series_id)
"""

SERIES_COVERAGE_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE},
gaps AS (
    SELECT series_id, date, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS gap
    FROM cur
),
span AS (
    SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
           CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
    FROM gaps GROUP BY series_id
),
usable AS (
    SELECT series_id, count(*) AS n_fetches FROM series_fetches
    WHERE status = 200 AND observations IS NOT NULL GROUP BY series_id
)
SELECT s.*, coalesce(u.n_fetches, 0) AS n_fetches FROM span s LEFT JOIN usable u USING (series_id)
"""

PCT_CHANGE_BY_SERIES_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE},
prev AS (
    SELECT series_id, date, value,
           lag(date) OVER (PARTITION BY series_id ORDER BY date) AS prev_date,
           lag(value) OVER (PARTITION BY series_id ORDER BY date) AS p
    FROM cur
)
SELECT series_id, date, value, prev_date,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE (value - p) / p * 100 END AS change
FROM prev
"""
