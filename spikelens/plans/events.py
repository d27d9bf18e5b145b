"""Jobs over raw event lines: parsing, keyword matching and daily news signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikelens.operators import events as ev
from spikelens.plans.panel import PANEL_CTE, main_panel
from spikelens.sources import tables


def parse_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its event id and strictly parsed event date."""
    return ev.parse_event_lines(tables.event_lines(spark, tables_dir))


def filter_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines mentioning KOR anywhere, case-sensitively."""
    return ev.filter_keyword(tables.event_lines(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KOR lines per event date, repeats counted; undated lines share one null row."""
    return ev.daily_volume(tables.event_lines(spark, tables_dir))


def daily_volume_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per event date for every target keyword of the catalog."""
    keywords = ev.keyword_list(tables.series_catalog(spark, tables_dir))
    return ev.daily_volume_by_keyword(tables.event_lines(spark, tables_dir), keywords)


def distinct_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: distinct KOR event ids and KOR lines."""
    return ev.distinct_event_volume(tables.event_lines(spark, tables_dir))


def approx_distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: HyperLogLog estimate of distinct KOR event ids."""
    return ev.approx_distinct_events(tables.event_lines(spark, tables_dir))


def daily_event_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: KOR lines, mean tone and mean impact."""
    return ev.daily_event_scores(tables.event_lines(spark, tables_dir))


def daily_event_scores_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target keyword and event date: lines, mean tone and mean impact."""
    keywords = ev.keyword_list(tables.series_catalog(spark, tables_dir))
    return ev.daily_event_scores_by_keyword(tables.event_lines(spark, tables_dir), keywords)


def event_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day: counts of short, badly dated, late, early, repeated and KOR lines."""
    return ev.event_line_quality(tables.event_lines(spark, tables_dir))


def late_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per reporting delay in days."""
    return ev.late_event_lines(tables.event_lines(spark, tables_dir))


def duplicate_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that occur more than once."""
    return ev.duplicate_event_lines(tables.event_lines(spark, tables_dir))


def keyword_volume_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily news volume of every actor country code, to choose keywords for new targets."""
    return ev.country_volume(tables.event_lines(spark, tables_dir))


def weekend_event_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KOR volume on event dates that are not panel dates, lost by the panel join."""
    volume = ev.daily_volume(tables.event_lines(spark, tables_dir))
    return ev.weekend_event_loss(volume, main_panel(spark, tables_dir).select("date"))


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

PARSED_LINES_CTE = r"""
parsed AS (
    SELECT file_name, archive_day, value,
           split_part(value, chr(9), 1) AS event_id,
           CASE WHEN regexp_full_match(string_split(value, chr(9))[2], '[0-9]{8}')
                THEN CAST(try_strptime(string_split(value, chr(9))[2], '%Y%m%d') AS DATE) END
               AS event_date,
           contains(value, 'KOR') AS kw
    FROM event_lines
)"""

PARSE_EVENT_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, archive_day, event_id, event_date, value FROM parsed
"""

FILTER_KEYWORD_SQL = """
SELECT file_name, archive_day, value FROM event_lines WHERE contains(value, 'KOR')
"""

DAILY_VOLUME_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT event_date AS date, count(*) AS volume FROM parsed WHERE kw GROUP BY 1
"""

DISTINCT_EVENT_VOLUME_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT event_date AS date, count(DISTINCT event_id) AS events, count(*) AS lines
FROM parsed WHERE kw AND event_date IS NOT NULL GROUP BY 1
"""

DAILY_EVENT_SCORES_SQL = f"""
WITH {PARSED_LINES_CTE},
scored AS (
    SELECT event_date,
           try_cast(string_split(value, chr(9))[19] AS DOUBLE) AS tone,
           try_cast(string_split(value, chr(9))[15] AS DOUBLE) AS impact
    FROM parsed WHERE kw AND event_date IS NOT NULL
)
SELECT event_date AS date, count(*) AS lines,
       avg(CASE WHEN isfinite(tone) THEN tone END) AS avg_tone,
       avg(CASE WHEN isfinite(impact) THEN impact END) AS avg_impact
FROM scored GROUP BY 1
"""

KEYWORDS_CTE = """
keywords AS (
    SELECT DISTINCT keyword FROM series_catalog WHERE role = 'target' AND keyword IS NOT NULL
)"""

DAILY_VOLUME_BY_KEYWORD_SQL = f"""
WITH {PARSED_LINES_CTE}, {KEYWORDS_CTE}
SELECT k.keyword, p.event_date AS date, count(*) AS volume
FROM parsed p JOIN keywords k ON contains(p.value, k.keyword)
GROUP BY 1, 2
"""

DAILY_EVENT_SCORES_BY_KEYWORD_SQL = f"""
WITH {PARSED_LINES_CTE}, {KEYWORDS_CTE},
scored AS (
    SELECT k.keyword, p.event_date,
           try_cast(string_split(p.value, chr(9))[19] AS DOUBLE) AS tone,
           try_cast(string_split(p.value, chr(9))[15] AS DOUBLE) AS impact
    FROM parsed p JOIN keywords k ON contains(p.value, k.keyword)
    WHERE p.event_date IS NOT NULL
)
SELECT keyword, event_date AS date, count(*) AS lines,
       avg(CASE WHEN isfinite(tone) THEN tone END) AS avg_tone,
       avg(CASE WHEN isfinite(impact) THEN impact END) AS avg_impact
FROM scored GROUP BY 1, 2
"""

EVENT_LINE_QUALITY_SQL = f"""
WITH {PARSED_LINES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, value) AS occurrence FROM parsed
)
SELECT archive_day, count(*) AS lines,
       count(*) FILTER (WHERE NOT contains(value, chr(9))) AS short_lines,
       count(*) FILTER (WHERE contains(value, chr(9)) AND event_date IS NULL) AS bad_dates,
       count(*) FILTER (WHERE event_date < archive_day) AS late_lines,
       count(*) FILTER (WHERE event_date > archive_day) AS future_lines,
       count(*) FILTER (WHERE occurrence > 1) AS repeated_lines,
       count(*) FILTER (WHERE kw) AS keyword_lines
FROM numbered GROUP BY archive_day
"""

LATE_EVENT_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT CAST(archive_day - event_date AS INTEGER) AS delay_days, count(*) AS lines,
       count(*) FILTER (WHERE kw) AS keyword_lines
FROM parsed WHERE event_date IS NOT NULL GROUP BY 1
"""

DUPLICATE_EVENT_LINES_SQL = """
SELECT value, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(archive_day) AS first_day, max(archive_day) AS last_day
FROM event_lines GROUP BY value HAVING count(*) > 1
"""

KEYWORD_VOLUME_BY_COUNTRY_SQL = f"""
WITH {PARSED_LINES_CTE},
codes AS (
    SELECT event_date, value,
           list_distinct(list_filter([nullif(string_split(value, chr(9))[8], ''),
                                      nullif(string_split(value, chr(9))[11], '')], lambda x: x IS NOT NULL)) AS cs
    FROM parsed WHERE event_date IS NOT NULL
)
SELECT country, event_date AS date, count(*) AS volume
FROM (SELECT event_date, unnest(cs) AS country FROM codes)
GROUP BY 1, 2
"""

WEEKEND_EVENT_LOSS_SQL = f"""
WITH {PANEL_CTE}, {PARSED_LINES_CTE},
vol AS (SELECT event_date AS date, count(*) AS volume FROM parsed WHERE kw GROUP BY 1)
SELECT date, volume, CAST(isodow(date) AS INTEGER) AS day_of_week
FROM vol WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM panel)
"""
