"""Jobs over the appended prediction log: parse, current predictions, revisions, live scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import predictions as pr
from spikelens.operators.metrics import confusion_matrix, metrics
from spikelens.plans.analysis import WEIGHTED_METRICS_SELECT
from spikelens.plans.dataset import DATASET_CTE, compute_dataset
from spikelens.sources import tables
from spikelens.sources.stores import write_quarantine
from spikelens.workspace import Workspace


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.parse_prediction_log(tables.prediction_log(spark, tables_dir))


def parse_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the log; invalid lines are flagged and kept in a quarantine with their text."""
    parsed = parsed_log(spark, tables_dir)
    ws = Workspace.for_inputs(spark, tables_dir)
    invalid = parsed.where(~F.col("valid")).select("run_id", "logged_at", "value")
    write_quarantine(invalid, ws.path("quarantine", "prediction_log"), batch="full")
    return parsed.drop("value")


def latest_prediction_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current prediction per scored date: the latest valid run wins."""
    return pr.latest_prediction_per_date(parsed_log(spark, tables_dir))


def prediction_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose logged class changed between runs."""
    return pr.prediction_revisions(parsed_log(spark, tables_dir))


def live_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = pr.latest_prediction_per_date(parsed_log(spark, tables_dir))
    labels = compute_dataset(spark, tables_dir).select("date", "label")
    return latest.join(labels, "date").select("date", "label", "prediction")


def live_prediction_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of logged predictions against the realised labels."""
    return confusion_matrix(live_pairs(spark, tables_dir))


def live_prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of logged predictions against the realised labels."""
    return metrics(live_pairs(spark, tables_dir))


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

PARSED_LOG_CTE = r"""
cleaned AS (
    SELECT run_id, logged_at,
           regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\s+$', '') AS line
    FROM prediction_log
),
matched AS (
    SELECT run_id, logged_at, line,
           regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2})\] 예측 결과: (.+) \(Class: ([0-9]\.[0-9])\)$',
                          ['d', 'name', 'c']) AS m
    FROM cleaned
),
parsed AS (
    SELECT run_id, logged_at,
           coalesce(m.d <> '' AND try_strptime(m.d, '%Y-%m-%d') IS NOT NULL
                    AND ((m.name = '급등 (Spike)' AND m.c = '2.0')
                         OR (m.name = '급락 (Plunge)' AND m.c = '0.0')
                         OR (m.name = '보합 (Sideways) - 환율 안정 예상' AND m.c = '1.0')), false) AS valid,
           m
    FROM matched
),
typed AS (
    SELECT run_id, logged_at, valid,
           CASE WHEN valid THEN CAST(try_strptime(m.d, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN valid THEN TRY_CAST(m.c AS DOUBLE) END AS prediction,
           CASE WHEN valid THEN CASE m.c WHEN '2.0' THEN 'Spike' WHEN '0.0' THEN 'Plunge' ELSE 'Sideways' END END
               AS class_name
    FROM parsed
)"""

PARSE_PREDICTION_LOG_SQL = f"WITH {PARSED_LOG_CTE} SELECT * FROM typed"

LATEST_CTE = PARSED_LOG_CTE + r""",
latest AS (
    SELECT date, prediction, class_name, run_id, logged_at,
           count(*) OVER (PARTITION BY date) AS n_runs
    FROM typed WHERE valid
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY logged_at DESC, run_id DESC) = 1
)"""

LATEST_PREDICTION_PER_DATE_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

PREDICTION_REVISIONS_SQL = f"""
WITH {PARSED_LOG_CTE},
v AS (SELECT * FROM typed WHERE valid)
SELECT date, count(*) AS n_runs, count(DISTINCT prediction) AS n_classes,
       arg_min(prediction, (logged_at, run_id)) AS first_prediction,
       arg_max(prediction, (logged_at, run_id)) AS last_prediction
FROM v GROUP BY date HAVING count(DISTINCT prediction) >= 2
"""

LIVE_CTE = DATASET_CTE + "," + LATEST_CTE + r""",
pairs AS (SELECT d.date, d.label, l.prediction FROM latest l JOIN dataset d ON l.date = d.date),
grid AS (
    SELECT a.c AS actual, p.c AS predicted
    FROM (VALUES (0.0), (1.0), (2.0)) a(c), (VALUES (0.0), (1.0), (2.0)) p(c)
),
cm AS (
    SELECT g.actual, g.predicted, count(t.date) AS n
    FROM grid g LEFT JOIN pairs t ON t.label = g.actual AND t.prediction = g.predicted
    GROUP BY 1, 2
)"""

LIVE_PREDICTION_CONFUSION_SQL = f"WITH {LIVE_CTE} SELECT actual, predicted, n FROM cm"
LIVE_PREDICTION_METRICS_SQL = f"WITH {LIVE_CTE}, {WEIGHTED_METRICS_SELECT}"
