"""Jobs that answer questions of the dataset: balance, lags, targets, baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikelens.operators import analysis as an
from spikelens.operators.metrics import confusion_matrix, metrics
from spikelens.plans.dataset import DATASET_CTE, FEATURES, compute_dataset
from spikelens.plans.panel import PANEL_CTE, main_panel


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per year and side of the 2024-01-01 cutoff."""
    return an.label_balance(compute_dataset(spark, tables_dir))


def target_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags 1..5 of USDKRW itself on every dataset date."""
    panel = main_panel(spark, tables_dir)
    return an.target_lags(panel, compute_dataset(spark, tables_dir).select("date"))


def next_day_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary next-day spike target on every panel date."""
    return an.next_day_target(main_panel(spark, tables_dir))


def feature_means_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every feature for plunge, sideways and spike days."""
    return an.feature_means_by_label(compute_dataset(spark, tables_dir), FEATURES)


def oil_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the rate's change with oil's change 0..5 rows earlier."""
    return an.oil_lag_correlation(main_panel(spark, tables_dir))


def baseline_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.yesterday_baseline(compute_dataset(spark, tables_dir))


def baseline_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 confusion matrix of the yesterday's-class baseline on the test rows."""
    return confusion_matrix(baseline_scored(spark, tables_dir))


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the yesterday's-class baseline on the test rows."""
    return metrics(baseline_scored(spark, tables_dir))


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

LABEL_BALANCE_SQL = f"""
WITH {DATASET_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, label,
       CASE WHEN date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split, count(*) AS n
FROM dataset GROUP BY 1, 2, 3
"""

TARGET_LAGS_SQL = f"""
WITH {DATASET_CTE},
lags AS (
    SELECT date, {", ".join(f"lag(USDKRW, {i}) OVER (ORDER BY date) AS USDKRW_lag{i}" for i in range(1, 6))}
    FROM panel
)
SELECT * FROM lags WHERE date IN (SELECT date FROM dataset)
"""

NEXT_DAY_TARGET_SQL = f"""
WITH {PANEL_CTE},
ch AS (
    SELECT date, CASE WHEN lag(USDKRW) OVER w = 0 THEN NULL
                      ELSE (USDKRW - lag(USDKRW) OVER w) / lag(USDKRW) OVER w * 100 END AS change
    FROM panel WINDOW w AS (ORDER BY date)
),
nx AS (SELECT date, change, lead(change) OVER (ORDER BY date) AS next_change FROM ch)
SELECT date, change, next_change,
       CASE WHEN next_change IS NULL THEN NULL WHEN next_change > 0.5 THEN 1 ELSE 0 END AS target
FROM nx
"""

FEATURE_MEANS_BY_LABEL_SQL = f"""
WITH {DATASET_CTE}
{" UNION ALL ".join(f"SELECT label, '{c}' AS feature, count(*) AS n, avg({c}) AS mean FROM dataset GROUP BY label" for c in FEATURES)}
"""

OIL_LAG_CORRELATION_SQL = f"""
WITH {PANEL_CTE},
ch AS (
    SELECT date,
           CASE WHEN lag(USDKRW) OVER w = 0 THEN NULL
                ELSE (USDKRW - lag(USDKRW) OVER w) / lag(USDKRW) OVER w * 100 END AS fx,
           CASE WHEN lag(WTI) OVER w = 0 THEN NULL
                ELSE (WTI - lag(WTI) OVER w) / lag(WTI) OVER w * 100 END AS oil
    FROM panel WINDOW w AS (ORDER BY date)
),
pairs AS (
    {" UNION ALL ".join(f"SELECT {lag} AS lag, fx, lag(oil, {lag}) OVER (ORDER BY date) AS oil FROM ch" for lag in range(6))}
),
valid AS (SELECT * FROM pairs WHERE fx IS NOT NULL AND NOT isnan(fx) AND oil IS NOT NULL AND NOT isnan(oil))
SELECT CAST(l.lag AS INTEGER) AS lag, count(v.fx) AS n,
       CASE WHEN count(v.fx) >= 2 AND stddev_pop(v.fx) > 0 AND stddev_pop(v.oil) > 0
            THEN corr(v.fx, v.oil) END AS corr
FROM range(0, 6) AS l(lag) LEFT JOIN valid v ON v.lag = l.lag
GROUP BY l.lag
"""

BASELINE_CTE = DATASET_CTE + r""",
scored AS (
    SELECT date, label, lag(label) OVER (ORDER BY date) AS prediction FROM dataset
),
test AS (SELECT * FROM scored WHERE date >= DATE '2024-01-01' AND prediction IS NOT NULL),
grid AS (
    SELECT a.c AS actual, p.c AS predicted
    FROM (VALUES (0.0), (1.0), (2.0)) a(c), (VALUES (0.0), (1.0), (2.0)) p(c)
),
cm AS (
    SELECT g.actual, g.predicted, count(t.date) AS n
    FROM grid g LEFT JOIN test t ON t.label = g.actual AND t.prediction = g.predicted
    GROUP BY 1, 2
)"""

BASELINE_CONFUSION_MATRIX_SQL = f"WITH {BASELINE_CTE} SELECT actual, predicted, n FROM cm"

WEIGHTED_METRICS_SELECT = """
per_class AS (
    SELECT c.cls,
           (SELECT coalesce(sum(n), 0) FROM cm WHERE actual = c.cls) AS n_c,
           (SELECT coalesce(sum(n), 0) FROM cm WHERE predicted = c.cls) AS p_c,
           (SELECT coalesce(sum(n), 0) FROM cm WHERE actual = c.cls AND predicted = c.cls) AS tp
    FROM (VALUES (0.0), (1.0), (2.0)) c(cls)
)
SELECT CAST(sum(n_c) AS BIGINT) AS n,
       CASE WHEN sum(n_c) > 0 THEN sum(tp) / sum(n_c) END AS accuracy,
       CASE WHEN sum(n_c) > 0 THEN sum(CASE WHEN n_c > 0 THEN n_c * 2.0 * tp / (n_c + p_c) ELSE 0 END) / sum(n_c) END
           AS weighted_f1
FROM per_class
"""

BASELINE_METRICS_SQL = f"WITH {BASELINE_CTE}, {WEIGHTED_METRICS_SELECT}"
