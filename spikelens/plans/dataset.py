"""The labelled feature dataset: panel + daily news volume -> labels and features."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import events as ev
from spikelens.operators import features as feat
from spikelens.operators.model import assemble_features
from spikelens.operators.panel import build_panels_by_target
from spikelens.plans.observations import current_observations
from spikelens.plans.panel import PANEL_CTE, main_panel
from spikelens.sources import tables
from spikelens.sources.stores import current_version, publish, write_parquet
from spikelens.workspace import Workspace

TARGET = "USDKRW"
FEATURES = feat.FEATURE_COLUMNS
VOLUME_FEATURES = [c for c in FEATURES if c.startswith("NewsVolume_lag")]


def dataset_rows(panel: DataFrame, lines: DataFrame, keyword: str = ev.KEYWORD) -> DataFrame:
    """Flat labelled rows of the main panel: date, 21 features, label, USDKRW."""
    with_volume = feat.attach_signal(panel, ev.daily_volume(lines, keyword))
    return feat.label_and_features(with_volume, TARGET)


def vector_rows(rows: DataFrame, target: str = TARGET, keys=()) -> DataFrame:
    """The stored form: keys, date, features vector, label and target."""
    return assemble_features(rows, FEATURES).select(*keys, "date", "features", "label", target)


def flat_rows(stored: DataFrame, target: str = TARGET, keys=()) -> DataFrame:
    """Unpack a stored dataset's vector back into the named feature columns."""
    arr = vector_to_array("features")
    cols = []
    for i, name in enumerate(FEATURES):
        c = arr[i]
        cols.append((c.cast("bigint") if name in VOLUME_FEATURES else c).alias(name))
    return stored.select(*keys, "date", *cols, "label", target)


def compute_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat dataset computed from the input tables (nothing stored)."""
    return dataset_rows(main_panel(spark, tables_dir), tables.event_lines(spark, tables_dir))


def store_dataset(rows: DataFrame, path: str, target: str = TARGET, keys=()) -> None:
    """Publish keys, date, vector, label and target as Parquet."""
    publish(rows.sparkSession, path, lambda version: write_parquet(vector_rows(rows, target, keys), version))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, path))


def build_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the labelled dataset; return its rows with named features."""
    ws = Workspace.for_inputs(spark, tables_dir)
    store_dataset(compute_dataset(spark, tables_dir), ws.dataset)
    return flat_rows(read_dataset(spark, ws.dataset))


def target_keyword_volume(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """(series_id, date, volume) of every target, counting lines with its own keyword."""
    keywords = ev.keyword_list(catalog)
    per_keyword = ev.daily_volume_by_keyword(lines, keywords)
    targets = catalog.where(
        (F.col("role") == "target") & F.col("keyword").isNotNull()
    ).select("series_id", "keyword")
    return per_keyword.join(targets, "keyword").select("series_id", "date", "volume")


def compute_dataset_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = tables.series_catalog(spark, tables_dir)
    panels = build_panels_by_target(catalog, current_observations(spark, tables_dir))
    volume = target_keyword_volume(catalog, tables.event_lines(spark, tables_dir))
    with_volume = feat.attach_signal(
        panels, volume, keys=["series_id"]
    )
    return feat.label_and_features(with_volume, "target", keys=["series_id"])


def build_dataset_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled features of every target, each with its own keyword's news volume; stored."""
    ws = Workspace.for_inputs(spark, tables_dir)
    path = ws.path("dataset_by_target")
    store_dataset(compute_dataset_by_target(spark, tables_dir), path, "target", ["series_id"])
    return flat_rows(read_dataset(spark, path), "target", ["series_id"])


# Equivalent SQL (DuckDB dialect); see ``spikelens.plans.observations``.

KOR_VOLUME_CTE = r"""
kor_lines AS (
    SELECT value, string_split(value, chr(9))[2] AS raw_date
    FROM event_lines WHERE contains(value, 'KOR')
),
volume AS (
    SELECT CASE WHEN regexp_full_match(raw_date, '[0-9]{8}')
                THEN CAST(try_strptime(raw_date, '%Y%m%d') AS DATE) END AS date,
           count(*) AS volume
    FROM kor_lines GROUP BY 1
)"""


def _feature_sql(sources=("WTI", "DXY", "NewsVolume"), partition: str = "") -> str:
    cols = []
    for s in sources:
        cols += [f"lag({s}, {i}) OVER w AS {s}_lag{i}" for i in range(1, 6)]
        cols.append(f"avg({s}) OVER w5 AS {s}_MA5")
        cols.append(f"stddev_samp({s}) OVER w5 AS {s}_STD5")
    return ",\n           ".join(cols)


DATASET_CTE = PANEL_CTE + "," + KOR_VOLUME_CTE + f""",
joined AS (
    SELECT p.*, coalesce(v.volume, 0) AS NewsVolume
    FROM panel p LEFT JOIN volume v ON p.date = v.date
),
feats AS (
    SELECT date, USDKRW,
           CASE WHEN lag(USDKRW) OVER w = 0 THEN NULL
                ELSE (USDKRW - lag(USDKRW) OVER w) / lag(USDKRW) OVER w * 100 END AS change,
           {_feature_sql()}
    FROM joined
    WINDOW w AS (ORDER BY date), w5 AS (ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
dataset AS (
    SELECT date, {", ".join(FEATURES)},
           CASE WHEN change > 0.5 THEN 2.0 WHEN change < -0.5 THEN 0.0 ELSE 1.0 END AS label,
           USDKRW, change
    FROM feats
    WHERE change IS NOT NULL AND NOT isnan(change)
      AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}
)"""

BUILD_DATASET_SQL = f"""
WITH {DATASET_CTE}
SELECT date, {", ".join(FEATURES)}, label, USDKRW FROM dataset
"""
