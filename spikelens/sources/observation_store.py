"""The stored table of current observations, kept up to date by upserts.

One row per (series_id, date). Series are spread over a fixed number of
parts by a hash of their id, each stored as one file, so that files do not
grow with the number of series. An upsert merges a batch of candidate entries
with the stored rows of the parts it touches and rewrites only those parts.
The merge keeps, per key, the
entry of the newest fetch (fetched_at, then fetch_id, then list position);
that rule is a maximum, so an older fetch arriving late never replaces a
newer stored value, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikelens import schemas
from spikelens.operators.observations import current_observations
from spikelens.sources.stores import overwrite_partitions, path_exists
from spikelens.workspace import materialise

CANDIDATE_COLUMNS = ["series_id", "date", "value", "fetch_id", "fetched_at", "pos"]

#: Parts that the series are spread over.
PARTS = 64

STORED_SCHEMA = T.StructType([*schemas.CURRENT_OBSERVATION, T.StructField("part", T.IntegerType())])


class ObservationStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def current(self) -> DataFrame:
        """Current rows: series_id, date, value, fetch_id, fetched_at."""
        if not self.exists():
            return self.spark.createDataFrame([], schemas.CURRENT_OBSERVATION).drop("pos")
        return self.stored().select("series_id", "date", "value", "fetch_id", "fetched_at")

    def upsert(self, candidates: DataFrame) -> None:
        """Merge clean observation entries (with fetch_id, fetched_at, pos) into the store."""
        part = F.pmod(F.xxhash64("series_id"), F.lit(PARTS)).cast("int").alias("part")
        batch = current_observations(candidates, keep_pos=True).select(*CANDIDATE_COLUMNS, part)
        if not self.exists():
            self._write(batch)
            return
        # Read twice below; the documents behind it are unpacked only once.
        batch = materialise(batch)
        kept = self.stored().join(batch.select("part").distinct(), "part", "left_semi")
        merged = current_observations(kept.unionByName(batch), keep_pos=True)
        # Materialised in the shared checkpoint folder first: the write below
        # replaces partitions that the merge reads.
        self._write(materialise(merged.select(*CANDIDATE_COLUMNS, part)))

    def _write(self, rows: DataFrame) -> None:
        """Replace the parts present in ``rows``, each by one file."""
        overwrite_partitions(rows.repartition("part").sortWithinPartitions("part", "series_id", "date"), self.path, ["part"])
