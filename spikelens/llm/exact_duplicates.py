"""Exact duplicates: which documents are equal once white space is deleted, and which one stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\v\f\r"

#: Parts that one group of copies is merged in before the parts are combined.
SALTS = 32


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the one with the smallest id. Copies are
    merged three times, each time by digest and whole content: within each task, within each
    salt, and across salts; so a group holding a third of all rows never meets in one task
    uncombined.

    Null texts count as empty, and all empty or blank texts are one group. A null id counts as
    the smallest. Rows repeated with the same id are counted each, and all carry the same result.
    Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select("doc_id", F.length("text").alias("size"), F.translate("text", WHITE_SPACE, "").alias("content"))
    digests = texts.withColumn("text_sha256", F.sha2("content", 256))
    merged = (
        digests.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "content", "salt")
        .agg(F.min(F.struct(-F.col("size"), "doc_id")).alias("best"), F.count("*").alias("copies"))
        .groupBy("text_sha256", "content")
        .agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    return digests.select("doc_id", "text_sha256").join(merged, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
