"""From raw documents to packed training windows: each stage works on what the one before kept."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.llm import jobs, line_duplicates, near_duplicates, packing, quality, surrogates
from spikelens.llm.words import without_ids
from spikelens.workspace import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs.select("doc_id", "text"), jobs.learned_labels(spark, sf_dir, "quality"))
    return quality.keep_good(docs, model, jobs.GOOD)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that had nothing else."""
    left = line_duplicates.remove_repeated_lines(docs)
    emptied = (F.col("n_chars") > 0) & (F.trim("text") == "")
    return _counted(left.where(~F.coalesce(emptied, F.lit(False))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept")
    return without_ids(docs, dropped, "doc_id")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return _counted(surrogates.replace_personal_data(docs, jobs.surrogate_key()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training windows."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_BPE))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored as Parquet in the shared folder and read again."""
    folder = posixpath.join(checkpoint_dir(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
