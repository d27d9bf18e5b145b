"""The text operators applied to a folder of tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.llm import (
    exact_duplicates,
    likelihood,
    line_duplicates,
    near_duplicates,
    packing,
    pieces,
    quality,
    surrogates,
    toxicity,
    vectors,
)

#: Environment variable naming the folder of tokenizer files.
TOKENIZER_DIR = "TOKENIZER_DIR"
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def surrogate_key() -> str:
    """The key that surrogates are drawn by: ``SURROGATE_KEY`` of the environment.

    Without it all users share one key, which hides values from readers but not from guessing.
    """
    return os.environ.get("SURROGATE_KEY", "surrogates")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of each group stays."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut and packed into training windows of 1024 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file(BYTE_BPE))

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        data, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return packed.select(*(checksum(c).alias("ids_crc32") if c == "ids" else c for c in packed.columns))


def encode_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's sentence pieces and of the text they decode to."""
    return pieces.encoding_digests(_table(spark, tables_dir, "documents"), model or tokenizer_file(PIECE_BPE))


#: Scores from which a text counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5


def held_out(doc_id="doc_id"):
    """The fifth of all documents, by a checksum of the id, that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learned_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """``doc_id, label`` of the labels that classifiers may learn from."""
    return _table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label")).where(~held_out())


def _scored(spark: SparkSession, tables_dir: str, classifier, label: str, least: float) -> DataFrame:
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = classifier.fit(docs, learned_labels(spark, tables_dir, label))
    scored = classifier.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, learned from the labelled ones."""
    return _scored(spark, tables_dir, quality, "quality", GOOD)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document's text is, learned from the labelled ones."""
    return _scored(spark, tables_dir, toxicity, "toxic", TOXIC)


def find_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more, and the groups that links form."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key or surrogate_key())


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line."""
    return line_duplicates.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and which of each stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = likelihood.text_likelihood(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")
