"""Texts to fit a classifier on: a bounded, repeatable sample of the labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.workspace import materialise


def labelled_texts(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """``text, label`` of at most ``max_documents`` labelled documents, stored for reading again.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label`` (0 or 1). Which documents are
    taken depends only on their ids. Rows with a null id or label are left out.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_documents)
    )
    # The limit above bounds what is broadcast.
    return materialise(
        docs.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    )
