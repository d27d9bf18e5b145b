"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices
from spikelens.llm.labelled import labelled_texts

#: Lengths of the n-grams, and bits of the hash that numbers them.
SIZES, BITS = (3, 5, 7), 20

#: Most labelled documents that a model is fitted on, and n-grams that it weighs.
MAX_DOCUMENTS, MAX_FEATURES = 20_000, 4_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x3000)] + [True])


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as hashes, and how many each text has.

    Case does not count, and whatever is no letter counts as one space, so that n-grams tell the
    beginning and the end of a word from its middle.
    """
    last = np.zeros(1 << BITS, np.int32)
    found, counts = [np.zeros(0, np.uint32)], []
    for text in texts:
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        blank = ~_letters()[np.minimum(codes, 0x3000)]
        codes = np.where(blank, np.uint32(32), codes)[np.append(True, ~(blank[1:] & blank[:-1]))]
        parts, rolled = [np.zeros(0, np.uint32)], codes * np.uint32(0x9E3779B1)
        for size in range(2, min(max(SIZES), len(codes)) + 1):
            rolled = (rolled[:-1] ^ codes[size - 1 :]) * np.uint32(0x85EBCA6B)
            rolled ^= rolled >> np.uint32(15)
            if size in SIZES:
                parts.append((rolled + np.uint32(size)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS))
        grams = np.concatenate(parts)
        # Of equal n-grams the one written last stays.
        order = np.arange(len(grams), dtype=np.int32)
        last[grams] = order
        grams = grams[last[grams] == order]
        found.append(grams)
        counts.append(len(grams))
    return np.concatenate(found), np.array(counts, np.int64)


class Model(NamedTuple):
    """Weights of the n-grams ``grams``; scores are the logistic function of their sum and ``bias``."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to their scores."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.grams] = self.weights

        def scores(texts: list[str]) -> np.ndarray:
            grams, counts = ngrams(texts)
            sums = np.append(0.0, np.cumsum(table[grams], dtype=float))
            ends = np.cumsum(counts)
            return _logistic(sums[ends] - sums[ends - counts] + self.bias)

        return scores


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
    penalty: float = 1e-4, steps: int = 200, rate: float = 0.03,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, by Adam over all rows at once."""
    weights = np.zeros(width + 1)
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        sums = np.bincount(rows, values * weights[columns], minlength=len(labels)) + weights[-1]
        error = _logistic(sums) - labels
        slope = np.bincount(columns, values * error[rows], minlength=width) / len(labels)
        slope = np.append(slope + penalty * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


_COUNTED = pa.schema([("gram", pa.int32()), ("bad", pa.int64()), ("good", pa.int64())])
_ROW = pa.schema([("label", pa.int32()), ("grams", pa.list_(pa.int32()))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for part in slices(batches):
        grams, sizes = ngrams(part["text"])
        labels = np.repeat(part["label"], sizes)
        for label in (0, 1):
            counts[label] += np.bincount(grams[labels == label], minlength=1 << BITS)
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 50_000):
        part = seen[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(counts[1, part]), pa.array(counts[0, part])], schema=_COUNTED
        )


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, max_features: int = MAX_FEATURES) -> Model:
    """Fit on labelled documents: ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, label``.

    An n-gram's ratio compares how large a share of toxic and of other documents has it, each count
    raised by one. Those that tell most are kept, and a logistic regression weighs their presence
    times their ratio. Without labelled documents every score is 0.5.
    """
    texts = labelled_texts(docs, labels, max_documents)
    total = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not total:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    share = lambda name, label: (F.sum(name) + 1) / F.lit(total.get(label, 0) + 2)
    told = (
        texts.mapInArrow(_count, "gram int, bad long, good long")
        .groupBy("gram")
        .agg(share("bad", 1).alias("bad"), share("good", 0).alias("good"))
        .select("gram", F.log(F.col("bad") / F.col("good")).alias("ratio"), (F.col("bad") - F.col("good")).alias("gap"))
        .orderBy(F.desc(F.abs(F.col("ratio") * F.col("gap"))), "gram")
        .limit(max_features)
        .collect()
    )
    chosen, ratios = np.array([r["gram"] for r in told]), np.array([r["ratio"] for r in told])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << BITS, -1, np.int32)
        number[chosen] = np.arange(len(chosen))
        for part in slices(batches):
            grams, sizes = ngrams(part["text"])
            found = np.split(number[grams], np.cumsum(sizes)[:-1])
            yield batch_of([(label, f[f >= 0]) for label, f in zip(part["label"], found)], _ROW)

    rows = texts.mapInArrow(present, "label int, grams array<int>").toArrow()
    sizes = rows["grams"].combine_chunks().value_lengths().to_numpy()
    columns = rows["grams"].combine_chunks().flatten().to_numpy()
    weights, bias = fit_logistic(
        np.repeat(np.arange(len(sizes)), sizes), columns, ratios[columns], rows["label"].to_numpy(), len(chosen)
    )
    return Model(chosen, weights * ratios, bias)


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1, one row per input row.

    Null texts count as empty and get the score of a text without n-grams. Repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scorer()
        for part in slices(batches):
            yield batch_of(list(zip(part["doc_id"], scores(part["text"]).tolist())), schema)

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).mapInArrow(score, "doc_id long, score double")
