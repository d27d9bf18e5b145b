"""Text quality: a linear-chain conditional random field labels every line of a document.

Each line is good or bad depending on its own looks, on those of the lines beside it, and on the
labels beside it. The forward-backward algorithm gives each line's chance to be good, and their
mean, weighted by length, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices
from spikelens.llm.labelled import labelled_texts

#: Most labelled documents that a model is fitted on, and most runs of lines taken from them.
MAX_DOCUMENTS, MAX_RUNS, RUN_LINES = 20_000, 8_000, 32

#: Looks of one line; each line also gets those of the lines before and after it.
LOOKS = 9

#: Bytes by kind: capital letter, digit, symbol.
_KINDS = np.zeros((3, 256), np.int32)
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"()-"]] = 1


def line_looks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Looks of every line of all texts, the lines' lengths, and how many lines each text has."""
    lines = [t.split("\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    flat = [line for x in lines for line in x]
    data = [line.encode() for line in flat]
    sizes = np.array([len(d) for d in data])
    codes = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    starts = np.append(0, np.cumsum(sizes + 1)[:-1])
    words = [line.split() for line in flat]
    n = np.array([len(w) for w in words])
    some, full = np.maximum(n, 1), np.maximum(sizes, 1)
    looks = np.empty((len(flat), LOOKS))
    looks[:, :3] = np.stack([np.add.reduceat(kind[codes], starts) for kind in _KINDS], axis=1) / full[:, None]
    looks[:, 3] = [sum(map(eq, w, w[1:])) for w in words] / some
    looks[:, 4] = (n - [len(set(w)) for w in words]) / some
    looks[:, 5] = np.minimum(sizes / some, 20) / 20
    looks[:, 6] = np.minimum(n, 50) / 50
    looks[:, 7] = n == 0
    looks[:, 8] = 1
    return looks, sizes, counts


def with_neighbours(looks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's looks, then those of the line before and after in the same text, or zeros."""
    before, after = np.zeros_like(looks), np.zeros_like(looks)
    before[1:], after[:-1] = looks[:-1], looks[1:]
    ends = np.cumsum(counts)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.concatenate([looks, before, after], axis=1)


def forward_backward(
    good: np.ndarray, counts: np.ndarray, moves: np.ndarray, cells: int = 1_000_000
) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected number of moves between labels.

    ``good`` has the score of each line for good over bad, ``moves[i, j]`` that of label j after i.
    Texts are worked on side by side, at most ``cells`` lines with padding at once.
    """
    chances, expected = np.empty(len(good)), np.zeros((2, 2))
    starts, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
    step, at = np.exp(moves - moves.max()), 0
    while at < len(order):
        longest = counts[order[at]]
        texts = order[at : at + max(1, cells // longest)]
        at += len(texts)
        here, lengths = starts[texts], counts[texts]
        # Lines of texts that have ended lie behind the others, as texts are sorted by length.
        alive = np.searchsorted(-lengths, -np.arange(longest), side="left")
        own = np.ones((longest, len(texts), 2))
        forward, backward = np.empty_like(own), np.ones_like(own)
        for t in range(longest):
            k = alive[t]
            score = np.clip(good[here[:k] + t], -30, 30)
            own[t, :k, 1], own[t, :k, 0] = 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(score))
            forward[t, :k] = own[t, :k] if t == 0 else own[t, :k] * (forward[t - 1, :k] @ step)
            forward[t, :k] /= forward[t, :k].sum(axis=1, keepdims=True)
        for t in range(longest - 1, -1, -1):
            k = alive[t]
            if t + 1 < longest:
                m = alive[t + 1]
                ahead = own[t + 1, :m] * backward[t + 1, :m]
                pairs = forward[t, :m, :, None] * step * ahead[:, None, :]
                expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                backward[t, :m] = ahead @ step.T
                backward[t, :m] /= backward[t, :m].sum(axis=1, keepdims=True)
            both = forward[t, :k] * backward[t, :k]
            chances[here[:k] + t] = both[:, 1] / both.sum(axis=1)
    return chances, expected


class Model(NamedTuple):
    """``weights`` of a line's looks for good over bad, and the scores of moves between labels."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        looks, sizes, counts = line_looks(texts)
        chances, _ = forward_backward(with_neighbours(looks, counts) @ self.weights, counts, self.moves)
        starts = np.cumsum(counts) - counts
        weights = np.maximum(sizes, 1e-3)
        return np.add.reduceat(chances * weights, starts) / np.add.reduceat(weights, starts)


def fit_chain(
    looks: np.ndarray, counts: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 150, rate: float = 0.1
) -> Model:
    """Maximise the likelihood of ``labels``, one for all lines of a run, by Adam."""
    features = with_neighbours(looks, counts)
    # Looks vary on very different scales; weights are fitted on equal ones.
    spread = features.std(axis=0)
    spread[spread < 1e-3] = 1
    features = features / spread
    lines = np.repeat(labels, counts)
    stays = np.bincount(labels, counts - 1, minlength=2)
    width = features.shape[1]
    values = np.zeros(width + 4)
    mean, square = np.zeros(width + 4), np.zeros(width + 4)
    for n in range(1, steps + 1):
        moves = values[width:].reshape(2, 2)
        chances, expected = forward_backward(features @ values[:width], counts, moves)
        slope = np.append(features.T @ (chances - lines), (expected - np.diag(stays)).ravel()) / len(lines)
        slope += penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= rate * mean / (1 - 0.9**n) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return Model(values[:width] / spread, values[width:].reshape(2, 2))


_RUN = pa.schema([("label", pa.int32()), ("looks", pa.list_(pa.float32()))])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        looks, _, counts = line_looks(part["text"])
        rows, start = [], 0
        for label, count in zip(part["label"], counts.tolist()):
            for at in range(start, start + count, RUN_LINES):
                rows.append((label, looks[at : min(at + RUN_LINES, start + count)].ravel().astype(np.float32)))
            start += count
        yield batch_of(rows, _RUN)


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, max_runs: int = MAX_RUNS) -> Model:
    """Fit on labelled documents: ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, label``.

    Documents are cut into runs of lines, and every line of a run has the label of its document.
    Without labelled documents every score is 0.5.
    """
    runs = (
        labelled_texts(docs, labels, max_documents)
        .mapInArrow(_runs, "label int, looks array<float>")
        .orderBy(F.xxhash64("looks"), "label")
        .limit(max_runs)
        .toArrow()
    )
    if not runs.num_rows:
        return Model(np.zeros(3 * LOOKS), np.zeros((2, 2)))
    values = runs["looks"].combine_chunks()
    return fit_chain(
        values.flatten().to_numpy().reshape(-1, LOOKS).astype(float),
        values.value_lengths().to_numpy() // LOOKS,
        runs["label"].to_numpy(),
    )


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``: the quality of each whole text from 0 to 1, one row per input row.

    Null texts count as empty, and an empty text as one empty line. Repeated rows stay, other
    columns are ignored, and an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield batch_of(list(zip(part["doc_id"], model.scores(part["text"]).tolist())), schema)

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch[text_column].fill_null("")], ["text"])
            scores = [model.scores(part["text"]) for part in slices([texts])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= least))

    return docs.mapInArrow(keep, docs.schema)
