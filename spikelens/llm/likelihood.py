"""How likely every text is, by a context-tree weighting model of bytes that the texts themselves teach."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import slices
from spikelens.llm.words import span_hashes
from spikelens.workspace import checkpoint_dir

#: Bytes of context that a byte is told from. A byte and its context fit a 64-bit number up to 6.
DEPTH = 5

#: Context bytes that tell apart the parts of the tree that tasks work on by themselves.
_TOP = 2

#: Bytes with context in a part of the tree, on average.
PART_SIZE = 250_000

#: The most frequent bytes with context, and words, that every task gets. Texts with others join them.
COMMON_BYTES, COMMON_WORDS = 1 << 21, 1 << 18

#: Distinct numbers that a task counts before it passes them on.
_HELD = 4_000_000

#: What stands for the end of a text among the hashes of its words.
_END = -1


def _spelt(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with their contexts and all words of ``texts`` as numbers, each with how many a text has.

    Texts are taken in lower case (A to Z), with one blank between words and an end mark, which counts
    as a word too. In the number of a byte the context stands before it, last byte first, so numbers in
    order are a tree in order. Words are negative.
    """
    data = [b"\n" * DEPTH + b" ".join(t.encode().lower().split()) + b"\n" for t in texts]
    codes = np.frombuffer(b"".join(data), np.uint8)
    sizes = np.array([len(d) for d in data])
    ends = np.cumsum(sizes)
    wide = codes.astype(np.int64)
    grams = wide[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= wide[DEPTH - back : len(wide) - back] << (8 * (DEPTH + 1 - back))
    own = np.ones(len(grams), bool)
    for i in range(DEPTH):
        own[ends[:-1] - DEPTH + i] = False  # the marks before the next text
    edges = np.flatnonzero(np.diff((codes != 32) & (codes != 10), prepend=False, append=False))
    starts = edges[::2]
    words = span_hashes(codes, starts, edges[1::2]).view(np.int64) | np.int64(-(2**63))
    last = np.searchsorted(starts, ends)
    return grams[own], sizes - DEPTH, np.insert(words, last, _END), np.diff(last, prepend=0) + 1


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All distinct numbers of the texts, and how often the texts that teach the model have them."""
    found, held = [], 0
    for part in slices(batches):
        for learn in (True, False):
            texts = [t for t, taught in zip(part["text"], part["learn"]) if taught == learn]
            if texts:
                grams, _, words, _ = _spelt(texts)
                for keys, counts in (np.unique(k, return_counts=True) for k in (grams, words)):
                    found.append((keys, counts * learn))
                    held += len(keys)
        if held > _HELD:
            found = [_added(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
            if held > _HELD / 2:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), ["key", "n"])
                found, held = [], 0
    if found:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _added(*map(np.concatenate, zip(*found))))), ["key", "n"])


class _Tree:
    """The nodes of a context tree between two depths, where each byte is told bit by bit.

    A node is a context with the bits of the next byte that are known so far. At every depth ``nodes``
    holds their numbers (context, then bits), and ``up`` the place of each one's parent.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, likely: np.ndarray | None, levels: int):
        """``counts`` has the zeros and ones seen at the deepest nodes, ``likely`` their weighted probability."""
        self.levels = [(nodes, counts, _estimated(counts) if likely is None else likely)]
        self.up, self.weights = [], []
        for _ in range(levels):
            nodes, up = np.unique((nodes >> 16 << 8) | (nodes & 255), return_inverse=True)
            below = np.bincount(up, self.levels[-1][2], len(nodes))
            counts = np.stack([np.bincount(up, counts[:, i], len(nodes)) for i in (0, 1)], axis=1)
            plain = _estimated(counts)
            likely = np.logaddexp(plain, below) - np.log(2)
            self.levels.append((nodes, counts, likely))
            self.up.append(up)
            self.weights.append(np.exp(plain - np.log(2) - likely))

    def mixed(self, mix: np.ndarray | None = None) -> np.ndarray:
        """What reaches the deepest nodes from all shorter contexts, in three rows.

        These are the chance of a one as mixed so far, the weight left for longer contexts, and the
        chance if there are none. ``mix`` has the same for the shallowest nodes.
        """
        if mix is None:
            mix = np.array([[0.0], [1.0], [0.5]]) * np.ones(len(self.levels[-1][0]))
        for (_, counts, _), weight, up in reversed(list(zip(self.levels[1:], self.weights, self.up))):
            so_far, left, _ = mix
            used = left * weight
            mix = np.array([so_far + used * _ones(counts), left - used, _chance(mix, counts)])[:, up]
        return mix


def _ones(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 1] + 0.5) / (counts.sum(axis=1) + 1)


def _chance(mix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance of a one where a context is the longest known.

    One that was never seen tells nothing new, so the chance stays that of the next shorter one.
    """
    so_far, left, shorter = mix
    return np.where(counts.any(axis=1), so_far + left * _ones(counts), shorter)


def _estimated(counts: np.ndarray) -> np.ndarray:
    """Log probability of any one order of so many zeros and ones, by the Krichevsky-Trofimov estimate."""
    zeros, ones = counts[:, 0], counts[:, 1]
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for numbers from 0.5 on, by Stirling's series from x + 6 on."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6.0
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift


def _part_tree(part: pa.Table) -> tuple[_Tree, np.ndarray, np.ndarray]:
    """The tree below ``_TOP`` context bytes, and node and value of each of the eight bits of every byte."""
    keys, counts = part["key"].to_numpy(), part["n"].to_numpy()
    byte = keys & 255
    bits = np.array([byte >> (7 - i) & 1 for i in range(8)])
    nodes, which = np.unique(
        np.array([keys - byte + (1 << i) + (byte >> (8 - i)) for i in range(8)]), return_inverse=True
    )
    seen = np.bincount((which * 2 + bits).ravel(), np.tile(counts, 8), 2 * len(nodes)).reshape(-1, 2)
    return _Tree(nodes, seen, None, DEPTH - _TOP), which.reshape(8, -1), bits


def _summary(part: pa.Table) -> pa.Table:
    """The shallowest nodes of a part of the tree."""
    nodes, counts, likely = _part_tree(part)[0].levels[-1]
    return pa.table({"node": nodes, "zeros": counts[:, 0], "ones": counts[:, 1], "likely": likely})


def _top(summaries: pa.Table) -> pa.Table:
    """What the top of the tree passes down to each part's shallowest nodes."""
    summaries = summaries.sort_by("node")
    counts = np.stack([summaries["zeros"].to_numpy(), summaries["ones"].to_numpy()], axis=1)
    so_far, left, shorter = _Tree(summaries["node"].to_numpy(), counts, summaries["likely"].to_numpy(), _TOP).mixed()
    return pa.table({"node": summaries["node"], "so_far": so_far, "left": left, "shorter": shorter})


def _priced(part: pa.Table, top: pa.Table) -> pa.Table:
    """The log10 probability of every byte after its context."""
    tree, which, bits = _part_tree(part)
    top = top.sort_by("node")
    mix = tree.mixed(np.array([top[c].to_numpy() for c in ("so_far", "left", "shorter")]))
    one = _chance(mix, tree.levels[0][1])[which]
    return pa.table({"key": part["key"], "n": part["n"], "value": np.log10(np.where(bits, one, 1 - one)).sum(axis=0)})


def _most_common(values: DataFrame, most: int) -> DataFrame:
    """The most frequent rows, at most ``most``: all those whose ``n`` reaches a level that so few reach."""
    level = F.floor(8 * F.log2(F.col("n") + 1))
    sizes = sorted(values.groupBy(level.alias("level")).count().collect(), reverse=True)  # at most 512 levels
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return values.where(level >= F.lit(least))


_SCORED = "learn boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double, rest array<long>"


def _scorer(common: pa.Table):
    """Sums for every text what the common numbers give, and lists its other numbers."""
    common = common.sort_by("key")
    keys, values, known = common["key"].to_numpy(), common["value"].to_numpy(), common["n"].to_numpy() > 0

    def looked_up(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """By text: the sum of values, how many are known; then all numbers not found, and their texts."""
        distinct, which = np.unique(numbers, return_inverse=True)
        at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
        found = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
        value, learned = np.zeros(len(distinct)), np.zeros(len(distinct))
        value[found], learned[found] = values[at[found]], known[at[found]]
        of = np.repeat(np.arange(len(counts)), counts)
        left = ~found[which]
        sums = [np.bincount(of, each[which], len(counts)) for each in (value, learned)]
        return *sums, numbers[left], of[left]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in slices([batch]):
                grams, sizes, words, counts = _spelt(part["text"])
                of_bytes, _, rare, of_rare = looked_up(grams, sizes)
                of_words, n_known, new, of_new = looked_up(words, counts)
                of = np.concatenate([of_rare, of_new])
                order = np.argsort(of, kind="stable")
                ends = np.searchsorted(of[order], np.arange(len(counts) + 1)).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([rare, new])[order]))
                plain = [pa.array(part["doc_id"], id_type), pa.array(part["row"], pa.int64()), pa.array(part["learn"])]
                sums = map(pa.array, (sizes, counts, n_known.astype(np.int64), of_words, of_bytes))
                names = ["doc_id", "row", "learn", "n_bytes", "n_tokens", "n_known", "base_score", "score", "rest"]
                yield pa.RecordBatch.from_arrays([*plain, *sums, rest], names)

    return score


def text_likelihood(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_bytes: int = COMMON_BYTES,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """One row per text: its ``score``, a ``base_score`` to compare it with, and what they count.

    Texts are read in lower case (A to Z), with one blank between words and an end mark. ``score`` is
    the log10 probability of all their bytes by a context tree learned from the texts where ``learn``
    holds: every byte is told bit by bit, and each bit by Krichevsky-Trofimov estimates of all contexts
    up to ``DEPTH`` bytes, mixed with the weights of context-tree weighting. A context never learned
    adds nothing to the shorter ones. ``bits_per_byte`` is the same as a code length.

    ``base_score`` is that of the words alone: of ``n_tokens`` words and the end, ``n_known`` were learned
    from, and each counts by its frequency plus one among all ``train_tokens``.

    The tables of counts and probabilities grow with the texts and stay distributed. Only the most
    frequent entries, a fixed number, go to every task, which looks most of each text up there; the rest
    is joined. So texts are never shuffled, and the result doesn't depend on what is common.

    Null texts count as empty, and ``learn`` null as false. Rows with null or repeated ids give a row each.
    Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    counted = texts.select("text", "learn").mapInArrow(_counted, "key long, n long")
    counts = _stored(counted.groupBy("key").agg(F.sum("n").alias("n")))
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    plain = F.log10((F.col("n") + 1) / F.lit(total + distinct + 1))
    values = _stored(words.select("key", "n", plain.alias("value")).union(_probabilities(grams)))

    common = _most_common(values.where("key < 0"), common_words).union(
        _most_common(values.where("key >= 0"), common_bytes)
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = _stored(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _scorer(common.toArrow()), f"doc_id {id_type}, row long, {_SCORED}"
        )
    )
    of_word = F.col("key") < 0
    rest = scored.select("row", F.explode("rest").alias("key")).join(values, "key").groupBy("row").agg(
        F.count_if(of_word & (F.col("n") > 0)).alias("more_known"),
        F.sum(F.when(of_word, F.col("value")).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(of_word, 0.0).otherwise(F.col("value"))).alias("more_score"),
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(total).alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
        "n_bytes",
    ).withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("n_bytes"))


def _probabilities(grams: DataFrame) -> DataFrame:
    """``key, n, value`` with the log10 probability of every byte after its context."""
    parts = F.lit(grams.count() // PART_SIZE + 1)
    part = lambda key, bits: F.pmod(F.xxhash64(F.shiftright(key, bits)), parts)
    grams = grams.withColumn("part", part("key", 8 * (DEPTH + 1 - _TOP)))
    nodes = grams.groupBy("part").applyInArrow(_summary, "node long, zeros double, ones double, likely double")
    # The top of the tree is bounded: two bytes of context, times 255 nodes for the bits of the next.
    top = nodes.withColumn("tree", F.lit(0)).groupBy("tree").applyInArrow(
        _top, "node long, so_far double, left double, shorter double"
    )
    top = top.withColumn("part", part("node", 8))
    return grams.groupBy("part").cogroup(top.groupBy("part")).applyInArrow(_priced, "key long, n long, value double")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as written to the shared folder; columnar files are much smaller than a checkpoint."""
    path = posixpath.join(checkpoint_dir(rows.sparkSession), "likelihood", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
