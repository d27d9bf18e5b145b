"""Words and word shingles of many texts as 64-bit hashes, and counts of them over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has. Words end at white space."""
    data = [t.encode() for t in texts]
    codes = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    inside = codes > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(codes, starts, ends)
    text_ends = np.cumsum([len(d) + 1 for d in data])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``codes`` (bytes) between ``starts`` and ``ends``."""
    # A stretch's hash is a polynomial of its bytes, taken from running sums over all of them.
    powers = np.cumprod(np.full(len(codes) + 1, _FACTOR))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * powers[:-1]))
    hashes = (sums[ends] - sums[starts]) * powers[len(codes) - starts]
    return mix(hashes * _inverse(len(codes)))


def _inverse(n: int) -> np.uint64:
    """What undoes multiplying by the n-th power, so that hashes do not depend on the slice."""
    return np.uint64(pow(int(_FACTOR), -n, 2**64))


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and how many each text has.

    A text with fewer words has one shingle of them all, and one without words has none.
    """
    words, counts = word_hashes(texts)
    many = np.maximum(counts - size + 1, np.minimum(counts, 1))
    first = np.cumsum(counts) - counts
    at = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
    left = np.repeat(np.minimum(counts, size), many)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        here = i < left
        hashes[here] = hashes[here] * _FACTOR + words[at[here] + i]
    return mix(hashes), many


_COUNTS = pa.schema([("part", pa.int32()), ("counts", pa.binary())])
_PART = 1 << 16


def count_hashes(texts: DataFrame, hashes: Callable[[list[str]], np.ndarray], bits: int) -> np.ndarray:
    """How often each hash occurs in all of ``texts`` (column ``text``), by its first ``bits`` bits.

    Hashes with equal first bits are counted together, so the result has a fixed size of
    ``4 << bits`` bytes whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for part in slices(batches):
            found = (hashes(part["text"]) >> np.uint64(64 - bits)).astype(np.int64)
            np.add.at(counts, found, np.uint32(1))
        for part in range(0, 1 << bits, _PART):
            yield batch_of([(part // _PART, counts[part : part + _PART].tobytes())], _COUNTS)

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<u4").astype(np.uint64) for c in parts["counts"].to_pylist())
        total = np.minimum(total, 2**32 - 1).astype("<u4").tobytes()
        return pa.table({"part": parts["part"][:1].cast(pa.int32()), "counts": pa.array([total], pa.binary())})

    columns = "part int, counts binary"
    parts = texts.mapInArrow(count, columns).groupBy("part").applyInArrow(add, columns).collect()
    out = np.zeros(1 << bits, np.uint32)
    for row in parts:
        out[row["part"] * _PART : (row["part"] + 1) * _PART] = np.frombuffer(row["counts"], "<u4")
    return out


def only_ids_in(rows: DataFrame, ids: DataFrame, column: str, bits: int = 22, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` may be among ``ids``; few others pass. With ``left_anti``, all the rest.

    The ids become a bitmap of ``2^bits`` bits, at most 64K rows, which is what gets broadcast. It
    spares a join from shuffling texts that have no partner.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << bits))
    bitmap = (
        ids.select(place(F.col(column)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("_bits"))
    )
    own = place(rows[column])
    return rows.join(
        F.broadcast(bitmap),
        (F.shiftright(own, 6) == F.col("_word"))
        & (F.col("_bits").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (own % 64).cast("int"))) != 0),
        how,
    )


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not among ``ids``; only the few that may be are shuffled."""
    ids = ids.select(column)
    return only_ids_in(rows, ids, column, how="left_anti").union(
        only_ids_in(rows, ids, column).join(ids, column, "left_anti").select(rows.columns)
    )
