"""Spelling variants: words one letter apart, and the common form that a rare one stands for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.workspace import materialise

#: Words that are compared: this long at least, and found this often at least.
LEAST_LETTERS, LEAST_COUNT = 7, 2

#: A near word this many times as frequent is the form that a word stands for.
MORE_FREQUENT = 10

#: Symbols that letters are reduced to, by their code point.
SYMBOLS = 8

#: Bits of the fixed-size map of reduced words. A fuller map only lets more candidates pass.
MAP_BITS = 26

_LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FACTOR = 0x9E3779B97F4A7C15
#: Letters of reduced words worked on at once.
_SLICE = 1 << 20


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n`` of all long words: unbroken letters, A to Z in lower case, with their number of uses."""
    long_words = F.regexp_extract_all(text_column, F.lit(f"{_LETTERS}{{{LEAST_LETTERS},}}"), F.lit(0))
    words = docs.select(F.explode(long_words).alias("word"))
    return words.groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.count("*").alias("n"))


def _reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of equal length in ``words``, and their letters as symbols from 1, row by row."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        size = int(lengths[same[0]])
        rows = max(1, _SLICE // size)
        for at in range(0, len(same), rows):
            some = same[at : at + rows]
            codes = np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), "<u4")
            yield some, (codes % SYMBOLS + 1).astype(np.uint64).reshape(-1, size)


def _keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers by position, and the hash of every beginning of each reduced word, the empty one first."""
    powers = np.cumprod(np.full(symbols.shape[1] + 2, _FACTOR, np.uint64))
    sums = np.cumsum(symbols * powers[: symbols.shape[1]], axis=1)
    return powers, np.concatenate([np.zeros((len(symbols), 1), np.uint64), sums], axis=1)


def _neighbours(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each reduced word and of all strings one edit away from it, every string once.

    One array has a row for each word; entries that would repeat a string are 0.
    """
    size = symbols.shape[1]
    powers, begins = _keys(symbols)
    whole, here = begins[:, -1:], powers[:size]
    rest = whole - begins  # hashes of the endings, in place
    back = np.uint64(pow(_FACTOR, -1, 2**64))
    zero = np.uint64(0)
    yield whole
    # Of equal letters in a row only the first is deleted, and a letter is only put before a different one
    # or at the end, since the other places give the same strings.
    first = np.concatenate([np.ones((len(symbols), 1), bool), symbols[:, 1:] != symbols[:, :-1]], axis=1)
    yield np.where(first, begins[:, :-1] + rest[:, 1:] * back, zero)
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        yield np.where(other, whole + (symbol - symbols) * here, zero)
        put = begins + symbol * powers[: size + 1] + rest * np.uint64(_FACTOR)
        put[:, :-1][~other] = zero
        yield put


def _place(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - MAP_BITS)


def _own_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        keys = np.zeros(len(words), np.uint64)
        for some, symbols in _reduced(words):
            keys[some] = _keys(symbols)[1][:, -1]
        arrays = [pa.array(keys.view(np.int64)), pa.array(_place(keys).view(np.int64)), batch.column("word")]
        yield pa.RecordBatch.from_arrays([*arrays, batch.column("n")], ["key", "place", "other", "other_n"])


def _map_of(keys: DataFrame) -> np.ndarray:
    """A bit for each place that a key of the table has, as bytes; its size doesn't depend on the table."""
    words = keys.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    )
    filled = np.zeros(1 << (MAP_BITS - 6), "<i8")
    rows = words.toArrow()
    filled[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return filled.view(np.uint8)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for all pairs of words one letter apart, in both directions.

    ``words`` has distinct ``word`` and ``n``. Letters are reduced to a few symbols. Every word makes
    all strings that one edit turns its reduced form into, and meets the words reduced to one of them.
    The letters themselves decide. Strings that no word is reduced to are left out at once, by a map of
    fixed size, so few of them are shuffled.
    """
    keys = materialise(words.select("word", "n").mapInArrow(_own_keys, "key long, place long, other string, other_n long"))
    filled = _map_of(keys)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("word")
            for some, symbols in _reduced(column.to_pylist()):
                for strings in _neighbours(symbols):
                    place = _place(strings)
                    taken = (filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                    row, at = np.nonzero(taken.astype(bool) & (strings != 0))
                    found = pa.array(strings[row, at].view(np.int64))
                    yield pa.RecordBatch.from_arrays([found, column.take(pa.array(some[row]))], ["key", "word"])

    candidates = words.select("word").mapInArrow(meet, "key long, word string")
    return candidates.join(keys, "key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: where following forms ends.

    Every step leads to a word ``MORE_FREQUENT`` times as frequent, so chains are short, and each turn
    halves them.
    """
    steps = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialise(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per word of the texts: ``word, n, n_near, form, form_n, root``.

    Words are unbroken letters (A to Z and the accented ones of Latin-1), with A to Z in lower case, of
    ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` uses at least. Words are near if one inserted, deleted
    or replaced letter tells them apart. ``form`` is the most frequent near word, ties to the smallest,
    if it is ``MORE_FREQUENT`` times as frequent; else null. ``root`` is where following forms leads.

    Null and empty texts have no words. Repeated rows count each time. Other columns are ignored. An
    empty table gives an empty result.
    """
    words = materialise(count_words(docs, text_column).where(F.col("n") >= LEAST_COUNT))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    stands_for = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    rows = materialise(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(stands_for, F.col("best.other")).alias("form"),
            F.when(stands_for, -F.col("best.less")).alias("form_n"),
        )
    )
    return rows.join(_roots(rows.where("form IS NOT NULL")), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
