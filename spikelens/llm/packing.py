"""Packing: cut tokenized documents into pieces and fill training windows closely.

Full windows are cut off each document; the remainders are packed by minimum bin slack. Only
their lengths matter, so the plan is made from how many there are of each length. Every task packs
what it reads, in large blocks that fill windows by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm import bytewise
from spikelens.llm.batches import slices

#: Tokens in a full window.
CAPACITY = 1024

#: Appended to each document.
END_ID = 0

#: Tokens that a task holds and packs together. Only the last few windows of a block are not full.
BLOCK_TOKENS = 1 << 23

#: Bits for the number of a window within its task.
WINDOW_BITS = 33

_COLUMNS = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def fill_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Windows that use up ``counts`` pieces of each length, as (repeats, {length: how many}).

    Each window starts with the longest piece left. A bitset of reachable sums then finds the
    pieces that come closest to the capacity, and walking the bitsets back gives how many of each
    length. The same filling repeats as often as the counts allow.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
    windows = []
    while left:
        first = next(iter(left))
        room = capacity - first
        within = (1 << (room + 1)) - 1
        sums, steps = 1, []
        for length, n in left.items():
            n = min(n - (length == first), room // length)
            batch = 1
            while n > 0 and not sums >> room & 1:
                batch = min(batch, n)
                steps.append((length, batch, sums))
                sums |= sums << (length * batch) & within
                n -= batch
                batch *= 2
            if sums >> room & 1:
                break
        total, taken = sums.bit_length() - 1, {first: 1}
        for length, batch, before in reversed(steps):
            if not before >> total & 1:
                total -= length * batch
                taken[length] = taken.get(length, 0) + batch
        repeats = min(left[length] // n for length, n in taken.items())
        windows.append((repeats, taken))
        for length, n in taken.items():
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
    return windows


def _places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and how many windows there are."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    used = np.cumsum(counts) - counts  # pieces in order of length, as far as they have a place
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows = 0
    for repeats, taken in fill_windows(dict(enumerate(counts.tolist())), capacity):
        at = 0
        for length, n in taken.items():
            here = slice(used[length], used[length] + repeats * n)
            window[here] = windows + np.repeat(np.arange(repeats), n)
            offset[here] = at + np.tile(np.arange(n) * length, repeats)
            used[length] += repeats * n
            at += length * n
        windows += repeats
    place = np.empty(len(lengths), np.int64)
    place[np.argsort(lengths, kind="stable")] = np.arange(len(lengths))
    return window[place], offset[place], windows


def _pack(tokenizer_path: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(block: list[tuple[list, list[bytes]]], first: int) -> Iterator[pa.RecordBatch]:
        """The pieces of a block of documents, in windows from ``first`` on; returns the next free one."""
        tokens = [np.array([len(ids) // 4 + 1 for ids in texts]) for _, texts in block]
        pieces = [-(-t // capacity) for t in tokens]
        start = [(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * capacity for n in pieces]
        length = [np.minimum(np.repeat(t, n) - s, capacity) for t, n, s in zip(tokens, pieces, start)]
        window, offset, windows = _places(np.concatenate(length), capacity)
        done = 0
        for (doc_ids, texts), t, n, s, size in zip(block, tokens, pieces, start, length):
            # The pieces lie one behind the other in the ids of all texts.
            ids = pa.array(np.frombuffer(b"".join(ids + end for ids in texts), "<i4"))
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), ids)
            doc_id = pa.array(doc_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(n)), n)))
            here = slice(done, done + len(size))
            done += len(size)
            plain = (np.repeat(t, n), first + window[here], offset[here])
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(s), pa.array(size), ids, *map(pa.array, plain)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
        return first + windows

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = bytewise.byte_bpe(tokenizer_path)
        first = TaskContext.get().partitionId() << WINDOW_BITS
        block, held = [], 0
        for part in slices(batches):
            texts = encoder.encode(part["text"])
            block.append((part["doc_id"], texts))
            held += sum(map(len, texts)) // 4 + len(texts)
            if held >= BLOCK_TOKENS:
                first = yield from packed(block, first)
                block, held = [], 0
        if block:
            yield from packed(block, first)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document, with its token ids, the window it lies in and where.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the ``length`` tokens
    ``ids`` from token ``start`` of the document lie from ``offset`` on in window ``sequence_id``.
    The ``ids`` of a window, ordered by ``offset``, are its training sequence. Windows are numbered within
    the task that fills them, above the task's own number. Nothing is shuffled.
    Every document is its tokens and then ``end_id``, so a null or empty text is one piece of
    length 1. Rows repeated with the same id are packed each. Other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return texts.mapInArrow(_pack(tokenizer_path, capacity, end_id), _COLUMNS)
