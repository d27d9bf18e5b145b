"""Passages that repeat a phrase over and over, found as runs of words with a small period."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Equal stretches of this many words lie a period apart everywhere in a run: with period q and n words,
#: n >= 2 * q + _STRETCH - 1 holds for every run that the two limits above allow.
_STRETCH = 5


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """``end, period`` of stretches said twice in a row, the second time ending with word ``end``.

    A suffix automaton of the words gives a tree in which the path from a beginning of the text to the
    root holds all endings of it. Word by word that path is recoloured with the place where its strings
    now ended last. It falls into segments that ended last at the same earlier place; if that place is
    no further back than the segment's longest string is long, the string repeats at once. Every
    stretch repeated at once is met this way, by its shortest period. Segments are kept as splay trees,
    as in link-cut trees, so that recolouring takes logarithmic time on average.
    """
    link, longest, ends = _suffix_tree(words)
    n = len(link)
    parent, left, right = link, [0] * n, [0] * n
    last = [-1] * n  # of the segment, kept at the root of its splay tree

    def rotate(x: int) -> None:
        p = parent[x]
        g = parent[p]
        if left[p] == x:
            b = left[p] = right[x]
            right[x] = p
        else:
            b = right[p] = left[x]
            left[x] = p
        if b:
            parent[b] = p
        parent[p], parent[x] = x, g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            else:
                last[x] = last[p]
        else:
            last[x] = last[p]

    def splay(x: int) -> None:
        while True:
            p = parent[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = parent[p]
            if g and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    for end, x in enumerate(ends):
        below = 0
        while x:
            splay(x)
            before = last[x]
            if before >= 0 and end - before <= longest[x]:
                yield end, end - before
            if right[x]:
                last[right[x]] = before
            right[x] = below
            below, x = x, parent[x]
        last[below] = end


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Parent and longest string of every state of the suffix automaton, and the state of each beginning.

    States count from 1, which is the root; 0 stands for none.
    """
    follow: list[dict[int, int]] = [{}, {}]
    link, longest, ends, state = [0, 0], [0, 0], [], 1
    for word in words:
        new, at = len(link), state
        follow.append({})
        link.append(1)
        longest.append(longest[state] + 1)
        while at and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at:
            target = follow[at][word]
            if longest[target] > longest[at] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                link.append(link[target])
                longest.append(longest[at] + 1)
                while at and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        ends.append(new)
        state = new
    return link, longest, ends


def _repeating(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a text, as ``from, to``, outside which no run can lie.

    All stretches of five words inside a run occur in it again. So a text is cut where a stretch
    occurs once only, and so are the parts, until nothing falls away.
    """
    left = [(0, len(ids))]
    while left:
        start, end = left.pop()
        if end - start < LEAST_WORDS:
            continue
        part = ids[start:end].astype(np.uint64)
        mixed = np.zeros(len(part) - _STRETCH + 1, np.uint64)
        for i in range(_STRETCH):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + part[i : i + len(mixed)]
        _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
        again = times[which] > 1
        if again.all():
            yield start, end
            continue
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).tolist()
        left += [(start + a, start + b + _STRETCH - 1) for a, b in zip(edges[::2], edges[1::2])]


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in a list of words, by start and then period.

    A run is a stretch whose words equal those ``period`` words before, for its smallest period; it
    has ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least and can't be extended.
    """
    numbers: dict = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    if len(numbers) == len(ids):
        return []
    found = set()
    for start, end in _repeating(np.array(ids)):
        part, known = ids[start:end], {}
        for at, period in squares(part):
            if at < known.get(period, 0):
                continue  # inside the run of this period that was found last
            first, after = at - 2 * period + 1, at + 1
            while first and part[first - 1] == part[first - 1 + period]:
                first -= 1
            while after < len(part) and part[after] == part[after - period]:
                after += 1
            known[period] = after
            if after - first >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((start + first, after - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()] if runs else words


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: ``doc_id, runs, collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run, and
    ``collapsed`` is the text's words joined by single blanks, with each run cut to its first period.
    Words end at ASCII white space and are compared as they stand. Each text is worked on whole by one
    task; nothing is shuffled.

    Null texts count as empty: no runs and an empty text. Rows with null or repeated ids give a row
    each. Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("doc_id"), ("runs", _RUNS), ("collapsed", pa.string())])
            for part in slices([batch]):
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    words = text.encode().split()  # of bytes, so only ASCII white space separates
                    runs = periodic_runs(words)
                    named = [dict(zip(("start", "length", "period"), run)) for run in runs]
                    rows.append((doc_id, named, b" ".join(without_repeats(words, runs)).decode()))
                yield batch_of(rows, schema)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    runs_type = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return texts.mapInArrow(find, f"doc_id {id_type}, runs {runs_type}, collapsed string")


def strongest_run(runs: str = "runs"):
    """The run with most periods, ties to the smallest start and then period; null without runs."""
    # Lengths and periods are multiplied crosswise, which is exact where a quotient is not.
    better = (
        "b.length * a.period > a.length * b.period or (b.length * a.period = a.length * b.period "
        "and (b.start < a.start or (b.start = a.start and b.period < a.period)))"
    )
    return F.expr(f"aggregate({runs}, get({runs}, 0), (a, b) -> if({better}, b, a))")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest one, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs).withColumn("best", strongest_run())
    every_run = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(every_run, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
