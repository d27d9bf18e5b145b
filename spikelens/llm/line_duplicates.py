"""Repeated lines: an exact set-similarity join of lines, of which the first stays.

The words of a line are ordered from rare to common. Two lines can only reach the similarity if
they share one of their first few words, at places and with sizes that leave room for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import slices
from spikelens.llm.words import count_hashes, mix, only_ids_in, word_hashes
from spikelens.workspace import materialise

#: Least Jaccard similarity of the words of two lines, and fewest different words of a line.
LEAST, MIN_WORDS = 0.8, 1

#: Bits of the hash by which words are counted.
COUNT_BITS = 22

#: Lines whose words are sorted at once, and the bits left for how often a word occurs and for its hash.
SORTED_LINES, OFTEN_BITS, WORD_BITS = 1 << 14, 8, 42

_LINE = pa.schema(
    [("doc", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("content", pa.int64()),
     ("bits", pa.int64()), ("bits2", pa.int64()), ("words", pa.list_(pa.int64()))]
)
_LINE_COLUMNS = "doc long, line int, size int, content long, bits long, bits2 long, words array<long>"
_FOUND_COLUMNS = "word long, doc long, line int, doc2 long, line2 int, gap int, more boolean"


def _ordered(words: np.ndarray, per_line: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different words of each line from rare to common, and how many each line has.

    A word is its hash below a grade of how often it occurs, so that words sort by rarity.
    """
    often = counts[words >> np.uint64(64 - COUNT_BITS)]
    # Eight grades for each doubling; words that occur once are grade 0.
    grade = np.minimum(np.log2(np.maximum(often, 1)) * 8, (1 << OFTEN_BITS) - 1).astype(np.uint64)
    keys = grade << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS)
    line_ends = np.cumsum(per_line)
    found, sizes = [], []
    for start in range(0, len(per_line), SORTED_LINES):
        here = per_line[start : start + SORTED_LINES]
        first = line_ends[start] - per_line[start]
        owner = np.repeat(np.arange(len(here), dtype=np.uint64), here) << np.uint64(OFTEN_BITS + WORD_BITS)
        order = np.sort(owner | keys[first : first + len(owner)])
        order = order[np.append(True, order[1:] != order[:-1])[: len(order)]]
        sizes.append(np.bincount((order >> np.uint64(OFTEN_BITS + WORD_BITS)).astype(np.int64), minlength=len(here)))
        found.append(order & np.uint64((1 << (OFTEN_BITS + WORD_BITS)) - 1))
    return np.concatenate(found), np.concatenate(sizes)


def _describe(counts: np.ndarray, least: float, min_words: int):
    """Lines with a digest and a parity bitmap (128 bits) of their words, and the words to find them by."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = [t.split("\n") for t in part["text"]]
            per_text = [len(x) for x in lines]
            docs = np.repeat(np.array(part["id"], np.int64), per_text)
            numbers = np.concatenate([np.arange(n) for n in per_text])
            words, sizes = _ordered(*word_hashes([line for x in lines for line in x]), counts)
            long = sizes >= min_words
            words, sizes = words[np.repeat(long, sizes)], sizes[long]
            if not len(sizes):
                continue
            starts = np.cumsum(sizes) - sizes
            spread = mix(words)
            content = np.add.reduceat(spread, starts).view(np.int64)
            flag, second = np.uint64(1) << (spread & np.uint64(63)), (spread & np.uint64(64)) > 0
            bits, bits2 = (
                pa.array(np.bitwise_xor.reduceat(np.where(half, flag, np.uint64(0)), starts).view(np.int64))
                for half in (~second, second)
            )
            prefix = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1
            place = np.arange(len(words)) - np.repeat(starts, sizes)
            # A word that occurs once leads to no other line; zero keeps its place.
            index = np.where(words >> np.uint64(WORD_BITS), words, np.uint64(0))
            index = index[place < np.repeat(prefix, sizes)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[long]), pa.array(numbers[long].astype(np.int32)), pa.array(sizes.astype(np.int32)),
                    pa.array(content), bits, bits2,
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(prefix)).astype(np.int32), pa.array(index)),
                ],
                schema=_LINE,
            )

    return describe


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``word`` as tables that hold all rows of each of their words."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        word = batch["word"].to_numpy()
        cut = int(np.searchsorted(word, word[-1]))
        if cut or (waiting and waiting[-1]["word"][-1].as_py() != word[-1]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _candidates(least: float, every: bool):
    """For each line earlier ones that pass all filters: the likeliest, or every one for lines marked ``open``.

    ``more`` tells whether more than one passed for the same word.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_words(batches):
            columns = {n: table[n].to_numpy() for n in table.column_names}
            order = np.lexsort((columns["line"], columns["doc"], columns["word"]))
            columns = {n: c[order] for n, c in columns.items()}
            word, doc, line = (columns[n] for n in ("word", "doc", "line"))
            bits = np.stack([columns["bits"], columns["bits2"]]).view(np.uint64)
            size, place = columns["extent"] >> 32, columns["extent"] & 0xFFFFFFFF
            best, distance, pairs = np.full(len(word), -1), np.full(len(word), 1 << 30), []
            passed = np.zeros(len(word), np.int64)
            ends = np.searchsorted(word, word, side="right")
            live, step = np.arange(len(word)), 1
            while True:
                live = live[live + step < ends[live]]
                if not len(live):
                    break
                a, b = live, live + step
                if every:
                    a, b = a[columns["open"][b]], b[columns["open"][b]]
                total = size[a] + size[b]
                shared = np.ceil(least / (1 + least) * total - 1e-9)
                apart = np.bitwise_count(bits[:, a] ^ bits[:, b]).sum(0, dtype=np.int64)
                ok = (np.minimum(size[a], size[b]) >= least * np.maximum(size[a], size[b]) - 1e-9) & (
                    np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b]) >= shared
                ) & (apart <= total - 2 * shared)
                a, b, apart = a[ok], b[ok], apart[ok]
                passed[b] += 1
                if every:
                    pairs.append(np.stack([a, b, apart]))
                else:
                    nearer = apart < distance[b]
                    best[b[nearer]], distance[b[nearer]] = a[nearer], apart[nearer]
                step += 1
            if not every:
                found = np.flatnonzero(best >= 0)
                pairs = [np.stack([best[found], found, distance[found]])]
            a, b, gap = np.concatenate(pairs, axis=1) if pairs else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_pydict(
                {"word": word[b], "doc": doc[b], "line": line[b], "doc2": doc[a], "line2": line[a], "gap": gap.astype(np.int32), "more": passed[b] > 1}
            )

    return candidates


def repeated_lines(
    docs: DataFrame, least: float = LEAST, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc, lines``: for each document with repeated lines, their numbers from 0.

    A line is repeated if an earlier one, by document id and then by place, has different words
    whose Jaccard similarity with its own is at least ``least``. Lines with fewer than
    ``min_words`` different words are never repeated; by default those are the blank ones. Words end
    at white space only, so a line written without spaces is one word. Null texts count as empty, and documents
    with a null id have no repeated lines. Rows with the same id count as one document.
    """
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    counts = count_hashes(texts.select("text"), lambda t: word_hashes(t)[0], COUNT_BITS)
    sets = materialise(
        texts.mapInArrow(_describe(counts, least, min_words), _LINE_COLUMNS)
        .groupBy("content", "size", "bits", "bits2")
        .agg(
            F.min(F.struct("doc", "line")).alias("first"),
            F.collect_list(F.struct("doc", "line")).alias("all"),
            F.first("words").alias("words"),
        )
        .select("first", "size", "bits", "bits2", "words", F.when(F.size("all") > 1, F.col("all")).alias("all"))
    )
    copies = sets.where("all IS NOT NULL").select("first", F.explode("all").alias("copy")).where("copy != first").select("copy.*")
    index = sets.select(
        "first.*", "bits", "bits2", F.shiftleft(F.col("size").cast("long"), 32).alias("size"), F.posexplode("words").alias("place", "word")
    ).where("word != 0").select("word", "doc", "line", "bits", "bits2", (F.col("size") + F.col("place")).alias("extent"))
    found = materialise(
        index.repartition("word").sortWithinPartitions("word")
        .mapInArrow(_candidates(least, False), _FOUND_COLUMNS)
        .groupBy("doc", "line").agg(
            F.min(F.struct("gap", "doc2", "line2")).alias("best"),
            F.collect_list(F.struct("word", "doc2", "line2", "more")).alias("all"),
        )
        # The words that lead to other candidates than the likeliest.
        .withColumn("all", F.filter("all", lambda x: x.more | (x.doc2 != F.col("best.doc2")) | (x.line2 != F.col("best.line2"))))
        .select("doc", "line", "best.doc2", "best.line2", F.col("all.word").alias("more"))
    )
    judged = _verified(texts, found, least)
    near = judged.where("similar").select("doc", "line")
    # Where the likeliest line is not similar after all, any other candidates get their turn, by the words that led to them.
    failed = judged.where("NOT similar AND size(more) > 0").select("doc", "line", F.col("more").alias("open"))
    if not failed.isEmpty():
        # Only lines of about their size can be similar: those in the same grade of sizes or the next.
        grade = F.floor(F.log(F.shiftright("extent", 32)) / (math.log(1 / least) + 0.01))
        key = lambda g: F.xxhash64("word", g).alias("key")
        spot = F.xxhash64("doc", "line").alias("spot")
        own = only_ids_in(index.select("*", spot), failed.select(spot), "spot", bits=24).join(failed, ["doc", "line"]).where("array_contains(open, word)")
        theirs = materialise(
            own.select("word", F.explode(F.sequence(grade - 1, grade + 1)).alias("grade")).select(key("grade")).distinct()
        )
        again = only_ids_in(index.select("*", key(grade)), theirs, "key", bits=24).join(failed, ["doc", "line"], "left").select(
            *index.columns, F.coalesce(F.array_contains("open", F.col("word")), F.lit(False)).alias("open")
        )
        every = again.repartition("word").sortWithinPartitions("word").mapInArrow(_candidates(least, True), _FOUND_COLUMNS)
        more = _verified(texts, materialise(every.select("doc", "line", "doc2", "line2", "more").dropDuplicates(["doc", "line", "doc2", "line2"])), least)
        near = near.union(more.where("similar").select("doc", "line"))
    return copies.union(near).groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def _verified(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """``pairs`` with whether the Jaccard similarity of their words reaches ``least``."""
    spot = F.xxhash64("doc", "line").alias("spot")
    needed = pairs.select(spot).union(pairs.select("doc2", "line2").toDF("doc", "line").select(spot))
    lines = texts.select(F.col("id").alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("line", "words"))
    lines = only_ids_in(lines.select("*", spot), needed, "spot", bits=24).drop("spot").dropDuplicates(["doc", "line"])
    words = lambda c: F.array_remove(F.array_distinct(F.split(c, r"[\x00-\x20]+")), "")
    return materialise(
        pairs.join(lines, ["doc", "line"])
        .join(lines.toDF("doc2", "line2", "words2"), ["doc2", "line2"])
        .select("doc", "line", "more", words("words").alias("a"), words("words2").alias("b"))
        .select("doc", "line", "more", F.size("a").alias("m"), F.size("b").alias("n"), F.size(F.array_intersect("a", "b")).alias("both"))
        .select("doc", "line", "more", (F.col("both") >= (F.col("m") + F.col("n") - F.col("both")) * least - 1e-9).alias("similar"))
    )


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The same rows and columns, without the lines that ``repeated_lines`` finds.

    Texts without repeated lines, empty texts and nulls stay as they are. A text that loses all its
    lines becomes empty. An empty table gives an empty result.
    """
    repeated = materialise(repeated_lines(docs, id_column=id_column, text_column=text_column, **options))
    others = [F.col(c) for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*others).alias("row"), F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    changed = only_ids_in(rows, repeated.select("doc"), "doc").join(repeated, "doc", "left")
    same = only_ids_in(rows, repeated.select("doc"), "doc", how="left_anti")
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return same.select("row", "text").union(changed.select("row", text)).select(
        *(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns)
    )
