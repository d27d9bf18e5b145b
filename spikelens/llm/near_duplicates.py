"""Near-duplicate documents: consistent weighted sampling of word shingles, banded and verified.

A document is the weighted set of its five-word shingles: how often each occurs in it times how
rare it is in the whole table. Improved consistent weighted sampling draws shingles so that two
documents draw the same one with a chance equal to their weighted Jaccard similarity. Documents
that agree on a whole band of draws are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices
from spikelens.llm.components import connected_components
from spikelens.llm.words import count_hashes, mix, only_ids_in, shingle_hashes
from spikelens.workspace import materialise

#: Words in a shingle, and the least similarity of near duplicates.
SHINGLE, LEAST = 5, 0.8

#: How much more the rarest shingle weighs than the commonest at most. With more, a few changed words
#: would outweigh all that the copies of a large group share.
RARE_EXTRA = 0.1

#: Draws in a band, and bands: a pair at similarity 0.8 is missed with a chance of 0.0008.
DRAWS, BANDS = 3, 10

#: Bits of the hash by which documents with a shingle are counted.
COUNT_BITS = 20

#: Bits of the map that tells how far two documents differ at least, as 64-bit numbers.
MAP_WORDS = 16

#: Documents of a bucket that are compared with each other at once, and most shingles of them.
BLOCK, BLOCK_SHINGLES = 512, 500_000

_SIGNED = pa.schema([("id", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])
_VECTOR = pa.schema(
    [("id", pa.int64()), ("shingles", pa.binary()), ("weight", pa.float64()), ("bits", pa.list_(pa.int64()))]
)
_JUDGED = pa.schema([("id", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@lru_cache(maxsize=1)
def _draw_tables() -> tuple[np.ndarray, ...]:
    """For each draw, the random variables of a shingle by 16 bits of its hash."""
    random, shape = np.random.default_rng(11), (DRAWS * BANDS, 1 << 16)
    gamma = lambda: random.gamma(2, 1, shape).astype(np.float32)
    return gamma(), np.log(gamma()), random.random(shape, np.float32)


def rarity(counts: np.ndarray, documents: int) -> np.ndarray:
    """Weight of a shingle by the first bits of its hash, from 1 to ``1 + RARE_EXTRA``."""
    rare = np.log1p(documents / np.maximum(counts, 1)) / np.log1p(max(documents, 1))
    return (1 + RARE_EXTRA * rare).astype(np.float32)


def sorted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text in ascending order, repeats included, and how many each text has."""
    hashes, counts = shingle_hashes(texts, SHINGLE)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    return hashes[np.lexsort((hashes, np.repeat(np.arange(len(texts)), counts)))], counts


def signatures(texts: list[str], weights: np.ndarray) -> Iterator[tuple[bytes | None, np.ndarray | None]]:
    """For each text a digest of all its shingles, and a key for each band; None without words."""
    hashes, counts = sorted_shingles(texts)
    ends = np.cumsum(counts)
    # One entry for each distinct shingle of a text, with the number of its repeats.
    fresh = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    some = np.flatnonzero(counts)
    fresh[ends[some] - counts[some]] = True
    at = np.flatnonzero(fresh)
    distinct = hashes[at]
    own = np.searchsorted(at, ends[some] - counts[some])
    repeats = np.diff(at, append=len(hashes))
    weight = np.log(repeats * weights[distinct >> np.uint32(32 - COUNT_BITS)]).astype(np.float32)
    keys = np.zeros((len(some), BANDS), np.uint64)
    spread = mix(distinct.astype(np.uint64))
    sizes = np.diff(own, append=len(distinct))
    if len(some):
        for draw, (r, c, b) in enumerate(zip(*_draw_tables())):
            place = (spread * np.uint64(2 * draw + 0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
            r, b = r[place], b[place]
            level = np.floor(weight / r + b)
            cost = c[place] - r * (level - b + 1)
            best = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, own), sizes))
            best = best[np.searchsorted(best, own)]
            drawn = mix(spread[best] + level[best].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            band = draw // DRAWS
            keys[:, band] = mix(keys[:, band] + drawn + np.uint64(draw))
    found = dict(zip(some.tolist(), keys.view(np.int64)))
    data, start = hashes.tobytes(), 0
    for i, end in enumerate((ends * 4).tolist()):
        yield (hashlib.blake2b(data[start:end], digest_size=16).digest(), found[i]) if i in found else (None, None)
        start = end


def vectors_of(texts: list[str], weights: np.ndarray) -> Iterator[tuple[bytes, float, np.ndarray]]:
    """For each text its ascending shingles, their total weight and a parity bitmap of them.

    Each repeat of a shingle flips a bit of its own, so two bitmaps differ in no more bits than the
    texts differ in shingles.
    """
    hashes, counts = sorted_shingles(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    first = np.flatnonzero(fresh)
    repeat = np.arange(len(hashes)) - np.repeat(first, np.diff(first, append=len(hashes)))
    bit = mix(hashes.astype(np.uint64) << np.uint64(32) | repeat.astype(np.uint64)) % np.uint64(64 * MAP_WORDS)
    maps = np.zeros((len(texts), MAP_WORDS), np.uint64)
    np.bitwise_xor.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    total = np.bincount(owner, weights[hashes >> np.uint32(32 - COUNT_BITS)], len(texts))
    data, start = hashes.tobytes(), 0
    for end, weight, bits in zip((np.cumsum(counts) * 4).tolist(), total.tolist(), maps.view(np.int64)):
        yield data[start:end], weight, bits
        start = end


def weighted_jaccard(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Similarity of two ascending arrays of shingles with repeats."""
    both, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(inverse[: len(a)], minlength=len(both))
    y = np.bincount(inverse[len(a) :], minlength=len(both))
    weight = weights[both >> np.uint32(32 - COUNT_BITS)].astype(float)
    return float((np.minimum(x, y) * weight).sum() / (np.maximum(x, y) * weight).sum())


def common_weights(vectors: list[np.ndarray], weights: np.ndarray, width: int = 2048) -> np.ndarray:
    """Weight of the shingles that each two of ``vectors`` share, repeats included."""
    hashes = np.concatenate(vectors)
    owner = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
    repeat = np.arange(len(hashes)) - np.repeat(first, np.diff(first, append=len(hashes)))
    distinct, column, owners = np.unique(
        hashes.astype(np.uint64) << np.uint64(32) | repeat.astype(np.uint64), return_inverse=True, return_counts=True
    )
    # Shingles of one document only add nothing, so they get no column.
    shared = owners > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    weight = weights[(distinct[shared] >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(float)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(vectors), len(vectors)))
    for start in range(0, len(weight), width):
        here = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(vectors), min(width, len(weight) - start)))
        has[owner[here], column[here] - start] = 1
        common += has * weight[start : start + width] @ has.T
    return common


def joined_by_links(documents: pa.Table, weights: np.ndarray, least: float) -> pa.Table:
    """Links ``a, b`` that join what similar pairs among ``documents`` join, at most one for each document.

    Documents with the same ``group`` count as joined already.
    """
    ids, group, weight = (documents[c].to_numpy() for c in ("id", "group", "weight"))
    maps = documents["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), MAP_WORDS)
    differ = np.zeros((len(ids), len(ids)), np.int32)
    for bits in maps.T:
        differ += np.bitwise_count(bits[:, None] ^ bits)
    # A shingle weighs 1 at least, so documents differ by no less weight than bits.
    total = weight[:, None] + weight
    near = (differ * (1 + least) <= total * (1 - least) + 1e-6) & (group[:, None] != group)
    some = np.flatnonzero(near.any(axis=1))
    if len(some):
        vectors = [np.frombuffer(documents["shingles"][i].as_buffer(), "<u4") for i in some.tolist()]
        common, here = common_weights(vectors, weights), np.ix_(some, some)
        similarity = common / (total[here] - common)
        # Sums in another order may fall on the other side of the limit.
        for a, b in np.argwhere(near[here] & (np.abs(similarity - least) < 1e-9)):
            similarity[a, b] = weighted_jaccard(vectors[a], vectors[b], weights)
        near[here] &= similarity >= least
    near |= group[:, None] == group
    root = np.arange(len(ids))
    while True:
        lower = np.where(near, root, len(ids)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    new = group != group[root]
    return pa.table([ids[new], ids[root[new]]], schema=_LINK)


def _links(buckets: DataFrame, vectors: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Verified links ``a, b`` that join all near duplicates of every bucket (``bucket, id``).

    First every document of a bucket is compared with the smallest id in it, which joins groups of
    copies at one comparison each. Then only buckets whose documents still lie in different groups
    are compared in full. Large ones are dealt into blocks, and each two blocks meet in a group of
    their own, so that no task holds a whole bucket. Only the links that join groups leave it.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Shingles are read where they lie in the batch, one pair at a time.
            pairs = zip(batch.column("own"), batch.column("others"))
            near = [weighted_jaccard(*(np.frombuffer(x.as_buffer(), "<u4") for x in pair), weights) for pair in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("other"), pa.array(near, pa.float64())], schema=_JUDGED)

    def judged(pairs: DataFrame) -> DataFrame:
        return materialise(
            pairs.select("id", "other").distinct()
            .join(vectors.select("id", F.col("shingles").alias("own")), "id")
            .join(vectors.select(F.col("id").alias("other"), F.col("shingles").alias("others")), "other")
            .select("id", "other", "own", "others")
            .mapInArrow(judge, "id long, other long, similarity double")
        )

    near = lambda pairs: pairs.where(F.col("similarity") >= least).select(F.col("id").alias("a"), F.col("other").alias("b"))
    led = buckets.join(buckets.groupBy("bucket").agg(F.min("id").alias("other")), "bucket")
    to_first = judged(led.where("id != other"))
    groups = connected_components(near(to_first)).withColumnRenamed("component", "group")
    members = (
        buckets.join(groups, "id", "left")
        .select("bucket", "id", F.coalesce("group", "id").alias("group"))
    )
    mixed = members.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    apart = materialise(members.join(mixed.select("bucket"), "bucket").join(vectors, "id"))
    blocks = apart.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("weight") / BLOCK_SHINGLES)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != block) | (F.col("blocks") == 1))
    met = apart.join(blocks, "bucket").select("*", block.alias("block"), F.explode(others).alias("other"))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    rest = met.groupBy("bucket", low, high).applyInArrow(lambda d: joined_by_links(d, weights, least), "a long, b long")
    return near(to_first).union(rest)


def near_duplicates(
    docs: DataFrame, least: float = LEAST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, group_id, kept``.

    Documents are linked if the weighted Jaccard similarity of their shingles is at least
    ``least``; ``group_id`` is the smallest id that links lead to, and that document is kept.

    A text of fewer than five words is one shingle. Null, empty and blank texts are like no other
    and are kept, as are rows with a null id. Rows repeated with the same id get the same result.
    Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    counts = count_hashes(texts.select("text"), lambda t: shingle_hashes(t, SHINGLE)[0], COUNT_BITS)
    weights = rarity(counts, texts.count())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield batch_of([(i, *s) for i, s in zip(part["id"], signatures(part["text"], weights))], _SIGNED)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield batch_of([(i, *v) for i, v in zip(part["id"], vectors_of(part["text"], weights))], _VECTOR)

    signed = materialise(texts.mapInArrow(sign, "id long, content binary, bands array<long>"))
    # Documents with all shingles equal count once from here on.
    first = materialise(
        signed.where("id IS NOT NULL AND content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    )
    banded = first.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "id"
    )
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = materialise(banded.join(shared, "bucket"))
    ids = buckets.select("id").distinct()
    vectors = materialise(
        only_ids_in(texts, ids, "id").join(ids, "id").dropDuplicates(["id"]).mapInArrow(
            shingles, "id long, shingles binary, weight double, bits array<long>"
        )
    )
    groups = connected_components(_links(buckets, vectors, weights, least))
    return (
        signed.select("id", "content")
        .join(first.select("content", "first"), "content", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("component", "first", "id").alias("group_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")) | F.col("doc_id").isNull())
    )
