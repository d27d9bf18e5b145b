"""Near-duplicate vectors: sign hashing in several tables, exact cosines, components.

Vectors on the same side of some random hyperplanes share a bucket of a table, and only vectors of
one bucket are compared. A large bucket is split into blocks of bounded size, and every two blocks
of it meet in a task of their own, so no pair of a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of
from spikelens.llm.components import connected_components
from spikelens.workspace import materialise

#: With 10 signs and 20 tables, a pair at cosine 0.95 is missed with a chance of 0.0002.
SIGNS, TABLES = 10, 20

#: Vectors in one block of a bucket.
BLOCK = 2000

_LONG = pa.int64()
_HASHED = pa.schema([("id", _LONG), ("vector", pa.list_(pa.float64())), ("codes", pa.list_(pa.int16()))])
_MEMBER = pa.schema([*((n, _LONG) for n in ("bucket", "first", "second", "block")), *_HASHED])


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hashed(signs: int, tables: int, seed: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            by_size: dict[int, list] = {}
            for i, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
                if i is not None and vector and None not in vector:
                    by_size.setdefault(len(vector), []).append((i, vector))
            for size, rows in by_size.items():
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, signs * tables))
                values = np.array([v for _, v in rows], float)
                good = np.isfinite(values).all(axis=1) & values.any(axis=1)
                ids, values = np.array([i for i, _ in rows])[good], values[good]
                if len(ids):
                    bits = (unit_vectors(values) @ planes[size] > 0).reshape(len(ids), tables, signs)
                    codes = (bits @ (1 << np.arange(signs))).astype(np.int16)
                    yield batch_of(list(zip(ids.tolist(), values, codes)), _HASHED)

    return hashed


def _blocks(counts: dict[int, int], signs: int, block: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, vector, codes in zip(*(batch[n].to_pylist() for n in _HASHED.names)):
                for table, code in enumerate(codes):
                    bucket = table << signs | code
                    parts = -(-counts[bucket] // block)
                    # Fibonacci hashing spreads ids that follow a pattern.
                    own = (i * 0x9E3779B97F4A7C15 >> 20 & 0xFFFFFFFF) % parts
                    for other in range(parts):
                        rows.append((bucket, min(own, other), max(own, other), own, i, vector, codes))
                if len(rows) > 5000:
                    yield batch_of(rows, _MEMBER)
                    rows = []
            yield batch_of(rows, _MEMBER)

    return members


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give ``a[i]`` and ``b[i]`` the same root, for all i."""
    while (roots[a] != roots[b]).any():
        x, y = roots[a], roots[b]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _compare(least: float, signs: int):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Links that no earlier table has found, within a block or between two."""
        number, first, second = key[0].as_py() >> signs, key[1].as_py(), key[2].as_py()
        table = table.sort_by("id")
        ids, blocks = table["id"].to_numpy(), table["block"].to_numpy()
        vectors = table["vector"].to_pylist()
        codes = np.array(table["codes"].to_pylist(), np.int16)
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            left, right = (np.flatnonzero((blocks == n) & (sizes == size)) for n in (first, second))
            if not len(left) or not len(right):
                continue
            others = unit_vectors(np.array([vectors[i] for i in right]))
            for at in range(0, len(left), 250):
                part = left[at : at + 250]
                near = unit_vectors(np.array([vectors[i] for i in part])) @ others.T >= least
                a, b = np.nonzero(near)
                a, b = part[a], right[b]
                new = (a < b) if first == second else np.full(len(a), True)
                for earlier in range(number):
                    new &= codes[a, earlier] != codes[b, earlier]
                a, b = a[new], b[new]
                links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                _join_roots(roots, a, b)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[roots[linked]]})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    signs: int = SIGNS,
    tables: int = TABLES,
    block: int = BLOCK,
    seed: int = 1,
) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine in double precision is at least ``least_cosine``; pairs
    below it never are. ``component_id`` is the smallest id that links lead to, and the row with
    that id is the one kept.

    Null, empty and zero vectors, and those with null or non-finite components, link with nothing
    and are kept; so are rows with a null id. Vectors of different lengths are never linked. Ids
    must be unique: of rows repeated with one id the largest vector counts, and each row gets its
    result. Other columns are ignored, and an empty table gives an empty result.
    """
    ids = vectors.select(F.col(id_column).cast("long").alias("vec_id"))
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    hashed = materialise(
        given.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .mapInArrow(_hashed(signs, tables, seed), "id long, vector array<double>, codes array<smallint>")
    )
    # At most tables * 2^signs buckets, whatever the number of vectors.
    counts = {
        r["table"] << signs | r["code"]: r["n"]
        for r in hashed.select(F.posexplode("codes").alias("table", "code"))
        .groupBy("table", "code")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    found = materialise(
        hashed.mapInArrow(
            _blocks(counts, signs, block),
            "bucket long, first long, second long, block long, id long, vector array<double>, codes array<smallint>",
        )
        .groupBy("bucket", "first", "second")
        .applyInArrow(_compare(least_cosine, signs), "id long, links long, root long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (
        ids.join(links.join(components, "id").withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
