"""Connected components of a table of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.workspace import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked id: ``id, component``, the smallest id that links lead to.

    ``links`` has two bigint columns ``a, b`` without nulls; repeated links, both directions and
    links to oneself are fine. In turns, the neighbours of every id are hung on their smallest one,
    first the larger neighbours and then the smaller, until all hang on one root. Rounds grow with
    the logarithm of the number of ids. Each round is checkpointed, and nothing is collected.
    """
    edges = materialise(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.min("b").alias("root"))
        large = (
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "root").alias("b"))
        ).union(smallest.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        parents = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(parents, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        ).union(parents.select("a", F.col("root").alias("b"))).distinct()
        after = materialise(small)
        changed = after.exceptAll(edges).limit(1).count() or edges.exceptAll(after).limit(1).count()
        edges = after
        if not changed:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
