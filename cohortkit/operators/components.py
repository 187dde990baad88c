"""Connected components of a graph that is too large for one machine.

Each round points every vertex and its neighbours at the smallest vertex among
them: first for the neighbours that are larger (large star), then for those
that are smaller (small star). The graph turns into stars around the smallest
vertex of each component within a number of rounds that grows with the
logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One half round over edges (a, b) with a > b.

    The smallest neighbour comes from an aggregate, which combines rows before
    the shuffle, and goes back to the edges by a join, which can split a vertex
    with very many of them.
    """
    reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    directed = edges.unionByName(reverse) if larger else edges
    least = directed.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("center"), F.least("a", "low").alias("least"))
    joined = directed.join(least, F.col("a") == F.col("center"))
    if larger:
        pairs = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = joined.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = pairs.unionByName(least.select(F.col("center").alias("a"), F.col("least").alias("b")))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`vertex` and `component`, the smallest vertex it can reach, for every linked vertex.

    `links` has the columns a and b, of any type that sorts; direction, repeats
    and links of a vertex to itself do not matter. Every round is written to
    the shared work folder, so lineage stays short.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
