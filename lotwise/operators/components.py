"""Connected components of a graph held as an edge table.

Alternates two rewrites of the edges until nothing changes: each node sends
its larger neighbours, then its smaller ones, to the smallest node it knows.
Both keep components intact and turn each into a star around its smallest
node.  The number of passes grows with the logarithm of the component's
size, so long chains settle quickly and no limit on passes is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import written


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``a`` and ``b`` name the columns of an edge's two ends, of one orderable
    type.  Direction, repeated edges and edges from a node to itself make no
    difference; edges with a NULL end are ignored.  Returns one row per node:
    ``node`` and ``component``.
    """
    own = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    # Written once, as finding the edges may be the larger part of the work.
    given = written(own.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    alone, current = given.where("u = v"), given.where("u <> v")
    before = None
    while before != (now := _fingerprint(current)):
        before = now
        current = written(_small_star(_large_star(current)), "edges")
    stars = current.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), "v"))).alias("e"))
    # A node that only has an edge to itself is its own component.
    return (
        stars.select("e.*")
        .unionByName(alone)
        .groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("component"))
    )


def _larger_to_smaller(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.select(
        F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    ).select("e.*")
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    pairs = F.array(
        F.struct(F.col("u").alias("u"), F.col("low").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
    )
    return _larger_to_smaller(edges.join(lowest, "u").select(F.explode(pairs).alias("e")).select("e.*"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: row count and a combined hash."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first())
