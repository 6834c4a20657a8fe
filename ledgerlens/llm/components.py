"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root, work_dir


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Like ``cut``, as a table: Spark knows its size then, and joins without moving the other side if it is small."""
    folder = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def linked(pairs: DataFrame, alike: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all pairs ``a`` < ``b`` that ``alike`` keeps, most of them without being asked about.

    Every node is first compared with its smallest partner only. In a group of near
    copies all then hang on the same one, and pairs whose ends do so are connected already.
    """
    first = saved(alike(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")), "links")
    left, right = (first.select(F.col("b").alias(x), F.col("a").alias(f"under_{x}")) for x in "ab")
    apart = F.coalesce("under_a", "a") != F.coalesce("under_b", "b")
    return first.union(alike(pairs.join(left, "a", "left").join(right, "b", "left").where(apart).select("a", "b")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Distributed union-find by alternating large-star and small-star steps: each
    round hangs nodes under the smallest neighbour known, until every component
    is a star around its smallest node. A node's neighbours are only ever
    reduced to their minimum and joined, never gathered, so a component may hold
    any share of the nodes. Edges with a null end and loops are ignored.

    Returns ``node`` and ``component``, one row per node.
    """
    u, v = F.col(a).cast("long"), F.col(b).cast("long")
    edges = cut(edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
                .where(u.isNotNull() & v.isNotNull() & (u != v)).distinct())
    known = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                            F.col("low").alias("v"))
        edges = cut(small.where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
