"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.sources.store import write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every other node of its component: (node, component).

    The smallest nodes themselves and nodes without edges are not listed.
    ``edges`` has two long columns, in any order of ends; loops and NULL ends count
    for nothing.  Each round hangs every node's larger neighbours, then its smaller
    ones, on the smallest node it sees.  Rounds grow with the logarithm of the graph,
    and each is a few joins over the edges, stored so that a lost executor costs one
    round at most.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    pairs, before = write_scratch(pairs.distinct()), None
    while (now := _fingerprint(pairs)) != before:
        pairs, before = write_scratch(_hang_smaller(_hang_larger(pairs)).distinct()), now
    return pairs.withColumnRenamed("near", "component")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    lowest = both.groupBy("node").agg(F.min("near").alias("low"))
    return (
        both.join(lowest, "node").where("near > node")
        .select(F.col("near").alias("node"), F.least("node", "low").alias("near"))
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("node").agg(F.min("near").alias("low"))
    rest = pairs.join(lowest, "node").where("near > low").select(F.col("near").alias("node"), "low")
    return rest.unionByName(lowest).withColumnRenamed("low", "near")
