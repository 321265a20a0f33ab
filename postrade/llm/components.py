"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.stages import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a``, ``b``); the component is
    its smallest node. A link from a node to itself keeps that node in the result; links
    with a null end are ignored.

    Every round points each node's neighbours at the smallest node it sees, first for
    larger neighbours, then for smaller ones, until each component is a star. The number
    of rounds grows with the logarithm of the longest path.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "links"), None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        below = pairs.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(below.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
