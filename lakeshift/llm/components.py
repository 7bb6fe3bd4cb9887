"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged


def _lowest(links: DataFrame) -> DataFrame:
    """(node, low): the smallest of each node and its neighbours in ``links`` (node, other)."""
    return links.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours, then its smaller ones, at its smallest one.

    Both steps keep what is connected and shorten the way to a component's smallest node.
    ``links`` holds each link once, larger node first.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (both.join(_lowest(both), "node").where("other > node")
             .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
    lows = _lowest(large)
    return (large.join(lows, "node").where("other > low")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(lows.select("node", F.col("low").alias("other"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links``, whose two integer columns are the ends of
    each link; the component is its smallest id.

    Rounds run until nothing changes, their number growing with the logarithm of the longest
    path. Only a checksum of the links reaches the driver. Each round is written to the
    shared folder. Links with a null end or from a node to itself are ignored.
    """
    a, b = links.columns[:2]
    links = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, staged(_round(links), "links")
    roots = links.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
    return links.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(roots)
