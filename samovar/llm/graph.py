"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.sources.files import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node that a link touches; component_id is its smallest reachable node.

    ``links`` has the long columns a and b.  Each round hangs every node's
    larger neighbours, and then its smaller ones, on the smallest of them,
    until all links lead straight to the smallest node.  The number of rounds grows with the
    logarithm of a component's size; only links and minima are shuffled, never a node's list of neighbours.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).union(
                edges.select("lo", "lo").distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.min("lo").alias("low"))
        large = both.join(lowest, "hi").where("lo > hi").select(
            F.col("lo").alias("hi"), F.least("hi", "low").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        met = large.join(lowest, "hi")
        edges = materialize(
            met.select(F.col("lo").alias("hi"), F.col("low").alias("lo")).where("hi <> lo")
            .union(met.select("hi", "low")).distinct())
