"""Connected components of a large link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.session import cut_lineage


def _to_least(links: DataFrame, keep_above: bool) -> DataFrame:
    """Link the neighbours of every node (``a``'s ``b``s) with the least of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.join(least, "a")
    if keep_above:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the least of each component.

    ``links`` has two long columns ``a`` and ``b``.  The component is the least node that
    can be reached.  Each step links every node's larger neighbours, then its smaller
    ones, with the least neighbour, until only stars are left; this takes a number of
    steps that grows with the logarithm of the longest chain.  Links with nulls and links
    of a node with itself say nothing and are ignored.  Every step is written to the shared
    checkpoint folder.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, keep_above=True).where("a <> b").distinct()
        links = cut_lineage(_to_least(large, keep_above=False).where("a <> b").distinct())
