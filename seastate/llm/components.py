"""Connected components of a graph that no single task could hold.

Every round maps each node to the node of its closed neighbourhood that comes
first in an order drawn anew, and replaces the ends of all links by these. A
constant share of the nodes is expected to vanish each round whatever the
graph looks like, long chains included, so rounds grow with the logarithm of
the nodes. Neighbours are only ever reduced to their first, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a``, ``b``, longs).

    ``component`` is one of the component's nodes, the same for all of them.
    Repeated links, links in both directions and loops do no harm; a link with
    a NULL end is ignored. Without links the result is empty.
    """
    both = links.select("a", "b").where("a <> b")
    both = cut_lineage(both.union(both.select("b", "a")).distinct())
    rounds = []
    while not both.isEmpty():
        place = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("at"), F.col(c).alias("node"))
        firsts = both.groupBy("a").agg(F.min(place("b")).alias("other")).select(
            "a", F.least(place("a"), "other")["node"].alias("first"))
        firsts = cut_lineage(firsts)
        rounds.append(firsts)
        both = cut_lineage(
            both.join(firsts.withColumnRenamed("first", "x"), "a")
            .join(firsts.select(F.col("a").alias("b"), F.col("first").alias("y")), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not rounds:
        return both.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("a").alias("first"), F.col("first").alias("last"))
        found = (rounds.pop().join(later, "first", "left")
                 .select("a", F.coalesce("last", "first").alias("first")))
    return found.select(F.col("a").alias("node"), F.col("first").alias("component"))
