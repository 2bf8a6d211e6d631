"""Connected components of a graph that is too large for one machine.

Alternates two rewrites of the edges until nothing changes: every node links
its larger neighbours to the smallest node it knows, then its smaller ones.
Each round at least halves the depth of the trees, so a chain of n nodes takes
about log2(n) rounds. Minima are combined before each shuffle and then joined
back, so no task ever holds all the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.workspace import shared_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Returns ``node`` and ``component``, without the smallest nodes themselves.
    Edges with a NULL end, loops and repeated edges have no effect.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        links = _to_smallest(_link_larger(links)).checkpoint()
    return links


def _state(links: DataFrame) -> tuple:
    """A count and a checksum that stay the same once the edges do."""
    mixed = F.xxhash64("node", "component").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select(F.col("node").alias("at"), F.col("component").alias("to")).union(
        links.select(F.col("component").alias("at"), F.col("node").alias("to"))
    )
    least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
    return both.where("to > at").join(least, "at").select(F.col("to").alias("node"), F.col("least").alias("component"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    links = links.distinct()
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    smaller = links.join(least, "node").where("component > least").select(F.col("component").alias("node"), "least")
    return smaller.union(least).distinct().withColumnRenamed("least", "component")
