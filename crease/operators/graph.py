"""Connected components of an undirected graph given as an edge list of 64-bit node ids.

Alternating stars: a *large star* links every greater neighbour of a node to the smallest node it
knows, a *small star* links the node and its smaller neighbours to the smallest of them. Repeating
the two turns each component into one star around its smallest node in O(log^2 n) rounds, however
long its chains are and however they are numbered. A round never adds edges, so the work of each
round is bounded by the input. Each round is written to the shared folder, so a lost executor never
recomputes earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of each node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("lo"), F.least("m", "hi").alias("m"))
    return links.join(smallest, "lo").select("hi", F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(smallest, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return smallest.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return (node, component) where component is the smallest node id of the node's component.

    Edges with a NULL end are ignored. Isolated nodes appear only when given as a self-edge
    (src = dst). Rounds continue until a round changes nothing; there is no cap on their number.
    """
    given = written(edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
                    .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).distinct(), "components")
    links, before = given.filter("hi != lo"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))"), F.sum(F.col("lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = written(_small_star(_large_star(links)), "components")
    nodes = given.select(F.col("hi").alias("node")).unionByName(given.select(F.col("lo").alias("node"))).distinct()
    return (nodes.join(links.select(F.col("hi").alias("node"), "lo"), "node", "left")
            .select("node", F.coalesce("lo", "node").alias("component")))
