"""Connected components of a bipartite node-link graph.

Nodes are linked when they share a link value (a unit, a tax id, a name).
Each link first becomes a star, an edge from each of its nodes to the
smallest, so a link shared by a huge number of nodes costs one row per
node, never their pairs.  Then two steps alternate until the edges stop
changing: every node ties its larger neighbours to its smallest one, and
every node ties its smaller neighbours and itself to the smallest of them.
Both keep the components and pull them into stars around their smallest
node; even a long chain halves at each round, so rounds grow with the
logarithm of its length.

Every round's edges are written to ``work`` and read back, which computes
the round once and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame, work: str,
                         node: str = "node", link: str = "link") -> DataFrame:
    """``(node, label)`` for every node of ``nodes``: label is the smallest node of its component.

    ``nodes`` has column ``node`` (distinct); ``links`` has ``node`` and
    ``link``; pairs may repeat.  A node without links is its own component.
    """
    centre = links.groupBy(link).agg(F.min(node).alias("v"), F.max(node).alias("last")).where("v < last").drop("last")
    edges = links.join(centre, link).select(F.col(node).alias("u"), "v").where("u != v").distinct()
    before = None
    for i in count():
        edges.write.parquet(f"{work}/round-{i}")
        edges = spark.read.parquet(f"{work}/round-{i}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = _tie_smaller(_tie_larger(edges))
    found = edges.select(F.col("u").alias("__u"), F.col("v").alias("__v"))
    return (nodes.select(node).join(found, F.col(node) == F.col("__u"), "left")
            .select(node, F.coalesce("__v", node).alias("label")))


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, each tied to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, tied to the smallest of these; each edge leads to a smaller node."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    passed = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return passed.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
