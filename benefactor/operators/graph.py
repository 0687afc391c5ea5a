"""Connected components by alternating star contraction.

The large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), alternate until the edge set stops changing;
every component is then a star around its smallest node, after O(log^2 n)
rounds rather than one round per hop of the longest path.

Each step is a grouped ``min`` (combined before the shuffle, so a hub node is
one row per task) followed by a join back to the edges.  The minima are
written as a table first: both sides of the join are then plain shuffles,
which adaptive execution splits when one node holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefactor.sources.storage import Stages


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge set: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame, stages: Stages, tag: str) -> DataFrame:
    """Each node's larger neighbours are re-linked to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = stages.keep(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), tag)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame, stages: Stages, tag: str) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = stages.keep(edges.groupBy("hi").agg(F.min("lo").alias("m")), tag)
    rewired = (
        edges.join(smallest, "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return rewired.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def component_of_edges(edges: DataFrame, a: str, b: str, max_rounds: int = 100) -> DataFrame:
    """(``node``, ``component``) for every node on an edge between two different nodes.

    ``component`` is the smallest node reachable.  Raises if the edges have not
    settled after ``max_rounds`` rounds rather than return a partial answer.
    """
    stages = Stages(edges.sparkSession, "components")
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    )
    current = stages.keep(pairs.distinct(), "edges-0")
    before = _fingerprint(current)
    for i in range(1, max_rounds + 1):
        large = stages.keep(_large_star(current, stages, f"large-min-{i}"), f"large-{i}")
        following = stages.keep(_small_star(large, stages, f"small-min-{i}"), f"edges-{i}")
        after = _fingerprint(following)
        stages.drop(f"large-min-{i}", f"large-{i}", f"small-min-{i}", f"edges-{i - 1}")
        current = following
        if after == before:
            centres = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
            return current.select(
                F.col("hi").alias("node"), F.col("lo").alias("component")
            ).unionByName(centres.distinct())
        before = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def connected_components(
    edges: DataFrame, node: str, link: str, max_rounds: int = 100
) -> DataFrame:
    """(``node``, ``component``) where nodes are connected when they share a link.

    A link is an email address, a blocking key, and so on.  Each becomes a star
    from its smallest node to its other nodes, never all pairs.  Nodes
    without links do not appear; a node alone on its links is its own component.
    """
    stages = Stages(edges.sparkSession, "links")
    e = stages.keep(
        edges.select(F.col(node).alias("n"), F.col(link).alias("l"))
        .where(F.col("n").isNotNull() & F.col("l").isNotNull())
        .distinct(),
        "links",
    )
    # A link with one node connects nothing.
    centres = e.groupBy("l").agg(F.min("n").alias("m"), F.max("n").alias("last")).where("m < last")
    centres = stages.keep(centres.drop("last"), "centres")
    found = component_of_edges(e.join(centres, "l"), "n", "m", max_rounds)
    return (
        e.select("n")
        .distinct()
        .join(found, F.col("n") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    )


def clusters(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Nodes connected to others, with ``cluster_id`` (the smallest node) and ``cluster_size``."""
    stages = Stages(edges.sparkSession, "clusters")
    found = stages.keep(connected_components(edges, node, link), "components")
    # As a written table the sizes are a plain scan, so the join can split a very large cluster.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return found.join(stages.keep(sizes, "sizes"), "component").select(
        node, F.col("component").alias("cluster_id"), "cluster_size"
    )
