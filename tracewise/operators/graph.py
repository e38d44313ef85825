"""Connected components of a graph held as DataFrames of vertices and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.sources.paths import discard, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return (
        both.join(lowest, "src").filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them; ``src`` > ``dst``."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = edges.join(lowest, "src").filter(F.col("dst") > F.col("_low")).select(
        F.col("dst").alias("src"), F.col("_low").alias("dst")
    )
    return moved.unionByName(lowest.select("src", F.col("_low").alias("dst"))).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """One row (``src``, ``dst``) per linked vertex but the smallest of its component, ``dst``.

    Star contraction: each round links vertices to the smallest vertex they
    can see, two hops at a time, so the rounds grow with the logarithm of a
    component's length, not with the length.  A round is two aggregations
    and joins; its edges are written once to the session's shared folder,
    which ends their lineage, and the round before is removed.  Only the
    edge count and a checksum reach the Spark driver.
    """
    links = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    links = materialize(links, "component-links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state[0] == 0 or state == seen:
            return links
        contracted = materialize(_small_star(_large_star(links)), "component-links")
        discard(links)
        links, seen = contracted, state


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``, is
    treated as undirected and names vertices only.  Vertices without edges
    are their own component.  See ``component_links`` for the method.
    """
    links = component_links(edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    return vertices.select("id").distinct().join(
        links.select(F.col("src").alias("id"), F.col("dst").alias("component")), "id", "left"
    ).select("id", F.coalesce("component", "id").alias("component"))
