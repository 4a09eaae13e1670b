"""Connected components of provider ids linked through shared matched places.

Links are built as stars, never as all pairs: every provider id of a place
is linked to the smallest id of that place, so a place with n ids gives n-1
edges. Components are then found by alternating large-star and small-star rounds,
each a few joins and aggregations over the edge list, checkpointed every
round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetier.session import cut_lineage


def place_links(ratings: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between ids sharing a non-NULL places_id."""
    pairs = (
        ratings.where(F.col("provider_id").isNotNull() & F.col("places_id").isNotNull())
        .select("places_id", "provider_id")
        .distinct()
    )
    hubs = pairs.groupBy("places_id").agg(F.min("provider_id").alias("hub"))
    star = (
        pairs.join(hubs, "places_id")
        .where(F.col("provider_id") != F.col("hub"))
        .select(F.col("provider_id").alias("src"), F.col("hub").alias("dst"))
    )
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.unionByName(flipped).where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m")).select(
        "src", F.least("src", "_m").alias("_m")
    )
    out = (
        edges.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    )
    return _undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("dst") < F.col("src"))
    smallest = smaller.groupBy("src").agg(F.min("dst").alias("_m"))
    out = smaller.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    out = out.unionByName(smallest.select("src", F.col("_m").alias("dst")))
    return _undirected(out)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until every component is a
    star around its smallest node. That is tested with one aggregation: the
    edges form stars exactly when every node with a smaller neighbour has no
    other neighbour (such a neighbour then has no smaller one itself, so it is
    the root). Each round is checkpointed so lineage stays short.
    """
    current = cut_lineage(_undirected(edges))
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        per_node = current.groupBy("src").agg(F.min("dst").alias("_m"), F.count(F.lit(1)).alias("_deg"))
        not_star = per_node.where((F.col("_m") < F.col("src")) & (F.col("_deg") > 1))
        if not_star.limit(1).count() == 0:
            return per_node.select(F.col("src").alias("node"), F.least("src", "_m").alias("label"))


def provider_match_clusters(ratings: DataFrame) -> DataFrame:
    """Provider ids in components of two or more ids: cluster_id (smallest id) and size."""
    labels = connected_components(place_links(ratings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("size") >= 2)
        .select(F.col("node").alias("provider_id"), F.col("label").alias("cluster_id"), "size")
    )
