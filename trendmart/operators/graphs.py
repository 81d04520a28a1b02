"""Connected components and PageRank using joins and aggregations. High-degree nodes are salted to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import with_shuffle_join_hint, estimate_size_bytes
from trendmart.operators.skew import HotKeys
from trendmart.runtime import pin, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes
    converges in about log n iterations.
    """
    endpoints = [F.col(name) for name in edges.columns]
    links = edges.select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("root"),
        F.lit(True).alias("moved"),
    )
    while True:
        deduplicated = (
            links.filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        links, metrics = materialize_with_metrics(
            deduplicated, links=F.count("*"), moved=F.count_if("moved")
        )
        links = links.drop("moved")
        if not metrics["moved"]:
            return links
        hot_roots, hot_nodes = (
            HotKeys.find(links, [key], at_most=metrics["links"])
            for key in ("root", "node")
        )
        links = _small_star(_large_star(links, hot_roots), hot_nodes)


def weighted_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank and return ``node``, ``neighbours`` and ``score``.

    ``edges`` must hold distinct undirected edges, each with two endpoints and a positive weight. All iterations
    form a single query plan that reuses the edge shuffle, so only the scores are reshuffled.
    """
    edges = pin(edges.toDF("node", "peer", "weight"))
    links = edges.union(edges.select("peer", "node", "weight"))
    degree_aggs = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    nodes, metrics = materialize_with_metrics(
        links.groupBy("node").agg(*degree_aggs),
        nodes=F.count("*"),
        size=estimate_size_bytes(links.drop("peer").schema),
        most_neighbours=F.zeroifnull(F.max("neighbours")),
    )
    hot_nodes = HotKeys.find(links, ["node"], at_most=metrics["most_neighbours"])
    uniform_score = 1 / max(metrics["nodes"], 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for _ in range(iterations):
        contribs = scores.select(
            "node", (F.col("score") / F.col("strength")).alias("offer")
        )
        incoming_score = F.sum(F.col("offer") * F.col("weight"))
        scores = (
            hot_nodes.join(
                links,
                with_shuffle_join_hint(contribs, metrics["size"]),
                spread_by=["peer"],
                how="inner",
            )
            .groupBy(F.col("peer").alias("node"))
            .agg(
                *degree_aggs,
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
    return scores.drop("strength")


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame, hot_roots: HotKeys) -> DataFrame:
    """Repoint each link to the smallest root of its current root, if there is one."""
    next_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return hot_roots.join(links, next_roots, spread_by=["node"], how="left").select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Keep each node's link to its smallest root, and link its other roots to that one."""
    is_other_root = F.col("root") != F.col("smallest")
    return hot_nodes.join(
        links, _min_root_per_node(links), spread_by=["root"], how="inner"
    ).select(
        F.when(is_other_root, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        (F.col("moved") | is_other_root).alias("moved"),
    )
