"""Graph algorithms implemented as iterative joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, skew_join
from ordermill.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its ``component``, the smallest reachable node ID.

    Component roots are omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al. (SoCC 2014), which never increase the edge count and shorten paths geometrically.
    """
    directed_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges.toDF("node", "component")


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct undirected edges ``(a, b, weight)``, starting from uniform scores.

    Returns ``node``, ``degree``, ``total_weight`` and ``score``. The scores sum to 1.
    """
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)", "weight")
    )
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total_weight")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contributions = scores.select(
            "node", (F.col("score") / F.col("total_weight")).alias("per_weight")
        )
        incoming_score = F.sum(F.col("per_weight") * F.col("weight"))
        scores = (
            skew_join(directed_edges, contributions, "node")
            .groupBy(F.col("neighbor").alias("node"))
            .agg(
                F.count("*").alias("degree"),
                F.sum("weight").alias("total_weight"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
    return scores


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbors, "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    return skew_join(edges, _find_min_neighbors(edges), "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    not_converged = F.max("points_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
