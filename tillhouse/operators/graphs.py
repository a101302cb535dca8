"""Iterative graph algorithms built from joins and aggregations. Adjacency lists are never collected into a single row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize, replace_materialized

ITERATIONS_PER_CHECKPOINT = 5


def _get_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined_df = join_lookup(
        edges_df, _get_min_neighbours(edges_df, "low"), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df, "high"), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is the smallest node in its connected component.

    `input_edges_df` has two columns of node ids. This alternates large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014): the edge count never grows, and
    a chain of n nodes converges in about log n iterations.
    """
    endpoint_cols = input_edges_df.columns
    oriented_df = input_edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges_df = materialize(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = replace_materialized(edges_df, _small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def weighted_pagerank(
    input_edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, degree, strength, score) for undirected edges, each listed once as (node, node, weight).

    Scores are initialized uniformly. In each iteration, a node distributes its score in proportion to its edge weights.
    """
    bidirectional_expr = "stack(2, a, b, b, a) AS (node, neighbour)"
    edges_df = materialize(
        input_edges_df.toDF("a", "b", "weight").selectExpr(bidirectional_expr, "weight")
    )
    degree_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("strength")]
    nodes_df = edges_df.groupBy("node").agg(*degree_aggs)
    uniform_score = 1 / max(nodes_df.count(), 1)
    scores_df = checkpoint_df = nodes_df.withColumn("score", F.lit(uniform_score))
    updated_score = (
        (1 - damping) * uniform_score
        + damping * F.expr("sum(score * weight / strength)")
    ).alias("score")
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so degree and strength can be recomputed from incoming edges without an extra join.
        scores_df = (
            join_lookup(edges_df, scores_df, "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(*degree_aggs, updated_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = checkpoint_df = replace_materialized(checkpoint_df, scores_df)
    return scores_df
