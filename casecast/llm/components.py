"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from casecast.llm.tasks import join_aggregate, checkpoint_and_clean_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same orderable type. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until the graph is a star forest; the iteration count is
    roughly logarithmic in the longest path. To limit skew, high-degree nodes only go through
    aggregations and splittable joins.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = checkpoint_and_clean_shuffles(
        directed_edges.filter("node != root").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_and_clean_shuffles(
            _small_star(
                checkpoint_and_clean_shuffles(_large_star(directed_edges))
            ).distinct()
        )
    return directed_edges


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    return join_aggregate(edges, min_neighbours, join_key, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = _with_min_neighbour(edges, "root")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = _with_min_neighbour(edges, "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, leaf, hub)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("leaf") + F.max("hub")).alias("roles")
    )
    return not role_counts.filter("roles > 1").count()
