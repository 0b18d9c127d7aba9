"""Distributed connected components over integer ids, without broadcasts or collecting to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tickertalk.llm.tables import reduce_partitions, skew_safe_join, checkpoint_narrow


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest id in its component.

    Large-star and small-star steps alternate until the edges form a star forest, which takes a polylogarithmic
    number of steps (Kiveris et al. 2014, "Connected components in MapReduce and beyond").
    """
    edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).filter("node != root")
    while True:
        edges = checkpoint_narrow(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        min_neighbors = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star_edges = skew_safe_join(
            edges, min_neighbors, "root", "left"
        ).selectExpr("node", "coalesce(lowest, root) AS root")
        min_neighbors = large_star_edges.groupBy("node").agg(
            F.min("root").alias("lowest")
        )
        edges = skew_safe_join(large_star_edges, min_neighbors, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` points to exactly one root and is not itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    ).groupBy("id")
    node_status = endpoints.agg(
        expr("bool_or(points) AND count(*) > 1").alias("unsettled")
    )
    return reduce_partitions(node_status.filter("unsettled")).count() == 0


def with_component_id(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add `component_id`: the root of the id in column `key`, or that id itself if it has none."""
    joined = df.join(roots.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component_id", coalesce("root", key)).drop("root")


def merge_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components containing `members` in place, within one task, keeping the smallest label."""
    member_labels = np.unique(labels[members])
    if len(member_labels) > 1:
        labels[np.isin(labels, member_labels)] = member_labels[0]
