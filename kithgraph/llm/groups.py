"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from kithgraph.algorithms.components import find_components_from_edges
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import materialize


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find in place, keeping each component's smallest index as its root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over each node's connected component.

    Args:
        nodes: a materialized DataFrame with a unique 64-bit ``node`` id.
        edges: two columns of node ids.
    """
    graph_edges = edges.toDF("user_a", "user_b").withColumn(
        "graph_id", lit(0).cast("long")
    )
    components = find_components_from_edges(graph_edges).selectExpr(
        "user_id AS node", "component_id AS group"
    )
    members = materialize(nodes.select("node", column).join(components, "node"))
    min_by_component = members.groupBy("group").agg(F.min(column).alias("smallest"))
    min_by_node = skew_join(members.drop(column), min_by_component, "group").drop(
        "group"
    )
    joined = nodes.join(min_by_node, "node", "left")
    return joined.withColumn(column, coalesce("smallest", column)).drop("smallest")
