"""Connected components of the full graph and of each user's ego network.

Both operate on ``(graph_id, user_a, user_b)`` edges, which may span any number of separate graphs.
Large graphs are contracted across the cluster by merging users into local leaders. Each pass
shrinks the graph by a constant factor, so even a long path takes a logarithmic number of passes.
Once its edge count is small enough, a graph is solved in a single task (Lacki, Mirrokni and
Wlodarczyk, 2018).
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kithgraph.functions.ids import ENTRY, PAIR, hash_bucket, ordered_pair
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.operators.triangles import Triangles, explode_triangle_edges
from kithgraph.settings import TASK_LINKS
from kithgraph.sources.scratch import Saved, materialize, materialize_with_stats

NODE = ["graph_id", "user_id"]


def _solve_components_locally(edges: DataFrame, num_buckets: int) -> DataFrame:
    """Return ``(graph_id, user_id, leader)`` for small graphs, batched into hash buckets."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            bucket_pdf[["graph_id", column]].set_axis(NODE, axis=1) for column in PAIR
        )
        nodes = endpoints.drop_duplicates()
        edge_index = (
            endpoints.groupby(NODE, sort=False).ngroup().to_numpy().reshape(2, -1)
        )
        root = np.arange(len(nodes))
        while (root[edge_index[0]] != root[edge_index[1]]).any():
            np.minimum.at(
                root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return nodes.assign(leader=nodes["user_id"].to_numpy()[root])

    grouped = edges.withColumn("group", hash_bucket(num_buckets, "graph_id")).groupBy(
        "group"
    )
    return grouped.applyInPandas(find_roots, "graph_id long, user_id long, leader long")


def _assign_local_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Assign each user a ``leader`` by hopping twice to the lowest-hash neighbor (or self)."""
    parent_expr = f"if(xxhash64({seed}, best) < xxhash64({seed}, user_id), best, user_id) AS choice"
    parents = (
        to_bidirectional_edges(edges)
        .groupBy(NODE)
        .agg(expr(f"min_by(friend_id, xxhash64({seed}, friend_id)) AS best"))
        .selectExpr(*NODE, parent_expr)
    )
    grandparents = parents.selectExpr(
        "graph_id", "user_id AS choice", "choice AS leader"
    )
    return hot_keys.join(parents, grandparents, ["graph_id", "choice"]).select(
        *NODE, "leader"
    )


def _contract(edges: DataFrame, depth: int) -> DataFrame:
    """Return ``(graph_id, user_id, leader)`` by contracting to local leaders and recursing."""
    hot_keys = HotKeys.find(edges, ["graph_id", "user_a"], ["graph_id", "user_b"])
    local_leaders = materialize(_assign_local_leaders(edges, hot_keys, seed=depth))
    contracted_edges = (
        hot_keys.join_both(edges, local_leaders, scope=["graph_id"])
        .where("leader_a != leader_b")
        .select("graph_id", *ordered_pair("leader_a", "leader_b"))
        .distinct()
    )
    contracted_leaders = _leaders(materialize_with_stats(contracted_edges), depth + 1)
    roots = contracted_leaders.selectExpr(
        "graph_id", "user_id AS leader", "leader AS top"
    )
    joined = skew_join(local_leaders, roots, ["graph_id", "leader"], "left")
    return joined.selectExpr(*NODE, "coalesce(top, leader) AS leader")


def _leaders(edges: Saved, depth: int = 0) -> DataFrame:
    """Return ``(graph_id, user_id, leader)`` with one leader per connected component."""
    spark = edges.rows.sparkSession
    max_task_edges = TASK_LINKS.get(spark)
    num_buckets = max(
        math.ceil(edges.count / max_task_edges), spark.sparkContext.defaultParallelism
    )
    if edges.count <= max_task_edges:
        return _solve_components_locally(edges.rows, num_buckets)
    large_graphs = materialize_with_stats(
        edges.rows.groupBy("graph_id").count().where(col("count") > max_task_edges)
    )
    if not large_graphs.count:
        return _solve_components_locally(edges.rows, num_buckets)
    hot_keys = HotKeys.find(edges.rows, "graph_id")
    small_graph_edges = hot_keys.join(
        edges.rows, large_graphs.lookup, "graph_id", "left_anti"
    )
    large_graph_edges = materialize(
        hot_keys.join(edges.rows, large_graphs.lookup, "graph_id", "left_semi")
    )
    return union_all(
        [
            _solve_components_locally(small_graph_edges, num_buckets),
            _contract(large_graph_edges, depth),
        ]
    )


def _label_components(members: DataFrame) -> DataFrame:
    """Replace ``leader`` with the component's smallest user id and its member count."""
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("user_id").alias("component_id"), count("*").alias("member_count")
    )
    return skew_join(members, components, "leader").drop("leader")


def find_components_from_edges(edges: DataFrame) -> DataFrame:
    """Return ``(user_id, component_id, member_count)``. Each user must be in only one graph."""
    return _label_components(_leaders(materialize_with_stats(edges)).drop("graph_id"))


def find_connected_components(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, component_id, member_count)`` for all users, labeled by min member id."""
    edges = materialize(
        graph.pairs.where("reciprocal").selectExpr("0L AS graph_id", *PAIR)
    )
    leaders = _contract(edges, depth=0)
    members = graph.users.join(leaders, "user_id", "left")
    return _label_components(
        members.selectExpr("user_id", "coalesce(leader, user_id) AS leader")
    )


def find_ego_components(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, circle_id, member_count, friendship_count)`` per ego network component.

    Each triangle edge belongs to the ego network of the opposite vertex.
    """
    triangle_edges = Triangles(graph).listed().select(explode_triangle_edges())
    ego_edges = materialize_with_stats(
        triangle_edges.withColumnRenamed("apex", "graph_id")
    )
    leaders = _leaders(ego_edges).selectExpr(
        "graph_id AS user_id", "user_id AS friend_id", "leader"
    )
    edge_markers = ego_edges.rows.selectExpr(
        "graph_id AS user_id", "user_a AS friend_id", "1 AS tie"
    )
    return (
        union_all([graph.friends, leaders, edge_markers])
        .groupBy(ENTRY)
        .agg(
            expr("coalesce(max(leader), friend_id) AS leader"),
            count("tie").alias("ties"),
        )
        .groupBy("user_id", "leader")
        .agg(
            F.min("friend_id").alias("circle_id"),
            count("*").alias("member_count"),
            F.sum("ties").alias("friendship_count"),
        )
        .drop("leader")
    )
