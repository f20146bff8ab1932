"""Adjacency list cleaning: merges each user's raw rows into sorted arrays of distinct ids.

A *source* is a table of ``(user_id, friends)`` adjacency lists or ``(user_id, friend_id)`` edges. In
either schema a user may have any number of rows, and ids may be duplicated or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    sort_array,
)

from kithgraph.functions.arrays import split_where
from kithgraph.functions.ids import ENTRY, hash_bucket
from kithgraph.operators.frames import union_all
from kithgraph.operators.skew import HotKeys


def _has_friends_array(source: DataFrame) -> bool:
    return "friends" in source.columns


def normalize_source(source: DataFrame) -> DataFrame:
    """Select the two source columns, cast ids to long and drop rows with a null ``user_id``."""
    if _has_friends_array(source):
        friends_expr = "CAST(friends AS array<long>) AS friends"
    else:
        friends_expr = "CAST(friend_id AS long) AS friend_id"
    return source.selectExpr("CAST(user_id AS long) AS user_id", friends_expr).filter(
        "user_id IS NOT NULL"
    )


def to_edges(source: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id)`` edges, with a null ``friend_id`` for rows without friends."""
    if _has_friends_array(source):
        return source.selectExpr("user_id", "explode_outer(friends) AS friend_id")
    return source.select(ENTRY)


def remove_self_loops(source: DataFrame) -> DataFrame:
    """Remove edges from a user to themselves."""
    if _has_friends_array(source):
        return source.withColumn("friends", expr("array_remove(friends, user_id)"))
    return source.filter("user_id != friend_id")


def _collect_distinct_ids(source: DataFrame) -> Column:
    """Return an aggregate expression that collects a group's distinct non-null friend ids."""
    if _has_friends_array(source):
        return expr("array_except(flatten(collect_set(friends)), array(NULL))")
    return collect_set("friend_id")


def _add_salt(source: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a ``salt`` that spreads a hot key's friend ids across buckets, keeping duplicates together."""
    if not hot_keys:
        return source
    friend_id = col("friend_id")
    if _has_friends_array(source):
        source = source.withColumn(
            "friends", split_where("friends", hot_keys.holds("user_id"))
        )
        friend_id = get("friends", 0)
    return source.withColumn(
        "salt", hash_bucket(hot_keys.salts_of("user_id"), friend_id)
    )


def _aggregate_lists(
    df: DataFrame, ids_agg: Column, hot_keys: HotKeys, scattered: bool = False
) -> DataFrame:
    """Aggregate rows into sorted adjacency lists.

    Set ``scattered`` to skip map-side aggregation when a user's rows rarely share a partition.
    """
    group_keys = ["user_id", "salt"] if hot_keys else ["user_id"]
    if scattered:
        df = df.repartition(*group_keys)
    return df.groupBy(group_keys).agg(sort_array(ids_agg).alias("friends")).drop("salt")


def merge_lists(source: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Merge into one ``(user_id, friends)`` row per user, or several disjoint lists for a hot key."""
    return _aggregate_lists(
        _add_salt(source, hot_keys), _collect_distinct_ids(source), hot_keys
    )


def collect_lists(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build lists from distinct edges not clustered by user, more cheaply than :func:`merge_lists`."""
    return _aggregate_lists(
        _add_salt(edges, hot_keys), collect_list("friend_id"), hot_keys, scattered=True
    )


def apply_list_edits(
    edges: DataFrame, edits: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build lists like :func:`merge_lists`, adding or removing edges per ``is_present`` in ``edits``.

    Edges are shuffled once, as lists; joining them directly to the edits would shuffle a row per edge.
    """
    group_keys = ["user_id", "salt"] if hot_keys else ["user_id"]
    existing_lists = (
        _add_salt(edges, hot_keys)
        .groupBy(group_keys)
        .agg(collect_list("friend_id").alias("before"))
    )
    grouped_edits = (
        _add_salt(edits, hot_keys)
        .repartition(*group_keys)
        .groupBy(group_keys)
        .agg(
            expr("collect_list(friend_id) FILTER (WHERE is_present) AS added"),
            expr("collect_list(friend_id) FILTER (WHERE NOT is_present) AS removed"),
        )
    )
    retained_expr = (
        "array_except(coalesce(before, array()), coalesce(removed, array()))"
    )
    friends_expr = (
        f"sort_array(array_union({retained_expr}, coalesce(added, array()))) AS friends"
    )
    return existing_lists.join(grouped_edits, group_keys, "full").selectExpr(
        "user_id", friends_expr
    )


def merge_reciprocal_lists(source: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build lists like :func:`merge_lists`, keeping only reciprocal edges and dropping self-loops.

    A single shuffle co-locates each user's outgoing and incoming edges.
    """
    edges = to_edges(source).filter("user_id != friend_id")
    reversed_edges = edges.selectExpr("friend_id AS user_id", "user_id AS friend_id")
    incoming_edges = _add_salt(reversed_edges, hot_keys).withColumnRenamed(
        "friend_id", "lister_id"
    )
    combined_df = hot_keys.without_copies(
        union_all([_add_salt(source, hot_keys), incoming_edges]), "user_id"
    )
    reciprocal_ids = array_intersect(
        collect_list("lister_id"), _collect_distinct_ids(source)
    )
    return _aggregate_lists(combined_df, reciprocal_ids, hot_keys, scattered=True)


def pack_lists(source: DataFrame, split_long_lists: bool = False) -> DataFrame:
    """Build a ``(user_id, friends)`` table for storage, with distinct ids in ascending order.

    Each user gets one row, unless ``split_long_lists`` is set, which splits lists too long for one
    task across several rows. Every reader in this library accepts both forms.
    """
    hot_keys = HotKeys.find(to_edges(source), "user_id")
    merged_lists = merge_lists(source, hot_keys)
    if split_long_lists or not hot_keys:
        return merged_lists
    # Ids are already deduplicated, so the task merging a hot key's list reads no more than it outputs.
    friends_agg = expr("sort_array(flatten(collect_list(friends))) AS friends")
    return merged_lists.groupBy("user_id").agg(friends_agg)
