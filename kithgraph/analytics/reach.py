"""Exact two-hop (friends-of-friends) reach for each user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.operators.frames import sum_by_key, union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.lists import merge_lists
from kithgraph.operators.skew import skew_join
from kithgraph.operators.two_hop import TwoHop, busy_users
from kithgraph.settings import HUB_FRIENDS


def _hub_reach_terms(two_hop: TwoHop) -> DataFrame:
    """Return partial ``reached`` counts of users who share a pooled hub, by inclusion-exclusion."""
    signed_sum = expr(
        "sum(if(size(hubs) % 2 = 1, 1, -1) * (crowd_size - 1)) AS reached"
    )
    reach_per_pool = two_hop.crowds().groupBy("pool").agg(signed_sum)
    return skew_join(two_hop.pools, reach_per_pool, "pool").select("user_id", "reached")


def _non_hub_reach_terms(graph: FriendGraph, two_hop: TwoHop) -> DataFrame:
    """Return partial ``reached`` counts of users within two hops who share no pooled hub."""
    friends = two_hop.friends.rows.selectExpr("user_id", "members AS ends")
    one_hop = graph.hot.join(friends, two_hop.pools, "user_id", "left")
    endpoints = union_all([two_hop.walk(), one_hop])
    no_shared_hub_sql = (
        "filter(ends, other -> arrays_overlap(other.pool, pool) IS NOT TRUE)"
    )
    reachable = endpoints.selectExpr(
        "user_id",
        f"array_remove(if(pool IS NULL, ends, {no_shared_hub_sql}).id, user_id) AS friends",
    )
    return merge_lists(reachable, busy_users(endpoints)).selectExpr(
        "user_id", "size(friends) AS reached"
    )


def second_degree_counts(graph: FriendGraph) -> DataFrame:
    """Count each user's friends of friends, excluding direct friends.

    Returns ``(user_id, friend_count, second_degree_count)``.
    """
    two_hop = TwoHop(graph, HUB_FRIENDS.get(graph.spark))
    partial_counts = [
        graph.friend_counts,
        _hub_reach_terms(two_hop),
        _non_hub_reach_terms(graph, two_hop),
    ]
    return sum_by_key("user_id", partial_counts).selectExpr(
        "user_id", "friend_count", "reached - friend_count AS second_degree_count"
    )
