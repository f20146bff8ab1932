"""Pairwise closeness metrics based on mutual friends and graph distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, struct

from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.functions.numbers import ratio_or_zero
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.overlap import overlaps, with_list_lengths
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.sources.scratch import materialize, materialize_if_large


def rank_closest_friends(graph: FriendGraph, k: int = 3) -> DataFrame:
    """Return ``(user_id, place, friend_id, mutual_count)``: top ``k`` friends by mutual count."""
    edges = to_bidirectional_edges(MutualFriends.of_friends(graph).counts())
    top_friends = top_per_group(
        edges, ["user_id"], [desc("mutual_count"), "friend_id"], k
    )
    return top_friends.select("user_id", "place", "friend_id", "mutual_count")


def rank_unreciprocated_links(graph: FriendGraph, k: int = 3) -> DataFrame:
    """Return ``(user_id, place, lister_id, mutual_count)`` recommending users to add back.

    Keeps each user's top ``k`` unreciprocated incoming links, ranked by friend list overlap.
    """
    unreciprocated = graph.pairs.filter("a_lists_b != b_lists_a").select(
        *PAIR, "a_lists_b"
    )
    mutual_counts = overlaps(graph.lists, unreciprocated, graph.hot).counts()
    candidates = mutual_counts.selectExpr(
        "if(a_lists_b, user_b, user_a) AS user_id",
        "if(a_lists_b, user_a, user_b) AS lister_id",
        "mutual_count",
    )
    top_candidates = top_per_group(
        candidates, ["user_id"], [desc("mutual_count"), "lister_id"], k
    )
    return top_candidates.select("user_id", "place", "lister_id", "mutual_count")


def _enrich_pairs(graph: FriendGraph, pairs: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the pairs with ``are_friends`` and both friend list lengths, plus their hot keys."""
    pairs = materialize_if_large(pairs)
    hot_keys = HotKeys.find(pairs, *PAIR)
    friendships = graph.friendships.withColumn("are_friends", lit(True))
    flagged_pairs = pairs.join(friendships, PAIR, "left").fillna({"are_friends": False})
    return with_list_lengths(graph.friend_sets, flagged_pairs, hot_keys), hot_keys


def similarity_scores(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Add ``are_friends``, ``mutual_count``, ``jaccard`` and ``adamic_adar`` to distinct pairs.

    The users need not be linked or even exist in the graph; ``user_a`` must be the smaller id.
    """
    friend_sets = graph.friend_sets
    enriched, hot_keys = _enrich_pairs(graph, pairs)
    enriched = enriched.withColumn("both_counts", expr("length_a + length_b"))
    mutual_count = count("friend_id")
    # A mutual friend has at least two friends, so the logarithm is positive.
    return (
        overlaps(friend_sets, enriched, hot_keys)
        .ids_outer(friend_sets.length_lookup("friend_count"))
        .groupBy(*PAIR, "are_friends")
        .agg(
            mutual_count.alias("mutual_count"),
            ratio_or_zero(mutual_count, F.max("both_counts") - mutual_count).alias(
                "jaccard"
            ),
            expr("coalesce(sum(1 / ln(friend_count)), 0) AS adamic_adar"),
        )
    )


def find_introducers(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, introducer_id, tie_strength)`` for non-friends who share a friend.

    A friendship's strength is its mutual friend count. The introducer is the mutual friend with
    the highest minimum strength to the two users, with ties broken by the smallest id.
    """
    friend_sets = graph.friend_sets
    enriched, hot_keys = _enrich_pairs(graph, pairs)
    mutual_friends = overlaps(
        friend_sets, enriched.filter("NOT are_friends"), hot_keys
    ).ids()
    endpoints = mutual_friends.withColumn("user_id", explode(array(*PAIR)))
    edges = materialize(
        endpoints.select(struct(*PAIR).alias("pair"), "friend_id", *ordered_pair())
    )
    strengths = overlaps(friend_sets, edges.select(PAIR).distinct(), graph.hot).counts()
    candidates = (
        skew_join(edges, strengths, PAIR)
        .groupBy("pair", col("friend_id").alias("introducer_id"))
        .agg(F.min("mutual_count").alias("tie_strength"))
    )
    introducers = top_per_group(
        candidates, ["pair"], [desc("tie_strength"), "introducer_id"], 1
    )
    return introducers.select("pair.*", "introducer_id", "tie_strength")


def connection_degrees(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Add ``connection_degree`` to distinct pairs: a distance of 1, 2 or 3 hops, otherwise null.

    A three-hop path exists when a friend of one user shares a friend with the other. The search
    starts at the user with fewer friends, so it never fans out from a hub to a low-degree user.
    """
    friend_sets = graph.friend_sets
    enriched, hot_keys = _enrich_pairs(graph, pairs)
    enriched = enriched.withColumn("a_starts", expr("length_a <= length_b"))
    degree_expr = "CASE WHEN are_friends THEN 1 WHEN mutual_count > 0 THEN 2 END AS connection_degree"
    mutual_counts = overlaps(friend_sets, enriched, hot_keys).counts()
    initial_degrees = materialize(
        mutual_counts.selectExpr(*PAIR, "a_starts", degree_expr)
    )

    unresolved_pairs = initial_degrees.filter("connection_degree IS NULL").selectExpr(
        "if(a_starts, user_a, user_b) AS user_id",
        "if(a_starts, user_b, user_a) AS goal",
    )
    frontier = materialize_if_large(
        friend_sets.attach(unresolved_pairs, hot_keys).selectExpr(
            "user_id AS start", "explode(members) AS user_a", "goal AS user_b"
        )
    )
    # Many searches can share a (friend, target) pair, so deduplicate to compare each only once.
    frontier_counts = overlaps(
        friend_sets, frontier.select(PAIR).distinct(), HotKeys.find(frontier, *PAIR)
    ).counts()
    matched = skew_join(
        frontier,
        frontier_counts.filter("mutual_count > 0").select(PAIR),
        PAIR,
        "left_semi",
    )
    third_degree = matched.select(
        *ordered_pair("start", "user_b"), lit(3).alias("connection_degree")
    )
    min_degree = F.min("connection_degree").alias("connection_degree")
    return union_all([initial_degrees, third_degree]).groupBy(PAIR).agg(min_degree)
