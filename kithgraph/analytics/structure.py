"""Graph structure metrics: degrees, triangles, local bridges and dispersion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    try_divide,
    var_pop,
    when,
)

from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.functions.numbers import or_zero, count_unordered_pairs, ratio_or_zero
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.triangles import (
    VERTEX_COLUMNS,
    TRIANGLE_EDGES,
    Triangles,
    explode_triangle_edges,
)


def link_counts(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, lists_count, listed_by_count, friend_count)``, excluding self-loops."""
    return (
        union_all([graph.links, graph.owners])
        .groupBy("user_id")
        .agg(
            expr("count_if(lists) AS lists_count"),
            expr("count_if(is_listed) AS listed_by_count"),
            expr("count_if(lists AND is_listed) AS friend_count"),
        )
    )


def degrees(graph: FriendGraph) -> DataFrame:
    """Return :func:`link_counts` plus ``mean_friend_degree``, the average neighbor degree."""
    mean_friend_degrees = (
        graph.friend_sets.rows.selectExpr("length", "explode(members) AS user_id")
        .groupBy("user_id")
        .agg(avg("length").alias("mean_friend_degree"))
    )
    return link_counts(graph).join(mean_friend_degrees, "user_id", "left")


def friend_count_histogram(graph: FriendGraph) -> DataFrame:
    """Return ``(friend_count, user_count, share_at_least)`` over users who have a friend list.

    The unpartitioned windows run over the histogram, which has fewer than 2 sqrt(m) + 1 rows for m
    friendships.
    """
    histogram = (
        union_all([graph.links.filter("lists AND is_listed"), graph.owners])
        .groupBy("user_id")
        .agg(count("friend_id").alias("friend_count"))
        .groupBy("friend_count")
        .agg(count("*").alias("user_count"))
    )
    cumulative_window = Window.orderBy(desc("friend_count"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("user_count").over(cumulative_window) / F.sum("user_count").over(
        total_window
    )
    return histogram.withColumn("share_at_least", share)


def clustering_coefficients(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friend_count, triangle_count, clustering)`` for users with friends."""
    triangle_counts = (
        Triangles(graph)
        .listed()
        .select(explode(array(*VERTEX_COLUMNS)).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("triangle_count"))
    )
    return (
        graph.friend_counts.join(triangle_counts, "user_id", "left")
        .fillna({"triangle_count": 0})
        .withColumn(
            "clustering",
            ratio_or_zero("triangle_count", count_unordered_pairs("friend_count")),
        )
    )


def summary(graph: FriendGraph) -> DataFrame:
    """Return one row of graph size, triangle count, max degree, transitivity and assortativity."""
    triangle_stats = Triangles(graph).listed().agg(count("*").alias("triangle_count"))
    user_stats = graph.friend_counts.agg(
        count("*").alias("user_count"),
        or_zero(F.max("friend_count")).alias("max_degree"),
        F.min("friend_count").alias("min_degree"),
        F.sum(count_unordered_pairs("friend_count")).alias("wedges"),
    )
    # With each edge counted in both directions, the correlation of its endpoint degrees can be
    # derived from the variance of their sum and their mean squared difference.
    degree_a = col("own_count")
    degree_b = col("their_count")
    sum_variance = var_pop(degree_a + degree_b)
    mean_sq_diff = avg(F.pow(degree_a - degree_b, 2))
    edge_stats = graph.counted_friends.filter("user_id < friend_id").agg(
        count("*").alias("friendship_count"),
        try_divide(sum_variance - mean_sq_diff, sum_variance + mean_sq_diff).alias(
            "correlation"
        ),
    )
    stats = union_all([triangle_stats, user_stats, edge_stats])
    return stats.agg(*(F.max(name).alias(name) for name in stats.columns)).selectExpr(
        "user_count",
        "friendship_count",
        "triangle_count",
        "max_degree",
        "try_divide(3 * triangle_count, wedges) AS transitivity",
        "if(min_degree < max_degree, correlation, NULL) AS assortativity",
    )


def find_local_bridges(graph: FriendGraph) -> DataFrame:
    """Return friendships that are in no triangle, with each user's friend count.

    Both users must have at least one other friend.
    """
    triangle_edges = (
        Triangles(graph)
        .listed()
        .select(explode_triangle_edges())
        .select(PAIR)
        .distinct()
    )
    edges = graph.counted_friends.selectExpr(
        "user_id AS user_a",
        "friend_id AS user_b",
        "own_count AS friend_count_a",
        "their_count AS friend_count_b",
    )
    non_leaf_edges = edges.filter(
        "user_a < user_b AND least(friend_count_a, friend_count_b) > 1"
    )
    return non_leaf_edges.join(triangle_edges, PAIR, "left_anti")


def _pair_counts_struct(
    src_col: str, dst_col: str, triangles: int, cliques: Column
) -> Column:
    counts = [lit(triangles).alias("triangles"), cliques.alias("cliques")]
    return struct(*ordered_pair(src_col, dst_col), *counts)


def dispersions(graph: FriendGraph) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count, dispersion)`` for each friendship in a triangle.

    Dispersion is the number of pairs of mutual friends who are not friends with each other. To
    avoid enumerating them, the connected pairs, each of which forms a 4-clique with the edge, are
    subtracted from the total number of pairs.
    """
    # Each triangle is counted once for its own edges, and once per fourth clique vertex for the
    # edges to that vertex.
    triangle_edges = array(
        *(
            _pair_counts_struct(src, dst, 1, size("fourths"))
            for src, dst, _ in TRIANGLE_EDGES
        )
    )
    fourth_vertex_edges = array(
        *(_pair_counts_struct(vertex, "fourth", 0, lit(1)) for vertex in VERTEX_COLUMNS)
    )
    pair_count_sql = "mutual_count * (mutual_count - 1) DIV 2"
    return (
        Triangles(graph)
        .with_fourths()
        .withColumn("fourth", expr("explode(array_prepend(fourths, NULL))"))
        .select(
            inline(
                when(col("fourth").isNull(), triangle_edges).otherwise(
                    fourth_vertex_edges
                )
            )
        )
        .groupBy(PAIR)
        .agg(
            F.sum("triangles").alias("mutual_count"), F.sum("cliques").alias("cliques")
        )
        .selectExpr(*PAIR, "mutual_count", f"{pair_count_sql} - cliques AS dispersion")
    )


def most_dispersed_ties(graph: FriendGraph) -> DataFrame:
    """Return each user's tie of highest positive dispersion (Backstrom and Kleinberg, 2014)."""
    ties = to_bidirectional_edges(dispersions(graph).filter("dispersion > 0"))
    return top_per_group(ties, ["user_id"], [desc("dispersion"), "friend_id"], 1).drop(
        "place"
    )
