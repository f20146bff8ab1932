"""Community detection by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from kithgraph.algorithms.iteration import run_iterations
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.skew import skew_join


def propagate_labels(graph: FriendGraph, iterations: int = 10) -> DataFrame:
    """Return ``(user_id, community_id, member_count)`` using synchronous label propagation.

    Each user adopts the most frequent label among their friends and themselves, with ties broken
    by the smallest label. Votes are aggregated per label first, so no task has to hold all of a
    hub's neighbor labels.
    """
    top_label = expr(
        "min_by(community_id, struct(-count, community_id)) AS community_id"
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        votes = graph.friend_sets.send(labels, with_owner=True)
        return (
            votes.groupBy("user_id", "community_id")
            .count()
            .groupBy("user_id")
            .agg(top_label)
        )

    initial_labels = graph.friend_counts.selectExpr(
        "user_id", "user_id AS community_id"
    )
    with graph.friend_sets.pinned():
        members = run_iterations(update_labels, initial_labels, iterations)
    sizes = members.groupBy("community_id").agg(count("*").alias("member_count"))
    members_with_sizes = skew_join(members, sizes, "community_id")
    return members_with_sizes.select("user_id", "community_id", "member_count")
