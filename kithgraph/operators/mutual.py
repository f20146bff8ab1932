"""Mutual friend ids, counts and profile labels for linked pairs.

Only reciprocal pairs have mutual friends. One-way pairs and self-pairs keep their row with an empty
result. Unlinked pairs produce no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from kithgraph.functions.ids import PAIR
from kithgraph.operators.graph import FriendGraph, get_distinct_users
from kithgraph.operators.overlap import (
    Overlaps,
    compute_linked_overlaps,
    compute_requested_overlaps,
)
from kithgraph.operators.profiles import get_profile_labels
from kithgraph.sources.scratch import materialize_with_stats
from kithgraph.sources.sizes import broadcast_if_few, is_small


def collect_sorted_labels() -> Column:
    """Return an aggregate that collects non-null ``friend_label`` values, ordered by ``friend_id``."""
    labels_expr = "collect_list(struct(friend_id, friend_label)) FILTER (WHERE friend_label IS NOT NULL)"
    return expr(f"sort_array({labels_expr}).friend_label")


@dataclass(frozen=True)
class MutualFriends:
    """Mutual friend queries over linked pairs. The three factory methods select the pairs."""

    overlaps: Overlaps

    @classmethod
    def of_all_pairs(cls, graph: FriendGraph) -> MutualFriends:
        """Compute mutual friends for every pair with an edge in either direction."""
        return cls(compute_linked_overlaps(graph.lists))

    @classmethod
    def of_friends(cls, graph: FriendGraph) -> MutualFriends:
        """Compute mutual friends for every reciprocal pair."""
        return cls(compute_linked_overlaps(graph.lists, friends_only=True))

    @classmethod
    def of_wanted(cls, graph: FriendGraph, requested_pairs: DataFrame) -> MutualFriends:
        """Compute mutual friends for the linked pairs in ``requested_pairs``.

        The pairs must be distinct, with ``user_a <= user_b``. Only those users' lists are built.
        """
        if not is_small(requested_pairs):
            requested_pairs = materialize_with_stats(requested_pairs).lookup
        subgraph = graph.lists_of(get_distinct_users(requested_pairs))
        return cls(compute_requested_overlaps(subgraph.lists, requested_pairs))

    def saved(self) -> MutualFriends:
        """Return a materialized copy for reuse across multiple queries."""
        return MutualFriends(self.overlaps.saved())

    def counts(self) -> DataFrame:
        """Return ``(user_a, user_b, mutual_count)``."""
        return self.overlaps.counts().drop("reciprocal")

    def arrays(self) -> DataFrame:
        """Return ``(user_a, user_b, mutual_friends)``, with ids in ascending order."""
        return self.overlaps.arrays().drop("reciprocal")

    def ids(self) -> DataFrame:
        """Return ``(user_a, user_b, friend_id)``, one row per mutual friend."""
        return self.overlaps.ids().drop("reciprocal")

    def described(self, user_attributes: DataFrame) -> DataFrame:
        """Inner-join :meth:`ids` with ``user_attributes`` on the mutual friend's id."""
        enriched_df = self.overlaps.described(user_attributes).drop("reciprocal")
        return enriched_df.select(
            *PAIR, *(name for name in enriched_df.columns if name not in PAIR)
        )

    def labelled(self, profiles: DataFrame) -> DataFrame:
        """Return ``(user_a, user_b, reciprocal, mutual_count, friend_labels)``.

        Labels are ordered by friend id and cover only the mutual friends who have a profile.
        """
        return (
            self.overlaps.ids_outer(get_profile_labels(profiles))
            # Skip map-side aggregation: a pair's labels rarely share a task, and rows are smaller than lists.
            .repartition(*PAIR)
            .groupBy(*PAIR, "reciprocal")
            .agg(
                count("friend_id").alias("mutual_count"),
                collect_sorted_labels().alias("friend_labels"),
            )
        )


@dataclass(frozen=True)
class UserComparison:
    """Whether two users are linked, and their mutual friends as ``user_id`` rows."""

    is_linked: bool
    common: DataFrame


def compare_users(graph: FriendGraph, user_a: int, user_b: int) -> UserComparison:
    """Compare two users' adjacency lists in a single scan that shuffles only their edges.

    The mutual friends carry a broadcast hint if there are few enough, so joining them to a large
    table does not shuffle that table.
    """
    user_id = col("user_id")
    friend_id = col("friend_id")
    listed_by_a = col("by_one")
    listed_by_b = col("by_other")
    neighbors = materialize_with_stats(
        graph.listed.filter(user_id.isin(user_a, user_b))
        .groupBy("friend_id")
        .agg(
            bool_or(user_id == user_a).alias("by_one"),
            bool_or(user_id == user_b).alias("by_other"),
        ),
        links=count_if(
            (listed_by_a & (friend_id == user_b))
            | (listed_by_b & (friend_id == user_a))
        ),
        shared=count_if(listed_by_a & listed_by_b),
    )
    are_friends = neighbors.totals["links"] == 2
    mutual_friends = neighbors.rows.filter(
        listed_by_a & listed_by_b & are_friends
    ).select(friend_id.alias("user_id"))
    return UserComparison(
        neighbors.totals["links"] > 0,
        broadcast_if_few(mutual_friends, neighbors.totals["shared"]),
    )
