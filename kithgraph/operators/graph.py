"""The friendship graph and the derived views shared across analyses.

An *entry* is a directed edge: one id in a user's adjacency list. Two users are a linked *pair* if
there is an edge in either direction, and *friends* if they are distinct and have edges in both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.lists import (
    to_edges,
    normalize_source,
    merge_lists,
    merge_reciprocal_lists,
)
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.slices import SlicedLists
from kithgraph.sources.scratch import materialize_with_stats
from kithgraph.sources.sizes import is_small, estimate_task_count


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into one ``(user_id, friend_id)`` row per direction, keeping other columns."""
    other_cols = [name for name in pairs.columns if name not in PAIR]
    edges_expr = "inline(array(struct(user_a, user_b), struct(user_b AS user_a, user_a AS user_b)))"
    return pairs.selectExpr(f"{edges_expr} AS (user_id, friend_id)", *other_cols)


def get_distinct_users(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values from both sides of ``pairs``."""
    return pairs.selectExpr("explode(array(user_a, user_b)) AS user_id").distinct()


class FriendGraph:
    """A directed graph of friend lists. Each view is built lazily and then reused.

    Args:
        source: ``(user_id, friends)`` adjacency lists or ``(user_id, friend_id)`` edges, which should
            be cheap to rescan. A user may have many rows, and ids may be duplicated or null.
        hot_keys: the high-degree users, if already computed.
    """

    def __init__(self, source: DataFrame, hot_keys: HotKeys | None = None):
        self.source = normalize_source(source)
        self.spark = source.sparkSession
        self._known_hot = hot_keys

    @classmethod
    def of_lists(cls, lists: SlicedLists) -> FriendGraph:
        """Build a graph from adjacency lists that are already cleaned and materialized."""
        graph = cls(lists.rows.selectExpr("user_id", "members AS friends"), lists.hot)
        graph.lists = lists
        return graph

    def lists_of(self, users: DataFrame) -> FriendGraph:
        """Keep only the lists of the given distinct users, which is enough to query pairs of them."""
        users = users.select("user_id")
        if not is_small(self.source):
            users = materialize_with_stats(users).lookup
        return FriendGraph(
            self.hot.join(self.source, users, "user_id", "left_semi"), self.hot
        )

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys: users with too many outgoing or incoming edges for one task."""
        return (
            HotKeys.find(self.listed, *ENTRY)
            if self._known_hot is None
            else self._known_hot
        )

    @cached_property
    def owners(self) -> DataFrame:
        """``user_id``: users with an adjacency list, even an empty one. May contain duplicates."""
        return self.source.select("user_id")

    @cached_property
    def users(self) -> DataFrame:
        """``user_id``: distinct users who own or appear in an adjacency list."""
        return self.owners.union(self.listed.select("friend_id")).distinct()

    @cached_property
    def listed(self) -> DataFrame:
        """``(user_id, friend_id)``: edges including duplicates. Requires no shuffle."""
        return to_edges(self.source).filter("friend_id IS NOT NULL")

    @cached_property
    def entries(self) -> DataFrame:
        """``(user_id, friend_id)``: deduplicated edges. Shuffles whole lists, not individual edges."""
        return to_edges(merge_lists(self.source, self.hot)).filter(
            "friend_id IS NOT NULL"
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """``(user_a, user_b, a_lists_b, b_lists_a, reciprocal)`` with ``user_a <= user_b``."""
        edges = self.listed.select("user_id", *ordered_pair())
        # Ids compress so well that adaptive execution would put many millions of pairs in one task.
        if (
            num_partitions := estimate_task_count(self.source)
        ) > self.spark.sparkContext.defaultParallelism:
            edges = self.hot.without_copies(edges, "user_id").repartition(
                num_partitions, *PAIR
            )
        return (
            edges.groupBy(PAIR)
            .agg(
                expr("bool_or(user_id = user_a) AS a_lists_b"),
                expr("bool_or(user_id = user_b) AS b_lists_a"),
            )
            .withColumn(
                "reciprocal", expr("a_lists_b AND b_lists_a AND user_a != user_b")
            )
        )

    @cached_property
    def links(self) -> DataFrame:
        """``(user_id, friend_id, lists, is_listed)``: pairs in both directions, excluding self-loops."""
        return to_bidirectional_edges(self.pairs.filter("user_a != user_b")).selectExpr(
            *ENTRY,
            "if(user_id < friend_id, a_lists_b, b_lists_a) AS lists",
            "if(user_id < friend_id, b_lists_a, a_lists_b) AS is_listed",
        )

    @cached_property
    def lists(self) -> SlicedLists:
        """Every user's adjacency list, including one-way edges and self-loops."""
        return SlicedLists(merge_lists(self.source, self.hot), self.hot)

    @cached_property
    def friend_sets(self) -> SlicedLists:
        """Every user's adjacency list, restricted to reciprocal friends."""
        return SlicedLists(merge_reciprocal_lists(self.source, self.hot), self.hot)

    @cached_property
    def friends(self) -> DataFrame:
        """``(user_id, friend_id)``: each friendship in both directions."""
        return self.friend_sets.entries()

    @cached_property
    def friendships(self) -> DataFrame:
        """``(user_a, user_b)``: one row per friendship, with ``user_a < user_b``."""
        return self.friends.filter("user_id < friend_id").toDF(*PAIR)

    @cached_property
    def friend_counts(self) -> DataFrame:
        """``(user_id, friend_count)`` for users with at least one friend."""
        return self.friend_sets.lengths("friend_count")

    @cached_property
    def counted_friends(self) -> DataFrame:
        """:attr:`friends` with both users' friend counts: ``own_count`` and ``their_count``."""
        friend_sets = self.friend_sets
        reversed_edges = friend_sets.rows.selectExpr(
            "user_id AS friend_id",
            "length AS their_count",
            "explode(members) AS user_id",
        )
        return self.hot.join(
            reversed_edges, friend_sets.length_lookup("own_count"), "user_id"
        )
