"""Dense subgraph algorithms: k-core decomposition and k-truss."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr

from kithgraph.algorithms.components import find_components_from_edges
from kithgraph.functions.ids import PAIR
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.operators.triangles import (
    VERTEX_COLUMNS,
    TRIANGLE_EDGES,
    Triangles,
    explode_triangle_edges,
)
from kithgraph.sources.scratch import (
    Saved,
    materialize,
    read_saved_tables,
    materialize_with_stats,
)
from kithgraph.sources.sizes import can_broadcast_rows, broadcast_if_few

logger = logging.getLogger(__name__)

# Interval, in passes, for collapsing chains of updates that would advance one user per pass.
PASSES_PER_COLLAPSE = 6

# Maximum tables broadcast through the driver per pass. They share one broadcast's row budget.
BROADCASTS_PER_PASS = 6

# Finding affected users pays off once fewer than 1 in this many adjacency entries carry an update.
ENTRIES_PER_NEWS = 10


def _compute_h_index(neighbor_cores: DataFrame, *group_cols: str) -> DataFrame:
    """Return the largest k per group such that at least k rows have ``core_number`` >= k."""
    # The window runs over distinct core numbers, which are few even among a hub's neighbors.
    cumulative_count = (
        f"sum(count) OVER (PARTITION BY {group_cols[0]} ORDER BY core_number DESC)"
    )
    return (
        neighbor_cores.groupBy(*group_cols, "core_number")
        .count()
        .withColumn("supported", expr(f"least(core_number, {cumulative_count})"))
        .groupBy(*group_cols)
        .agg(expr("max(supported) AS core_number"))
    )


def _compute_core_updates(
    graph: FriendGraph, estimates: DataFrame, users: DataFrame | None
) -> DataFrame:
    """Return ``(user_id, friend_count, previous, core_number)`` for ``users`` whose estimate drops.

    The new estimate is the h-index of the neighbors' estimates. If ``users`` is None, every user's
    estimate is pushed to their neighbors, which avoids the request step.
    """
    if users is None:
        neighbor_cores = graph.friend_sets.send(estimates.drop("friend_count"))
        previous = estimates.withColumnRenamed("core_number", "previous")
        recomputed = previous.join(
            _compute_h_index(neighbor_cores, "user_id").hint("merge"), "user_id"
        )
    else:
        friends = graph.friend_sets.send(
            users.withColumnRenamed("core_number", "previous")
        )
        neighbor_cores = graph.hot.join(
            friends, estimates.drop("friend_count"), "user_id"
        )
        recomputed = _compute_h_index(
            neighbor_cores, "sender", "friend_count", "previous"
        )
    return recomputed.withColumnRenamed("sender", "user_id").filter(
        "core_number < previous"
    )


def _find_affected_users(
    graph: FriendGraph, estimates: DataFrame, deltas: list[Saved]
) -> DataFrame:
    """Filter ``estimates`` to users with a neighbor whose estimate just dropped below theirs."""
    max_rows = BROADCASTS_PER_PASS * sum(
        delta.totals["affected"] or 0 for delta in deltas
    )
    updates = read_saved_tables(deltas).selectExpr(
        "user_id", "previous", "core_number AS sank_to"
    )
    messages = graph.friend_sets.send(broadcast_if_few(updates, max_rows)).selectExpr(
        "user_id AS hearer", "previous", "sank_to"
    )
    messages = broadcast_if_few(graph.hot.without_copies(messages, "hearer"), max_rows)
    lost_support = expr(
        "hearer = user_id AND previous >= core_number AND sank_to < core_number"
    )
    return broadcast_if_few(
        estimates.join(messages, lost_support, "left_semi"), max_rows
    )


def _compute_cascading_core_updates(
    graph: FriendGraph, estimates: DataFrame, delta: Saved
) -> DataFrame:
    """Like :func:`_compute_core_updates`, but for estimates certain to drop in later passes.

    A user with estimate k and exactly k neighbors at k or above drops as soon as one of them falls
    below k. A connected component of such users therefore drops together, regardless of its
    diameter, if any member has insufficient support.
    """
    affected_levels = broadcast_if_few(
        delta.rows.selectExpr("previous AS level").distinct(), delta.count
    )
    users = estimates.withColumnRenamed("core_number", "level").join(
        affected_levels, "level", "left_semi"
    )
    candidates = materialize_with_stats(
        graph.hot.join(
            graph.friend_sets.send(users), estimates.drop("friend_count"), "user_id"
        )
        .groupBy(expr("sender AS user_id"), "friend_count", "level")
        .agg(expr("count_if(core_number >= level) AS support"))
        .filter("support <= level")
    )
    edges = graph.hot.join_both(
        graph.friendships, candidates.lookup.select("user_id", "level")
    )
    same_level_edges = edges.filter("level_a = level_b").selectExpr(
        "level_a AS graph_id", *PAIR
    )
    members = materialize(
        find_components_from_edges(same_level_edges).join(candidates.lookup, "user_id")
    )
    unsupported_components = (
        members.filter("support < level").select("component_id").distinct()
    )
    return skew_join(
        members, unsupported_components, "component_id", "left_semi"
    ).selectExpr(
        "user_id", "friend_count", "level AS previous", "level - 1 AS core_number"
    )


class _CoreNumberState:
    """Current ``core_number`` estimates, stored as a base snapshot plus subsequent deltas."""

    def __init__(self, first: DataFrame):
        self._base = materialize_with_stats(first, entries=F.sum("friend_count"))
        self.entries = self._base.totals["entries"]
        self._steps: list[Saved] = []
        self._broadcast_rows = 0

    def current(self) -> DataFrame:
        if not self._steps:
            return self._base.rows
        min_cores = (
            read_saved_tables(self._steps)
            .groupBy("user_id")
            .agg(expr("min(core_number) low"))
        )
        updates = broadcast_if_few(min_cores, self._broadcast_rows)
        return self._base.rows.join(updates, "user_id", "left").selectExpr(
            "user_id", "friend_count", "least(core_number, low) AS core_number"
        )

    def lower(self, updates: DataFrame) -> Saved:
        """Write ``updates`` as a delta, compacting once the broadcast budget is exceeded.

        Each pass rebroadcasts all deltas, so the budget applies to the total across passes.
        """
        delta = materialize_with_stats(updates, affected=F.sum("friend_count"))
        self._steps.append(delta)
        self._broadcast_rows += BROADCASTS_PER_PASS * sum(
            delta.count for delta in self._steps
        )
        if not can_broadcast_rows(updates.sparkSession, self._broadcast_rows):
            self._base = self._base.succeeded_by(self.current())
            self._steps, self._broadcast_rows = [], 0
        return delta


def cores(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friend_count, core_number)`` for users with at least one friend.

    Each estimate starts at the user's degree and is lowered to the h-index of the neighbors'
    estimates until convergence (Montresor et al., 2013). Only changed rows are written. Updates
    soon become sparse, after which only affected users are recomputed and the adjacency lists are
    only scanned.
    """
    state = _CoreNumberState(
        graph.friend_counts.selectExpr("*", "friend_count AS core_number")
    )
    affected_users = None
    with graph.friend_sets.pinned():
        for iteration in count(1):
            deltas = [
                state.lower(
                    _compute_core_updates(graph, state.current(), affected_users)
                )
            ]
            logger.info("cores: %d users sank in pass %d", deltas[0].count, iteration)
            if not deltas[0].count:
                return state.current()
            if iteration % PASSES_PER_COLLAPSE == 0:
                deltas.append(
                    state.lower(
                        _compute_cascading_core_updates(
                            graph, state.current(), deltas[0]
                        )
                    )
                )
            has_few_updates = (
                ENTRIES_PER_NEWS * deltas[0].totals["affected"] < state.entries
            )
            affected_users = (
                _find_affected_users(graph, state.current(), deltas)
                if has_few_updates
                else None
            )


def _count_edge_support(triangle_edges: DataFrame) -> DataFrame:
    return triangle_edges.groupBy(PAIR).agg(F.count("*").alias("support"))


def _find_triangles_to_remove(
    triangle_edges: DataFrame, weak: DataFrame, removed: list[Saved], hot_keys: HotKeys
) -> Saved:
    """Return triangles with a ``weak`` edge that are not yet ``removed``, with sorted vertices."""
    vertex_exprs = (
        f"corners[{index}] AS {column}" for index, column in enumerate(VERTEX_COLUMNS)
    )
    candidates = materialize_with_stats(
        hot_keys.join(triangle_edges, weak, PAIR, "left_semi")
        .selectExpr("sort_array(array(user_a, user_b, apex)) AS corners")
        .selectExpr(*vertex_exprs)
        .distinct()
    )
    if not removed:
        return candidates
    already_removed = read_saved_tables(removed)
    if can_broadcast_rows(triangle_edges.sparkSession, candidates.count):
        already_removed = broadcast(
            already_removed.join(candidates.lookup, VERTEX_COLUMNS, "left_semi")
        )
    return candidates.succeeded_by(
        candidates.rows.join(already_removed, VERTEX_COLUMNS, "left_anti")
    )


def truss(graph: FriendGraph, min_support: int = 3) -> DataFrame:
    """Return ``(user_a, user_b, support)`` for the edges of the maximal truss.

    Each edge belongs to at least ``min_support`` triangles within the truss (Cohen, 2008).
    Triangles are enumerated once, then pruned until no edge is below the threshold. Such weak
    edges have few triangles, so each pass moves only those and decrements the support of their
    other edges.
    """
    if min_support < 1:
        raise ValueError(f"min_support must be at least 1, not {min_support}")
    triangle_edges = materialize(Triangles(graph).listed()).select(
        explode_triangle_edges()
    )
    hot_keys = HotKeys.find(triangle_edges, PAIR)
    is_weak = col("support") < min_support
    removed: list[Saved] = []
    with hot_keys.pinned(triangle_edges, PAIR) as pinned_edges:
        edge_support = materialize_with_stats(
            _count_edge_support(pinned_edges), weak=count_if(is_weak)
        )
        while weak_count := edge_support.totals["weak"]:
            weak_edges = broadcast_if_few(
                edge_support.rows.filter(is_weak).select(PAIR), weak_count
            )
            removed.append(
                _find_triangles_to_remove(pinned_edges, weak_edges, removed, hot_keys)
            )
            lost_support = _count_edge_support(
                removed[-1].rows.select(explode_triangle_edges())
            ).toDF(*PAIR, "lost")
            remaining = (
                edge_support.rows.filter(~is_weak)
                .join(
                    broadcast_if_few(
                        lost_support, len(TRIANGLE_EDGES) * removed[-1].count
                    ),
                    PAIR,
                    "left",
                )
                .selectExpr(*PAIR, "support - coalesce(lost, 0) AS support")
                .filter("support > 0")
            )
            edge_support = edge_support.succeeded_by(remaining, weak=count_if(is_weak))
            logger.info("truss: %d weak friendships removed", weak_count)
    return edge_support.rows
