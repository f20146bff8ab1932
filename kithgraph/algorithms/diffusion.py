"""Score propagation algorithms: PageRank and trust propagation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kithgraph.algorithms.iteration import run_iterations
from kithgraph.operators.blocks import propagate_scores
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.lists import merge_lists, remove_self_loops
from kithgraph.operators.slices import SlicedLists
from kithgraph.sources.scratch import materialize_with_stats


def page_rank(
    graph: FriendGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(user_id, score)`` from PageRank over the directed graph. Scores sum to 1.

    The scores of dangling nodes (users with no outgoing edges) are redistributed to all users.
    Their total is sent along with each iteration's contributions, so it needs no extra pass.
    """
    adjacency_lists = SlicedLists(
        merge_lists(remove_self_loops(graph.source), graph.hot), graph.hot
    )
    users = materialize_with_stats(graph.users)
    num_users = max(users.count, 1)

    # Scores start at 1, so they are scaled by num_users until the final normalization.
    def update_scores(contributions: np.ndarray, dangling_mass: float) -> np.ndarray:
        return damping * contributions + (
            1 - damping + damping * dangling_mass / num_users
        )

    scores = propagate_scores(users.rows, adjacency_lists, iterations, update_scores)
    return scores.select("user_id", (col("score") / num_users).alias("score"))


def propagate_trust(
    graph: FriendGraph, verdicts: DataFrame, iterations: int = 8
) -> DataFrame:
    """Return ``(user_id, trust, trust_per_friend)`` by propagating trust from genuine accounts.

    Early termination leaves little trust in regions with few edges to the rest of the graph, such
    as fake account rings (Cao et al., 2012).
    """
    friend_sets = graph.friend_sets
    seeds = verdicts.filter("NOT is_fake").select("user_id", lit(1.0).alias("trust"))
    initial_trust = graph.friend_counts.join(seeds, "user_id", "left").fillna(
        {"trust": 0.0}
    )
    initial_state = materialize_with_stats(initial_trust, trusted=F.sum("trust"))
    agg_exprs = [count("*").alias("friend_count"), F.sum("share").alias("trust")]

    def update_trust(state: DataFrame) -> DataFrame:
        contributions = state.selectExpr("user_id", "trust / friend_count AS share")
        return friend_sets.send(contributions).groupBy("user_id").agg(*agg_exprs)

    with friend_sets.pinned():
        final_state = run_iterations(update_trust, initial_state.rows, iterations)
    trust = col("trust") / (initial_state.totals["trusted"] or 1)
    return final_state.select(
        "user_id",
        trust.alias("trust"),
        (trust / col("friend_count")).alias("trust_per_friend"),
    )
