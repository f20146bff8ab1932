"""Point-in-time answers to mutual friend requests, as of each request's timestamp.

Two strategies can determine whether an id was a pair's mutual friend at request time. *Replay*
applies the id's adds and removes to the pair's timeline, at a cost independent of the number of
requests. *Lookup* checks each request against the timelines of the id's two entries, at a cost
independent of the number of changes. The cheaper strategy is chosen per pair and id, which avoids a
row explosion when a frequently requested pair has a high-churn entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit

from kithgraph.analytics.history import compute_entry_deltas
from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.logs import deduplicate_requests
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.operators.timeline import Timeline
from kithgraph.settings import HOT_KEY_ROWS, RESTLESS_STEPS
from kithgraph.sources.scratch import (
    Saved,
    materialize,
    materialize_if_large,
    materialize_with_stats,
)


def _explode_pair_to_entries(df: DataFrame) -> DataFrame:
    """Explode each (pair, ``friend_id``) row into two entries, with each user as ``user_id``."""
    return df.withColumn("user_id", explode(array(*PAIR)))


def _replay_pair_deltas(
    deltas: DataFrame, candidates: DataFrame, pairs: DataFrame, max_deltas: int
) -> DataFrame:
    """Return changes to each pair's links (``link_step``) and mutual friends (``common_step``).

    One join fetches the deltas for both. Order within a timestamp does not matter, because an id's
    net change is the same. ``max_deltas`` is an upper bound on the number of deltas per entry.
    """
    candidate_edges = to_bidirectional_edges(
        candidates.withColumnRenamed("friend_id", "common_id")
    )
    required_entries = union_all(
        [candidate_edges, to_bidirectional_edges(pairs)]
    ).selectExpr(
        "user_id",
        "coalesce(common_id, friend_id) AS friend_id",
        "if(common_id IS NULL, NULL, friend_id) AS other_id",
    )
    hot_keys = HotKeys.find(_explode_pair_to_entries(candidates), ENTRY)
    pair_deltas = hot_keys.join(required_entries, deltas, ENTRY).select(
        *ordered_pair("user_id", "coalesce(other_id, friend_id)"),
        expr("if(other_id IS NULL, NULL, friend_id) AS common_id"),
        "time",
        "step",
    )
    timeline = Timeline([*PAIR, "common_id"], ["time", "step"], HotKeys())
    if 2 * max_deltas > HOT_KEY_ROWS.get(deltas.sparkSession):
        pair_deltas = materialize_if_large(pair_deltas)
        timeline = Timeline.by_time(pair_deltas, timeline.keys, *timeline.order)
    return (
        timeline.before(pair_deltas, lists=(F.sum, col("step")))
        .filter("common_id IS NULL OR greatest(lists, lists + step) = 2")
        .selectExpr(
            *PAIR,
            "time",
            "if(common_id IS NULL, step, NULL) AS link_step",
            "if(common_id IS NULL, NULL, step) AS common_step",
        )
    )


def _look_up_mutual_counts(
    deltas: DataFrame, candidates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, looked_up)``, counting ``candidates`` in both lists at request time."""
    entries = materialize_with_stats(
        _explode_pair_to_entries(candidates).select(ENTRY).distinct()
    )
    lookups = _explode_pair_to_entries(skew_join(requests, candidates, PAIR))
    candidate_deltas = deltas.join(entries.lookup, ENTRY, "left_semi")
    records = materialize_if_large(union_all([candidate_deltas, lookups]))
    return (
        Timeline.by_time(records, ENTRY, "time", "request_id")
        .before(records, listed=(F.sum, col("step")))
        .filter("request_id IS NOT NULL")
        .groupBy("request_id", "friend_id")
        .agg(expr("sum(listed) = 2 AS is_common"))
        .groupBy("request_id")
        .agg(count_if("is_common").alias("looked_up"))
    )


def _choose_lookup_strategy(
    candidates: DataFrame, high_churn_entries: Saved, request_counts: DataFrame
) -> DataFrame:
    """Add ``is_looked_up``, true when a candidate has more deltas than its pair has requests."""
    hot_keys = HotKeys.find(
        candidates, ["friend_id", "user_a"], ["friend_id", "user_b"]
    )
    with_delta_counts = hot_keys.join_both(
        candidates, high_churn_entries.lookup, "left", scope=["friend_id"]
    )
    with_request_counts = HotKeys.find(candidates, PAIR).join(
        with_delta_counts, request_counts, PAIR
    )
    is_looked_up = (
        "requests < coalesce(steps_a, 0) + coalesce(steps_b, 0) AS is_looked_up"
    )
    return materialize(with_request_counts.selectExpr(*PAIR, "friend_id", is_looked_up))


def _get_pair_state_as_of_request(
    deltas: DataFrame,
    replay_candidates: DataFrame,
    requests: DataFrame,
    max_deltas: int,
) -> DataFrame:
    """Return each request with its pair's state at request time.

    ``links`` is how many of the two users listed the other, and ``common`` is the number of mutual
    friends among ``replay_candidates``.
    """
    # Aggregating by timestamp collapses all snapshot mutual friends of two hubs into one row.
    changes = (
        _replay_pair_deltas(
            deltas, replay_candidates, requests.select(PAIR).distinct(), max_deltas
        )
        .groupBy(*PAIR, "time")
        .agg(F.sum("link_step").alias("links"), F.sum("common_step").alias("common"))
    )
    records = materialize_if_large(union_all([requests, changes]))
    # A change has a null request_id, so it sorts before a request with the same timestamp.
    return (
        Timeline.by_time(records, PAIR, "time", "request_id")
        .before(records, links=(F.sum, col("links")), common=(F.sum, col("common")))
        .filter("request_id IS NOT NULL")
    )


def get_link_stats_at_request_time(
    graph: FriendGraph, events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, link_status, mutual_count)`` per request about two distinct users."""
    deltas = materialize(
        compute_entry_deltas(graph, events).selectExpr(
            *ENTRY, "event_time AS time", "step"
        )
    )
    request_cols = [
        "request_id",
        *ordered_pair(*PAIR),
        col("requested_at").alias("time"),
    ]
    unique_requests = materialize(deduplicate_requests(requests).select(request_cols))
    request_counts = unique_requests.groupBy(PAIR).agg(count("*").alias("requests"))
    all_time_graph = FriendGraph(deltas.filter("step > 0").select(ENTRY))
    all_time_mutuals = MutualFriends.of_wanted(
        all_time_graph, request_counts.select(PAIR)
    )
    candidates = materialize_if_large(all_time_mutuals.ids())

    delta_counts = (
        deltas.filter("time IS NOT NULL").groupBy(ENTRY).agg(count("*").alias("steps"))
    )
    churn_threshold = RESTLESS_STEPS.get(graph.spark)
    high_churn_entries = materialize_with_stats(
        delta_counts.filter(col("steps") > churn_threshold), most=F.max("steps")
    )
    max_deltas = (high_churn_entries.totals["most"] or churn_threshold) + 1
    if high_churn_entries.count:
        strategies = _choose_lookup_strategy(
            candidates, high_churn_entries, request_counts
        )
        lookup_counts = _look_up_mutual_counts(
            deltas, strategies.filter("is_looked_up"), unique_requests
        )
        pair_states = _get_pair_state_as_of_request(
            deltas, strategies.filter("NOT is_looked_up"), unique_requests, max_deltas
        )
        pair_states = pair_states.join(lookup_counts, "request_id", "left")
    else:
        pair_states = _get_pair_state_as_of_request(
            deltas, candidates, unique_requests, max_deltas
        ).withColumn("looked_up", lit(0))
    return pair_states.fillna(0, ["common", "looked_up"]).selectExpr(
        "request_id",
        "CASE links WHEN 2 THEN 'mutual' WHEN 1 THEN 'one_way' ELSE 'none' END AS link_status",
        "CASE links WHEN 2 THEN common + looked_up WHEN 1 THEN 0 END AS mutual_count",
    )
