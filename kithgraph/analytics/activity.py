"""Friend-add activity: conversion, reciprocation and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from kithgraph.functions.dates import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    micros,
    micros_between,
    utc_day,
)
from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import deduplicate_requests, is_add
from kithgraph.operators.overlap import overlaps
from kithgraph.operators.skew import skew_join
from kithgraph.operators.timeline import Timeline
from kithgraph.sources.scratch import materialize_if_large


def reciprocation_rate_by_mutual_count(
    graph: FriendGraph, events: DataFrame
) -> DataFrame:
    """Compute the reciprocation rate of adds between unlinked users, by friend list overlap."""
    add_graph = FriendGraph(events.filter(is_add()))
    new_pairs = add_graph.pairs.filter("user_a != user_b").join(
        graph.pairs, PAIR, "left_anti"
    )
    return (
        overlaps(graph.lists, new_pairs.select(*PAIR, "reciprocal"), add_graph.hot)
        .counts()
        .groupBy("mutual_count")
        .agg(
            count("*").alias("pair_count"),
            count_if("reciprocal").alias("returned_count"),
        )
        .withColumn("returned_share", expr("returned_count / pair_count"))
    )


def daily_conversion(
    requests: DataFrame, events: DataFrame, max_delay: timedelta = DAY
) -> DataFrame:
    """Return daily request counts, conversion counts and mean time to conversion.

    A request converts if the viewer adds the target within ``max_delay``. Requests and adds are
    unioned into one timeline per viewer and target, because a join would match every repeated
    request with every repeated add.
    """
    unique_requests = deduplicate_requests(requests).selectExpr(
        *PAIR, "requested_at AS time", "false AS is_add"
    )
    adds = events.filter(is_add()).selectExpr(
        "user_id AS user_a",
        "friend_id AS user_b",
        "event_time AS time",
        "true AS is_add",
    )
    timeline = Timeline.by_time(union_all([requests, adds]), PAIR, "time", "is_add")
    timeline_events = union_all(
        [unique_requests, timeline.hot.without_copies(adds, PAIR)]
    )
    delay = micros_between("time", "next_add")
    return (
        timeline.after(
            timeline_events, next_add=(F.min, expr("if(is_add, time, NULL)"))
        )
        .filter("NOT is_add")
        .withColumn("delay", when(delay <= micros(max_delay), delay))
        .groupBy(utc_day("time").alias("request_day"))
        .agg(
            count("*").alias("request_count"),
            count("delay").alias("converted_count"),
            (avg("delay") / micros(SECOND)).alias("mean_delay_seconds"),
        )
    )


def find_reciprocal_adds(
    adds: DataFrame, previous_adds: DataFrame, max_delay: timedelta = DAY
) -> DataFrame:
    """Return ``(user_a, user_b, first_matched_at, match_count)`` for reciprocal adds.

    A match is two adds in opposite directions at most ``max_delay`` apart. At least one comes from
    ``adds``; the other may come from ``previous_adds``. Matches are counted without enumerating
    them: each add stays active on its pair's timeline for ``max_delay`` and matches the opposite
    adds that are active at its event time.
    """
    all_adds = union_all([adds.withColumn("is_new", lit(True)), previous_adds])
    directed_adds = materialize_if_large(
        all_adds.filter("user_id != friend_id").select(
            *ordered_pair(), expr("user_id < friend_id AS by_a"), "is_new", "event_time"
        )
    )
    expiry = f"timestamp_micros(unix_micros(event_time) + {micros(max_delay)})"
    boundary_events = directed_adds.selectExpr(
        *PAIR,
        "by_a",
        "is_new",
        f"stack(2, event_time, false, {expiry}, true) AS (time, expires)",
    )
    count_conditions = {
        "open_a": "by_a",
        "open_b": "NOT by_a",
        "new_a": "by_a AND is_new",
        "new_b": "NOT by_a AND is_new",
    }
    active_add_aggs = {
        name: (F.sum, expr(f"if({condition}, if(expires, -1, 1), 0)"))
        for name, condition in count_conditions.items()
    }
    match_count = expr("if(is_new, if(by_a, open_b, open_a), if(by_a, new_b, new_a))")
    return (
        Timeline.by_time(boundary_events, PAIR, "time", "expires", "by_a")
        .before(boundary_events, **active_add_aggs)
        .withColumn("matches", match_count)
        .filter("NOT expires AND matches > 0")
        .groupBy(PAIR)
        .agg(
            F.min("time").alias("first_matched_at"),
            F.sum("matches").alias("match_count"),
        )
    )


def detect_add_bursts(
    adds: DataFrame, max_gap: timedelta = 5 * MINUTE, min_adds: int = 10
) -> DataFrame:
    """Sessionize already deduplicated adds and keep sessions with at least ``min_adds`` events.

    Returns ``(user_id, started_at, ended_at, add_count, target_count)``. Adds are first aggregated
    into time buckets of width ``max_gap``, which cannot contain a session break. Sessions are then
    built from buckets, whose count per user is bounded by the time range.
    """
    time_bucket = floor_time("event_time", max_gap).alias("cell")
    adds = materialize_if_large(adds.select(*ENTRY, "event_time", time_bucket))
    buckets = adds.groupBy("user_id", "cell").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("adds"),
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    gap = micros_between(lag("last").over(user_window), "first")
    burst_buckets = (
        buckets.withColumn("breaks", gap > micros(max_gap))
        .withColumn("session", count_if("breaks").over(user_window))
        .withColumn(
            "adds", F.sum("adds").over(Window.partitionBy("user_id", "session"))
        )
        .filter(col("adds") >= min_adds)
    )
    return (
        skew_join(adds, burst_buckets, ["user_id", "cell"])
        .groupBy("user_id", "session")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("add_count"),
            count_distinct("friend_id").alias("target_count"),
        )
        .drop("session")
    )
