"""Survival analysis of new links, stratified by mutual-friend count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    product,
    unix_micros,
)

from kithgraph.analytics.history import entry_periods
from kithgraph.functions.dates import DAY, micros
from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import get_edge_changes
from kithgraph.operators.overlap import overlaps
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize


def _compute_link_lifetimes(
    graph: FriendGraph, events: DataFrame, step: timedelta
) -> DataFrame:
    """Count new links and their removals by pair and last observed age, in whole steps.

    Returns ``(user_a, user_b, age, links, removed)``.
    """
    max_event_time = (
        get_edge_changes(events).agg(F.max(unix_micros("event_time"))).first()[0]
    )
    last_seen = coalesce(unix_micros("valid_to"), lit(max_event_time))
    age = floor((last_seen - unix_micros("valid_from")) / micros(step))
    return materialize(
        entry_periods(graph, events)
        .filter("valid_from IS NOT NULL AND user_id != friend_id")
        .groupBy(*ordered_pair(), age.alias("age"))
        .agg(count("*").alias("links"), count("valid_to").alias("removed"))
    )


def survival_curves(
    graph: FriendGraph,
    events: DataFrame,
    bands: Sequence[int] = (0, 1, 3, 10),
    step: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute Kaplan-Meier survival curves for the links added in the event log.

    Returns ``(mutual_band, age, at_risk, removed, survival)``. A link's band is the largest value
    in ``bands`` not exceeding the number of ids shared by the two stored lists. ``age`` is the
    number of whole steps since the add, and ``survival`` is the probability of lasting beyond that
    age. Links still present at the end of the log are right-censored.
    """
    lifetimes = _compute_link_lifetimes(graph, events, step)
    band = array_max(
        F.filter(lit(list(bands)), lambda bound: bound <= col("mutual_count"))
    )
    band_window = Window.partitionBy("mutual_band").orderBy("age")
    at_risk = F.sum("links").over(band_window.rowsBetween(0, Window.unboundedFollowing))
    return (
        overlaps(graph.lists, lifetimes, HotKeys.find(lifetimes, *PAIR))
        .counts()
        .groupBy(band.alias("mutual_band"), "age")
        .agg(F.sum("links").alias("links"), F.sum("removed").alias("removed"))
        .select("mutual_band", "age", at_risk.alias("at_risk"), "removed")
        .withColumn(
            "survival", product(expr("1 - removed / at_risk")).over(band_window)
        )
    )
