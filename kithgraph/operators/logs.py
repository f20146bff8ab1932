"""Cleaned views of the friend event, profile update and request logs.

Any log row may be redelivered as an exact duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.ranking import top_per_group


def is_add() -> Column:
    """Match friend events whose type is exactly ``add`` and whose ``friend_id`` is not null."""
    return col("event_type").eqNullSafe("add") & col("friend_id").isNotNull()


def is_remove() -> Column:
    """Match friend events whose type is exactly ``remove`` and whose ``friend_id`` is not null."""
    return col("event_type").eqNullSafe("remove") & col("friend_id").isNotNull()


def get_edge_changes(events: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, event_time, event_id, is_present)`` per add or remove, keeping duplicates."""
    valid_events = events.filter(is_add() | is_remove())
    return valid_events.select(
        *ENTRY, "event_time", "event_id", is_add().alias("is_present")
    )


def deduplicate_add_events(events: DataFrame) -> DataFrame:
    """Return the distinct add events as ``(event_id, user_id, friend_id, event_time)``."""
    return events.filter(is_add()).select("event_id", *ENTRY, "event_time").distinct()


def get_added_edges(events: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, was_added)`` for each edge ever added; ``was_added`` is always true."""
    return (
        events.filter(is_add()).select(*ENTRY, lit(True).alias("was_added")).distinct()
    )


def get_latest_profile_updates(updates: DataFrame) -> DataFrame:
    """Return each user's latest profile update, breaking ties by highest ``update_id``."""
    newest_first = [desc("changed_at"), desc("update_id")]
    return top_per_group(updates, ["user_id"], newest_first, 1).drop("place")


def get_requested_pairs(
    requests: DataFrame, with_self_pairs: bool = False
) -> DataFrame:
    """Return the distinct requested pairs as ``(user_a, user_b)``, with the smaller id first."""
    valid_requests = (
        requests.dropna(subset=PAIR)
        if with_self_pairs
        else requests.filter("user_a != user_b")
    )
    return valid_requests.select(*ordered_pair(*PAIR)).distinct()


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct ``(request_id, user_a, user_b, requested_at)`` rows for two different users."""
    return (
        requests.filter("user_a != user_b")
        .select("request_id", *PAIR, "requested_at")
        .distinct()
    )
