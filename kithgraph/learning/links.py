"""Link prediction and reciprocity models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from kithgraph.functions.dates import DAY, SECOND, micros, micros_between
from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.learning.features import (
    UNLINKED_PAIR_FEATURES,
    build_unlinked_pair_attributes,
)
from kithgraph.learning.training import Predictions, classify_held_out, is_held_out
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import get_added_edges, deduplicate_add_events
from kithgraph.operators.timeline import Timeline
from kithgraph.sources.scratch import materialize

ENTRY_TO_PAIR_COLUMNS = {"user_id": "user_a", "friend_id": "user_b"}
PAIR_TO_ENTRY_COLUMNS = {"user_a": "user_id", "user_b": "friend_id"}

# A sender's first add has no previous event, so its time gap defaults to one day.
FIRST_ADD_FEATURES = {
    **UNLINKED_PAIR_FEATURES,
    "log_sent_before": "log1p(sent_before)",
    "log_received_before": "log1p(received_before)",
    "log_pause": f"log1p(least(pause, {micros(DAY)}) / {micros(SECOND)})",
}


def predict_new_links(
    graph: FriendGraph,
    profiles: DataFrame,
    requests: DataFrame,
    events: DataFrame,
    as_of: date,
) -> Predictions:
    """Predict whether a viewer will add an unlinked user they looked up.

    Returns ``(user_a, user_b, was_added, score)``. The event log supplies only the labels. All
    features come from the stored adjacency lists and profiles.
    """
    viewed_pairs = requests.filter("user_a != user_b").select(PAIR).distinct()
    added_pairs = get_added_edges(events).withColumnsRenamed(ENTRY_TO_PAIR_COLUMNS)
    labelled_pairs = viewed_pairs.join(added_pairs, PAIR, "left").fillna(
        {"was_added": False}
    )
    candidates = build_unlinked_pair_attributes(graph, profiles, as_of, labelled_pairs)
    in_training = ~is_held_out("user_a")
    return classify_held_out(
        candidates, UNLINKED_PAIR_FEATURES, "was_added", in_training, PAIR
    )


def _get_first_adds(events: DataFrame) -> DataFrame:
    """Return each pair's first add, from ``user_a`` to ``user_b``, with prior activity features."""
    count_agg = (F.sum, lit(1))
    sender_timeline = Timeline.by_time(events, ["user_id"], "event_time", "event_id")
    receiver_timeline = Timeline.by_time(
        events, ["friend_id"], "event_time", "event_id"
    )
    adds = deduplicate_add_events(events).filter("user_id != friend_id")
    # A timeline with hot keys reads its input twice, so apply the one that is usually skewed first.
    adds = receiver_timeline.before(adds, received_before=count_agg)
    if sender_timeline.hot:
        adds = materialize(adds)
    adds = sender_timeline.before(
        adds, sent_before=count_agg, last_sent_at=(F.max, col("event_time"))
    )
    gap = micros_between("last_sent_at", "event_time").alias("pause")
    add_event = struct(
        "event_time", "event_id", *ENTRY, "sent_before", "received_before", "pause"
    )
    is_reciprocated = expr("min(user_id) != max(user_id) AS was_returned")
    adds = adds.select("*", gap).drop("last_sent_at")
    if not sender_timeline.hot:
        # Shuffle before aggregating: a partition rarely holds two adds for the same pair, and raw
        # rows are smaller than partial aggregates.
        adds = adds.repartition(least(*ENTRY), greatest(*ENTRY))
    return (
        adds.groupBy(*ordered_pair())
        .agg(F.min(add_event).alias("opening"), is_reciprocated)
        .select("opening.*", "was_returned")
        .drop("event_time", "event_id")
        .withColumnsRenamed(ENTRY_TO_PAIR_COLUMNS)
    )


def predict_reciprocal_adds(
    graph: FriendGraph, profiles: DataFrame, events: DataFrame, as_of: date
) -> Predictions:
    """Predict whether an add between unlinked users will be reciprocated.

    Returns ``(user_id, friend_id, was_returned, score)``. To avoid leakage, event log features use
    only events before the add being scored.
    """
    first_adds = build_unlinked_pair_attributes(
        graph, profiles, as_of, _get_first_adds(events)
    )
    edges = first_adds.withColumnsRenamed(PAIR_TO_ENTRY_COLUMNS)
    in_training = ~is_held_out("user_id")
    return classify_held_out(
        edges, FIRST_ADD_FEATURES, "was_returned", in_training, ENTRY
    )
