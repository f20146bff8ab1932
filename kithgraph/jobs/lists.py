"""Jobs that maintain stored friend lists and the mutual-friend counts derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.jobs.merging import upsert_newer
from kithgraph.operators.graph import FriendGraph, get_distinct_users
from kithgraph.operators.lists import apply_list_edits
from kithgraph.operators.logs import is_add, is_remove, get_edge_changes
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.overlap import compute_requested_overlaps
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.slices import SlicedLists
from kithgraph.settings import RECOUNT_PERCENT
from kithgraph.sources.scratch import (
    Saved,
    materialize,
    materialize_if_large,
    materialize_with_stats,
)
from kithgraph.sources.sizes import can_broadcast_rows, input_bytes
from kithgraph.sources.store import Table, TableStore
from kithgraph.sources.tables import SCHEMAS

# One row per friend-list entry, with the latest event applied to it. Removed entries are kept as
# tombstones so that an older, late-arriving add cannot restore them.
ENTRIES = Table(
    "entries",
    "user_id long, friend_id long, event_time timestamp, event_id long, is_present boolean",
    keys=("user_id", "friend_id"),
)
INVALID_EVENTS = Table("unusable_events", SCHEMAS["friend_events"], keys=("event_id",))
MUTUAL_COUNTS = Table(
    "mutual_counts",
    "user_a long, user_b long, mutual_count long",
    keys=("user_a", "user_b"),
)


def seed_entries(store: TableStore, entries: DataFrame) -> None:
    """Initialize the entries table from distinct ``(user_id, friend_id)`` rows."""
    defaults = {"event_time": lit(None), "event_id": lit(None), "is_present": lit(True)}
    store.replace(ENTRIES, entries.withColumns(defaults))


def current_graph(store: TableStore, users: Saved | None = None) -> FriendGraph:
    """Build a graph from the current entries, optionally limited to the given distinct ``users``.

    If ``users`` is small enough to broadcast, their entries are looked up by key. Otherwise the
    changes are applied to each list in the base layer.
    """
    if users is not None and can_broadcast_rows(store.spark, users.count):
        user_entries = (
            store.read(ENTRIES, only=users.lookup).filter("is_present").select(ENTRY)
        )
        return FriendGraph(materialize_if_large(user_entries))
    base, changes = store.layers(ENTRIES)
    entries = base.filter("is_present").select(ENTRY)
    edits = changes.selectExpr(*ENTRY, "_live AND is_present AS is_present")
    hot_keys = HotKeys.find(entries.union(edits.select(ENTRY)), *ENTRY)
    updated_lists = apply_list_edits(
        entries, edits.filter("user_id IS NOT NULL"), hot_keys
    )
    if users is not None:
        updated_lists = hot_keys.join(updated_lists, users.rows, "user_id", "left_semi")
    return FriendGraph.of_lists(SlicedLists(updated_lists, hot_keys))


def apply_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Merge add and remove events into the entries table, and return the upserted rows."""
    return upsert_newer(
        store, ENTRIES, get_edge_changes(events), ["event_time", "event_id"]
    )


def merge_events(
    friend_lists: DataFrame, events: DataFrame, store_path: str
) -> DataFrame:
    """Merge events into the friend lists at ``store_path``, and return the current entries.

    The first run seeds the store from ``friend_lists``. The result is unaffected by batching, event
    order or duplicates. Events that are neither an add nor a remove go to a quarantine table.
    """
    store = TableStore(events.sparkSession, store_path)
    if not store.version:
        seed_entries(store, FriendGraph(friend_lists).entries)
    store.upsert(INVALID_EVENTS, events.filter(~is_add() & ~is_remove()).distinct())
    apply_events(store, events)
    store.publish()
    return (
        store.read(ENTRIES)
        .filter("is_present")
        .selectExpr(*ENTRY, "event_time AS last_added_at")
    )


def seed_counts(store: TableStore, friend_lists: DataFrame) -> None:
    """Initialize the entries table and the mutual-friend counts of every pair in it."""
    graph = FriendGraph(friend_lists)
    seed_entries(store, graph.lists.entries())
    counts = MutualFriends.of_all_pairs(graph).counts()
    # Halve the size estimate: on a large graph, packed and unpacked probes scan the same lists,
    # which inflates the input size without adding output rows.
    store.replace(MUTUAL_COUNTS, counts, size=input_bytes(counts) // 2)


def affected_pairs(store: TableStore, upserted_entries: DataFrame) -> Saved:
    """Return a superset of the pairs whose counts ``upserted_entries`` may have changed.

    For a regular user, this includes all their pairs. For a hub (hot key), it includes only pairs
    where the other user is, or has ever listed, an id that a hub just added or removed.
    """
    updated_users = materialize_with_stats(
        upserted_entries.select("user_id").distinct()
    )
    entries = store.read(ENTRIES, only=updated_users.lookup).select(ENTRY)
    if hubs := HotKeys.find(entries, "user_id"):
        is_hub = hubs.holds("user_id")
        targets = materialize_with_stats(
            upserted_entries.filter(is_hub).select("friend_id").distinct()
        )
        in_neighbors = store.read(ENTRIES, only=targets.lookup).select("user_id")
        affected_users = materialize_with_stats(
            targets.rows.union(in_neighbors).distinct()
        )
        hub_entries = entries.filter(is_hub).join(
            affected_users.lookup, "friend_id", "left_semi"
        )
        entries = entries.filter(~is_hub).unionByName(hub_entries)
    return materialize_with_stats(entries.select(*ordered_pair()).distinct())


def _recount(
    store: TableStore, upserted_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and recomputed counts for a superset of the affected pairs.

    A large batch affects nearly every list, so a full recompute is then cheaper than identifying
    the affected pairs.
    """
    threshold_percent = RECOUNT_PERCENT.get(store.spark)
    if 100 * input_bytes(upserted_entries) > threshold_percent * store.size(ENTRIES):
        return (
            store.read(MUTUAL_COUNTS),
            MutualFriends.of_all_pairs(current_graph(store)).counts(),
        )
    affected = affected_pairs(store, upserted_entries)
    graph = current_graph(
        store, materialize_with_stats(get_distinct_users(affected.rows))
    )
    stored_counts = store.read(MUTUAL_COUNTS, only=affected.lookup)
    return stored_counts, compute_requested_overlaps(
        graph.lists, affected.lookup
    ).counts().drop("reciprocal")


def apply_events_to_counts(store: TableStore, events: DataFrame) -> DataFrame:
    """Update entries and counts; return the changes: ``(user_a, user_b, old_count, new_count)``."""
    old_counts, new_counts = _recount(store, apply_events(store, events))
    changes = materialize(
        old_counts.withColumnRenamed("mutual_count", "old_count")
        .join(new_counts.withColumnRenamed("mutual_count", "new_count"), PAIR, "full")
        .filter("old_count IS DISTINCT FROM new_count")
    )
    counts = changes.filter("new_count IS NOT NULL").withColumnRenamed(
        "new_count", "mutual_count"
    )
    store.upsert(MUTUAL_COUNTS, counts, cleared=changes.filter("new_count IS NULL"))
    return changes


def refresh_counts(
    friend_lists: DataFrame, events: DataFrame, store_path: str
) -> DataFrame:
    """Refresh the mutual-friend counts at ``store_path``, and return the changes.

    The first run computes all counts from ``friend_lists``. A null count means that the pair does
    not exist.
    """
    store = TableStore(events.sparkSession, store_path)
    if not store.version:
        seed_counts(store, friend_lists)
        store.publish()
    changes = apply_events_to_counts(store, events)
    store.publish()
    return changes
