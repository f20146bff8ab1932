"""History reconstructed by replaying change logs over the stored tables in event-time order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from kithgraph.functions.dates import utc_day
from kithgraph.functions.ids import ENTRY
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import get_edge_changes
from kithgraph.operators.profiles import ADDRESS_COLUMNS
from kithgraph.operators.timeline import Timeline, periods, value_changes


def _entry_records(graph: FriendGraph, events: DataFrame) -> tuple[DataFrame, Timeline]:
    """Return the snapshot and log records for each entry, along with their timeline.

    ``value`` is true if the entry is present and null if absent. Snapshot rows have no timestamp.
    """
    changes = get_edge_changes(events).withColumn(
        "value", expr("nullif(is_present, false)")
    )
    records = union_all(
        [changes.drop("is_present"), graph.listed.withColumn("value", lit(True))]
    )
    return records, Timeline.by_time(records, ENTRY, "event_time", "event_id")


def entry_periods(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Return entry validity periods: ``(user_id, friend_id, period_no, valid_from, valid_to)``."""
    records, timeline = _entry_records(graph, events)
    return periods(records, timeline).drop("value")


def compute_entry_deltas(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Return records that change an entry's state, with ``step`` +1 if added and -1 if removed."""
    records, timeline = _entry_records(graph, events)
    changes = value_changes(records, timeline)
    return changes.withColumn("step", expr("if(value, 1, -1)")).drop("value")


def address_periods(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each user's address history (SCD Type 2). A delete closes the current period.

    Returns ``(user_id, period_no, address, city, state, valid_from, valid_to)``.
    """
    address = struct(*ADDRESS_COLUMNS)
    new_address = when(~col("is_delete"), address).alias("value")
    address_updates = updates.select("user_id", "changed_at", "update_id", new_address)
    records = union_all(
        [address_updates, profiles.select("user_id", address.alias("value"))]
    )
    timeline = Timeline.by_time(records, ["user_id"], "changed_at", "update_id")
    address_history = periods(records, timeline)
    return address_history.select(
        "user_id", "period_no", "value.*", "valid_from", "valid_to"
    )


def daily_growth(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Return ``(event_day, opened, closed, total_entries)`` for every day that the log spans."""
    event_day = utc_day("event_time").alias("event_day")
    date_spine = (
        get_edge_changes(events)
        .select(unix_date(event_day).alias("day"))
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("event_day"))
    )
    # The window runs over one row per day. Snapshot entries have a null day, so they sort first.
    running_total = F.sum(col("opened") - col("closed")).over(
        Window.orderBy("event_day")
    )
    return (
        union_all(
            [compute_entry_deltas(graph, events).select(event_day, "step"), date_spine]
        )
        .groupBy("event_day")
        .agg(expr("count_if(step > 0) AS opened"), expr("count_if(step < 0) AS closed"))
        .withColumn("total_entries", running_total)
        .filter("event_day IS NOT NULL")
    )
