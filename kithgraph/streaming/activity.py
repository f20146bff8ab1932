"""Streaming analytics on the event log: volume, reciprocal adds, bursts and trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    least,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    window,
)

from kithgraph.analytics.activity import find_reciprocal_adds, detect_add_bursts
from kithgraph.functions.dates import DAY, MINUTE, micros, micros_between, utc_day
from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.frames import sum_by_key, union_all
from kithgraph.operators.logs import is_add, is_remove
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import (
    Saved,
    materialize_if_large,
    materialize_with_stats,
)
from kithgraph.sources.store import Table, TableStore
from kithgraph.sources.tables import SCHEMAS
from kithgraph.streaming.job import StreamJob

LATE_EVENTS = Table("late_events", SCHEMAS["friend_events"])
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    "hour_start timestamp, add_count long, remove_count long, other_count long, active_users long",
)

# Spark's default Parquet timestamp encoding does not support data skipping, but event_day does.
ADDS = Table(
    "adds",
    "event_id long, user_a long, user_b long, user_id long, friend_id long, "
    "event_time timestamp, event_day date",
)
ADD_BACKS = Table(
    "add_backs",
    "user_a long, user_b long, first_matched_at timestamp, match_count long",
    keys=("user_a", "user_b"),
)
BURSTS = Table(
    "bursts",
    "user_id long, started_at timestamp, ended_at timestamp, add_count long, target_count long",
    keys=("user_id", "started_at"),
)
DAILY_ADDS = Table(
    "daily_adds",
    "friend_id long, user_id long, day int",
    keys=("friend_id", "user_id", "day"),
)
TRENDING = Table(
    "trending", "window_start timestamp, place int, friend_id long, adder_count long"
)


class HourlyActivity(StreamJob):
    """Counts adds, removes and active users per hour. Events over a day late go to a side table."""

    source = "friend_events"
    output = HOURLY_ACTIVITY
    max_delay = DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate events and add one marker row per active user per hour."""
        events = stream.dropDuplicates(["event_id", "event_time"])
        visits = stream.filter(~self._is_late()).select(
            window("event_time", "1 hour"), "user_id"
        )
        return union_all(
            [events, visits.distinct().selectExpr("window.start AS visited_hour")]
        )

    def update(self, store: TableStore, batch: DataFrame) -> None:
        store.append(LATE_EVENTS, batch.filter(self._is_late()))
        events = batch.filter(~self._is_late()).select(
            window("event_time", "1 hour").start.alias("hour_start"),
            is_add().cast("int").alias("add_count"),
            is_remove().cast("int").alias("remove_count"),
            (~is_add() & ~is_remove()).cast("int").alias("other_count"),
        )
        visits = batch.selectExpr(
            "visited_hour AS hour_start", "1 AS active_users"
        ).dropna()
        totals = sum_by_key("hour_start", [store.read(HOURLY_ACTIVITY), events, visits])
        store.replace(HOURLY_ACTIVITY, totals)

    def _is_late(self) -> Column:
        return micros_between("event_time", "arrived_at") > micros(self.max_delay)


class _AddHistoryJob(StreamJob):
    """Stores deduplicated add events and reads back only the history relevant to each batch.

    That history also identifies redelivered events, so the job needs no streaming state.
    """

    source = "friend_events"

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = utc_day("event_time").alias("event_day")
        return stream.filter(is_add()).select(
            "event_id", *ordered_pair(), *ENTRY, "event_time", day
        )

    @staticmethod
    def _touched(batch: DataFrame, keys: list[str]) -> Saved:
        """Return the batch's distinct ``keys`` and ``earliest`` event time in epoch micros."""
        first_seen = batch.groupBy(keys).agg(
            expr("min(unix_micros(event_time)) AS first")
        )
        return materialize_with_stats(first_seen, earliest=F.min("first"))

    @staticmethod
    def _adds_since(
        store: TableStore, affected_keys: Saved, since_micros: int
    ) -> DataFrame:
        """Read the stored adds for ``affected_keys`` from the UTC day of ``since_micros`` on."""
        first_day = utc_day(timestamp_micros(lit(since_micros)))
        history = store.read(ADDS, only=affected_keys.lookup.drop("first"))
        return history.filter(col("event_day") >= first_day)

    @staticmethod
    def _keep_new(store: TableStore, batch: DataFrame, history: DataFrame) -> DataFrame:
        """Append and return the batch's distinct adds that are not already in ``history``."""
        return store.append(
            ADDS, batch.distinct().join(history, "event_id", "left_anti")
        )


class AddBacks(_AddHistoryJob):
    """Tracks pairs of users who added each other within a day.

    A stream-stream self-join would emit every match, which is quadratic for two users who
    repeatedly add each other. The new matches in each batch are counted instead.
    """

    output = ADD_BACKS
    within = DAY

    def update(self, store: TableStore, batch: DataFrame) -> None:
        pairs = self._touched(batch, PAIR)
        if not pairs.count:
            return
        history = self._adds_since(
            store, pairs, pairs.totals["earliest"] - micros(self.within)
        )
        new_adds = self._keep_new(store, batch, history)
        matches = materialize_with_stats(
            find_reciprocal_adds(new_adds, history, self.within)
        )
        existing = store.read(ADD_BACKS, only=matches.lookup.select(PAIR))
        totals = (
            existing.unionByName(matches.rows)
            .groupBy(PAIR)
            .agg(
                F.min("first_matched_at").alias("first_matched_at"),
                F.sum("match_count").alias("match_count"),
            )
        )
        store.upsert(ADD_BACKS, totals)


class AddBursts(_AddHistoryJob):
    """Tracks sessions in which a user added many people in quick succession.

    Spark's session windows emit a session only after the watermark closes it. This job flags a
    session as soon as it reaches ``min_adds``, and a late add can still extend or merge sessions.
    """

    output = BURSTS
    max_gap = 5 * MINUTE
    min_adds = 10

    def update(self, store: TableStore, batch: DataFrame) -> None:
        users = self._touched(batch, ["user_id"])
        if not users.count:
            return
        # Any session affected by a new add either started after this cutoff or is already a burst.
        cutoff = users.totals["earliest"] - micros(self.min_adds * self.max_gap)
        is_recent = unix_micros("ended_at") >= cutoff
        reopened = materialize_with_stats(
            store.read(BURSTS, only=users.lookup.drop("first")).filter(is_recent),
            start=least(F.min(unix_micros("started_at")), lit(cutoff)),
        )
        history = self._adds_since(store, users, reopened.totals["start"])
        adds = history.unionByName(self._keep_new(store, batch, history))
        bursts = detect_add_bursts(adds, self.max_gap, self.min_adds).filter(is_recent)
        store.upsert(BURSTS, bursts, cleared=reopened.rows)


class TrendingUsers(StreamJob):
    """Tracks the users added by the most people in 7-day sliding windows aligned to UTC midnight.

    Adds are stored once per user, friend and day, so the job needs no streaming state. Each batch
    recomputes counts only for the affected users and windows.
    """

    source = "friend_events"
    output = TRENDING
    places = 10
    days = 7

    def prepare(self, stream: DataFrame) -> DataFrame:
        adds = stream.filter(is_add()).filter("user_id != friend_id")
        return adds.select(
            "friend_id", "user_id", unix_date(utc_day("event_time")).alias("day")
        )

    def update(self, store: TableStore, batch: DataFrame) -> None:
        """Rerank only the previous and the recounted top users, since counts never decrease."""
        adds = store.upsert(DAILY_ADDS, batch.distinct())
        day_range = F.min("day").alias("first"), F.max("day").alias("last")
        targets = materialize_with_stats(
            adds.groupBy("friend_id").agg(*day_range), first=F.min("first")
        )
        if not targets.count:
            return
        candidates = (
            union_all(
                [store.read(TRENDING), self._leaders(self._recount(store, targets))]
            )
            .groupBy("window_start", "friend_id")
            .agg(F.max("adder_count").alias("adder_count"))
        )
        store.replace(TRENDING, self._leaders(candidates))

    def _recount(self, store: TableStore, targets: Saved) -> DataFrame:
        """Count the top targets' distinct adders in each window that overlaps their day range.

        A count changes only when an adder enters or leaves the window. Targets are therefore
        counted and ranked per interval of consecutive windows, and only the top targets of each
        interval are exploded to one row per window.
        """
        lookback = self.days - 1
        stored = store.read(DAILY_ADDS, only=targets.lookup.select("friend_id"))
        recent = stored.filter(col("day") >= targets.totals["first"] - lookback)
        # A repeat add counts only in windows that do not contain the same user's previous add.
        prev_day = "lag(day) OVER (PARTITION BY friend_id, user_id ORDER BY day)"
        interval_start = (
            f"greatest(day - {lookback}, first - {lookback}, {prev_day} + 1) AS opens"
        )
        over_clause = "OVER (PARTITION BY friend_id ORDER BY start)"
        intervals = (
            skew_join(materialize_if_large(recent), targets.lookup, "friend_id")
            .selectExpr("friend_id", interval_start, "least(day, last) + 1 AS closes")
            .filter("opens < closes")
            .selectExpr("friend_id", "stack(2, opens, 1, closes, -1) AS (start, step)")
            .groupBy("friend_id", "start")
            .agg(F.sum("step").alias("step"))
            .selectExpr(
                "*",
                f"sum(step) {over_clause} AS adder_count",
                f"lead(start) {over_clause} AS end",
            )
            .filter("adder_count > 0")
        )
        order_by = [desc("adder_count"), "friend_id"]
        return (
            top_per_group(intervals, ["start", "end"], order_by, self.places)
            .withColumn("start", expr("explode(sequence(start, end - 1))"))
            .withColumn("window_start", timestamp_micros(col("start") * micros(DAY)))
            .select("window_start", "friend_id", "adder_count")
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        order_by = [desc("adder_count"), "friend_id"]
        return top_per_group(counts, ["window_start"], order_by, self.places)
