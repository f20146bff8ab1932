"""Streaming ingestion of adjacency files into friendships, and of updates into profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader

from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.functions.text import normalize_text
from kithgraph.jobs.profiles import PROFILES, apply_updates, seed_profiles
from kithgraph.operators.frames import sum_by_key, union_all
from kithgraph.operators.parsing import parse_lists
from kithgraph.sources.sizes import broadcast_if_few
from kithgraph.sources.store import Table, TableStore
from kithgraph.sources.text import is_line_table
from kithgraph.streaming.job import StreamJob

FRIENDSHIPS = Table(
    "friendships",
    "user_a long, user_b long, confirmed_line_no long",
    keys=("user_a", "user_b"),
)
FIRST_STATES = Table(
    "first_states", "user_id long, first_state string", keys=("user_id",)
)
RESIDENTS = Table(
    "residents",
    "state string, residents_before long, residents_now long, moved_in long",
)


class FriendshipIngest(StreamJob):
    """Records each friendship once both users have listed it, however far apart their lines are."""

    source = "adjacency_lines"
    output = FRIENDSHIPS

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Read a table of lines if ``path`` ends in ``.parquet``, otherwise plain adjacency text.

        Text files that arrive incrementally have no global numbering, so ``line_no`` is null.
        """
        if is_line_table(path):
            return super().read(reader, path)
        return reader.text(path).selectExpr(
            "bigint(NULL) AS line_no", "value AS raw_line"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_lists(stream)
            .selectExpr("line_no", "user_id", "explode_outer(friends) AS friend_id")
            .filter("user_id != friend_id")
            .groupBy(*ordered_pair())
            .agg(
                expr("min(line_no) FILTER (WHERE user_id < friend_id) AS a_line"),
                expr("min(line_no) FILTER (WHERE user_id > friend_id) AS b_line"),
                expr("min(user_id) != max(user_id) AS by_both"),
            )
            .filter("by_both")
            .selectExpr(*PAIR, "greatest(a_line, b_line) AS confirmed_line_no")
        )

    def update(self, store: TableStore, batch: DataFrame) -> None:
        store.upsert(FRIENDSHIPS, batch)


class ProfileIngest(StreamJob):
    """Maintains the profile table and per-state counts of residents and users who moved in."""

    source = "profile_updates"
    output = RESIDENTS

    def __init__(self, spark: SparkSession, folder: str, user_profiles: DataFrame):
        super().__init__(spark, folder)
        self._profiles = user_profiles

    def seed(self, store: TableStore) -> None:
        seed_profiles(store, self._profiles)
        first_states = self._profiles.withColumn("first_state", normalize_text("state"))
        residents = store.replace(FIRST_STATES, first_states).selectExpr(
            "first_state AS state",
            "1 AS residents_before",
            "1 AS residents_now",
            "0 AS moved_in",
        )
        store.replace(RESIDENTS, sum_by_key("state", [residents]))

    def update(self, store: TableStore, batch: DataFrame) -> None:
        """Subtract changed users from their last published state and add them to their new one."""
        changed = apply_updates(store, batch)
        users = broadcast_if_few(changed.select("user_id"), changed.count())
        published = self.store().read(PROFILES, only=users)
        signed_profiles = [
            published.withColumn("step", lit(-1)),
            changed.withColumn("step", lit(1)),
        ]
        deltas = (
            union_all(signed_profiles)
            .filter("NOT is_delete")
            .select("user_id", normalize_text("state").alias("state"), "step")
            .join(store.read(FIRST_STATES, only=users), "user_id", "left")
            .selectExpr(
                "state",
                "step AS residents_now",
                "if(state != first_state, step, 0) AS moved_in",
            )
        )
        residents = sum_by_key("state", [store.read(RESIDENTS), deltas])
        store.replace(
            RESIDENTS, residents.filter("residents_before + residents_now > 0")
        )
