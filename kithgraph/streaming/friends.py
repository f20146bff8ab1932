"""Streaming jobs that incrementally maintain the results of the four reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.jobs import lists
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.layouts import format_label_list
from kithgraph.operators.mutual import collect_sorted_labels
from kithgraph.operators.profiles import ages, get_profile_labels, find_youngest_friends
from kithgraph.operators.ranking import by_mutual_count, top_pairs, top_per_group
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.sources.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_stats,
)
from kithgraph.sources.sizes import broadcast_if_few
from kithgraph.sources.store import Table, TableStore
from kithgraph.streaming.job import StreamJob

ANSWERS = Table(
    "answers",
    "request_id long, link_status string, mutual_count long, friend_labels string",
)
LISTED = Table("listed", "user_id long, friend_id long, length long", keys=ENTRY)
LABELS = Table("labels", "user_id long, friend_label string", keys=("user_id",))
TOP_PAIRS = Table("top_pairs", "place int, user_a long, user_b long, mutual_count long")
AGES = Table("ages", "user_id long, age long", keys=("user_id",))
YOUNGEST_FRIENDS = Table(
    "youngest_friends",
    "user_id long, min_friend_age long, youngest_friend_id long",
    keys=("user_id",),
)


class PairLookups(StreamJob):
    """Appends one result per request, with the pair's link status and mutual friends.

    Friend lists and labels are cleaned and stored once. Each batch reads a pair's shorter list and
    probes the longer one for only those ids, so a high-degree user's list is never shuffled.
    """

    source = "pair_requests"
    output = ANSWERS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        friend_lists: DataFrame,
        user_profiles: DataFrame,
    ):
        super().__init__(spark, folder)
        self._friend_lists = friend_lists
        self._profiles = user_profiles

    def seed(self, store: TableStore) -> None:
        slices = FriendGraph(self._friend_lists).lists.rows
        store.replace(LISTED, slices.withColumn("friend_id", explode("members")))
        store.replace(LABELS, get_profile_labels(self._profiles))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id", "requested_at"]).select(
            "request_id", *PAIR
        )

    def update(self, store: TableStore, batch: DataFrame) -> None:
        is_valid = expr("(user_a != user_b) IS TRUE")
        valid = batch.filter(is_valid).select("request_id", *ordered_pair(*PAIR))
        linked = self._linked(store, valid.select(PAIR).distinct())
        pair_results = materialize_if_large(
            union_all(
                [linked, self._common_friends(store, linked.filter("reciprocal"))]
            )
            .groupBy(PAIR)
            .agg(
                expr("if(bool_or(reciprocal), 'mutual', 'one_way') AS link_status"),
                count("friend_id").alias("mutual_count"),
                collect_sorted_labels().alias("friend_labels"),
            )
        ).withColumn("friend_labels", format_label_list("friend_labels"))
        # Results are repeated per request, so a large result makes a hot key with fewer requests.
        request_counts = valid.groupBy(PAIR).count().join(pair_results, PAIR, "left")
        hot_keys = HotKeys.find(
            request_counts, PAIR, weight="count * (1 + coalesce(mutual_count, 0))"
        )
        answered = hot_keys.join(valid, pair_results, PAIR, "left").fillna(
            {"link_status": "none"}
        )
        invalid = batch.filter(~is_valid).withColumn("link_status", lit("invalid"))
        store.append(ANSWERS, union_all([answered, invalid]))

    @staticmethod
    def _linked(store: TableStore, pairs: DataFrame) -> DataFrame:
        """Return linked pairs with a ``reciprocal`` flag and the user with the ``shorter`` list."""
        entries = store.read(
            LISTED, only=materialize_with_stats(to_bidirectional_edges(pairs)).lookup
        )
        lower_degree_user = expr("min_by(user_id, struct(length, user_id)) AS shorter")
        is_reciprocal = expr("count(*) = 2 AS reciprocal")
        return materialize(
            entries.groupBy(*ordered_pair()).agg(is_reciprocal, lower_degree_user)
        )

    @staticmethod
    def _common_friends(store: TableStore, friendships: DataFrame) -> DataFrame:
        """Return ``(user_a, user_b, friend_id, friend_label)``; the label is null if no profile."""
        pairs = friendships.selectExpr(*PAIR, "shorter AS user_id")
        shorter_lists = store.read(
            LISTED,
            only=materialize_with_stats(pairs.select("user_id").distinct()).lookup,
        )
        higher_degree_user = "if(user_id = user_a, user_b, user_a) AS user_id"
        probes = materialize_with_stats(
            skew_join(pairs, shorter_lists, "user_id").selectExpr(
                *PAIR, higher_degree_user, "friend_id"
            )
        )
        matches = store.read(LISTED, only=probes.lookup.select(ENTRY))
        mutual = materialize(
            skew_join(probes.rows, matches, ENTRY, "left_semi").drop("user_id")
        )
        users = materialize_with_stats(
            mutual.selectExpr("friend_id AS user_id").distinct()
        )
        labels = store.read(LABELS, only=users.lookup).withColumnRenamed(
            "user_id", "friend_id"
        )
        return skew_join(mutual, labels, "friend_id", "left")


class TopPairs(StreamJob):
    """Publishes the ``k`` pairs with the most mutual friends after every batch of events."""

    source = "friend_events"
    output = TOP_PAIRS

    def __init__(
        self, spark: SparkSession, folder: str, friend_lists: DataFrame, k: int = 10
    ):
        super().__init__(spark, folder)
        self._friend_lists = friend_lists
        self._k = k

    def seed(self, store: TableStore) -> None:
        lists.seed_counts(store, self._friend_lists)
        self._rank(store, store.read(lists.MUTUAL_COUNTS))

    def update(self, store: TableStore, batch: DataFrame) -> None:
        """Rerank only the previous top ``k`` and the changed pairs, unless a top count decreased.

        If one did, rescan the stored counts. No pair can qualify below the lowest count of the
        previous top pairs or below the ``k``-th highest changed pair, so the scan skips most files.
        """
        changed = lists.apply_events_to_counts(store, batch)
        previous_top = store.read(TOP_PAIRS)
        decreased = (
            changed.join(broadcast_if_few(previous_top, self._k), PAIR, "left_semi")
            .withColumn("mutual_count", expr("coalesce(new_count, -1)"))
            .filter("mutual_count < old_count")
        )
        num_decreased, threshold = (
            union_all([previous_top, decreased])
            .agg(count("old_count"), F.min("mutual_count"))
            .first()
        )
        candidates = changed.dropna(subset="new_count").withColumnRenamed(
            "new_count", "mutual_count"
        )
        if num_decreased:
            top_candidates = top_pairs(candidates, self._k)
            num_top, min_count = top_candidates.agg(
                count("*"), F.min("mutual_count")
            ).first()
            if num_top == self._k:
                threshold = max(threshold, min_count)
            self._rank(
                store,
                store.read(lists.MUTUAL_COUNTS).filter(f"mutual_count >= {threshold}"),
            )
            return
        max_count = F.max("mutual_count").alias("mutual_count")
        self._rank(
            store, union_all([previous_top, candidates]).groupBy(PAIR).agg(max_count)
        )

    def _rank(self, store: TableStore, counts: DataFrame) -> None:
        top_k = top_pairs(counts, self._k)
        store.replace(TOP_PAIRS, top_per_group(top_k, [], by_mutual_count(), self._k))


class YoungestFriends(StreamJob):
    """Tracks each user's youngest friend, recomputing only for friend lists that changed."""

    source = "friend_events"
    output = YOUNGEST_FRIENDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        friend_lists: DataFrame,
        user_profiles: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, folder)
        self._graph = FriendGraph(friend_lists)
        self._ages = ages(user_profiles, as_of)

    def seed(self, store: TableStore) -> None:
        lists.seed_entries(store, self._graph.entries)
        user_ages = store.replace(AGES, self._ages)
        store.replace(YOUNGEST_FRIENDS, find_youngest_friends(self._graph, user_ages))

    def update(self, store: TableStore, batch: DataFrame) -> None:
        changed_users = materialize_with_stats(
            lists.apply_events(store, batch).select("user_id").distinct()
        )
        graph = lists.current_graph(store, changed_users)
        friend_ids = materialize_with_stats(
            graph.listed.selectExpr("friend_id AS user_id").distinct()
        )
        youngest = find_youngest_friends(
            graph, store.read(AGES, only=friend_ids.lookup)
        )
        store.upsert(YOUNGEST_FRIENDS, youngest, cleared=changed_users.rows)
