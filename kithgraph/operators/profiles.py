"""Derive labels, ages and addresses from profiles, for users and their friends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, min_by, struct

from kithgraph.functions.dates import age_on, birth_date, is_parseable_dob
from kithgraph.functions.ids import hash_bucket
from kithgraph.functions.text import normalize_text, or_empty
from kithgraph.operators.graph import FriendGraph
from kithgraph.sources.sizes import is_large, is_small, estimate_task_count

ADDRESS_COLUMNS = ["address", "city", "state"]


def get_profile_labels(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_label)`` using raw ``first_name:state``, with nulls as empty."""
    label = concat(or_empty("first_name"), lit(":"), or_empty("state"))
    return profiles.select("user_id", label.alias("friend_label"))


def get_addresses(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, address, city, state)`` without normalization."""
    return profiles.select("user_id", *ADDRESS_COLUMNS)


def get_known_states(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, state)`` with the state normalized, skipping null or blank states."""
    with_state = profiles.filter("trim(state) != ''")
    return with_state.select("user_id", normalize_text("state").alias("state"))


def with_birth_dates(profiles: DataFrame) -> DataFrame:
    """Add ``birth_date``, which is null where ``dob`` cannot be parsed."""
    return profiles.withColumn("birth_date", birth_date("dob"))


def ages(profiles: DataFrame, as_of: date, unreadable: int | None = 0) -> DataFrame:
    """Return ``(user_id, age)`` on the ``as_of`` date.

    Missing or unparseable dates get the default age ``unreadable``, or are dropped if it is None.
    """
    age = age_on(as_of, birth_date("dob"))
    if unreadable is None:
        return profiles.filter(is_parseable_dob("dob")).select(
            "user_id", age.alias("age")
        )
    return profiles.select("user_id", coalesce(age, lit(unreadable)).alias("age"))


def with_friend_labels(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, friend_label)`` for each edge whose friend has a profile."""
    joined = graph.hot.join_friend(graph.entries, get_profile_labels(profiles))
    return joined.select("user_id", "friend_id", "friend_label")


def with_friend_ages(graph: FriendGraph, user_ages: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, age)`` for each edge whose friend has an age."""
    friend_ages = graph.hot.join_friend(graph.entries, user_ages)
    return friend_ages.select("user_id", "friend_id", "age")


def find_youngest_friends(graph: FriendGraph, user_ages: DataFrame) -> DataFrame:
    """Return ``(user_id, min_friend_age, youngest_friend_id)`` over listed friends with an age.

    Duplicates do not affect a minimum, so the shuffle to deduplicate all edges is skipped.
    """

    def aggregate_youngest(friend_ages: DataFrame, *group_cols: str) -> DataFrame:
        youngest_id = min_by("friend_id", struct("age", "friend_id")).alias("friend_id")
        return friend_ages.groupBy(*group_cols).agg(
            F.min("age").alias("age"), youngest_id
        )

    hot_keys = graph.hot
    entries = hot_keys.without_copies(graph.listed, "friend_id")
    if not is_large(graph.source):
        friend_ages = hot_keys.join_friend(entries, user_ages)
    else:
        # Ids compress so well that AQE would leave a single task sorting many millions of rows.
        num_partitions = max(
            estimate_task_count(graph.source),
            graph.spark.sparkContext.defaultParallelism,
        )
        if not is_small(user_ages):
            entries = hot_keys.spread(
                entries, "friend_id", hot_keys.salts_of("friend_id"), num_partitions
            )
        salt = hash_bucket(hot_keys.salts_of("user_id"), "friend_id")
        salted = hot_keys.join_friend(entries, user_ages).withColumn("salt", salt)
        friend_ages = aggregate_youngest(
            salted.repartition(num_partitions, "user_id", "salt"), "user_id", "salt"
        )
    return aggregate_youngest(friend_ages, "user_id").toDF(
        "user_id", "min_friend_age", "youngest_friend_id"
    )


def compute_min_friend_ages(
    graph: FriendGraph, profiles: DataFrame, as_of: date, unreadable: int | None = 0
) -> DataFrame:
    """Return ``(user_id, min_friend_age)``. See :func:`ages` for ``unreadable``."""
    return find_youngest_friends(graph, ages(profiles, as_of, unreadable)).drop(
        "youngest_friend_id"
    )


def with_addresses(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each user's address columns, which are null if the user has no profile."""
    other_cols = [name for name in users.columns if name != "user_id"]
    return users.join(get_addresses(profiles), "user_id", "left").select(
        "user_id", *ADDRESS_COLUMNS, *other_cols
    )
