"""Entity resolution: group accounts that belong to the same household or person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from kithgraph.algorithms.components import find_components_from_edges
from kithgraph.functions.dates import birth_date, is_parseable_dob
from kithgraph.functions.ids import PAIR
from kithgraph.functions.text import normalize_text, normalize_and_collapse_spaces
from kithgraph.operators.frames import sum_by_key
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.profiles import ADDRESS_COLUMNS
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import materialize, materialize_if_large


def _group_matching_users(users: DataFrame) -> DataFrame:
    """Return ``(user_id, group_id, member_count)`` for users matching another on all other columns.

    ``group_id`` is the smallest ``user_id`` in the group.
    """
    key_cols = [name for name in users.columns if name != "user_id"]
    groups = (
        users.groupBy(key_cols)
        .agg(F.min("user_id").alias("group_id"), count("*").alias("member_count"))
        .filter("member_count > 1")
    )
    return materialize(skew_join(users, groups, key_cols).drop(*key_cols))


def _household_members(profiles: DataFrame) -> DataFrame:
    with_address = profiles.filter(
        " AND ".join(f"trim({name}) != ''" for name in ADDRESS_COLUMNS)
    )
    members = _group_matching_users(
        with_address.select(
            "user_id",
            *(
                normalize_and_collapse_spaces(name).alias(name)
                for name in ADDRESS_COLUMNS
            ),
        )
    )
    return members.withColumnRenamed("group_id", "household_id")


def households(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(household_id, member_count, friendship_count)`` for each shared address."""
    members = _household_members(profiles)
    friendships = (
        graph.hot.join_both(graph.lists_of(members).pairs.filter("reciprocal"), members)
        .filter("household_id_a = household_id_b")
        .selectExpr("household_id_a AS household_id", "1 AS friendship_count")
    )
    return sum_by_key(
        "household_id",
        [members.selectExpr("household_id", "1 AS member_count"), friendships],
    )


def find_household_common_friends(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(household_id, member_count, friend_id)`` for non-members listed by every member.

    Counts occurrences instead of intersecting lists, so the cost is linear in the number of entries
    regardless of household size.
    """
    members = _household_members(profiles)
    member_ids = members.selectExpr("household_id", "user_id AS friend_id")
    return (
        graph.lists_of(members)
        .lists.send(members)
        .groupBy("household_id", col("user_id").alias("friend_id"))
        .agg(F.max("member_count").alias("member_count"), count("*").alias("listers"))
        .filter("listers = member_count")
        .join(member_ids, ["household_id", "friend_id"], "left_anti")
        .select("household_id", "member_count", "friend_id")
    )


def _explode_duplicate_candidates(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(group_id, sender, list_size, user_id)`` for each id a candidate ``sender`` lists.

    A candidate group is two or more users with the same full name and birth date.
    """
    with_name = profiles.filter("trim(first_name) != '' AND trim(last_name) != ''")
    blocking_keys = with_name.filter(is_parseable_dob("dob")).select(
        "user_id",
        normalize_text("first_name").alias("first_name"),
        normalize_text("last_name").alias("last_name"),
        birth_date("dob").alias("born"),
    )
    candidates = _group_matching_users(blocking_keys).drop("member_count")
    lists = graph.lists_of(candidates).lists
    return materialize_if_large(
        lists.send(candidates.join(lists.lengths("list_size"), "user_id"))
    )


def resolve_identities(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Cluster the accounts that :func:`find_duplicate_accounts` matches into connected components.

    Returns ``(user_id, person_id, account_count)``, where ``person_id`` is the smallest id in the
    component. Instead of enumerating all pairs, candidates who list the same id are each linked to
    the smallest among them, so the cost stays linear in the entries even with many duplicates.
    """
    candidate_entries = _explode_duplicate_candidates(graph, profiles)
    join_keys = ["group_id", "user_id"]
    min_senders = candidate_entries.groupBy(join_keys).agg(
        F.min("sender").alias("user_a")
    )
    edges = (
        skew_join(candidate_entries, min_senders, join_keys)
        .filter("user_a != sender")
        .selectExpr("group_id AS graph_id", "user_a", "sender AS user_b")
        .distinct()
    )
    renames = {"component_id": "person_id", "member_count": "account_count"}
    return find_components_from_edges(edges).withColumnsRenamed(renames)


def find_duplicate_accounts(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Find account pairs with the same name and birth date whose friend lists overlap.

    Returns ``(user_a, user_b, shared_count, overlap)``. The listed id is part of the self-join key,
    so even a very common name generates no pairs that are not in the result.
    """
    candidate_entries = _explode_duplicate_candidates(graph, profiles)
    left = candidate_entries.withColumnsRenamed(
        {"sender": "user_a", "list_size": "size_a"}
    )
    right = candidate_entries.withColumnsRenamed(
        {"sender": "user_b", "list_size": "size_b"}
    )
    return (
        skew_join(left, right, ["group_id", "user_id"])
        .filter("user_a < user_b")
        .groupBy(PAIR)
        .agg(
            count("*").alias("shared_count"),
            (count("*") / F.min(least("size_a", "size_b"))).alias("overlap"),
        )
    )
