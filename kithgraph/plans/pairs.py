"""The queries behind the four reports, run against the stored tables for all users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import day, month, size, year

from kithgraph.functions.dates import age_on
from kithgraph.functions.ids import PAIR
from kithgraph.functions.numbers import or_zero
from kithgraph.operators import profiles
from kithgraph.operators.layouts import format_label_list
from kithgraph.operators.logs import get_requested_pairs
from kithgraph.operators.mutual import MutualFriends
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import AS_OF, load_stored_graph, table


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked pair, flagged as reciprocal or one-way."""
    return load_stored_graph(spark, data_dir).pairs


FRIEND_PAIRS_SQL = f"WITH {sql.STORED_GRAPH_CTES} SELECT * FROM pairs"


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of every linked pair, including pairs with none."""
    return MutualFriends.of_all_pairs(load_stored_graph(spark, data_dir)).counts()


MUTUAL_FRIEND_COUNTS_SQL = (
    f"WITH {sql.STORED_GRAPH_CTES} SELECT user_a, user_b, mutual_count FROM counts"
)


def user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's birth year, month, day and age.

    The birth date is split into parts because a mistyped date can fall before year 1.
    """
    return profiles.with_birth_dates(table(spark, data_dir, "user_profiles")).select(
        "user_id",
        year("birth_date").alias("birth_year"),
        month("birth_date").alias("birth_month"),
        day("birth_date").alias("birth_day"),
        or_zero(age_on(AS_OF, "birth_date")).alias("age"),
    )


USER_AGES_SQL = f"""
WITH {sql.STORED_PEOPLE_CTES}
SELECT user_id, year(born)::INT AS birth_year, month(born)::INT AS birth_month,
       day(born)::INT AS birth_day, coalesce(age, 0) AS age
FROM people"""


def friend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each edge with the friend's first name and state."""
    user_profiles = table(spark, data_dir, "user_profiles")
    return profiles.with_friend_labels(
        load_stored_graph(spark, data_dir), user_profiles
    )


FRIEND_LABELS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT e.*, friend_label FROM entries e JOIN people p ON p.user_id = e.friend_id"""


def min_friend_age_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's address and minimum friend age."""
    user_profiles = table(spark, data_dir, "user_profiles")
    min_ages = profiles.compute_min_friend_ages(
        load_stored_graph(spark, data_dir), user_profiles, AS_OF
    )
    return profiles.with_addresses(min_ages, user_profiles)


MIN_FRIEND_AGE_WITH_ADDRESS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}, {sql.MIN_AGES_CTES}
SELECT user_id, address, city, state, min_friend_age
FROM min_ages LEFT JOIN profiles USING (user_id)"""


def requested_mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and states of mutual friends for each linked pair in the request log."""
    requested_pairs = get_requested_pairs(
        table(spark, data_dir, "pair_requests"), with_self_pairs=True
    )
    mutual = MutualFriends.of_wanted(
        load_stored_graph(spark, data_dir), requested_pairs
    )
    return mutual.labelled(table(spark, data_dir, "user_profiles")).select(
        *PAIR,
        format_label_list("friend_labels").alias("friend_labels"),
        size("friend_labels").cast("long").alias("label_count"),
    )


REQUESTED_MUTUAL_FRIEND_PROFILES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}, {sql.LABEL_LISTS_CTES}, {sql.REQUESTED_PAIRS_CTES}
SELECT user_a, user_b, friend_labels, label_count
FROM label_lists JOIN requested USING (user_a, user_b)"""
