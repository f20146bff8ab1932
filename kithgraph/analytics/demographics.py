"""Demographic analytics that join the graph with profiles: ages, birthdays and locations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    grouping,
    least,
    lit,
    map_from_arrays,
    median,
    min_by,
    struct,
    try_element_at,
    when,
    year,
)

from kithgraph.analytics.structure import link_counts
from kithgraph.functions.dates import DAYS_PER_YEAR
from kithgraph.functions.ids import ENTRY, PAIR
from kithgraph.functions.numbers import count_unordered_pairs
from kithgraph.functions.text import normalize_text
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.profiles import (
    with_friend_ages,
    ages,
    get_addresses,
    get_known_states,
    compute_min_friend_ages,
    with_birth_dates,
)
from kithgraph.operators.ranking import (
    by_min_friend_age,
    by_mutual_count,
    top_per_group,
)
from kithgraph.sources.sizes import is_small, estimate_task_count

BAND_WIDTH = 10
OLDEST_BANDED_AGE = 109
UNKNOWN_BAND = -1


def best_pairs_by_state(
    graph: FriendGraph, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` friend pairs within each state by mutual friend count."""
    same_state_pairs = (
        graph.hot.join_both(
            MutualFriends.of_friends(graph).counts(), get_known_states(profiles)
        )
        .filter("state_a = state_b")
        .withColumnRenamed("state_a", "state")
    )
    top_pairs = top_per_group(same_state_pairs, ["state"], by_mutual_count(), k)
    return top_pairs.select("state", "place", *PAIR, "mutual_count")


def top_users_by_min_friend_age(
    graph: FriendGraph, profiles: DataFrame, as_of: date, k: int = 10
) -> DataFrame:
    """Return the ``k`` users per state with the highest minimum friend age, with addresses."""
    addresses = (
        get_addresses(profiles)
        .withColumn("state", normalize_text("state"))
        .filter("state != ''")
    )
    candidates = compute_min_friend_ages(graph, profiles, as_of).join(
        addresses, "user_id"
    )
    top_users = top_per_group(candidates, ["state"], by_min_friend_age(), k)
    return top_users.select(
        "state", "place", "user_id", "address", "city", "min_friend_age"
    )


def friend_age_summary(
    graph: FriendGraph, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return the count, min, max, mean and exact median of parseable ages per friend list.

    The median is computed from counts per age, so memory use does not grow with a hub's list.
    """
    return (
        with_friend_ages(graph, ages(profiles, as_of, unreadable=None))
        .groupBy("user_id")
        .agg(
            count("*").alias("aged_count"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            avg("age").alias("mean_age"),
            median("age").alias("median_age"),
        )
    )


def age_mixing(graph: FriendGraph, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return ``(user_band, friend_band, link_count, share)``, counting friendships both ways."""
    age = col("age")
    band = when(age.between(0, OLDEST_BANDED_AGE), age - age % BAND_WIDTH).cast("int")
    bands = ages(profiles, as_of, unreadable=None).select("user_id", band.alias("band"))
    if not is_small(bands):
        # Spark underestimates the size of this narrow projection and would broadcast it twice.
        bands = bands.hint("merge")
    band_total = F.sum("link_count").over(Window.partitionBy("user_band"))
    return (
        graph.hot.join_both(graph.pairs.filter("reciprocal"), bands, "left")
        .fillna(UNKNOWN_BAND, ["band_a", "band_b"])
        .selectExpr(
            "stack(2, band_a, band_b, band_b, band_a) AS (user_band, friend_band)"
        )
        .groupBy("user_band", "friend_band")
        .agg(count("*").alias("link_count"))
        .withColumn("share", col("link_count") / band_total)
    )


def state_connectedness(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(state_a, state_b, friendship_count, connectedness)``: edges per possible pair."""
    states = get_known_states(profiles)
    populations = states.groupBy("state").agg(count("*").alias("population"))
    cross_state_pairs = col("population_a").cast("double") * col("population_b")
    possible_pairs = when(
        expr("state_a = state_b"), count_unordered_pairs("population_a")
    ).otherwise(cross_state_pairs)
    state_cols = ["state_a", "state_b"]
    return (
        graph.hot.join_both(graph.pairs.filter("reciprocal"), states)
        .groupBy(
            least(*state_cols).alias("state_a"), greatest(*state_cols).alias("state_b")
        )
        .agg(count("*").alias("friendship_count"))
        .join(
            populations.selectExpr("state AS state_a", "population AS population_a"),
            "state_a",
        )
        .join(
            populations.selectExpr("state AS state_b", "population AS population_b"),
            "state_b",
        )
        .withColumn("connectedness", col("friendship_count") / possible_pairs)
        .select(*state_cols, "friendship_count", "connectedness")
    )


def common_friend_states(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return the distinct state count and most common state of each friendship's mutual friends."""
    resident_count = col("residents")
    mutual_friend_states = MutualFriends.of_friends(graph).described(
        get_known_states(profiles)
    )
    if not is_small(graph.source):
        # Both aggregations reuse this shuffle, which also bounds the number of pairs per task.
        num_partitions = max(
            estimate_task_count(graph.source),
            graph.spark.sparkContext.defaultParallelism,
        )
        mutual_friend_states = mutual_friend_states.repartition(num_partitions, *PAIR)
    return (
        mutual_friend_states.groupBy(*PAIR, "state")
        .agg(count("*").alias("residents"))
        .groupBy(PAIR)
        .agg(
            F.sum(resident_count).alias("located_count"),
            count("*").alias("state_count"),
            min_by("state", struct(-resident_count, "state")).alias("top_state"),
            F.max(resident_count).alias("top_state_count"),
        )
    )


def area_rollup(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Roll up user, friendless user and mean friend counts by city, state, country and overall."""
    area_cols = ["country", "state", "city"]
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        profiles.select(
            "user_id", *(normalize_text(column).alias(column) for column in area_cols)
        )
        .join(link_counts(graph), "user_id", "left")
        .fillna({"friend_count": 0})
        .rollup(*area_cols)
        .agg(
            level.alias("area_level"),
            count("*").alias("user_count"),
            count_if(col("friend_count") == 0).alias("friendless_count"),
            avg("friend_count").alias("mean_friend_count"),
        )
        .filter("user_count > 0")
        .select(
            "area_level",
            *area_cols,
            "user_count",
            "friendless_count",
            "mean_friend_count",
        )
    )


def friend_birthdays(
    graph: FriendGraph, profiles: DataFrame, start: date, days: int = 7
) -> DataFrame:
    """Return ``(user_id, friend_id, first_name, birthday, turns)`` for upcoming birthdays.

    Covers ``days`` days from ``start``. Birthdays on 29 February match only in leap years.
    """
    if not 1 <= days <= DAYS_PER_YEAR:
        raise ValueError(f"days must lie from 1 to {DAYS_PER_YEAR}, not {days}")
    dates = [start + timedelta(days=n) for n in range(days)]
    date_by_month_day = map_from_arrays(
        lit([f"{day.month}/{day.day}" for day in dates]), lit(dates)
    )
    birth_month_day = expr("concat_ws('/', month(birth_date), day(birth_date))")
    upcoming_birthdays = (
        with_birth_dates(profiles)
        .filter(col("birth_date") < start)
        .withColumn("birthday", try_element_at(date_by_month_day, birth_month_day))
        .filter("birthday IS NOT NULL")
        .withColumn("turns", year("birthday") - year("birth_date"))
        .select("user_id", "first_name", "birthday", "turns")
    )
    reminders = graph.hot.join_friend(
        graph.links.filter("lists AND is_listed"), upcoming_birthdays
    )
    return reminders.select(*ENTRY, "first_name", "birthday", "turns")
