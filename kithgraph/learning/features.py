"""Features for users and unlinked user pairs, derived from adjacency lists and profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, when

from kithgraph.analytics.structure import link_counts
from kithgraph.functions.dates import age_on, birth_date
from kithgraph.functions.ids import PAIR
from kithgraph.functions.text import normalize_text
from kithgraph.learning.training import Features
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.overlap import overlaps
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize
from kithgraph.sources.tables import PROFILE_FIELDS

# Ages outside this range come from mistyped dates.
YOUNGEST, OLDEST = 13, 100


def plausible_age(as_of: date) -> Column:
    """Return the profile's age, or null if it is outside the valid range."""
    age = age_on(as_of, birth_date("dob"))
    return when(age.between(YOUNGEST, OLDEST), age)


def build_user_attributes(
    graph: FriendGraph, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Full outer join each user's link counts and profile attributes; missing values are null."""
    blank_count_sql = " + ".join(
        f"if(trim({field}) != '', 0, 1)" for field in PROFILE_FIELDS
    )
    profile_attributes = profiles.select(
        "user_id",
        nullif(normalize_text("state"), lit("")).alias("state"),
        nullif(normalize_text("city"), lit("")).alias("city"),
        plausible_age(as_of).alias("age"),
        expr(f"{blank_count_sql} AS blank_fields"),
    )
    return materialize(link_counts(graph).join(profile_attributes, "user_id", "full"))


def user_features(suffix: str = "") -> Features:
    """Return features over :func:`build_user_attributes` columns, with an optional ``suffix``."""
    features = {
        "log_lists": f"log1p(lists_count{suffix})",
        "log_listed_by": f"log1p(listed_by_count{suffix})",
        "share_returned": f"friend_count{suffix} / (lists_count{suffix} + 1)",
        "share_accepted": f"friend_count{suffix} / (listed_by_count{suffix} + 1)",
        "is_in_graph": f"lists_count{suffix} IS NOT NULL",
        "has_profile": f"blank_fields{suffix} IS NOT NULL",
        "blanks": f"blank_fields{suffix}",
    }
    return {name + suffix: feature for name, feature in features.items()}


def build_unlinked_pair_attributes(
    graph: FriendGraph, profiles: DataFrame, as_of: date, pairs: DataFrame
) -> DataFrame:
    """Filter the distinct ordered ``pairs`` to unlinked ones and join both users' attributes."""
    linked = graph.pairs.filter("user_a != user_b").selectExpr(
        "user_a AS low", "user_b AS high"
    )
    join_condition = expr(
        "low = least(user_a, user_b) AND high = greatest(user_a, user_b)"
    )
    unlinked = materialize(pairs.join(linked, join_condition, "left_anti"))
    hot_keys = HotKeys.find(unlinked, *PAIR)
    mutual_counts = overlaps(graph.lists, unlinked, hot_keys).counts()
    return hot_keys.join_both(
        mutual_counts, build_user_attributes(graph, profiles, as_of), "left"
    )


# Features over the columns returned by build_unlinked_pair_attributes.
UNLINKED_PAIR_FEATURES = {
    **user_features("_a"),
    **user_features("_b"),
    "has_common": "mutual_count > 0",
    "log_common": "log1p(mutual_count)",
    "overlap": "mutual_count / (least(lists_count_a, lists_count_b) + 1)",
    "same_state": "state_a = state_b",
    "same_city": "city_a = city_b",
    "age_closeness": "exp(-abs(age_a - age_b) / 10)",
}
