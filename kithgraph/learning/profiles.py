"""Models that impute missing profile fields from a user's friends."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from kithgraph.functions.ids import ENTRY
from kithgraph.learning.features import OLDEST, YOUNGEST, plausible_age
from kithgraph.learning.training import (
    Predictions,
    fit_classifier,
    fit_regression,
    is_held_out,
)
from kithgraph.operators.graph import FriendGraph, to_bidirectional_edges
from kithgraph.operators.overlap import compute_linked_overlaps
from kithgraph.operators.profiles import get_known_states
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import materialize, materialize_with_stats

# Ages are centred on the median, so a user with no friends of known age is treated as typical.
AGE_FEATURES = {
    "lower_quartile": "quartiles[0]",
    "median": "quartiles[1]",
    "upper_quartile": "quartiles[2]",
    "mean": "mean",
    "thin_median": "quartiles[1] / evidence",
}

STATE_FEATURES = {
    "share": "strength / total",
    "log_links": "ln(links)",
    "log_strength": "ln(strength)",
    "log_strongest": "ln(strongest)",
    "log_total": "ln(total)",
    "log_population": "ln(population)",
}


def _compute_tie_strengths(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friend_id, strength)`` for each link in both directions.

    Strength is 1, plus 1 if the link is reciprocal, plus the link's mutual friend count.
    """
    edges = to_bidirectional_edges(
        compute_linked_overlaps(graph.lists).counts().filter("user_a != user_b")
    )
    return edges.selectExpr(*ENTRY, "1 + int(reciprocal) + mutual_count AS strength")


def predict_ages_from_friends(
    graph: FriendGraph, profiles: DataFrame, as_of: date
) -> Predictions:
    """Return ``(user_id, known_age, predicted_age)`` for profiles with a held-out or unknown age.

    Fits a regression on the weighted quartiles and mean of friends' ages. To avoid leakage,
    held-out ages are excluded from both the training labels and the friend features.
    """
    ages = materialize(
        profiles.select("user_id", plausible_age(as_of).alias("known_age"))
    )
    in_training = col("known_age").isNotNull() & ~is_held_out("user_id")
    median = ages.filter(in_training).agg(F.median("known_age")).first()[0]
    baseline_age = median or (YOUNGEST + OLDEST) / 2
    centred_ages = ages.withColumn("offset", col("known_age") - baseline_age)

    friend_age_stats = (
        graph.hot.join_friend(
            _compute_tie_strengths(graph), centred_ages.filter(in_training)
        )
        .groupBy("user_id")
        .agg(
            expr("percentile(offset, array(0.25, 0.5, 0.75), strength) AS quartiles"),
            expr("sum(offset * strength) / sum(strength) AS mean"),
            expr("sum(strength) AS evidence"),
        )
    )
    examples = materialize(centred_ages.join(friend_age_stats, "user_id", "left"))
    model = fit_regression(examples.filter(in_training), AGE_FEATURES, "offset")

    predicted = least(
        greatest(baseline_age + model.value(), lit(YOUNGEST)), lit(OLDEST)
    )
    result = materialize_with_stats(
        examples.filter(~in_training).select(
            "user_id", "known_age", predicted.alias("predicted_age")
        ),
        held_out=count("known_age"),
        mean_absolute_error=avg(F.abs(col("known_age") - col("predicted_age"))),
        error_of_median=avg(F.abs(col("known_age") - baseline_age)),
    )
    return Predictions(result.rows, result.totals)


def _build_state_candidates(graph: FriendGraph, user_states: DataFrame) -> DataFrame:
    """Return one row per user and friend state, with the input columns for ``STATE_FEATURES``."""
    candidates = (
        graph.hot.join_friend(_compute_tie_strengths(graph), user_states)
        .groupBy("user_id", "state", "population")
        .agg(
            count("*").alias("links"),
            F.sum("strength").alias("strength"),
            F.max("strength").alias("strongest"),
        )
    )
    # Each window partition has one row per state, regardless of the user's friend count.
    return candidates.withColumn(
        "total", F.sum("strength").over(Window.partitionBy("user_id"))
    )


def predict_states_from_friends(graph: FriendGraph, profiles: DataFrame) -> Predictions:
    """Return ``(user_id, known_state, predicted_state)`` where the state is held out or unknown.

    A classifier ranks the states of each user's friends. Users with no friend in a known state fall
    back to the most populous state. Held-out states are excluded from both training and features.
    """
    states = get_known_states(profiles)
    training = materialize(states.filter(~is_held_out("user_id")))
    populations = training.groupBy("state").agg(count("*").alias("population"))
    fallback_state = populations.agg(
        expr("min_by(state, struct(-population, state))")
    ).first()[0]

    candidates = materialize(
        _build_state_candidates(graph, skew_join(training, populations, "state"))
    )
    examples = candidates.join(training.withColumnRenamed("state", "home"), "user_id")
    labelled = examples.withColumn("is_home", expr("state = home"))
    model = fit_classifier(labelled, STATE_FEATURES, "is_home")

    sort_order = [desc("score"), desc("strength"), "state"]
    top_states = top_per_group(
        candidates.withColumn("score", model.value()), ["user_id"], sort_order, 1
    )
    predicted = coalesce("state", lit(fallback_state)).alias("predicted_state")
    result = materialize_with_stats(
        profiles.select("user_id")
        .join(states.withColumnRenamed("state", "known_state"), "user_id", "left")
        .filter(col("known_state").isNull() | is_held_out("user_id"))
        .join(top_states, "user_id", "left")
        .select("user_id", "known_state", predicted),
        held_out=count("known_state"),
        accuracy=expr("avg(int(known_state = predicted_state))"),
    )
    return Predictions(result.rows, result.totals)
