"""Account-level models: fake account detection and user segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from kithgraph.analytics.structure import clustering_coefficients, link_counts
from kithgraph.functions.dates import HOUR, floor_time
from kithgraph.learning.features import build_user_attributes, user_features
from kithgraph.learning.training import Predictions, classify_held_out, is_held_out
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import deduplicate_add_events, is_add
from kithgraph.sources.scratch import materialize, materialize_with_stats

FAKE_ACCOUNT_FEATURES = {
    **user_features(),
    "friends_acquainted": "clustering",
    "log_added": "log1p(added)",
    "log_added_by": "log1p(added_by)",
    "share_added_back": "added_back / (added + 1)",
    "log_busiest_hour": "ln(busiest_hour)",
}

# Segmentation inputs. Each feature is standardised before clustering.
SEGMENT_METRICS = ["lists_count", "listed_by_count", "returned_share"]
SEGMENT_FEATURES = ["log1p(lists_count)", "log1p(listed_by_count)", "returned_share"]

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
KMEANS_NUM_INITS = 3


def _aggregate_add_activity(events: DataFrame) -> DataFrame:
    """Count each user's outgoing, incoming, reciprocal and peak hourly adds."""
    peak_hourly_adds = (
        deduplicate_add_events(events)
        .groupBy("user_id", floor_time("event_time", HOUR))
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("busiest_hour"))
    )
    renames = {
        "lists_count": "added",
        "listed_by_count": "added_by",
        "friend_count": "added_back",
    }
    counts = link_counts(FriendGraph(events.filter(is_add()))).withColumnsRenamed(
        renames
    )
    return counts.join(peak_hourly_adds, "user_id", "left")


def score_fake_accounts(
    graph: FriendGraph,
    profiles: DataFrame,
    events: DataFrame,
    labels: DataFrame,
    as_of: date,
) -> Predictions:
    """Return ``(user_id, is_fake, score)`` for accounts whose label is held out, null or missing.

    Fake accounts tend to have many unreciprocated links, a low clustering coefficient, incomplete
    profiles and bursts of add events.
    """
    accounts = (
        union_all(
            [
                graph.owners,
                profiles.select("user_id"),
                labels.select("user_id", "is_fake"),
            ]
        )
        .groupBy("user_id")
        .agg(F.max("is_fake").alias("is_fake"))
        .join(build_user_attributes(graph, profiles, as_of), "user_id", "left")
        .join(
            clustering_coefficients(graph).select("user_id", "clustering"),
            "user_id",
            "left",
        )
        .join(_aggregate_add_activity(events), "user_id", "left")
    )
    in_training = col("is_fake").isNotNull() & ~is_held_out("user_id")
    return classify_held_out(
        accounts, FAKE_ACCOUNT_FEATURES, "is_fake", in_training, ["user_id"]
    )


def segment_users(graph: FriendGraph, num_segments: int = 5) -> DataFrame:
    """Segment users with k-means.

    Returns ``(user_id, lists_count, listed_by_count, returned_share, segment)``. Users with
    identical metrics are grouped into one weighted point, so the training set barely grows with
    the graph.
    """
    features = [expr(expression) for expression in SEGMENT_FEATURES]
    users = materialize_with_stats(
        link_counts(graph)
        .filter("lists_count > 0")
        .withColumn("returned_share", expr("friend_count / lists_count"))
        .select("user_id", *SEGMENT_METRICS),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    if not users.count:
        return users.rows.withColumn("segment", lit(0))

    feature_stats = zip(features, users.totals["means"], users.totals["spreads"])
    standardised = array(
        *((value - mean) / (std or 1) for value, mean, std in feature_stats)
    )
    vector = array_to_vector(standardised)
    points = materialize(users.rows.groupBy(SEGMENT_METRICS).count()).withColumn(
        "features", vector
    )
    estimator = KMeans(
        k=num_segments, maxIter=50, tol=0.01, weightCol="count", predictionCol="segment"
    )
    models = (estimator.setSeed(seed).fit(points) for seed in range(KMEANS_NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.rows.withColumn("features", vector)).drop(
        "features"
    )
