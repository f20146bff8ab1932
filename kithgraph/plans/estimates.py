"""Approximate queries over the stored tables. Tests check each against an error bound."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import estimates
from kithgraph.operators.logs import get_requested_pairs
from kithgraph.plans.common import new_output_path, load_stored_graph, table
from kithgraph.sources.tables import write_table


def approx_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users are reachable from each user within two and three hops."""
    return estimates.network_reach(load_stored_graph(spark, data_dir))


def approx_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within one to six degrees of separation."""
    return estimates.distance_distribution(load_stored_graph(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles in the friend graph without enumerating them."""
    return estimates.triangle_estimate(load_stored_graph(spark, data_dir))


def approx_requested_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate friend list Jaccard similarity per requested pair from stored MinHash sketches."""
    sketches = estimates.build_minhash_sketches(load_stored_graph(spark, data_dir))
    stored_sketches = write_table(sketches, new_output_path(spark, "list_summaries"))
    pairs = get_requested_pairs(table(spark, data_dir, "pair_requests"))
    return estimates.estimate_jaccard_from_sketches(stored_sketches, pairs)


def approx_mutual_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of friend list size and mutual friend count."""
    return estimates.size_percentiles(load_stored_graph(spark, data_dir))


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users list a resident of each city and state as a friend."""
    profiles = table(spark, data_dir, "user_profiles")
    return estimates.audience_sizes(load_stored_graph(spark, data_dir), profiles)


def most_added_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent targets of add events (heavy hitters), with approximate counts."""
    return estimates.find_frequent_add_targets(table(spark, data_dir, "friend_events"))
