"""Jobs that convert between text exports and typed tables, and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from kithgraph.analytics.quality import (
    find_invalid_adjacency_lines,
    find_invalid_profile_lines,
)
from kithgraph.operators.layouts import joined_ids_text, format_user_report
from kithgraph.operators.lists import pack_lists
from kithgraph.operators.parsing import parse_lists, parse_profiles
from kithgraph.sources.files import check_paths
from kithgraph.sources.scratch import materialize_if_large
from kithgraph.sources.tables import write_table
from kithgraph.sources.text import (
    read_keyed_text,
    read_lines,
    read_numbered_lines,
    read_ordered_lines,
    write_keyed_text,
)


def load_adjacency(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    strict: bool = False,
    split_long_lists: bool = False,
) -> DataFrame:
    """Write and return ``(user_id, friends)``, merging each user's lines into one clean list.

    ``strict`` fails on an invalid id instead of skipping it. Use ``split_long_lists`` when a list
    is too long to fit in one row.
    """
    check_paths(spark, [adjacency_path], [output_path])
    lists = materialize_if_large(parse_lists(read_lines(spark, adjacency_path), strict))
    return write_table(pack_lists(lists, split_long_lists), output_path)


def export_adjacency(
    friend_lists: DataFrame, output_path: str, split_long_lists: bool = False
) -> None:
    """Write stored lists as adjacency text, so that the text reports can run on current data.

    Users with an empty list are omitted. Every other user gets one line, unless
    ``split_long_lists`` splits a very long list across several.
    """
    check_paths(friend_lists.sparkSession, [], [output_path])
    lists = pack_lists(friend_lists, split_long_lists).filter("size(friends) > 0")
    write_keyed_text(
        format_user_report(lists, joined_ids_text("friends")),
        output_path,
        order_by=None,
    )


def load_profiles(
    spark: SparkSession, profile_path: str, output_path: str
) -> DataFrame:
    """Write and return one profile per user, keeping their last line in file name order."""
    check_paths(spark, [profile_path], [output_path])
    return write_table(
        parse_profiles(read_ordered_lines(spark, profile_path)), output_path
    )


def quarantine_faulty_lines(
    spark: SparkSession, adjacency_path: str, profile_path: str, output_path: str
) -> DataFrame:
    """Write and return the lines that would be dropped or partially loaded, with the reason."""
    check_paths(spark, [adjacency_path, profile_path], [output_path])
    invalid_adjacency = find_invalid_adjacency_lines(
        read_numbered_lines(spark, adjacency_path)
    )
    invalid_profiles = find_invalid_profile_lines(
        read_numbered_lines(spark, profile_path)
    )
    return write_table(invalid_adjacency.unionByName(invalid_profiles), output_path)


def sort_keyed_text(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = False
) -> DataFrame:
    """Write a copy of tab-separated key-value text sorted by key, and return the written rows."""
    check_paths(spark, [input_path], [output_path])
    # A tiebreaker column lets the sort spread a hot key across several files.
    lines = read_keyed_text(spark, input_path).withColumn(
        "place", monotonically_increasing_id()
    )
    write_keyed_text(
        lines, output_path, order_by=["result_key", "place"], single_file=single_file
    )
    return read_keyed_text(spark, output_path)
