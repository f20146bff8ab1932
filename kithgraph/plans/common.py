"""Shared defaults and helpers for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph import FriendGraph
from kithgraph.sources.scratch import allocate_scratch_folder
from kithgraph.sources.tables import Tables

# Snapshot date of the stored tables. Ages and birthdays are computed relative to it.
AS_OF = date(2020, 1, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory."""
    return Tables(spark, data_dir)[name]


def load_stored_graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    """Build a graph from the stored friend lists."""
    return FriendGraph(table(spark, data_dir, "friend_lists"))


def new_output_path(spark: SparkSession, label: str) -> str:
    """A path to write to that does not exist yet."""
    return allocate_scratch_folder(spark, label).path
