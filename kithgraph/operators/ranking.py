"""Top-k rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    For ``k`` up to 1000, Spark applies this limit in every task before the shuffle, so even a
    very large group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def by_mutual_count() -> list[Column]:
    """Return the sort order for pair rankings: ``mutual_count`` descending, then ids ascending."""
    return [desc("mutual_count"), asc("user_a"), asc("user_b")]


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` pairs with the highest ``mutual_count``, in rank order."""
    return counts.orderBy(*by_mutual_count()).limit(k)


def by_min_friend_age() -> list[Column]:
    """Return the sort order for user rankings: ``min_friend_age`` descending, then id ascending."""
    return [desc("min_friend_age"), asc("user_id")]


def top_users(ages: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the highest ``min_friend_age``, in rank order."""
    return ages.orderBy(*by_min_friend_age()).limit(k)
