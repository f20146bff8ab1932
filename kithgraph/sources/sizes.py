"""Size estimates used to choose broadcast, partitioning and skew handling strategies."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from kithgraph.settings import BROADCAST_ROWS

# Target input bytes per task: about a million stored friend list entries to group or sort.
TASK_BYTES = 4 << 20

# Beyond this many tasks, the overhead of tiny shuffle blocks outweighs the cost of spilling.
MAX_TASKS = 10_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` from their listing, without running a job.

    A source of unknown size is treated as very large.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` is within Spark's broadcast threshold.

    Spark would broadcast that much data to every task, so no skewed key can overload a task.
    """
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(per_user_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with one row per user if its total input :func:`is_small`.

    Without the hint, Spark underestimates the size of exploded lists and broadcasts those instead.
    """
    return broadcast(per_user_df) if is_small(per_user_df) else per_user_df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to process ``df`` with a bounded input size per task."""
    return (
        min(math.ceil(input_bytes(df) / TASK_BYTES), MAX_TASKS)
        if _has_known_size(df)
        else 1
    )


def is_large(df: DataFrame) -> bool:
    """Return whether the input of ``df`` needs multiple tasks, so packing shuffle data pays off."""
    return estimate_task_count(df) > 1


def _has_known_size(df: DataFrame) -> bool:
    return input_bytes(df) < df.sparkSession._jconf.defaultSizeInBytes()


def can_broadcast_rows(spark: SparkSession, at_most: int) -> bool:
    """Return whether a narrow table with a measured bound of ``at_most`` rows can be broadcast."""
    return at_most <= BROADCAST_ROWS.get(spark)


def broadcast_if_few(ids: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if :func:`can_broadcast_rows` allows it."""
    return broadcast(ids) if can_broadcast_rows(ids.sparkSession, at_most) else ids
