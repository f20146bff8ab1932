"""Tuning settings read from the Spark session. They affect execution but never change results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with ``--conf key=value``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default if it is unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# A join or window key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.kithgraph.hotKeyRows", 100_000)

# A friend list with more IDs than this is never joined or compared as a single array.
LONG_LIST_IDS = Setting("spark.kithgraph.longListIds", 4096)

# Target number of IDs per slice when splitting a list that exceeds LONG_LIST_IDS.
SLICE_IDS = Setting("spark.kithgraph.sliceIds", 256)

# Two-hop paths through a user with more friends than this are counted without being enumerated.
HUB_FRIENDS = Setting("spark.kithgraph.hubFriends", 100)

# An edge with more add/remove transitions than this is not replayed in full for every pair.
RESTLESS_STEPS = Setting("spark.kithgraph.restlessSteps", 64)

# A graph is contracted to at most this many edges before it is processed in a single task.
TASK_LINKS = Setting("spark.kithgraph.taskLinks", 100_000)

# An ID table with a known row count is broadcast up to this many rows, and shuffled otherwise.
BROADCAST_ROWS = Setting("spark.kithgraph.broadcastRows", 500_000)

# An event batch larger than this percentage of the maintained friend lists triggers a full recount.
RECOUNT_PERCENT = Setting("spark.kithgraph.recountPercent", 1)

# A maintained table is compacted once a bucket has more than this many segments.
COMPACT_AFTER = Setting("spark.kithgraph.compactAfter", 32)

# Target bytes per bucket of a maintained table. The shuffle partition count caps the bucket count.
BUCKET_BYTES = Setting("spark.kithgraph.bucketBytes", 128 << 20)

# A stream retains at least this many readable versions and expires older data.
KEPT_VERSIONS = Setting("spark.kithgraph.keptVersions", 100)
