"""The input tables of a data folder, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Profile string fields, in the order they follow the id in a profile line.
PROFILE_FIELDS = [
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zipcode",
    "country",
    "username",
    "dob",
]

LINE_SCHEMA = "line_no long, file_name string, raw_line string"
_PROFILE_FIELDS_DDL = ", ".join(f"{field} string" for field in PROFILE_FIELDS)

SCHEMAS = {
    "adjacency_lines": LINE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
    "friend_lists": "user_id long, friends array<long>",
    "user_profiles": f"user_id long, {_PROFILE_FIELDS_DDL}",
    "pair_requests": (
        "request_id long, user_a long, user_b long, requested_at timestamp, arrived_at timestamp"
    ),
    "friend_events": (
        "event_id long, user_id long, friend_id long, event_type string, "
        "event_time timestamp, arrived_at timestamp"
    ),
    "profile_updates": (
        f"update_id long, user_id long, is_delete boolean, {_PROFILE_FIELDS_DDL}, "
        "changed_at timestamp, arrived_at timestamp"
    ),
    "account_reviews": "user_id long, is_fake boolean, reviewed_at timestamp",
}


@dataclass(frozen=True)
class Tables:
    """Reads tables stored under ``folder`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
