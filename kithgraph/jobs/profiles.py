"""The job that maintains the stored profile table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithgraph.jobs.merging import upsert_newer
from kithgraph.sources.store import Table, TableStore
from kithgraph.sources.tables import PROFILE_FIELDS, SCHEMAS

# One row per profile, with the latest update applied to it. A deleted profile is kept as a
# tombstone without personal data so that an older, late-arriving update cannot restore it.
PROFILES = Table(
    "profiles",
    SCHEMAS["user_profiles"]
    + ", changed_at timestamp, update_id long, is_delete boolean",
    keys=("user_id",),
)


def seed_profiles(store: TableStore, profiles: DataFrame) -> None:
    """Initialize the profile table."""
    defaults = {
        "changed_at": lit(None),
        "update_id": lit(None),
        "is_delete": lit(False),
    }
    store.replace(PROFILES, profiles.withColumns(defaults))


def current_profiles(store: TableStore) -> DataFrame:
    """Return the non-deleted profiles, each with the ``changed_at`` of its latest update."""
    return store.read(PROFILES).filter("NOT is_delete").drop("update_id", "is_delete")


def apply_updates(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge inserts, updates and deletes into the table, and return the upserted rows."""
    redacted_fields = {
        field: expr(f"if(is_delete, NULL, {field})") for field in PROFILE_FIELDS
    }
    records = PROFILES.conform(updates.withColumns(redacted_fields))
    return upsert_newer(store, PROFILES, records, ["changed_at", "update_id"])


def merge_updates(
    profiles: DataFrame, updates: DataFrame, store_path: str
) -> DataFrame:
    """Merge updates into the profile table at ``store_path``, and return the current profiles.

    The first run seeds the store from ``profiles``. The result is unaffected by batching, update
    order or duplicates.
    """
    store = TableStore(updates.sparkSession, store_path)
    if not store.version:
        seed_profiles(store, profiles)
    apply_updates(store, updates)
    store.publish()
    return current_profiles(store)
