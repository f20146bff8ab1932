"""Jobs that update or repair the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import lists, profiles, repair
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import new_output_path
from kithgraph.sources.tables import Tables


def symmetrize_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize the stored friend lists, flagging each reverse edge that was added."""
    tables = Tables(spark, data_dir)
    return repair.symmetrize(
        tables["friend_lists"], new_output_path(spark, "symmetric")
    )


SYMMETRIZE_FRIEND_LISTS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT user_id, friend_id, bool_and(is_mirror) AS was_added
FROM (SELECT *, false AS is_mirror FROM entries
      UNION ALL SELECT friend_id, user_id, true FROM entries)
WHERE user_id <> friend_id GROUP BY 1, 2"""


def merge_friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge add and remove events into the friend lists and return the resulting edges."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark, "lists")
    return lists.merge_events(
        tables["friend_lists"], tables["friend_events"], output_path
    )


MERGE_FRIEND_EVENTS_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES} SELECT * FROM final_entries"""


def refresh_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the mutual friend counts changed by the event log."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark, "counts")
    return lists.refresh_counts(
        tables["friend_lists"], tables["friend_events"], output_path
    )


REFRESH_MUTUAL_COUNTS_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES}
SELECT user_a, user_b, o.mutual_count AS old_count, n.mutual_count AS new_count
FROM {sql.mutual_counts_sql("stored_entries")} o
FULL JOIN {sql.mutual_counts_sql("final_entries")} n USING (user_a, user_b)
WHERE old_count IS DISTINCT FROM new_count"""


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's inserts, updates and deletes and return the resulting profiles."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark, "profiles")
    return profiles.merge_updates(
        tables["user_profiles"], tables["profile_updates"], output_path
    )


UPSERT_PROFILES_SQL = f"""
WITH {sql.FINAL_PROFILES_CTES}
SELECT * REPLACE (timezone('UTC', changed_at) AS changed_at) FROM final_profiles"""


def purge_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge users who deleted their profile and report the affected friend lists."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark, "purged")
    return repair.purge_deleted(
        tables["friend_lists"],
        tables["user_profiles"],
        tables["profile_updates"],
        output_path,
    )


PURGE_DELETED_USERS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.FINAL_PROFILES_CTES},
erased AS (SELECT user_id FROM last_updates WHERE is_delete),
judged AS (
    SELECT user_id, friend_id, user_id IN (FROM erased) AS is_erased,
           user_id IN (SELECT user_id FROM user_profiles) AS had_profile,
           user_id IN (FROM erased) OR friend_id IN (FROM erased) AS leaves
    FROM entries FULL JOIN erased USING (user_id))
SELECT user_id, is_erased, had_profile, count(friend_id) FILTER (leaves) AS removed_count,
       count(friend_id) FILTER (NOT leaves) AS remaining_count
FROM judged GROUP BY 1, 2, 3 HAVING bool_or(leaves)"""
