"""Ingestion of the text export into typed tables, and data quality checks on the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from kithgraph.analytics import quality
from kithgraph.jobs import loading
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.layouts import joined_ids_text
from kithgraph.operators.parsing import parse_lists
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import new_output_path, load_stored_graph, table
from kithgraph.sources.tables import PROFILE_FIELDS, Tables
from kithgraph.sources.text import read_lines


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a table with one cleaned friend list per user and return its rows."""
    path = Tables(spark, data_dir).path("adjacency_lines")
    return loading.load_adjacency(
        spark, path, new_output_path(spark, "friend_lists")
    ).select(
        "user_id",
        joined_ids_text("friends").alias("friends"),
        size("friends").cast("long").alias("friend_count"),
    )


LOAD_ADJACENCY_SQL = f"""
WITH {sql.EXPORT_TOKENS_CTES}
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
       count(friend_id) AS friend_count
FROM (SELECT DISTINCT user_id, friend_id FROM tokens) GROUP BY 1"""


def export_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored friend lists as adjacency text and return the edges read back from it."""
    output_path = new_output_path(spark, "adjacency")
    loading.export_adjacency(table(spark, data_dir, "friend_lists"), output_path)
    return FriendGraph(parse_lists(read_lines(spark, output_path))).listed


EXPORT_ADJACENCY_SQL = f"WITH {sql.STORED_EDGES_CTES} SELECT * FROM stored_entries"


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported profiles into a table, keeping the last line per user, and return it."""
    path = Tables(spark, data_dir).path("profile_lines")
    return loading.load_profiles(spark, path, new_output_path(spark, "user_profiles"))


LOAD_PROFILES_SQL = f"WITH {sql.EXPORT_PEOPLE_CTES} SELECT * FROM profiles"


def input_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that loading would fully or partially reject, with the reason."""
    tables = Tables(spark, data_dir)
    adjacency_path = tables.path("adjacency_lines")
    profiles_path = tables.path("profile_lines")
    output_path = new_output_path(spark, "quarantine")
    return loading.quarantine_faulty_lines(
        spark, adjacency_path, profiles_path, output_path
    ).drop("raw_line")


INPUT_LINE_AUDIT_SQL = f"""
WITH {sql.EXPORT_TOKENS_CTES}, {sql.EXPORT_PEOPLE_CTES},
bad_tokens AS (
    SELECT line_no
    FROM (SELECT line_no, unnest(string_split(fields[2], ',')) AS token FROM adjacency_fields)
    WHERE token <> '' AND {sql.parse_id_sql("token")} IS NULL),
judged AS (
    SELECT 'adjacency' AS input_name, line_no, file_name, CASE
        WHEN trim(rtrim(raw_line, chr(9)), ' ') = '' THEN 'blank'
        WHEN len(fields) = 1 AND {sql.parse_id_sql("fields[1]")} IS NOT NULL THEN 'no_friends'
        WHEN len(fields) <> 2 THEN 'field_count'
        WHEN {sql.parse_id_sql("fields[1]")} IS NULL THEN 'bad_id'
        WHEN line_no IN (FROM bad_tokens) THEN 'bad_friend' END AS reason
    FROM adjacency_fields
    UNION ALL
    SELECT 'profile', line_no, file_name, CASE
        WHEN trim(rtrim(raw_line, ','), ' ') = '' THEN 'blank'
        WHEN len(fields) <> 10 THEN 'field_count'
        WHEN {sql.parse_id_sql("fields[1]")} IS NULL THEN 'bad_id'
        WHEN line_no NOT IN (SELECT max(line_no) FROM profile_rows GROUP BY user_id)
            THEN 'superseded' END
    FROM profile_fields)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def scan_keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's adjacency lines sorted by key and return them as key-value rows."""
    path = Tables(spark, data_dir).path("adjacency_lines")
    return loading.sort_keyed_text(spark, path, new_output_path(spark, "sorted"))


SCAN_KEYED_RESULTS_SQL = """
SELECT split_part(raw_line, chr(9), 1) AS result_key,
       substr(raw_line, length(result_key) + 2) AS result_value
FROM adjacency_lines"""


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the symmetry, uniqueness and referential integrity the reports assume."""
    tables = Tables(spark, data_dir)
    return quality.integrity_violations(tables["friend_lists"], tables["user_profiles"])


GRAPH_INTEGRITY_AUDIT_SQL = f"""
WITH {sql.STORED_GRAPH_CTES},
owners AS (SELECT user_id, count(*) AS row_count FROM friend_lists GROUP BY 1),
listed AS (SELECT DISTINCT friend_id AS user_id FROM entries)
SELECT 'repeated_owner' AS check_name, count(*) AS violations FROM owners WHERE row_count > 1
UNION ALL SELECT 'empty_list', count(*) FROM owners ANTI JOIN entries USING (user_id)
UNION ALL SELECT 'null_entry', count(*) FROM stored_rows WHERE friend_id IS NULL
UNION ALL SELECT 'repeated_entry', count(friend_id) - (SELECT count(*) FROM entries)
    FROM stored_rows
UNION ALL SELECT 'self_link', count(*) FROM entries WHERE user_id = friend_id
UNION ALL SELECT 'one_way_link', count(*)
    FROM (FROM entries EXCEPT SELECT friend_id, user_id FROM entries)
UNION ALL SELECT 'friend_without_list', count(*) FROM listed ANTI JOIN owners USING (user_id)
UNION ALL SELECT 'user_without_profile', count(*)
    FROM (SELECT user_id FROM owners UNION FROM listed) ANTI JOIN user_profiles USING (user_id)
UNION ALL SELECT 'profile_without_list', count(*)
    FROM user_profiles ANTI JOIN owners USING (user_id)"""


def profile_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and cardinality metrics for each profile field."""
    return quality.field_quality(table(spark, data_dir, "user_profiles"))


PROFILE_FIELD_QUALITY_SQL = " UNION ALL ".join(f"""(
    WITH filled AS (
        SELECT {field} AS text, count(*) AS uses FROM user_profiles
        WHERE trim({field}, ' ') <> '' GROUP BY 1)
    SELECT '{field}' AS field_name,
           (SELECT count(*) FROM user_profiles WHERE {field} IS NULL) AS null_count,
           (SELECT count(*) FROM user_profiles WHERE trim({field}, ' ') = '') AS blank_count,
           count(*) AS distinct_count, max(length(text)) AS max_length,
           first(text ORDER BY uses DESC, text) AS top_value, coalesce(max(uses), 0) AS top_count
    FROM filled)""" for field in PROFILE_FIELDS)


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friends gained, lost and kept per user between the export and the stored lists."""
    export_graph = FriendGraph(parse_lists(table(spark, data_dir, "adjacency_lines")))
    return quality.diff_friend_lists(export_graph, load_stored_graph(spark, data_dir))


EXPORT_SNAPSHOT_DIFF_SQL = f"""
WITH {sql.EXPORT_TOKENS_CTES}, {sql.STORED_EDGES_CTES}
SELECT user_id, count(*) FILTER (o.user_id IS NULL) AS gained,
       count(*) FILTER (n.user_id IS NULL) AS lost, count(*) FILTER (o.user_id = n.user_id) AS kept
FROM export_entries o FULL JOIN stored_entries n USING (user_id, friend_id)
GROUP BY 1 HAVING gained + lost > 0"""
