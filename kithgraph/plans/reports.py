"""Text report queries. Each query runs the job end to end and reads its output back."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs.reports import ExportReports
from kithgraph.operators.layouts import parse_pair_report, parse_user_report
from kithgraph.operators.profiles import ADDRESS_COLUMNS
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import AS_OF, new_output_path, table
from kithgraph.sources.tables import Tables
from kithgraph.sources.text import format_keyed_line, read_keyed_text

# The user pair whose mutual friends are listed in the profile report.
FEATURED_USERS = (0, 1)


def _create_export_reports(spark: SparkSession, data_dir: str) -> ExportReports:
    tables = Tables(spark, data_dir)
    return ExportReports(
        spark, tables.path("adjacency_lines"), tables.path("profile_lines")
    )


def _create_adjacency_reports(spark: SparkSession, data_dir: str) -> ExportReports:
    return ExportReports(spark, Tables(spark, data_dir).path("adjacency_lines"))


def mutual_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of every linked pair in the export."""
    output_path = new_output_path(spark, "report")
    _create_adjacency_reports(spark, data_dir).write_mutual_friends(output_path)
    return parse_pair_report(read_keyed_text(spark, output_path), "mutual_friends")


MUTUAL_FRIENDS_REPORT_SQL = (
    f"WITH {sql.EXPORT_GRAPH_CTES}, {sql.ID_LISTS_CTES} SELECT * FROM id_lists"
)


def requested_mutual_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each requested pair that is linked in the export."""
    output_path = new_output_path(spark, "report")
    requests_df = table(spark, data_dir, "pair_requests")
    _create_adjacency_reports(spark, data_dir).write_mutual_friends(
        output_path, requests_df
    )
    return parse_pair_report(read_keyed_text(spark, output_path), "mutual_friends")


REQUESTED_MUTUAL_FRIENDS_REPORT_SQL = f"""
WITH {sql.EXPORT_GRAPH_CTES}, {sql.ID_LISTS_CTES}, {sql.REQUESTED_PAIRS_CTES}
SELECT * FROM id_lists JOIN requested USING (user_a, user_b)"""


def top_pairs_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten linked pairs in the export by mutual friend count."""
    output_path = new_output_path(spark, "report")
    _create_adjacency_reports(spark, data_dir).write_top_pairs(
        output_path, new_output_path(spark, "counts")
    )
    return parse_pair_report(
        read_keyed_text(spark, output_path), "mutual_count", "long"
    )


TOP_PAIRS_BY_MUTUAL_COUNT_SQL = f"""
WITH {sql.EXPORT_GRAPH_CTES}
SELECT user_a, user_b, mutual_count FROM counts
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""


def mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first names and states of the mutual friends of users 0 and 1 in the export."""
    output_path = new_output_path(spark, "report")
    _create_export_reports(spark, data_dir).write_mutual_friend_profiles(
        output_path, *FEATURED_USERS
    )
    return parse_pair_report(read_keyed_text(spark, output_path), "friend_labels")


MUTUAL_FRIEND_PROFILES_SQL = f"""
WITH {sql.EXPORT_GRAPH_CTES}, {sql.EXPORT_PEOPLE_CTES}, {sql.LABEL_LISTS_CTES}
SELECT user_a, user_b, friend_labels FROM label_lists WHERE user_a = 0 AND user_b = 1"""


def top_users_by_min_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users in the export with the highest minimum friend age, with addresses."""
    output_path = new_output_path(spark, "report")
    ranking_path = new_output_path(spark, "ranking")
    _create_export_reports(spark, data_dir).write_top_users_by_min_friend_age(
        output_path, ranking_path, AS_OF
    )
    report_df = parse_user_report(read_keyed_text(spark, output_path))
    return report_df.select(
        "user_id",
        *ADDRESS_COLUMNS,
        "min_friend_age",
        format_keyed_line().alias("report_line"),
    )


TOP_USERS_BY_MIN_FRIEND_AGE_SQL = f"""
WITH {sql.EXPORT_GRAPH_CTES}, {sql.EXPORT_PEOPLE_CTES}, {sql.MIN_AGES_CTES}
SELECT user_id, address, city, state, min_friend_age,
       user_id || chr(9) || coalesce(address || ',' || city || ',' || state, 'null')
           || ',' || min_friend_age AS report_line
FROM min_ages LEFT JOIN profiles USING (user_id) ORDER BY min_friend_age DESC, user_id LIMIT 10"""


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports in one restartable run and return the line count of each."""
    return _create_export_reports(spark, data_dir).write_all(
        new_output_path(spark, "reports"), *FEATURED_USERS, AS_OF
    )


ALL_REPORTS_RUN_SQL = f"""
SELECT 'mutual_friends_report' AS report, count(*) AS line_count FROM ({MUTUAL_FRIENDS_REPORT_SQL})
UNION ALL SELECT 'top_pairs_by_mutual_count', count(*) FROM ({TOP_PAIRS_BY_MUTUAL_COUNT_SQL})
UNION ALL SELECT 'mutual_friend_profiles', count(*) FROM ({MUTUAL_FRIEND_PROFILES_SQL})
UNION ALL SELECT 'top_users_by_min_friend_age', count(*) FROM ({TOP_USERS_BY_MIN_FRIEND_AGE_SQL})"""
