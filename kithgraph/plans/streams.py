"""Streaming queries. Each runs its job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import AS_OF, new_output_path
from kithgraph.sources.tables import Tables
from kithgraph.streaming.activity import (
    AddBacks,
    AddBursts,
    HourlyActivity,
    TrendingUsers,
)
from kithgraph.streaming.friends import PairLookups, TopPairs, YoungestFriends
from kithgraph.streaming.ingest import FriendshipIngest, ProfileIngest
from kithgraph.streaming.job import StreamJob


def _run_stream_job(tables: Tables, job: type[StreamJob], *job_args) -> DataFrame:
    output_path = new_output_path(tables.spark, "stream")
    return job(tables.spark, output_path, *job_args).catch_up(tables.path(job.source))


def stream_adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship in the streamed export and the line at which it became reciprocal."""
    return _run_stream_job(Tables(spark, data_dir), FriendshipIngest)


STREAM_ADJACENCY_INGEST_SQL = f"""
WITH {sql.EXPORT_TOKENS_CTES}
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       max(first_line_no) AS confirmed_line_no
FROM (SELECT user_id, friend_id, min(line_no) AS first_line_no
      FROM tokens WHERE user_id <> friend_id GROUP BY 1, 2)
GROUP BY 1, 2 HAVING count(*) = 2"""


def stream_profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain resident and move-in counts per state as profile updates arrive."""
    tables = Tables(spark, data_dir)
    return _run_stream_job(tables, ProfileIngest, tables["user_profiles"])


STREAM_PROFILE_INGEST_SQL = f"""
WITH {sql.FINAL_PROFILES_CTES},
was AS (SELECT user_id, upper(trim(coalesce(state, ''), ' ')) AS state FROM user_profiles),
now AS (SELECT user_id, upper(trim(coalesce(state, ''), ' ')) AS state FROM final_profiles)
SELECT s.state,
       (SELECT count(*) FROM was WHERE was.state = s.state) AS residents_before,
       (SELECT count(*) FROM now WHERE now.state = s.state) AS residents_now,
       (SELECT count(*) FROM now JOIN was USING (user_id)
        WHERE now.state = s.state AND was.state <> now.state) AS moved_in
FROM (SELECT state FROM was UNION SELECT state FROM now) s"""


def stream_pair_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming pair request in the stored friend lists and profiles."""
    tables = Tables(spark, data_dir)
    return _run_stream_job(
        tables, PairLookups, tables["friend_lists"], tables["user_profiles"]
    )


STREAM_PAIR_LOOKUPS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}, {sql.LABEL_LISTS_CTES},
answers AS (FROM counts JOIN label_lists USING (user_a, user_b) WHERE user_a <> user_b)
SELECT DISTINCT request_id,
       CASE WHEN coalesce(r.user_a = r.user_b, true) THEN 'invalid' WHEN reciprocal THEN 'mutual'
            WHEN NOT reciprocal THEN 'one_way' ELSE 'none' END AS link_status,
       mutual_count, friend_labels
FROM pair_requests r
LEFT JOIN answers a
    ON a.user_a = least(r.user_a, r.user_b) AND a.user_b = greatest(r.user_a, r.user_b)"""


def stream_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten pairs by mutual friend count as add and remove events arrive."""
    tables = Tables(spark, data_dir)
    return _run_stream_job(tables, TopPairs, tables["friend_lists"])


STREAM_TOP_PAIRS_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES}
SELECT (row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b))::INT AS place, *
FROM {sql.mutual_counts_sql("final_entries")} QUALIFY place <= 10"""


def stream_min_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's youngest friend as add and remove events arrive."""
    tables = Tables(spark, data_dir)
    friend_lists_df = tables["friend_lists"]
    profiles_df = tables["user_profiles"]
    return _run_stream_job(tables, YoungestFriends, friend_lists_df, profiles_df, AS_OF)


STREAM_MIN_FRIEND_AGE_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT e.user_id, coalesce(age, 0) AS min_friend_age, friend_id AS youngest_friend_id
FROM final_entries e JOIN people p ON p.user_id = e.friend_id
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY min_friend_age, friend_id) = 1"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, removes and active users per hour, dropping events more than a day late."""
    return _run_stream_job(Tables(spark, data_dir), HourlyActivity)


STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
       count(friend_id) FILTER (event_type = 'add') AS add_count,
       count(friend_id) FILTER (event_type = 'remove') AS remove_count,
       count(*) - add_count - remove_count AS other_count, count(DISTINCT user_id) AS active_users
FROM (SELECT DISTINCT * FROM friend_events WHERE arrived_at <= event_time + INTERVAL 24 HOUR)
GROUP BY 1"""


def stream_add_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reciprocal adds in the event stream: two users who add each other within a day."""
    return _run_stream_job(Tables(spark, data_dir), AddBacks)


STREAM_ADD_BACKS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT a.user_id AS user_a, b.user_id AS user_b,
       timezone('UTC', min(greatest(a.event_time, b.event_time))) AS first_matched_at,
       count(*) AS match_count
FROM adds a JOIN adds b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE a.user_id < b.user_id AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 86400e6
GROUP BY 1, 2"""


def stream_add_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible spam: sessions of ten or more adds with gaps of at most five minutes."""
    return _run_stream_job(Tables(spark, data_dir), AddBursts)


STREAM_ADD_BURSTS_SQL = f"""
WITH {sql.EVENTS_CTES},
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
              + INTERVAL 5 MINUTE AS breaks
    FROM adds),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM gaps)
SELECT user_id, timezone('UTC', min(event_time)) AS started_at,
       timezone('UTC', max(event_time)) AS ended_at,
       count(*) AS add_count, count(DISTINCT friend_id) AS target_count
FROM numbered GROUP BY user_id, session_no HAVING add_count >= 10"""


def stream_trending_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users added by the most distinct users in each seven-day sliding window."""
    return _run_stream_job(Tables(spark, data_dir), TrendingUsers)


STREAM_TRENDING_USERS_SQL = f"""
WITH {sql.EVENTS_CTES},
windowed AS (
    SELECT *, date_trunc('day', timezone('UTC', event_time)) - to_days(unnest(range(7))::INT)
              AS window_start
    FROM adds WHERE user_id <> friend_id)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY adder_count DESC, friend_id))::INT
           AS place,
       friend_id, adder_count
FROM (SELECT window_start, friend_id, count(DISTINCT user_id) AS adder_count
      FROM windowed GROUP BY 1, 2)
QUALIFY place <= 10"""
