"""History tables and trend metrics derived from the logs."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import activity, history, point_in_time, survival
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import new_output_path, load_stored_graph, table
from kithgraph.sources.tables import Tables, write_table


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each user's addresses and validity intervals."""
    tables = Tables(spark, data_dir)
    periods = history.address_periods(
        tables["user_profiles"], tables["profile_updates"]
    )
    return write_table(periods, new_output_path(spark, "address_history"))


ADDRESS_HISTORY_SQL = """
WITH records AS (
    SELECT DISTINCT user_id, changed_at, update_id, is_delete, address, city, state
    FROM profile_updates
    UNION ALL SELECT user_id, NULL, NULL, false, address, city, state FROM user_profiles),
turns AS (
    SELECT * FROM records
    WINDOW w AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER w
        OR address IS DISTINCT FROM lag(address) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w)
SELECT user_id, (count(*) FILTER (NOT is_delete) OVER w)::INT AS period_no, address, city, state,
       timezone('UTC', changed_at) AS valid_from,
       timezone('UTC', lead(changed_at) OVER w) AS valid_to
FROM turns WINDOW w AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY NOT is_delete"""


def link_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of each edge's validity intervals."""
    events = table(spark, data_dir, "friend_events")
    periods = history.entry_periods(load_stored_graph(spark, data_dir), events)
    return write_table(periods, new_output_path(spark, "link_intervals"))


LINK_INTERVALS_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES},
turns AS (
    SELECT * FROM records
    QUALIFY is_add <> lag(is_add, 1, false) OVER (
        PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id))
SELECT user_id, friend_id, (count(*) FILTER (is_add) OVER w)::INT AS period_no,
       timezone('UTC', event_time) AS valid_from,
       timezone('UTC', lead(event_time) OVER w) AS valid_to
FROM turns WINDOW w AS (PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id)
QUALIFY is_add"""


def link_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Kaplan-Meier survival curves for new links by mutual friend count bucket."""
    events = table(spark, data_dir, "friend_events")
    return survival.survival_curves(load_stored_graph(spark, data_dir), events)


LINK_SURVIVAL_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.EVENTS_CTES},
lives AS (
    SELECT valid_to,
           (coalesce(epoch_us(valid_to), (SELECT max(epoch_us(event_time)) FROM changes))
               - epoch_us(valid_from)) // 604800000000 AS age,
           (SELECT count(*) FROM entries x JOIN entries y USING (friend_id)
            WHERE x.user_id = p.user_id AND y.user_id = p.friend_id) AS shared
    FROM ({LINK_INTERVALS_SQL}) p WHERE valid_from IS NOT NULL AND user_id <> friend_id),
weeks AS (
    SELECT CASE WHEN shared >= 10 THEN 10 WHEN shared >= 3 THEN 3 WHEN shared >= 1 THEN 1 ELSE 0 END
               AS mutual_band, age,
           (sum(count(*)) OVER (PARTITION BY mutual_band ORDER BY age DESC))::BIGINT AS at_risk,
           count(valid_to) AS removed
    FROM lives GROUP BY 1, 2)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY mutual_band ORDER BY age) AS survival
FROM weeks"""


def mutual_count_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time link status and mutual friend count for each request."""
    tables = Tables(spark, data_dir)
    return point_in_time.get_link_stats_at_request_time(
        load_stored_graph(spark, data_dir),
        tables["friend_events"],
        tables["pair_requests"],
    )


MUTUAL_COUNT_AT_REQUEST_TIME_SQL = f"""
WITH periods AS ({LINK_INTERVALS_SQL}),
asked AS (
    SELECT DISTINCT request_id, user_a, user_b, timezone('UTC', requested_at) AS moment
    FROM pair_requests WHERE user_a <> user_b),
present AS (
    SELECT request_id, friend_id, friend_id = other_id AS is_link
    FROM (SELECT *, unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other_id
          FROM asked)
    JOIN periods USING (user_id)
    WHERE coalesce(valid_from <= moment, true) AND coalesce(moment < valid_to, true))
SELECT request_id, ['none', 'one_way', 'mutual'][1 + count(*) FILTER (is_link)] AS link_status,
       CASE link_status WHEN 'mutual' THEN count(friend_id) - count(DISTINCT friend_id)
                        WHEN 'one_way' THEN 0 END AS mutual_count
FROM asked LEFT JOIN present USING (request_id) GROUP BY 1"""


def daily_link_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and total edges per day, ignoring no-op events."""
    events = table(spark, data_dir, "friend_events")
    return history.daily_growth(load_stored_graph(spark, data_dir), events)


DAILY_LINK_GROWTH_SQL = f"""
WITH {sql.EVENTS_CTES}, periods AS ({LINK_INTERVALS_SQL}),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_day
    FROM (SELECT timezone('UTC', event_time)::DATE AS day FROM changes))
SELECT event_day,
       (SELECT count(*) FROM periods WHERE valid_from::DATE = event_day) AS opened,
       (SELECT count(*) FROM periods WHERE valid_to::DATE = event_day) AS closed,
       (SELECT count(*) FROM periods WHERE coalesce(valid_from::DATE <= event_day, true)
            AND coalesce(valid_to::DATE > event_day, true)) AS total_entries
FROM days"""


def closure_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reciprocation rate of adds between unlinked users by mutual friend count."""
    events = table(spark, data_dir, "friend_events")
    return activity.reciprocation_rate_by_mutual_count(
        load_stored_graph(spark, data_dir), events
    )


CLOSURE_BY_MUTUAL_COUNT_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.EVENTS_CTES},
added AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(DISTINCT user_id) = 2 AS returned
    FROM adds WHERE user_id <> friend_id GROUP BY 1, 2),
new_pairs AS (
    SELECT returned, count(y.friend_id) AS mutual_count
    FROM added ANTI JOIN pairs USING (user_a, user_b)
    LEFT JOIN entries x ON x.user_id = user_b
    LEFT JOIN entries y ON y.user_id = user_a AND y.friend_id = x.friend_id
    GROUP BY user_a, user_b, returned)
SELECT mutual_count, count(*) AS pair_count, count(*) FILTER (returned) AS returned_count,
       avg(returned::INT) AS returned_share
FROM new_pairs GROUP BY 1"""


def lookup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion from mutual friend lookups to adds within 24 hours."""
    tables = Tables(spark, data_dir)
    return activity.daily_conversion(tables["pair_requests"], tables["friend_events"])


LOOKUP_CONVERSION_SQL = f"""
WITH {sql.EVENTS_CTES},
delays AS (
    SELECT requested_at, (epoch_us(min(event_time)) - epoch_us(requested_at)) / 1e6 AS delay
    FROM pair_requests LEFT JOIN adds ON user_id = user_a AND friend_id = user_b
        AND event_time BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
    WHERE user_a <> user_b GROUP BY request_id, requested_at)
SELECT timezone('UTC', requested_at)::DATE AS request_day, count(*) AS request_count,
       count(delay) AS converted_count, avg(delay) AS mean_delay_seconds
FROM delays GROUP BY 1"""
