"""Shared common table expressions (CTEs) used to build the ``*_SQL`` statements."""


def parse_id_sql(expr: str) -> str:
    """Return SQL that parses the string expression ``expr`` as an ID, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({expr}, ' ') AS BIGINT) END"
    )


def mutual_counts_sql(edges_table: str) -> str:
    """Return SQL for ``(user_a, user_b, mutual_count)`` of every linked pair in ``edges_table``."""
    return f"""(
    WITH entries AS (SELECT user_id, friend_id FROM {edges_table}), {GRAPH_CTES}
    SELECT user_a, user_b, mutual_count FROM counts)"""


# Graph views derived from a directed edge table named `entries`.
GRAPH_CTES = """
pairs AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           bool_or(user_id <= friend_id) AS a_lists_b, bool_or(user_id >= friend_id) AS b_lists_a,
           count(*) = 2 AS reciprocal
    FROM entries GROUP BY 1, 2),
common AS (
    SELECT user_a, user_b, x.friend_id
    FROM pairs
    JOIN entries x ON x.user_id = user_a
    JOIN entries y ON y.user_id = user_b AND y.friend_id = x.friend_id
    WHERE reciprocal),
counts AS (
    SELECT user_a, user_b, reciprocal, count(friend_id) AS mutual_count
    FROM pairs LEFT JOIN common USING (user_a, user_b) GROUP BY ALL),
sizes AS (SELECT user_id, count(*) AS list_size FROM entries GROUP BY 1),
friends AS MATERIALIZED (
    SELECT user_a AS user_id, user_b AS friend_id FROM pairs WHERE reciprocal
    UNION ALL SELECT user_b, user_a FROM pairs WHERE reciprocal),
degrees AS (SELECT user_id, count(*) AS friend_count FROM friends GROUP BY 1),
routes AS (
    SELECT x.user_id, x.friend_id AS via_id, y.friend_id
    FROM friends x JOIN friends y ON y.user_id = x.friend_id AND y.friend_id <> x.user_id),
closed_routes AS (SELECT * FROM routes SEMI JOIN friends USING (user_id, friend_id))"""

STORED_EDGES_CTES = """
stored_rows AS (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists),
stored_entries AS (SELECT DISTINCT * FROM stored_rows WHERE friend_id IS NOT NULL),
stored_ids AS (SELECT user_id FROM friend_lists UNION SELECT friend_id FROM stored_entries)"""

STORED_GRAPH_CTES = (
    f"{STORED_EDGES_CTES}, entries AS (FROM stored_entries), {GRAPH_CTES}"
)

EXPORT_TOKENS_CTES = f"""
adjacency_fields AS (
    SELECT *, string_split(rtrim(raw_line, chr(9)), chr(9)) AS fields FROM adjacency_lines),
tokens AS (
    SELECT line_no, user_id, {parse_id_sql("token")} AS friend_id
    FROM (SELECT line_no, {parse_id_sql("fields[1]")} AS user_id,
                 unnest(string_split(fields[2], ',')) AS token
          FROM adjacency_fields WHERE len(fields) = 2)
    WHERE user_id IS NOT NULL),
export_entries AS (SELECT DISTINCT user_id, friend_id FROM tokens WHERE friend_id IS NOT NULL)"""

EXPORT_GRAPH_CTES = (
    f"{EXPORT_TOKENS_CTES}, entries AS (FROM export_entries), {GRAPH_CTES}"
)

# Adds derived columns to a table named `profiles`.
PEOPLE_CTES = r"""
people AS (
    SELECT *,
           coalesce(first_name, '') || ':' || coalesce(state, '') AS friend_label,
           nullif(upper(trim(state, ' ')), '') AS known_state,
           CAST(make_date(try_cast(part.y AS INT), 1, 1) + to_months(try_cast(part.m AS INT) - 1)
                AS DATE) + (try_cast(part.d AS INT) - 1) AS born,
           date_diff('day', born, DATE '2020-01-01') // 365 AS age
    FROM (SELECT *, regexp_extract(dob, '^[\s\v]*(\d{1,4})/(\d{1,4})/(\d{1,4})(?:\D|$)',
                                   ['m', 'd', 'y']) AS part
          FROM profiles))"""

STORED_PEOPLE_CTES = f"profiles AS (FROM user_profiles), {PEOPLE_CTES}"

EXPORT_PEOPLE_CTES = f"""
profile_fields AS (SELECT *, string_split(rtrim(raw_line, ','), ',') AS fields FROM profile_lines),
profile_rows AS (
    SELECT line_no, {parse_id_sql("fields[1]")} AS user_id, fields[2] AS first_name,
           fields[3] AS last_name, fields[4] AS address, fields[5] AS city, fields[6] AS state,
           fields[7] AS zipcode, fields[8] AS country, fields[9] AS username, fields[10] AS dob
    FROM profile_fields WHERE len(fields) = 10 AND user_id IS NOT NULL),
profiles AS (
    SELECT * EXCLUDE (line_no) FROM profile_rows
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)),
{PEOPLE_CTES}"""

# The next two CTEs depend on GRAPH_CTES and PEOPLE_CTES.
MIN_AGES_CTES = """
min_ages AS (
    SELECT e.user_id, min(coalesce(age, 0)) AS min_friend_age
    FROM entries e JOIN people p ON p.user_id = e.friend_id GROUP BY 1)"""

LABEL_LISTS_CTES = """
label_lists AS (
    SELECT user_a, user_b, count(friend_label) AS label_count,
           '[' || coalesce(string_agg(friend_label, ',' ORDER BY friend_id), '') || ']'
               AS friend_labels
    FROM pairs LEFT JOIN common USING (user_a, user_b) LEFT JOIN people ON user_id = friend_id
    GROUP BY 1, 2)"""

ID_LISTS_CTES = """
id_lists AS (
    SELECT user_a, user_b,
           coalesce(string_agg(friend_id || ',', '' ORDER BY friend_id), '') AS mutual_friends
    FROM pairs LEFT JOIN common USING (user_a, user_b) GROUP BY 1, 2)"""

REQUESTED_PAIRS_CTES = """
requested AS (
    SELECT DISTINCT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b
    FROM pair_requests r WHERE r.user_a IS NOT NULL AND r.user_b IS NOT NULL)"""

EVENTS_CTES = """
changes AS (
    SELECT DISTINCT event_id, user_id, friend_id, event_time, event_type = 'add' AS is_add
    FROM friend_events WHERE event_type IN ('add', 'remove') AND friend_id IS NOT NULL),
adds AS (SELECT * FROM changes WHERE is_add)"""

# Depends on STORED_EDGES_CTES and EVENTS_CTES.
FINAL_EDGES_CTES = """
records AS (
    SELECT user_id, friend_id, event_time, event_id, is_add FROM changes
    UNION ALL SELECT user_id, friend_id, NULL, NULL, true FROM stored_entries),
final_entries AS (
    SELECT user_id, friend_id, timezone('UTC', event_time) AS last_added_at FROM records
    QUALIFY is_add AND 1 = row_number() OVER (
        PARTITION BY user_id, friend_id ORDER BY event_time DESC NULLS LAST, event_id DESC))"""

FINAL_PROFILES_CTES = """
last_updates AS (
    SELECT * FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1),
final_profiles AS (
    SELECT * EXCLUDE (update_id, is_delete, arrived_at) FROM last_updates WHERE NOT is_delete
    UNION ALL BY NAME SELECT * FROM user_profiles ANTI JOIN last_updates USING (user_id))"""
