"""Individual steps of the four reports, from export lines to report lines, one table per step.

Use these to trace the lineage of a report value or to build on an intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.operators import layouts, parsing, profiles, ranking
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph, get_distinct_users
from kithgraph.operators.lists import pack_lists
from kithgraph.operators.logs import get_requested_pairs
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.overlap import join_pair_lists
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import AS_OF, new_output_path, table
from kithgraph.sources.scratch import materialize, materialize_if_large
from kithgraph.sources.tables import Tables
from kithgraph.sources.text import read_keyed_text, read_ordered_lines, write_keyed_text

_EXPORT = f"""
WITH {sql.EXPORT_GRAPH_CTES}, {sql.EXPORT_PEOPLE_CTES}, {sql.ID_LISTS_CTES}, {sql.LABEL_LISTS_CTES}, {sql.MIN_AGES_CTES}"""


def _graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    friend_lists = parsing.parse_lists(table(spark, data_dir, "adjacency_lines"))
    return FriendGraph(materialize_if_large(friend_lists))


def _read_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ordered_lines(spark, Tables(spark, data_dir).path("profile_lines"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_profiles(_read_profile_lines(spark, data_dir))


def _load_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_requested_pairs(
        table(spark, data_dir, "pair_requests"), with_self_pairs=True
    )


def _format_id_arrays(df: DataFrame, *array_cols: str) -> DataFrame:
    return df.withColumns({name: layouts.joined_ids_text(name) for name in array_cols})


def filter_valid_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency lines that have exactly two fields."""
    return table(spark, data_dir, "adjacency_lines").filter(
        parsing.ADJACENCY_FORMAT.is_well_formed()
    )


FILTER_VALID_ADJACENCY_SQL = f"""{_EXPORT}
SELECT line_no, file_name, raw_line FROM adjacency_fields WHERE len(fields) = 2"""


def filter_valid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile lines that have exactly ten fields."""
    return table(spark, data_dir, "profile_lines").filter(
        parsing.PROFILE_FORMAT.is_well_formed()
    )


FILTER_VALID_PROFILES_SQL = f"""{_EXPORT}
SELECT line_no, file_name, raw_line FROM profile_fields WHERE len(fields) = 10"""


def scan_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's adjacency lines into a single friend list."""
    return _format_id_arrays(pack_lists(_graph(spark, data_dir).source), "friends")


SCAN_ADJACENCY_SQL = f"""{_EXPORT}
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends
FROM (SELECT DISTINCT user_id, friend_id FROM tokens) GROUP BY 1"""


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile lines into a typed table with one row per user."""
    return _profiles(spark, data_dir)


SCAN_PROFILES_SQL = f"{_EXPORT} SELECT * FROM profiles"


def dedupe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate profiles, keeping each user's last line and its line number."""
    lines = parsing.parse_profile_lines(_read_profile_lines(spark, data_dir))
    return parsing.keep_last_line_per_user(lines).withColumnRenamed(
        "position", "line_no"
    )


DEDUPE_PROFILES_SQL = f"""{_EXPORT}
SELECT * FROM profile_rows QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the friend lists into one row per ``(user_id, friend_id)`` edge."""
    return _graph(spark, data_dir).entries


EXPLODE_EDGES_SQL = f"{_EXPORT} SELECT * FROM entries"


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each edge to its canonical pair, smaller id first, so both directions share a key."""
    return explode_edges(spark, data_dir).select(*ordered_pair())


CANONICAL_PAIRS_SQL = f"""{_EXPORT}
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM entries"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked pair, flagged as reciprocal or one-way."""
    return _graph(spark, data_dir).pairs.select(*PAIR, "reciprocal")


DISTINCT_PAIRS_SQL = f"{_EXPORT} SELECT user_a, user_b, reciprocal FROM pairs"


def filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing edges of users who appear in the request log."""
    return (
        _graph(spark, data_dir)
        .lists_of(get_distinct_users(_load_requested_pairs(spark, data_dir)))
        .entries
    )


FILTER_USERS_SQL = f"""{_EXPORT}, {sql.REQUESTED_PAIRS_CTES}
SELECT * FROM entries WHERE user_id IN (SELECT unnest([user_a, user_b]) FROM requested)"""


def filter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked pairs that appear in the request log."""
    return distinct_pairs(spark, data_dir).join(
        _load_requested_pairs(spark, data_dir), PAIR, "left_semi"
    )


FILTER_PAIRS_SQL = f"""{_EXPORT}, {sql.REQUESTED_PAIRS_CTES}
SELECT user_a, user_b, reciprocal FROM pairs JOIN requested USING (user_a, user_b)"""


def join_pair_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linked pair to both full friend lists, with one numbered chunk per 4,096 ids."""
    graph = _graph(spark, data_dir)
    pairs = graph.pairs.select(*PAIR, "reciprocal")
    return join_pair_lists(graph.lists, pairs, layout=layouts.joined_ids_text)


JOIN_PAIR_FRIEND_LISTS_SQL = f"""{_EXPORT},
part_counts AS (SELECT user_id, (list_size + 4095) // 4096 AS parts FROM sizes),
list_parts AS (
    SELECT user_id, (friend_id % m + m) % m * 950706376 % m * parts // m AS part,
           string_agg(friend_id, ',' ORDER BY friend_id) AS friends
    FROM (SELECT *, 2147483647 AS m FROM entries) JOIN part_counts USING (user_id) GROUP BY 1, 2),
pair_parts AS (
    SELECT user_a, user_b, reciprocal, unnest(range(greatest(a.parts, b.parts))) AS part,
           greatest(a.parts, b.parts) AS parts
    FROM pairs
    LEFT JOIN part_counts a ON a.user_id = user_a LEFT JOIN part_counts b ON b.user_id = user_b)
SELECT p.*, coalesce(a.friends, '') AS friends_a, coalesce(b.friends, '') AS friends_b
FROM pair_parts p
LEFT JOIN list_parts a ON a.user_id = user_a AND a.part = p.part
LEFT JOIN list_parts b ON b.user_id = user_b AND b.part = p.part"""


def intersect_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per friend pair and mutual friend id."""
    return MutualFriends.of_friends(_graph(spark, data_dir)).ids()


INTERSECT_FRIEND_LISTS_SQL = f"{_EXPORT} SELECT * FROM common"


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked pair with its mutual friend ids in ascending order."""
    return _format_id_arrays(
        MutualFriends.of_all_pairs(_graph(spark, data_dir)).arrays(), "mutual_friends"
    )


MUTUAL_FRIENDS_SQL = f"""{_EXPORT}
SELECT user_a, user_b, rtrim(mutual_friends, ',') AS mutual_friends FROM id_lists"""


def top_k_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pairs by mutual friend count, in rank order."""
    return ranking.top_pairs(
        MutualFriends.of_all_pairs(_graph(spark, data_dir)).counts()
    )


TOP_K_PAIRS_SQL = f"""{_EXPORT}
SELECT user_a, user_b, mutual_count FROM counts
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""


def project_name_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's ``first_name:state`` label."""
    return profiles.get_profile_labels(_profiles(spark, data_dir))


PROJECT_NAME_STATE_SQL = f"{_EXPORT} SELECT user_id, friend_label FROM people"


def join_friend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the friend's label, dropping friends without a profile."""
    return profiles.with_friend_labels(
        _graph(spark, data_dir), _profiles(spark, data_dir)
    )


JOIN_FRIEND_LABELS_SQL = f"""{_EXPORT}
SELECT e.*, friend_label FROM entries e JOIN people p ON p.user_id = e.friend_id"""


def intersect_labelled_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per friend pair and mutual friend with a profile, matched by id."""
    mutual = MutualFriends.of_friends(_graph(spark, data_dir))
    return mutual.described(project_name_state(spark, data_dir))


INTERSECT_LABELLED_FRIENDS_SQL = f"""{_EXPORT}
SELECT common.*, friend_label FROM common JOIN people ON user_id = friend_id"""


def collect_mutual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked pair with the labels of its mutual friends."""
    label_lists = MutualFriends.of_all_pairs(_graph(spark, data_dir)).labelled(
        _profiles(spark, data_dir)
    )
    return label_lists.select(
        *PAIR, layouts.format_label_list("friend_labels").alias("friend_labels")
    )


COLLECT_MUTUAL_LABELS_SQL = (
    f"{_EXPORT} SELECT user_a, user_b, friend_labels FROM label_lists"
)


def derive_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's raw birth date and its parsed value as unpadded year-month-day."""
    birth_date_expr = (
        "concat(year(birth_date), '-', month(birth_date), '-', day(birth_date))"
    )
    birth_dates = profiles.with_birth_dates(_profiles(spark, data_dir))
    return birth_dates.selectExpr("user_id", "dob", f"{birth_date_expr} AS birth_date")


DERIVE_BIRTH_DATES_SQL = f"""{_EXPORT}
SELECT user_id, dob, year(born) || '-' || month(born) || '-' || day(born) AS birth_date
FROM people"""


def derive_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's age, defaulting to 0 when the birth date cannot be parsed."""
    return profiles.ages(_profiles(spark, data_dir), AS_OF)


DERIVE_AGES_SQL = f"{_EXPORT} SELECT user_id, coalesce(age, 0) AS age FROM people"


def join_friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the friend's age, dropping friends without a profile."""
    return profiles.with_friend_ages(
        _graph(spark, data_dir), derive_ages(spark, data_dir)
    )


JOIN_FRIEND_AGES_SQL = f"""{_EXPORT}
SELECT e.*, coalesce(age, 0) AS age FROM entries e JOIN people p ON p.user_id = e.friend_id"""


def min_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each user's youngest friend."""
    return profiles.compute_min_friend_ages(
        _graph(spark, data_dir), _profiles(spark, data_dir), AS_OF
    )


MIN_FRIEND_AGE_SQL = f"{_EXPORT} SELECT * FROM min_ages"


def top_k_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest minimum friend age, in rank order."""
    return ranking.top_users(min_friend_age(spark, data_dir))


TOP_K_USERS_SQL = (
    f"{_EXPORT} SELECT * FROM min_ages ORDER BY min_friend_age DESC, user_id LIMIT 10"
)


def project_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each profile's address, city and state."""
    return profiles.get_addresses(_profiles(spark, data_dir))


PROJECT_ADDRESS_SQL = f"{_EXPORT} SELECT user_id, address, city, state FROM profiles"


def join_user_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's minimum friend age to their address (null if they have no profile)."""
    return profiles.with_addresses(
        min_friend_age(spark, data_dir), _profiles(spark, data_dir)
    )


JOIN_USER_ADDRESS_SQL = f"""{_EXPORT}
SELECT user_id, address, city, state, min_friend_age
FROM min_ages LEFT JOIN profiles USING (user_id)"""


def format_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all pairs and users as key-value rows in the four report layouts."""
    graph = _graph(spark, data_dir)
    user_profiles = materialize(_profiles(spark, data_dir))
    mutual = MutualFriends.of_all_pairs(graph).saved()
    id_lists = mutual.arrays()
    label_lists = mutual.labelled(user_profiles)
    ages_with_addresses = profiles.with_addresses(
        profiles.compute_min_friend_ages(graph, user_profiles, AS_OF), user_profiles
    )
    reports = {
        "friends": layouts.format_pair_report(
            id_lists, layouts.format_id_list("mutual_friends")
        ),
        "counts": layouts.format_pair_report(id_lists, size("mutual_friends")),
        "profiles": layouts.format_pair_report(
            label_lists, layouts.format_label_list("friend_labels")
        ),
        "ages": layouts.format_user_report(
            ages_with_addresses, layouts.format_address_and_age()
        ),
    }
    return union_all(
        lines.select(lit(name).alias("layout"), "result_key", "result_value")
        for name, lines in reports.items()
    )


FORMAT_REPORTS_SQL = f"""{_EXPORT}
SELECT 'friends' AS layout, user_a || ',' || user_b AS result_key, mutual_friends AS result_value
FROM id_lists
UNION ALL SELECT 'counts', user_a || ',' || user_b, mutual_count::VARCHAR FROM counts
UNION ALL SELECT 'profiles', user_a || ',' || user_b, friend_labels FROM label_lists
UNION ALL SELECT 'ages', user_id::VARCHAR,
    coalesce(address || ',' || city || ',' || state, 'null') || ',' || min_friend_age
FROM min_ages LEFT JOIN profiles USING (user_id)"""


def _build_age_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    report = layouts.format_user_report(
        join_user_address(spark, data_dir), layouts.format_address_and_age()
    )
    return report.select("result_key", "result_value")


def sort_report_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum friend age report for all users, sorted lexicographically by key."""
    return _build_age_report_lines(spark, data_dir).orderBy("result_key")


SORT_REPORT_BY_KEY_SQL = f"""
SELECT result_key, result_value FROM ({FORMAT_REPORTS_SQL}) WHERE layout = 'ages' ORDER BY 1"""


def sink_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimum friend age report to a directory of text files and read it back."""
    output_path = new_output_path(spark, "report")
    write_keyed_text(_build_age_report_lines(spark, data_dir), output_path)
    return read_keyed_text(spark, output_path)


SINK_KEYED_TEXT_SQL = SORT_REPORT_BY_KEY_SQL
