"""Age, geography, household and identity resolution queries over the stored graph."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import demographics, identity
from kithgraph.operators.graph import FriendGraph
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import AS_OF, load_stored_graph, table


def _load_graph_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[FriendGraph, DataFrame]:
    return load_stored_graph(spark, data_dir), table(spark, data_dir, "user_profiles")


def top_pairs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend pairs within each state by mutual friend count."""
    return demographics.best_pairs_by_state(*_load_graph_and_profiles(spark, data_dir))


TOP_PAIRS_PER_STATE_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT a.known_state AS state,
       (row_number() OVER (
           PARTITION BY a.known_state ORDER BY mutual_count DESC, user_a, user_b))::INT AS place,
       user_a, user_b, mutual_count
FROM counts JOIN people a ON a.user_id = user_a JOIN people b ON b.user_id = user_b
WHERE reciprocal AND a.known_state = b.known_state QUALIFY place <= 10"""


def top_min_friend_age_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users per state with the highest minimum friend age, and their addresses."""
    return demographics.top_users_by_min_friend_age(
        *_load_graph_and_profiles(spark, data_dir), AS_OF
    )


TOP_MIN_FRIEND_AGE_PER_STATE_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}, {sql.MIN_AGES_CTES}
SELECT known_state AS state,
       (row_number() OVER (
           PARTITION BY known_state ORDER BY min_friend_age DESC, user_id))::INT AS place,
       user_id, address, city, min_friend_age
FROM min_ages JOIN people USING (user_id) WHERE known_state IS NOT NULL QUALIFY place <= 10"""


def friend_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friend age statistics per user, excluding unparseable birth dates."""
    return demographics.friend_age_summary(
        *_load_graph_and_profiles(spark, data_dir), AS_OF
    )


FRIEND_AGE_STATS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT e.user_id, count(*) AS aged_count, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, median(age) AS median_age
FROM entries e JOIN people p ON p.user_id = e.friend_id WHERE age IS NOT NULL GROUP BY 1"""


def age_mixing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of friendships between each pair of age groups."""
    return demographics.age_mixing(*_load_graph_and_profiles(spark, data_dir), AS_OF)


AGE_MIXING_MATRIX_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES},
bands AS (SELECT user_id, (age // 10 * 10)::INT AS band FROM people WHERE age BETWEEN 0 AND 109)
SELECT *, link_count / sum(link_count) OVER (PARTITION BY user_band) AS share
FROM (SELECT coalesce(a.band, -1) AS user_band, coalesce(b.band, -1) AS friend_band,
             count(*) AS link_count
      FROM friends f LEFT JOIN bands a USING (user_id) LEFT JOIN bands b ON b.user_id = f.friend_id
      GROUP BY 1, 2)"""


def state_friendship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship connectedness for each pair of states, normalized by population."""
    return demographics.state_connectedness(*_load_graph_and_profiles(spark, data_dir))


STATE_FRIENDSHIP_MATRIX_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES},
residents AS (
    SELECT user_id, known_state AS state, count(*) OVER (PARTITION BY known_state) AS n
    FROM people WHERE known_state IS NOT NULL)
SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b,
       count(*) AS friendship_count,
       count(*) / max(if(a.state = b.state, a.n * (a.n - 1) / 2, a.n * b.n)) AS connectedness
FROM pairs JOIN residents a ON a.user_id = user_a JOIN residents b ON b.user_id = user_b
WHERE reciprocal GROUP BY 1, 2"""


def mutual_friend_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state count and most common state among each friend pair's mutual friends."""
    return demographics.common_friend_states(*_load_graph_and_profiles(spark, data_dir))


MUTUAL_FRIEND_STATES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT user_a, user_b, sum(n)::BIGINT AS located_count, count(*) AS state_count,
       first(known_state ORDER BY n DESC, known_state) AS top_state, max(n) AS top_state_count
FROM (SELECT user_a, user_b, known_state, count(*) AS n
      FROM common JOIN people ON user_id = friend_id WHERE known_state IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up users, users without friends and mean friend count by city, state and country."""
    return demographics.area_rollup(*_load_graph_and_profiles(spark, data_dir))


GEOGRAPHY_ROLLUP_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
       END AS area_level,
       country, state, city, count(*) AS user_count,
       count(*) FILTER (friend_count IS NULL) AS friendless_count,
       avg(coalesce(friend_count, 0)) AS mean_friend_count
FROM (SELECT user_id, upper(trim(coalesce(COLUMNS(['country', 'state', 'city']), ''), ' '))
      FROM user_profiles)
LEFT JOIN degrees USING (user_id) GROUP BY ROLLUP (country, state, city) HAVING user_count > 0"""


def upcoming_friend_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's friends whose birthday falls in the week starting on ``AS_OF``."""
    return demographics.friend_birthdays(
        *_load_graph_and_profiles(spark, data_dir), AS_OF
    )


UPCOMING_FRIEND_BIRTHDAYS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES}
SELECT f.*, first_name, make_date(2020, 1, day(born)) AS birthday, (2020 - year(born))::INT AS turns
FROM friends f JOIN people p ON p.user_id = f.friend_id
WHERE born < DATE '2020-01-01' AND month(born) = 1 AND day(born) <= 7"""


def household_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into households by address and count the members and friendships within each."""
    return identity.households(*_load_graph_and_profiles(spark, data_dir))


_HOUSEHOLD_MEMBERS = """
members AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY address, city, state) AS household_id
    FROM (SELECT user_id,
                 upper(regexp_replace(
                     trim(COLUMNS(['address', 'city', 'state']), ' '), ' +', ' ', 'g'))
          FROM user_profiles)
    WHERE address <> '' AND city <> '' AND state <> '')"""

HOUSEHOLD_TIES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {_HOUSEHOLD_MEMBERS}
SELECT a.household_id, count(DISTINCT a.user_id) AS member_count,
       count(b.user_id) // 2 AS friendship_count
FROM members a LEFT JOIN friends f USING (user_id)
LEFT JOIN members b ON b.user_id = f.friend_id AND b.household_id = a.household_id
GROUP BY 1 HAVING member_count > 1"""


def household_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users outside each household who appear in every member's friend list."""
    return identity.find_household_common_friends(
        *_load_graph_and_profiles(spark, data_dir)
    )


HOUSEHOLD_MUTUAL_FRIENDS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {_HOUSEHOLD_MEMBERS},
households AS (SELECT household_id, list(user_id) AS ids FROM members GROUP BY 1)
SELECT household_id, count(*) AS member_count, friend_id
FROM households JOIN members USING (household_id) JOIN entries USING (user_id)
WHERE len(ids) > 1 AND NOT list_contains(ids, friend_id)
GROUP BY household_id, friend_id HAVING count(*) = max(len(ids))"""


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by matching on name, birth date and shared friends."""
    return identity.find_duplicate_accounts(*_load_graph_and_profiles(spark, data_dir))


DUPLICATE_ACCOUNTS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.STORED_PEOPLE_CTES},
named AS (
    SELECT user_id, upper(trim(first_name, ' ')) AS given, upper(trim(last_name, ' ')) AS family,
           born, friend_id, list_size
    FROM people JOIN entries USING (user_id) JOIN sizes USING (user_id)
    WHERE given <> '' AND family <> '')
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_count,
       count(*) / min(least(a.list_size, b.list_size)) AS overlap
FROM named a JOIN named b USING (given, family, born, friend_id)
WHERE a.user_id < b.user_id GROUP BY 1, 2"""


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts into connected components, one per person."""
    return identity.resolve_identities(*_load_graph_and_profiles(spark, data_dir))


DUPLICATE_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE duplicates AS MATERIALIZED ({DUPLICATE_ACCOUNTS_SQL}),
twins(user_id, other_id) AS (
    SELECT user_a, user_b FROM duplicates UNION ALL SELECT user_b, user_a FROM duplicates),
joined(user_id, other_id) AS (
    FROM twins
    UNION SELECT j.user_id, t.other_id FROM joined j JOIN twins t ON t.user_id = j.other_id)
SELECT user_id, min(other_id) AS person_id, count(*) AS account_count FROM joined GROUP BY 1"""
