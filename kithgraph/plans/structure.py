"""Graph structure and user similarity queries over the stored graph."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import closeness, lookalikes, reach, structure, suggestions
from kithgraph.operators.logs import get_requested_pairs
from kithgraph.plans import sql_parts as sql
from kithgraph.plans.common import load_stored_graph, table


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's out-degree, in-degree, friend count and mean friend degree."""
    return structure.degrees(load_stored_graph(spark, data_dir))


USER_DEGREES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, others AS (FROM entries WHERE user_id <> friend_id)
SELECT id AS user_id,
       (SELECT count(*) FROM others o WHERE o.user_id = id) AS lists_count,
       (SELECT count(*) FROM others o WHERE o.friend_id = id) AS listed_by_count,
       (SELECT count(*) FROM friends f WHERE f.user_id = id) AS friend_count,
       (SELECT avg(d.friend_count) FROM friends f JOIN degrees d ON d.user_id = f.friend_id
        WHERE f.user_id = id) AS mean_friend_degree
FROM (SELECT user_id AS id FROM stored_ids)"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend count histogram, with the share of users at or above each count."""
    return structure.friend_count_histogram(load_stored_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT *, sum(user_count) OVER (ORDER BY friend_count DESC) / sum(user_count) OVER ()
          AS share_at_least
FROM (SELECT coalesce(friend_count, 0) AS friend_count, count(*) AS user_count
      FROM (SELECT DISTINCT user_id FROM friend_lists) LEFT JOIN degrees USING (user_id)
      GROUP BY 1)"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """People you may know: the ten unlisted users with whom each user shares the most friends."""
    return suggestions.suggestions_by_mutual_count(load_stored_graph(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, friend_id))::INT AS place,
       friend_id AS suggested_id, count(*) AS mutual_count
FROM routes ANTI JOIN entries USING (user_id, friend_id)
GROUP BY user_id, friend_id QUALIFY place <= 10"""


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact count of distinct second-degree connections."""
    return reach.second_degree_counts(load_stored_graph(spark, data_dir))


TWO_HOP_REACH_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, open_routes AS (FROM routes ANTI JOIN friends USING (user_id, friend_id))
SELECT user_id, friend_count, count(DISTINCT friend_id) AS second_degree_count
FROM degrees LEFT JOIN open_routes USING (user_id) GROUP BY 1, 2"""


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by mutual friend count."""
    return closeness.rank_closest_friends(load_stored_graph(spark, data_dir))


CLOSEST_FRIENDS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id))::INT
           AS place,
       friend_id, mutual_count
FROM friends
JOIN counts ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
QUALIFY place <= 3"""


def add_back_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three unreciprocated incoming links by friend list overlap."""
    return closeness.rank_unreciprocated_links(load_stored_graph(spark, data_dir))


ADD_BACK_SUGGESTIONS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES},
offers AS (SELECT friend_id AS user_id, user_id AS lister_id FROM entries EXCEPT FROM entries)
SELECT o.user_id,
       (row_number() OVER (PARTITION BY o.user_id ORDER BY count(y.friend_id) DESC, lister_id))::INT
           AS place,
       lister_id, count(y.friend_id) AS mutual_count
FROM offers o JOIN entries x ON x.user_id = lister_id
LEFT JOIN entries y ON y.user_id = o.user_id AND y.friend_id = x.friend_id
GROUP BY o.user_id, lister_id QUALIFY place <= 3"""


def pair_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard and Adamic-Adar scores for each requested pair, friends or not."""
    pairs_df = get_requested_pairs(table(spark, data_dir, "pair_requests"))
    return closeness.similarity_scores(load_stored_graph(spark, data_dir), pairs_df)


PAIR_SIMILARITY_SCORES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.REQUESTED_PAIRS_CTES},
around AS (
    SELECT user_a, user_b, friend_id, count(*) = 2 AS is_shared
    FROM (SELECT *, unnest([user_a, user_b]) AS user_id FROM requested) JOIN friends USING (user_id)
    GROUP BY ALL)
SELECT user_a, user_b, coalesce(bool_or(friend_id = user_a), false) AS are_friends,
       count(*) FILTER (is_shared) AS mutual_count, coalesce(avg(is_shared::INT), 0) AS jaccard,
       coalesce(sum(CASE WHEN is_shared THEN 1 / ln(friend_count) END), 0) AS adamic_adar
FROM requested LEFT JOIN around USING (user_a, user_b) LEFT JOIN degrees ON user_id = friend_id
WHERE user_a <> user_b GROUP BY 1, 2"""


def requested_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's shortest path length, or null if not within three hops."""
    pairs_df = get_requested_pairs(table(spark, data_dir, "pair_requests"))
    return closeness.connection_degrees(load_stored_graph(spark, data_dir), pairs_df)


REQUESTED_PAIR_DISTANCES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.REQUESTED_PAIRS_CTES},
two_apart AS (SELECT DISTINCT user_id, friend_id FROM routes),
chains AS (
    SELECT user_id AS user_a, friend_id AS user_b, 1 AS hops FROM friends
    UNION ALL SELECT user_id, friend_id, 2 FROM two_apart
    UNION ALL SELECT user_a, user_b, 3
    FROM requested JOIN friends f ON f.user_id = user_b
    SEMI JOIN two_apart t ON t.user_id = f.friend_id AND t.friend_id = user_a)
SELECT user_a, user_b, min(hops) AS connection_degree
FROM requested LEFT JOIN chains USING (user_a, user_b) WHERE user_a <> user_b GROUP BY 1, 2"""


def best_introducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested pair of non-friends, find the mutual friend most strongly tied to both."""
    pairs_df = get_requested_pairs(table(spark, data_dir, "pair_requests"))
    return closeness.find_introducers(load_stored_graph(spark, data_dir), pairs_df)


BEST_INTRODUCERS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, {sql.REQUESTED_PAIRS_CTES},
strangers AS (FROM requested ANTI JOIN friends ON user_id = user_a AND friend_id = user_b),
ties AS (
    SELECT user_id, friend_id, count(via_id) AS strength
    FROM friends LEFT JOIN closed_routes USING (user_id, friend_id) GROUP BY 1, 2)
SELECT user_a, user_b, a.friend_id AS introducer_id, least(a.strength, b.strength) AS tie_strength
FROM strangers JOIN ties a ON a.user_id = user_a
JOIN ties b ON b.user_id = user_b AND b.friend_id = a.friend_id
WHERE user_a <> user_b
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_a, user_b ORDER BY tie_strength DESC, introducer_id)"""


def similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, linked or not, with near-duplicate friend lists (e.g. clones, fraud rings)."""
    return lookalikes.find_similar_lists(load_stored_graph(spark, data_dir))


SIMILAR_FRIEND_LISTS_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}, sized AS (FROM entries JOIN sizes USING (user_id))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_count,
       count(*) / (a.list_size + b.list_size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.list_size, b.list_size HAVING shared_count >= 5 AND jaccard >= 0.6"""


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return structure.clustering_coefficients(load_stored_graph(spark, data_dir))


USER_CLUSTERING_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT user_id, friend_count, count(via_id) // 2 AS triangle_count,
       count(via_id) / greatest(friend_count * (friend_count - 1), 1) AS clustering
FROM degrees LEFT JOIN closed_routes USING (user_id) GROUP BY 1, 2"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of graph metrics: size, triangles, transitivity and degree assortativity."""
    return structure.summary(load_stored_graph(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT count(*) AS user_count,
       (SELECT count(*) // 2 FROM friends) AS friendship_count,
       (SELECT count(*) // 6 FROM closed_routes) AS triangle_count,
       coalesce(max(friend_count), 0) AS max_degree,
       (SELECT count(*) FROM closed_routes) / nullif(sum(friend_count * (friend_count - 1)), 0)
           AS transitivity,
       CASE WHEN min(friend_count) < max(friend_count) THEN (
           SELECT corr(a.friend_count, b.friend_count)
           FROM friends f JOIN degrees a USING (user_id) JOIN degrees b ON b.user_id = f.friend_id)
       END AS assortativity
FROM degrees"""


def local_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local bridges: friendships where both users have other friends but none in common."""
    return structure.find_local_bridges(load_stored_graph(spark, data_dir))


LOCAL_BRIDGES_SQL = f"""
WITH {sql.STORED_GRAPH_CTES}
SELECT a.user_id AS user_a, b.user_id AS user_b,
       a.friend_count AS friend_count_a, b.friend_count AS friend_count_b
FROM (FROM friends ANTI JOIN closed_routes USING (user_id, friend_id)) f
JOIN degrees a ON a.user_id = f.user_id JOIN degrees b ON b.user_id = f.friend_id
WHERE a.user_id < b.user_id AND a.friend_count > 1 AND b.friend_count > 1"""


def tie_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's tie with the highest dispersion (non-adjacent pairs of mutual friends)."""
    return structure.most_dispersed_ties(load_stored_graph(spark, data_dir))


TIE_DISPERSION_SQL = f"""
WITH {sql.STORED_GRAPH_CTES},
strangers AS (
    SELECT x.user_id, x.friend_id, count(*) AS dispersion
    FROM closed_routes x JOIN closed_routes y USING (user_id, friend_id)
    ANTI JOIN friends f ON f.user_id = x.via_id AND f.friend_id = y.via_id
    WHERE x.via_id < y.via_id GROUP BY 1, 2)
SELECT user_id, friend_id, count(*) AS mutual_count, dispersion
FROM strangers JOIN closed_routes USING (user_id, friend_id) GROUP BY user_id, friend_id, dispersion
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dispersion DESC, friend_id) = 1"""
