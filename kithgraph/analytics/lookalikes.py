"""Similarity join that finds near-duplicate friend lists without comparing all pairs.

Identical lists are deduplicated first. Most candidates come from prefix filtering: with ids in a
global order, the popular ones last, two similar lists must share one of their first few ids
(Bayardo et al., 2007). This costs less than one row per entry and has no false negatives.

Lists that are very long or mostly popular ids fall back to MinHash LSH, and become candidates if
they match on a band (Broder, 1997). The band width grows with the number of such lists, so sharing
a few popular ids still yields few candidates. Each candidate is verified against the full lists.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, xxhash64

from kithgraph.functions.ids import PAIR, ordered_pair
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.overlap import overlaps
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.sources.scratch import (
    Saved,
    materialize,
    materialize_if_large,
    materialize_with_stats,
)

NARROWEST_BAND = 3

# An id is used as a prefix join key only if it appears in at most this many lists.
POPULAR_LISTERS = 256

# Maximum length of a list that is sorted as a single array.
LONGEST_ORDERED = 4096


def _min_ratio_sql(part: str, share: Fraction, whole: str) -> str:
    """Build SQL for ``part >= share * whole``, using integers so no tie is lost to rounding."""
    return f"({part}) * {share.denominator} >= ({whole}) * {share.numerator}"


def _band_keys(graph: FriendGraph, users: Saved, width: int, bands: int) -> DataFrame:
    """Return ``(user_id, length, key)`` per LSH band, combining the slices of long lists."""
    min_hashes = [
        expr(f"min(xxhash64(member, band * {width} + {row}))") for row in range(width)
    ]
    return (
        graph.hot.join(graph.lists.rows, users.lookup, "user_id", "left_semi")
        .withColumn("band", expr(f"explode(sequence(0, {bands - 1}))"))
        .withColumn("member", explode("members"))
        .groupBy("user_id", "length", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .drop("band")
    )


def _build_list_prefixes(
    graph: FriendGraph, users: Saved, min_jaccard: Fraction
) -> DataFrame:
    """Return ``(user_id, length, outline, keys, is_crowded)`` for each list of ``users``.

    ``keys`` is the list's prefix without popular ids. Unless the list is flagged ``is_crowded``
    (needs LSH), it shares a key with every similar list. ``outline`` is a bitmap of its hashed ids.
    """
    lists = graph.hot.join(graph.lists.rows, users.lookup, "user_id", "left_semi")
    entries = lists.filter(f"length <= {LONGEST_ORDERED}").selectExpr(
        "user_id", "length", "explode(members) AS id"
    )
    popular_ids = materialize_with_stats(
        entries.groupBy("id").count().filter(f"count > {POPULAR_LISTERS}")
    )
    max_distance = 1 - min_jaccard
    prefix_size = (
        f"int(length * {max_distance.numerator} div {max_distance.denominator} + 1)"
    )
    could_match_long = _min_ratio_sql("length", min_jaccard, str(LONGEST_ORDERED))
    prefixes = (
        graph.hot.join(entries, popular_ids.lookup, "id", "left")
        .groupBy("user_id", "length")
        .agg(
            expr("bit_or(shiftleft(1L, int(xxhash64(id) & 63))) AS outline"),
            expr(
                f"slice(sort_array(collect_list(struct(count, id))), 1, {prefix_size}) AS prefix"
            ),
        )
        .withColumn("keys", expr("filter(prefix, it -> it.count IS NULL).id"))
        .withColumn(
            "is_crowded", expr(f"size(keys) < size(prefix) OR {could_match_long}")
        )
        .drop("prefix")
    )
    oversized_lists = lists.filter(f"length > {LONGEST_ORDERED} AND slice = 0")
    return union_all(
        [
            prefixes,
            oversized_lists.selectExpr("user_id", "length", "true AS is_crowded"),
        ]
    )


def _self_join_on_key(
    keys: DataFrame, hot_keys: HotKeys, min_jaccard: Fraction
) -> DataFrame:
    """Self-join on ``key`` and apply the length filter. Columns are suffixed ``_a`` and ``_b``."""
    keys = keys.withColumnRenamed("user_id", "user")
    value_cols = [name for name in keys.columns if name != "key"]
    left, right = (
        keys.withColumnsRenamed({c: f"{c}_{side}" for c in value_cols}) for side in "ab"
    )
    return (
        hot_keys.join(left, right, "key")
        .filter("user_a < user_b")
        .filter(
            _min_ratio_sql(
                "least(length_a, length_b)", min_jaccard, "greatest(length_a, length_b)"
            )
        )
    )


def find_similarity_candidates(
    graph: FriendGraph, users: Saved, min_jaccard: Fraction, false_negative_rate: float
) -> DataFrame:
    """Return candidate pairs among ``users`` as ``(user_a, user_b, length_a, length_b)``."""
    prefixes = materialize_with_stats(
        _build_list_prefixes(graph, users, min_jaccard), crowded=count_if("is_crowded")
    )
    keys = prefixes.rows.selectExpr(
        "user_id", "length", "outline", "explode(keys) AS key"
    )
    # The Hamming distance of two bitmaps is a lower bound on the lists' symmetric difference.
    total_length = "length_a + length_b"
    hamming_distance = "bit_count(outline_a ^ outline_b)"
    candidate_dfs = [
        _self_join_on_key(keys.hint("merge"), HotKeys(), min_jaccard).filter(
            _min_ratio_sql(
                f"{total_length} - {hamming_distance}",
                min_jaccard,
                f"{total_length} + {hamming_distance}",
            )
        )
    ]
    if prefixes.totals["crowded"] > 1:
        lsh_users = materialize_with_stats(
            prefixes.rows.filter("is_crowded").select("user_id")
        )
        width = max(NARROWEST_BAND, round(math.log10(lsh_users.count + 1)))
        bands = math.ceil(-math.log(false_negative_rate) / min_jaccard**width)
        band_keys = materialize(_band_keys(graph, lsh_users, width, bands))
        candidate_dfs.append(
            _self_join_on_key(band_keys, HotKeys.find(band_keys, "key"), min_jaccard)
        )
    return union_all(candidate_dfs).select(*PAIR, "length_a", "length_b").distinct()


def find_similar_lists(
    graph: FriendGraph,
    min_jaccard: Fraction = Fraction(3, 5),
    min_shared: int = 5,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Return ``(user_a, user_b, shared_count, jaccard)`` for pairs that meet both thresholds.

    Both metrics are exact, and identical lists are always found. A pair exactly at ``min_jaccard``
    is missed with probability at most ``false_negative_rate``, and more similar pairs less often.
    """
    list_groups = materialize(graph.lists.equal_lists(at_least=min_shared))
    representatives = list_groups.filter("user_id = first_id")
    raw_candidates = find_similarity_candidates(
        graph,
        materialize_with_stats(representatives.select("user_id")),
        min_jaccard,
        false_negative_rate,
    )
    candidates = materialize_if_large(
        raw_candidates.selectExpr("*", "length_a + length_b AS lengths")
    )
    similar_pairs = (
        overlaps(graph.lists, candidates, HotKeys.find(candidates, *PAIR))
        .counts()
        .withColumnRenamed("mutual_count", "shared")
        .filter(
            f"shared >= {min_shared} AND {_min_ratio_sql('shared', min_jaccard, 'lengths - shared')}"
        )
        .selectExpr(*PAIR, "shared", "shared / (lengths - shared) AS share")
    )
    identical_pairs = representatives.filter("copies > 1").selectExpr(
        "user_id AS user_a", "user_id AS user_b", "length AS shared", "1D AS share"
    )
    pairs = union_all([similar_pairs, identical_pairs])
    for side in "ab":
        owners = list_groups.selectExpr(
            f"user_id AS owner_{side}", f"first_id AS user_{side}"
        )
        pairs = skew_join(owners, pairs, f"user_{side}")
    return pairs.filter("user_a != user_b OR owner_a < owner_b").select(
        *ordered_pair("owner_a", "owner_b"),
        col("shared").alias("shared_count"),
        col("share").alias("jaccard"),
    )
