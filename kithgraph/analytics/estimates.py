"""Sketch- and sample-based estimates of metrics that are too expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    when,
)

from kithgraph.functions.compression import deflate, inflate_each
from kithgraph.functions.ids import PAIR, hash_bucket
from kithgraph.functions.numbers import or_zero
from kithgraph.functions.text import normalize_text
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import is_add
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.neighbourhoods import Neighbourhoods
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.slices import SlicedLists, members_sql
from kithgraph.operators.triangles import Triangles
from kithgraph.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_if_large,
)
from kithgraph.sources.sizes import broadcast_if_small

# HyperLogLog sketches of 2^10 and 2^12 registers have standard errors of 3.3% and 1.6%.
REACH_PRECISION = 10
AUDIENCE_PRECISION = 12

# Sampling this many triangles keeps the standard error of the estimate at 1.6% or less.
TARGET_SAMPLED_TRIANGLES = 4000

# A MinHash sketch of this size estimates Jaccard similarity with a standard error of 0.032 or less.
MINHASH_SKETCH_SIZE = 256

# A percentile sketch of this accuracy has a rank error of at most 0.01%.
PERCENTILE_ACCURACY = 10_000


def _build_initial_sketches(
    friends: SlicedLists, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return the first hop's senders, with an HLL ``sketch`` of each user and their friends.

    An unsliced list is sketched in the same task that sends it.
    """
    member = explode(expr(members_sql(with_owner=True)))
    sketch = hll_sketch_agg("friend_id", REACH_PRECISION)
    if friends.any_long:
        entries = friends.long_rows.withColumn("friend_id", member)
        long_list_sketches = materialize(
            entries.groupBy("user_id").agg(sketch.alias("whole"))
        )
        slices = neighbourhoods.place(broadcast_if_small(long_list_sketches), "right")
        sketch = coalesce(first("whole"), sketch)
    else:
        slices = neighbourhoods.place()
    members = expr(
        "collect_list(friend_id) FILTER (WHERE friend_id != user_id) AS members"
    )
    return (
        slices.withColumn("friend_id", member)
        .groupBy("task", "user_id", "slice")
        .agg(members, sketch.alias("sketch"))
    )


def _merge_sketches(senders: DataFrame, compressed: bool) -> DataFrame:
    """Propagate the sketches by one hop and return ``(user_id, sketch, reaches)``.

    ``reaches`` carries over each user's earlier estimates. If ``compressed``, each task's partial
    sketch for a user is compressed before the shuffle. This suits the last hop, where sketches are
    densest and the result need not stay partitioned by user.
    """
    messages = Neighbourhoods.deliver(
        senders, "task", "sketch", "reaches", "user_id AS sender"
    )
    messages = messages.withColumn(
        "reaches", expr("if(user_id = sender, reaches, NULL)")
    )
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    own_reaches = first("reaches", ignorenulls=True).alias("reaches")
    if not compressed:
        return messages.groupBy("user_id").agg(merged_sketch, own_reaches)
    union_sql = (
        "aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> hll_union(a, b))"
    )
    return (
        messages.groupBy("user_id", "task")
        .agg(merged_sketch, own_reaches)
        .select("user_id", deflate("sketch").alias("deflated"), "reaches")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(collect_list("deflated").alias("parts"), own_reaches)
        .withColumn("parts", inflate_each("parts"))
        .selectExpr("user_id", f"{union_sql} AS sketch", "reaches")
    )


def _reach_by_hops(graph: FriendGraph, max_hops: int) -> list[DataFrame]:
    """Return a ``(user_id, hops, reach)`` DataFrame for each hop count from 1 to ``max_hops``.

    ``reach`` is the number of other users within ``hops`` hops. Each user has a sketch of the users
    reached so far, and each hop merges their friends' sketches into it (Boldi, Rosa and Vigna,
    2011). The one-hop count is exact. The last two hops run as one job, so their sketches are never
    materialized.
    """
    friends = graph.friend_sets
    one_hop_reach = friends.lengths("reach").withColumn("hops", lit(1))
    if max_hops < 2:
        return [one_hop_reach]
    hop_range = range(2, max_hops + 1)
    # Merging a sketch with itself drops its running estimate, which depends on row order.
    reach_estimate = hll_sketch_estimate(hll_union("sketch", "sketch")) - 1
    with freeing_shuffles(graph.spark):
        neighbourhoods, checkpoint = Neighbourhoods(friends), None
        empty_array = array().cast("array<long>")
        senders = _build_initial_sketches(friends, neighbourhoods).withColumn(
            "reaches", empty_array
        )
        for hops in hop_range:
            merged = _merge_sketches(senders, compressed=hops == max_hops)
            merged = merged.withColumn(
                "reaches", array_append("reaches", reach_estimate)
            )
            if hops == max_hops - 1:
                senders = neighbourhoods.place(merged)
                continue
            previous_checkpoint = checkpoint
            if hops == max_hops:
                estimates = materialize(merged.drop("sketch"))
            else:
                checkpoint = neighbourhoods.seat(merged)
                senders = neighbourhoods.senders(checkpoint)
            if previous_checkpoint:
                previous_checkpoint.discard()
    projections = (
        ("user_id", f"{hops} AS hops", f"reaches[{hops - 2}] AS reach")
        for hops in hop_range
    )
    return [one_hop_reach, *(estimates.selectExpr(*exprs) for exprs in projections)]


def network_reach(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friend_count, reach_two, reach_three)`` for users who have a friend."""
    return (
        union_all(_reach_by_hops(graph, 3))
        .groupBy("user_id")
        .agg(
            expr("max(reach) FILTER (WHERE hops = 1) AS friend_count"),
            expr("max(reach) FILTER (WHERE hops <= 2) AS reach_two"),
            expr("max(reach) AS reach_three"),
        )
    )


def distance_distribution(graph: FriendGraph, max_hops: int = 6) -> DataFrame:
    """Return ``(hops, pair_estimate)``: the estimated number of user pairs within ``hops`` hops."""
    totals = union_all(
        reach.selectExpr(f"{hops} AS hops", "coalesce(sum(reach) DIV 2, 0) AS pairs")
        for hops, reach in enumerate(_reach_by_hops(graph, max_hops), 1)
    )
    return totals.select(
        "hops", F.max("pairs").over(Window.orderBy("hops")).alias("pair_estimate")
    )


def _count_closed_wedges(
    graph: FriendGraph, oriented_lists: DataFrame, stride: int
) -> int:
    """Sample every ``stride``-th wedge and count those closed by a friendship.

    A wedge is a pair of a user's higher-degree friends.
    """
    # Index pairs are enumerated as (0, 1), (0, 2), (1, 2), (0, 3) and so on.
    sampled = (
        oriented_lists.withColumn("offset", hash_bucket(stride, "user_id"))
        .filter("offset < wedges")
        .withColumn("number", expr(f"explode(sequence(offset, wedges - 1, {stride}))"))
        .withColumn("high", expr("floor((1 + sqrt(1 + 8 * number)) / 2)"))
        .withColumn("low", expr("number - high * (high - 1) DIV 2"))
        .groupBy(expr("above[int(low)] AS user_a"), expr("above[int(high)] AS user_b"))
        .count()
    )
    return sampled.join(graph.friendships, PAIR).agg(or_zero(F.sum("count"))).first()[0]


def triangle_estimate(graph: FriendGraph) -> DataFrame:
    """Return ``(friendship_count, triangle_estimate)`` using wedge sampling.

    Every triangle closes exactly one wedge (a pair of one user's higher-degree friends). The sample
    grows until it contains enough triangles, so the error bound holds however rare they are.
    """
    wedge_count = expr("bigint(size(above)) * (size(above) - 1) DIV 2")
    oriented_lists = Triangles(graph).upward.withColumn("wedges", wedge_count)
    total_wedges = oriented_lists.agg(or_zero(F.sum("wedges"))).first()[0]
    stride = max(1, total_wedges // (10 * TARGET_SAMPLED_TRIANGLES))
    while (
        closed_count := _count_closed_wedges(graph, oriented_lists, stride)
    ) < TARGET_SAMPLED_TRIANGLES and stride > 1:
        stride = max(1, stride * (closed_count + 1) // (2 * TARGET_SAMPLED_TRIANGLES))
    return graph.friendships.agg(
        count("*").alias("friendship_count"),
        lit(closed_count * stride).cast("long").alias("triangle_estimate"),
    )


def build_minhash_sketches(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, size, hashes)``: each list's exact size and bottom-k MinHash sketch."""
    hashes_sql = f"slice(sort_array(transform(members, id -> xxhash64(id))), 1, {MINHASH_SKETCH_SIZE})"
    sketches = graph.lists.ordinary().selectExpr(
        "user_id", "bigint(size(members)) AS size", f"{hashes_sql} AS hashes"
    )
    if not graph.lists.any_long:
        return sketches
    long_list_hashes = graph.lists.long_rows.selectExpr(
        "user_id", "length", f"explode({hashes_sql}) AS hash"
    )
    return sketches.unionByName(
        top_per_group(long_list_hashes, ["user_id"], ["hash"], MINHASH_SKETCH_SIZE)
        .groupBy("user_id", col("length").alias("size"))
        .agg(sort_array(collect_list("hash")).alias("hashes"))
    )


def estimate_jaccard_from_sketches(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return both list sizes and ``jaccard_estimate`` for pairs whose users both have a sketch.

    The smallest hashes across two lists are a uniform sample of their union, and the sketches show
    which of them are in the intersection. The result is exact if the union fits in one sketch.
    """
    pairs = materialize_if_large(pairs)
    union_sample = F.slice(
        sort_array(array_union("hashes_a", "hashes_b")), 1, MINHASH_SKETCH_SIZE
    )
    intersection = array_intersect(
        union_sample, array_intersect("hashes_a", "hashes_b")
    )
    estimate = (size(intersection) / size(union_sample)).alias("jaccard_estimate")
    pairs_with_sketches = HotKeys.find(pairs, *PAIR).join_both(pairs, sketches)
    return pairs_with_sketches.select(*PAIR, "size_a", "size_b", estimate)


def size_percentiles(
    graph: FriendGraph, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return ``(metric, pct, estimate)`` for list sizes and mutual friend counts per friendship."""
    metrics = {
        "list_size": graph.lists.lengths("list_size"),
        "mutual_count": MutualFriends.of_friends(graph).counts(),
    }
    values = union_all(
        df.selectExpr(f"'{name}' AS metric", f"{name} AS value")
        for name, df in metrics.items()
    )
    probabilities = [percent / 100 for percent in percents]
    estimates = percentile_approx("value", probabilities, PERCENTILE_ACCURACY)
    return (
        values.groupBy("metric")
        .agg(lit(list(percents)).alias("pct"), estimates.alias("estimate"))
        .select("metric", inline(arrays_zip("pct", "estimate")))
    )


def audience_sizes(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Estimate how many distinct users list a resident of each city and state.

    Returns ``(area_level, state, city, audience_estimate)``. State sketches are rolled up from city
    sketches, so the entries are joined only once.
    """
    area_cols = ["state", "city"]
    locations = profiles.select(
        "user_id", *(normalize_text(name).alias(name) for name in area_cols)
    )
    entries = graph.hot.without_copies(
        graph.listed.filter("user_id != friend_id"), "friend_id"
    )
    return (
        graph.hot.join_friend(entries, locations)
        .groupBy(area_cols)
        .agg(hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("sketch"))
        .groupingSets([area_cols, ["state"]], *area_cols)
        .agg(
            when(grouping("city") == 1, "state").otherwise("city").alias("area_level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("audience_estimate"),
        )
        .select("area_level", *area_cols, "audience_estimate")
    )


def find_frequent_add_targets(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``(friend_id, add_estimate)`` for users receiving at least ``min_share`` of all adds.

    Uses one frequent-items sketch instead of a count per user. Its error stays under a quarter of
    ``min_share``, so no user with less than half of ``min_share`` is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    frequent_items = expr(
        f"approx_top_k(friend_id, {top_k}, {max_items_tracked}) AS frequent"
    )
    return (
        events.filter(is_add())
        .select("event_id", "friend_id")
        .distinct()
        .agg(frequent_items, count("*").alias("adds"))
        .select(inline("frequent"), "adds")
        .filter(col("count") >= 0.75 * min_share * col("adds"))
        .selectExpr("item AS friend_id", "count AS add_estimate")
    )
