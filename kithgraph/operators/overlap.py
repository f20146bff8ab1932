"""Compute friend list intersections for batches of user pairs.

At most one short list is shuffled per pair, and a long list is never shuffled to join a shorter
one. The cost therefore scales with the number of pairs rather than quadratically with hub degree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
)

from kithgraph.functions.arrays import common_ids
from kithgraph.functions.ids import ENTRY, PAIR, ordered_pair
from kithgraph.operators.frames import explode_computed, union_all
from kithgraph.operators.skew import HotKeys
from kithgraph.operators.slices import (
    SlicedLists,
    fetch_with_packed_probes,
    is_probe_much_shorter,
)
from kithgraph.settings import SLICE_IDS
from kithgraph.sources.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_stats,
)
from kithgraph.sources.sizes import is_large, is_small

LENGTHS = ["length_a", "length_b"]

# One step of the Lehmer generator: distributes ids evenly and is reproducible in any SQL engine.
_SCRAMBLE_RANGE = 2**31 - 1
_SCRAMBLED_MEMBER = f"pmod(member, {_SCRAMBLE_RANGE}) * 950706376 % {_SCRAMBLE_RANGE}"


@dataclass(frozen=True)
class Overlaps:
    """User pairs with a sorted ``common`` array of mutual friend ids, and views derived from them.

    Attributes:
        whole: pairs with a single row each, or None if not applicable.
        pieces: pairs whose common ids are split across multiple rows, or None if not applicable.
        is_saved: whether the rows are materialized and therefore cheap to reread.
    """

    whole: DataFrame | None = None
    pieces: DataFrame | None = None
    is_saved: bool = False

    def saved(self) -> Overlaps:
        """Return a materialized copy so that multiple views can reuse the intersections."""
        materialized = (
            None if df is None else materialize(df) for df in (self.whole, self.pieces)
        )
        return Overlaps(*materialized, is_saved=True)

    def counts(self) -> DataFrame:
        """Return each pair with ``mutual_count``, the number of ids in both lists."""
        return self._per_pair(
            "mutual_count", "bigint(size(common))", "sum(size(common))"
        )

    def arrays(self) -> DataFrame:
        """Return each pair with ``mutual_friends``, a sorted array of the ids in both lists."""
        non_empty_sql = "collect_list(common) FILTER (WHERE size(common) > 0)"
        return self._per_pair(
            "mutual_friends", "common", f"sort_array(flatten({non_empty_sql}))"
        )

    def ids(self) -> DataFrame:
        """Return one row per pair and mutual ``friend_id``."""
        return explode_computed(self._rows(), "common", "friend_id").drop("common")

    def described(self, user_attrs: DataFrame) -> DataFrame:
        """Inner join :meth:`ids` to each mutual friend's columns in ``user_attrs``."""
        materialized, hot_keys = self._with_hot_friends(user_attrs)
        return hot_keys.join_friend(materialized.ids(), user_attrs)

    def ids_outer(self, user_attrs: DataFrame) -> DataFrame:
        """Left join :meth:`ids` to each mutual friend's columns in ``user_attrs``.

        Rows with a null ``friend_id`` ensure that every pair appears.
        """
        # Give null friend ids a synthetic join key that never matches, to avoid skew on null.
        join_keys = {
            "user_id": expr("coalesce(friend_id, xxhash64(user_a, user_b))"),
            "is_friend": expr("friend_id IS NOT NULL"),
        }
        materialized, hot_keys = self._with_hot_friends(user_attrs)
        ids = (
            materialized._rows()
            .withColumn("friend_id", explode_outer("common"))
            .drop("common")
        )
        lookup = user_attrs.withColumn("is_friend", lit(True))
        joined = hot_keys.join(
            ids.withColumns(join_keys),
            lookup,
            list(join_keys),
            "left",
            hot_keys.salts_of("user_id"),
        )
        return joined.drop(*join_keys)

    def _with_hot_friends(self, user_attrs: DataFrame) -> tuple[Overlaps, HotKeys]:
        """Return the overlaps to join and their hot ``friend_id`` keys.

        Even a user with a short list can be a mutual friend of millions of pairs.
        """
        if is_small(user_attrs):
            return self, HotKeys()
        materialized = (
            self
            if self.is_saved
            else Overlaps(pieces=materialize_if_large(self._rows()))
        )
        return materialized, HotKeys.find(materialized.ids(), "friend_id")

    def _rows(self) -> DataFrame:
        return union_all(df for df in (self.whole, self.pieces) if df is not None)

    def _per_pair(self, name: str, row_sql: str, agg_sql: str) -> DataFrame:
        results = []
        if self.whole is not None:
            results.append(self.whole.withColumn(name, expr(row_sql)).drop("common"))
        if self.pieces is not None:
            grouped = self.pieces.groupBy(self.pieces.drop("common").columns)
            results.append(grouped.agg(expr(agg_sql).alias(name)))
        return union_all(results)


def with_list_lengths(
    lists: SlicedLists, pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``length_a`` and ``length_b``, which are 0 for a user without a list."""
    return hot_keys.join_both(pairs, lists.length_lookup(), "left").fillna(0, LENGTHS)


def join_pair_lists(
    lists: SlicedLists,
    pairs: DataFrame,
    ids_per_part: int = 4096,
    layout: Callable[[str], Column] = col,
) -> DataFrame:
    """Join both full friend lists to each pair as sorted arrays ``friends_a`` and ``friends_b``.

    Each list is split into one part per ``ids_per_part`` ids to bound row size for hubs. A pair
    has as many rows as its longer list has ``parts``, indexed by ``part`` from 0. Together, these
    rows contain both full lists. ``layout`` can convert each array to another representation,
    such as text, and is evaluated once per part.

    The output repeats a list for each of its pairs. The longer list is joined last, so its copies
    are never shuffled and stay adjacent, which lets a columnar format store them only once.
    """
    part_count_sql = f"ceil(length / {ids_per_part})"
    part_index_sql = f"{_SCRAMBLED_MEMBER} * {part_count_sql} div {_SCRAMBLE_RANGE}"
    parts = materialize(
        lists.rows.withColumn("member", explode("members"))
        .groupBy(
            "user_id",
            expr(f"{part_index_sql} AS part"),
            expr(f"{part_count_sql} AS parts"),
        )
        .agg(expr("sort_array(collect_list(member)) AS friends"))
        .withColumn("friends", layout("friends"))
    )
    pair_filters = {
        "single": expr("parts = 1"),
        "long_a": expr("parts > 1 AND a_is_longer"),
        "long_b": expr("parts > 1 AND NOT a_is_longer"),
    }
    sized_pairs = materialize_with_stats(
        with_list_lengths(lists, pairs, lists.hot).selectExpr(
            *pairs.columns,
            "length_a >= length_b AS a_is_longer",
            f"ceil(greatest(length_a, length_b, 1) / {ids_per_part}) AS parts",
        ),
        **{kind: count_if(condition) for kind, condition in pair_filters.items()},
    )
    joined = union_all(
        _join_list_parts(
            sized_pairs.rows.filter(condition),
            parts,
            lists.hot,
            are_long=kind != "single",
        )
        for kind, condition in pair_filters.items()
        if kind == "single" or sized_pairs.totals[kind]
    ).withColumn("nobody", expr("CAST(array() AS array<long>)"))
    side_exprs = {
        "a": "if(a_is_longer, longer, shorter)",
        "b": "if(a_is_longer, shorter, longer)",
    }
    friend_cols = [
        coalesce(expr(side_exprs[s]), layout("nobody")).alias(f"friends_{s}")
        for s in side_exprs
    ]
    return joined.select(*pairs.columns, "part", "parts", *friend_cols)


def _join_list_parts(
    pairs: DataFrame, parts: DataFrame, hot_keys: HotKeys, are_long: bool
) -> DataFrame:
    """Return one row per pair and ``part``, with its ``shorter`` and ``longer`` list parts."""
    df = pairs.selectExpr(
        "*",
        "if(a_is_longer, user_b, user_a) AS user_id",
        "explode(sequence(0, parts - 1)) AS part",
    )
    shorter = parts.selectExpr("user_id", "part", "friends AS shorter")
    df = hot_keys.join(
        df, shorter, ["user_id", "part"], "left", hot_keys.salts_of("user_id")
    )
    df = df.withColumn("user_id", expr("if(a_is_longer, user_a, user_b)"))
    longer = parts.filter((col("parts") > 1) == are_long).withColumnRenamed(
        "friends", "longer"
    )
    # A long list is already distributed across its parts, so it needs fewer salts.
    join_keys = ["user_id", "part", "parts"]
    salt_count = ceil(hot_keys.salts_of("user_id") / col("parts"))
    if are_long:
        df = hot_keys.spread(df, join_keys, salt_count)
    return hot_keys.join(df, longer, join_keys, "left", salt_count)


def probes(lists: SlicedLists, pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each pair to ``probe`` ids from its shorter list and ``members`` from its longer list.

    Two short lists are joined in full in a single row. Against a long list, each id of the shorter
    list gets a row with the only slice that could contain it. Every pair has at least one row, and
    each common id appears in both arrays of exactly one row.
    """
    passthrough_cols = [name for name in pairs.columns if name not in LENGTHS]
    if passthrough_cols == pairs.columns:
        pairs = with_list_lengths(lists, pairs, hot_keys)
    keyed_by_shorter = pairs.selectExpr(
        *passthrough_cols,
        "if(length_a <= length_b, user_a, user_b) AS user_id",
        "least(length_a, length_b) AS length",
        "if(length_a <= length_b, user_b, user_a) AS longer_id",
        "greatest(length_a, length_b) AS longer_length",
    )
    keyed_by_longer = lists.every_slice(keyed_by_shorter, hot_keys).selectExpr(
        *passthrough_cols,
        "longer_id AS user_id",
        "longer_length AS length",
        "members AS probe",
    )
    joined = lists.matching_slices(
        keyed_by_longer, hot_keys, packed=is_large(lists.rows)
    )
    return joined.select(*passthrough_cols, "probe", "members")


def overlaps(lists: SlicedLists, pairs: DataFrame, hot_keys: HotKeys) -> Overlaps:
    """Intersect the friend lists of arbitrary user pairs, whether or not they are linked.

    Args:
        pairs: distinct rows with ``user_a`` and ``user_b``. Other columns are passed through.
            List lengths are looked up unless already present.
        hot_keys: users that appear in a large number of pairs.
    """
    intersected = probes(lists, pairs, hot_keys).withColumn(
        "common", common_ids("members", "probe")
    )
    result = intersected.drop("members", "probe")
    return Overlaps(pieces=result) if lists.any_long else Overlaps(whole=result)


def _get_edges_with_pair_keys(lists: SlicedLists) -> DataFrame:
    entries = lists.rows.selectExpr(
        "user_id", "length", "explode(members) AS friend_id"
    )
    return entries.select("*", *ordered_pair())


def _compute_edge_overlaps(lists: SlicedLists, entries: DataFrame) -> Overlaps:
    """Compute overlaps for the given edges, treating lists of non-reciprocal pairs as empty."""
    pairs = entries.groupBy(PAIR).agg(
        expr("count(*) = 2 AS reciprocal"),
        expr("if(count(*) = 2, min_by(length, user_id), 0) AS length_a"),
        expr("if(count(*) = 2, max_by(length, user_id), 0) AS length_b"),
    )
    return overlaps(lists, pairs, lists.hot)


def _compute_short_list_overlaps(lists: SlicedLists) -> DataFrame:
    """Compute overlaps for linked pairs in which both lists are short.

    Each edge, carrying only its source list's length, is joined to the target's list to check
    reciprocity. Only reciprocal pairs shuffle a list, and only the shorter of the two.
    """
    short_lists = lists.ordinary()
    source_lists = short_lists.toDF("lister_id", "longer")
    edges = source_lists.selectExpr(
        "*", "size(longer) AS lister_length", "explode(longer) AS user_id"
    )
    if lists.any_long:
        edges = lists.hot.join(edges, lists.long_users, "user_id", "left_anti")
    is_reciprocal = expr(
        "lister_id != user_id AND array_contains(members, lister_id) IS TRUE"
    )
    is_shorter = "size(members) < lister_length + int(user_id < lister_id)"
    edge_probes = (
        lists.hot.join(edges, short_lists, "user_id", "left")
        .withColumn("reciprocal", is_reciprocal)
        .filter(f"{is_shorter} OR NOT reciprocal")
        .withColumn("probe", expr("if(reciprocal, members, NULL)"))
        .select(
            "lister_id", "user_id", "reciprocal", "lister_length", "longer", "probe"
        )
        .toDF(*ENTRY, "reciprocal", "length", "members", "probe")
    )

    def rejoin_longer_list(df: DataFrame) -> DataFrame:
        """Drop the longer list before the shuffle and rejoin it for reciprocal pairs only."""
        join_condition = expr("reply.user_id = owner.user_id AND reciprocal")
        joined = (
            df.drop("members")
            .alias("reply")
            .join(short_lists.alias("owner"), join_condition, "left")
        )
        return joined.select("reply.*", "members")

    if not is_small(short_lists):
        if is_large(short_lists):
            # Skipping packing for much shorter probes reshuffles edges; only wide lists justify it.
            is_wide = col("length") > SLICE_IDS.get(short_lists.sparkSession)
            edge_probes = fetch_with_packed_probes(
                edge_probes,
                rejoin_longer_list,
                unless=is_wide & is_probe_much_shorter("length"),
            )
        else:
            edge_probes = rejoin_longer_list(edge_probes)
    common = common_ids("members", "probe").alias("common")
    return edge_probes.select(*ordered_pair(), "reciprocal", common)


def compute_linked_overlaps(lists: SlicedLists, friends_only: bool = False) -> Overlaps:
    """Compute overlaps for all linked pairs. The overlap is empty unless ``reciprocal`` is true."""
    pair_filter = col("reciprocal") if friends_only else lit(True)
    short_overlaps = _compute_short_list_overlaps(lists).filter(pair_filter)
    if not lists.any_long:
        return Overlaps(short_overlaps)
    long_list_flags = lists.long_users.withColumn("names_long_list", lit(True))
    flagged_edges = lists.hot.join_friend(
        _get_edges_with_pair_keys(lists), long_list_flags, "left"
    )
    entries = flagged_edges.filter(col("names_long_list") | lists.is_long)
    return Overlaps(
        short_overlaps,
        _compute_edge_overlaps(lists, entries).pieces.filter(pair_filter),
    )


def compute_requested_overlaps(
    lists: SlicedLists, requested_pairs: DataFrame
) -> Overlaps:
    """Compute overlaps as in :func:`compute_linked_overlaps`, restricted to ``requested_pairs``.

    Pairs must be distinct with ``user_a <= user_b``. Unlinked pairs are omitted.
    """
    return _compute_edge_overlaps(
        lists, _get_edges_with_pair_keys(lists).join(requested_pairs, PAIR, "left_semi")
    )
