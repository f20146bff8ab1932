"""Cleaned friend lists, stored as arrays of bounded size.

A short list is a single array. A long list is hash-partitioned by id into as many slices as
needed, so no row or task ever holds a hub's full list, and the slice for any id can be computed
without a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from kithgraph.functions.arrays import split_where
from kithgraph.functions.ids import hash_bucket
from kithgraph.functions.packing import pack_ids, unpack_ids
from kithgraph.operators.frames import union_all
from kithgraph.operators.skew import HotKeys, skew_join
from kithgraph.settings import LONG_LIST_IDS, SLICE_IDS
from kithgraph.sources.scratch import (
    Saved,
    materialize_if_large,
    materialize_with_stats,
)
from kithgraph.sources.sizes import broadcast_if_few

SLICE = ["user_id", "length", "slice"]

# A probe counts as much shorter than a list when the list-to-probe length ratio exceeds this.
DWARFING_RATIO = 8


def members_sql(with_owner: bool) -> str:
    """Return SQL for a slice's ids. ``with_owner`` appends the list's owner to slice 0 only."""
    return (
        "if(slice = 0, concat(members, array(user_id)), members)"
        if with_owner
        else "members"
    )


def is_probe_much_shorter(length: str) -> Column:
    """Check whether a row's ``probe`` is null or much shorter than a list of that ``length``."""
    return expr(f"({length} > {DWARFING_RATIO} * size(probe)) IS NOT FALSE")


def fetch_with_packed_probes(
    df: DataFrame, fetch: Callable[[DataFrame], DataFrame], unless: Column
) -> DataFrame:
    """Join lists using ``fetch``, packing ``probe`` for the join except where ``unless`` is true.

    While Python unpacks the probes, Spark buffers the joined rows, each with a copy of its list.
    Only probe bytes apply backpressure, so probes much shorter than their list must skip packing.
    """
    packed = fetch(df.filter(~unless).withColumn("probe", pack_ids("probe")))
    return packed.withColumn("probe", unpack_ids("probe")).unionByName(
        fetch(df.filter(unless))
    )


class SlicedLists:
    """A graph's non-empty friend lists, materialized once in scratch space.

    Args:
        merged_lists: ``(user_id, friends)`` from :func:`kithgraph.operators.lists.merge_lists`.
        hot_keys: users with very high in-degree or out-degree. Only these have multiple rows.

    Attributes:
        rows: ``(user_id, length, slice, members)``, where ``length`` is the size of the full list.
            Every list has a slice 0.
        is_long: predicate for whether a row's ``length`` exceeds the long list threshold.
        long_rows: the rows of long lists only, or None if there are none.
        long_users: the ``user_id`` of each long list, with a broadcast hint if there are few.
    """

    def __init__(self, merged_lists: DataFrame, hot_keys: HotKeys):
        spark = merged_lists.sparkSession
        self.hot = hot_keys
        self.is_long = expr(f"length > {LONG_LIST_IDS.get(spark)}")
        long_slice_count = expr(f"ceil(length / {SLICE_IDS.get(spark)})")
        self._slice_count = when(self.is_long, long_slice_count).otherwise(1)

        unsliced = merged_lists.filter("size(friends) > 0").selectExpr(
            "user_id",
            "bigint(size(friends)) AS length",
            "0L AS slice",
            "friends AS members",
        )
        needs_slicing = self.is_long | hot_keys.holds("user_id")
        materialized = materialize_with_stats(unsliced, to_cut=count_if(needs_slicing))
        self._most_lists = materialized.count
        self.rows = materialized.rows
        self.long_rows: DataFrame | None = None
        self.long_users: DataFrame | None = None
        if materialized.totals["to_cut"]:
            self._cut(materialized, needs_slicing)
        self._receivers = self.rows.drop("length")

    @property
    def any_long(self) -> bool:
        """Whether any list is long. Query plans are simpler when none is."""
        return self.long_rows is not None

    def ordinary(self) -> DataFrame:
        """Return ``(user_id, members)`` for short lists, which are stored as a single array."""
        return self.rows.filter(~self.is_long).select("user_id", "members")

    def entries(self, at_least: int = 1, with_owner: bool = False) -> DataFrame:
        """Return distinct ``(user_id, friend_id)`` edges from lists with ``length >= at_least``."""
        df = self.rows.filter(f"length >= {at_least}")
        return df.selectExpr(
            "user_id", f"explode({members_sql(with_owner)}) AS friend_id"
        )

    def lengths(self, name: str = "length") -> DataFrame:
        """Return each user with the length of their friend list."""
        return self.rows.filter("slice = 0").selectExpr("user_id", f"length AS {name}")

    def length_lookup(self, name: str = "length") -> DataFrame:
        """Return :meth:`lengths`, with a broadcast hint if there are few lists."""
        return broadcast_if_few(self.lengths(name), self._most_lists)

    def equal_lists(self, at_least: int) -> DataFrame:
        """Return ``(user_id, length, first_id, copies)`` for lists with ``length >= at_least``.

        ``copies`` counts the users with an identical list, and ``first_id`` is their smallest id.
        Lists are compared by a 128-bit digest, to which each slice contributes independently.
        """
        digest_sql = (
            "struct(bit_xor(xxhash64(0, id)) AS low, bit_xor(xxhash64(1, id)) AS high)"
        )
        digests = materialize_if_large(
            self.rows.filter(f"length >= {at_least}")
            .withColumn("id", explode("members"))
            .groupBy("user_id", "length")
            .agg(expr(f"{digest_sql} AS digest"))
        )
        groups = digests.groupBy("digest").agg(
            F.min("user_id").alias("first_id"), count("*").alias("copies")
        )
        return skew_join(digests, groups, "digest").drop("digest")

    def send(self, values: DataFrame, with_owner: bool = False) -> DataFrame:
        """Propagate ``values``, a few rows per ``user_id``, to every id in that user's list.

        In the result ``user_id`` is the receiver and ``sender`` is the list's owner. Joining one
        row per slice rather than one per edge keeps iterative graph algorithms cheap.
        """
        payload_cols = [name for name in values.columns if name != "user_id"]
        receivers_sql = f"explode({members_sql(with_owner)}) AS user_id"
        joined = self.hot.join(self._receivers, values, "user_id")
        return joined.selectExpr("user_id AS sender", *payload_cols, receivers_sql)

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache pre-partitioned lists within the block so :meth:`send` does not reshuffle them."""
        uncached = self._receivers
        try:
            with self.hot.pinned(uncached, "user_id") as cached:
                self._receivers = cached
                yield
        finally:
            self._receivers = uncached

    def attach(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join each row to the ``members`` of every slice of its ``user_id``'s list.

        Unlike :meth:`send`, this also handles skew in ``df``, as given by ``hot_keys``.
        """
        if not self.any_long:
            return hot_keys.join(df, self.ordinary(), "user_id")
        with_lengths = hot_keys.join(df, self.length_lookup(), "user_id")
        return self.every_slice(with_lengths, hot_keys).drop("length", "slice")

    def every_slice(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join as in :meth:`attach`, for rows that already have the list ``length`` (0 if empty)."""
        if self.any_long:
            df = df.withColumn(
                "slice", explode(sequence(lit(0), self._slice_count - 1))
            )
        return self._fetch(df, hot_keys)

    def matching_slices(
        self, df: DataFrame, hot_keys: HotKeys, packed: bool = False
    ) -> DataFrame:
        """Join as in :meth:`every_slice`, but match each id in ``probe`` to its own slice only.

        Probes without null ids can be shuffled ``packed``, unless much shorter than their list.
        """
        if self.any_long:
            df = df.withColumn("probe", split_where("probe", self.is_long))
            probe = expr("coalesce(probe, array())")
            probe_slice = self._slice_of("get(probe, 0)")
            df = df.withColumns({"probe": probe, "slice": probe_slice})
        if not packed:
            return self._fetch(df, hot_keys)
        return fetch_with_packed_probes(
            df,
            lambda subset: self._fetch(subset, hot_keys),
            unless=is_probe_much_shorter("length"),
        )

    def _slice_of(self, member_sql: str) -> Column:
        """Return an id's slice. Hubs are probed far more often, so they go to slice 0 for salting."""
        bucket = hash_bucket(self._slice_count, expr(member_sql))
        return when(self.hot.holds(member_sql), 0).otherwise(bucket)

    def _cut(self, unsliced: Saved, needs_slicing: Column) -> None:
        """Compute lengths and slices for the few lists that need it, without rewriting the rest."""
        parts = unsliced.rows.filter(needs_slicing)
        part_count = unsliced.totals["to_cut"]
        lengths = parts.groupBy("user_id").agg(F.sum("length").alias("length"))
        lookup = broadcast_if_few(lengths, part_count)
        bucketed_members = (
            self.hot.join(parts.select("user_id", "members"), lookup, "user_id")
            .selectExpr("user_id", "length", "explode(members) AS member")
            .withColumn("slice", self._slice_of("member"))
        )
        slices = materialize_with_stats(
            union_all([bucketed_members, lengths.withColumn("slice", lit(0))])
            .groupBy(SLICE)
            .agg(expr("sort_array(collect_list(member)) AS members")),
            any_long=bool_or(self.is_long),
        )
        self.rows = unsliced.rows.filter(~needs_slicing).unionByName(slices.rows)
        if slices.totals["any_long"]:
            self.long_rows = slices.rows.filter(self.is_long)
            owners = self.long_rows.filter("slice = 0").select("user_id")
            self.long_users = broadcast_if_few(owners, part_count)

    def _fetch(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        salt_count = hot_keys.salts_of("user_id")
        if self.any_long:
            # Beyond slice 0, a long list is already distributed across slices and needs fewer salts.
            salt_divisor = when(col("slice") > 0, self._slice_count).otherwise(1)
            joined = hot_keys.join(
                df, self.rows, SLICE, "left", ceil(salt_count / salt_divisor)
            )
        else:
            joined = hot_keys.join(
                df, self.rows.drop("slice"), ["user_id", "length"], "left", salt_count
            )
        return joined.withColumn("members", expr("coalesce(members, array())"))
