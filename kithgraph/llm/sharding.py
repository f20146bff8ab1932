"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

A narrow projection of keys and sizes is binned by candidate boundaries, which are refined until
each splitter has the target number of bytes below it. The documents are then shuffled once. The
counts are exact, so they also determine each row's position without a second shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from kithgraph.llm.batches import unused_column_name
from kithgraph.sources.scratch import materialize, materialize_with_stats

# Bytes stored per document in addition to its text: the 64-bit id.
RECORD_OVERHEAD = 8

# Each pass narrows the search for a splitter by this factor.
PROBES_PER_SPLITTER = 32

# The low bits of a sort key order the rows within a group, and the high bits order the groups.
MEMBER_MASK = (1 << 22) - 1

# Salting costs extra passes, so only keys holding over this fraction of a range's bytes are salted.
HOT_KEY_FRACTION = 0.05


class Splitter(NamedTuple):
    """A range boundary, with exact byte and row counts for the keys below it."""

    key: int
    bytes_below: int
    rows_below: int


class _Bracket(NamedTuple):
    """Two splitters that enclose a target, and the largest existing key below the upper one."""

    lower: Splitter
    upper: Splitter
    last_key: int

    def nearest(self, target: float) -> Splitter:
        return min(
            self.lower,
            self.upper,
            key=lambda splitter: abs(splitter.bytes_below - target),
        )

    def is_settled(self, target: float, tolerance_bytes: float) -> bool:
        is_close = abs(self.nearest(target).bytes_below - target) <= tolerance_bytes
        return is_close or self.lower.key == self.last_key

    def is_crowded(self, size: float) -> bool:
        """Return whether the bracket is a single hot key with multiple rows and over ``size`` bytes."""
        return (
            self.lower.key == self.last_key
            and self.upper.rows_below - self.lower.rows_below > 1
            and self.upper.bytes_below - self.lower.bytes_below > size
        )

    def probes(self, count: int) -> set[int]:
        width = self.last_key - self.lower.key
        interior_keys = {
            self.lower.key + 1 + width * step // count for step in range(1, count)
        }
        return interior_keys | {self.lower.key, self.last_key + 1}


def stored_size(text_col: str = "text") -> Column:
    """Return a document's stored size in bytes; a null text counts only the record overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + RECORD_OVERHEAD


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array column from a single literal, regardless of the array's length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are at most ``key``, using binary search."""
    valid_boundaries = [boundary for boundary in boundaries if boundary < 2**63]
    if not valid_boundaries:
        return lit(0)
    boundary_array = _array_literal(valid_boundaries)
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(valid_boundaries).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


class KeyHistogram:
    """The 64-bit key and size of each row, materialized for repeated histogram passes."""

    def __init__(self, df: DataFrame, key: Column, size: Column):
        key_sizes = df.select(key.alias("key"), size.alias("size"))
        self._saved = materialize_with_stats(
            key_sizes, size=F.sum("size"), first=F.min("key"), last=F.max("key")
        )
        self.total_bytes = self._saved.totals["size"] or 0
        self.total_rows = self._saved.count
        self._brackets: dict[float, _Bracket] = {}

    def splitters(self, num_ranges: int, tolerance: float) -> list[Splitter]:
        """Find the ``num_ranges - 1`` boundaries that split the bytes evenly.

        Each is off by at most ``tolerance`` times a range's bytes, or by half of one key's bytes.
        """
        min_key = self._saved.totals["first"] or 0
        max_key = self._saved.totals["last"] or 0
        end = Splitter(max_key + 1, self.total_bytes, self.total_rows)
        tolerance_bytes = tolerance * self.total_bytes / num_ranges
        targets = [self.total_bytes * i / num_ranges for i in range(1, num_ranges)]
        brackets = dict.fromkeys(
            targets, _Bracket(Splitter(min_key, 0, 0), end, max_key)
        )
        while pending := [
            t
            for t, bracket in brackets.items()
            if not bracket.is_settled(t, tolerance_bytes)
        ]:
            brackets |= self._narrowed({target: brackets[target] for target in pending})
        self._brackets = brackets
        return sorted(brackets[target].nearest(target) for target in targets)

    def crowded_keys(self, size: float) -> set[int]:
        """Return hot keys (multiple rows, over ``size`` bytes) found by the last splitter search."""
        return {
            bracket.last_key
            for bracket in self._brackets.values()
            if bracket.is_crowded(size)
        }

    def discard(self) -> None:
        """Release the materialized keys."""
        self._saved.discard()

    def _narrowed(self, brackets: dict[float, _Bracket]) -> dict[float, _Bracket]:
        """Refine the brackets in one pass over the keys, collecting at most one row per bin."""
        probe_counts = dict.fromkeys(brackets.values(), 0)
        for bracket in brackets.values():
            probe_counts[bracket] += PROBES_PER_SPLITTER
        probes = sorted(
            {
                key
                for bracket, count in probe_counts.items()
                for key in bracket.probes(count)
            }
        )
        bins = self._saved.rows.groupBy(range_index(col("key"), probes).alias("bin"))
        bin_stats = bins.agg(
            F.min("key"), F.max("key"), F.sum("size"), F.count("*")
        ).toArrow()
        refined, bytes_below, rows_below = [], 0, 0
        for _, min_key, max_key, bin_bytes, bin_rows in sorted(
            zip(*bin_stats.to_pydict().values())
        ):
            lower = Splitter(min_key, bytes_below, rows_below)
            bytes_below = bytes_below + bin_bytes
            rows_below = rows_below + bin_rows
            refined.append(
                _Bracket(lower, Splitter(max_key + 1, bytes_below, rows_below), max_key)
            )
        end_offsets = [bracket.upper.bytes_below for bracket in refined]
        return {
            target: refined[bisect_left(end_offsets, target)] for target in brackets
        }


def _sort_key(group: str, seed: int) -> Column:
    group_bits = xxhash64(lit(seed), group).bitwiseAND(~MEMBER_MASK)
    return group_bits.bitwiseOR(
        xxhash64(lit(seed), "doc_id", "text").bitwiseAND(MEMBER_MASK)
    )


def _salt_hot_keys(keyed_docs: DataFrame, key: str, hot_keys: set[int]) -> DataFrame:
    """Salt ``hot_keys`` to spread their rows across each group's key range.

    Only a nondeterministic row id distinguishes these rows. They are materialized after salting, so
    that later passes and retried tasks see the same keys.
    """
    is_hot_key = col(key).isin(hot_keys)
    salt = xxhash64(monotonically_increasing_id()).bitwiseAND(MEMBER_MASK)
    salted_key = col(key).bitwiseAND(~MEMBER_MASK).bitwiseOR(salt)
    salted_docs = materialize(keyed_docs.filter(is_hot_key).withColumn(key, salted_key))
    return keyed_docs.filter(~is_hot_key).union(salted_docs)


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    group: str = "doc_id",
    seed: int = 0,
    tolerance: float = 0.001,
    task_bytes: int = 128 << 20,
) -> DataFrame:
    """Shard ``(doc_id, text)`` rows evenly by bytes, adding ``size``, ``shard`` and ``slot``.

    Slots are consecutive from 0 within a shard, in a random order determined by ``seed``. Each
    output partition is a sorted range of one shard, ready for ``write.partitionBy("shard")``.

    Null ids and texts are treated like any other value. Rows with the same id and text get adjacent
    slots in one shard, unless they form a hot key and must be split like a group. With empty input
    or fewer rows than shards, some shards stay empty.

    Args:
        group: rows with the same value in this column are colocated. A group is split only if the
            tolerance cannot be met otherwise, so a very large group spans several shards.
        tolerance: allowed boundary error, as a fraction of a shard's bytes.
        task_bytes: shards larger than this are sorted by multiple tasks.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    key = unused_column_name(docs, "sort_key")
    partition_col = unused_column_name(docs, "part")
    keyed_docs = docs.withColumn(key, _sort_key(group, seed))
    histogram = KeyHistogram(keyed_docs, col(key), stored_size())
    ranges_per_shard = max(
        1, math.ceil(histogram.total_bytes / num_shards / task_bytes)
    )
    num_ranges = num_shards * ranges_per_shard
    splitters = histogram.splitters(num_ranges, tolerance)
    if hot_keys := histogram.crowded_keys(
        HOT_KEY_FRACTION * histogram.total_bytes / num_ranges
    ):
        histogram.discard()
        keyed_docs = _salt_hot_keys(keyed_docs, key, hot_keys)
        histogram = KeyHistogram(keyed_docs, col(key), stored_size())
        splitters = histogram.splitters(num_ranges, tolerance)
    histogram.discard()

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key, "doc_id")) - 1
    )
    shard_columns = {
        "size": stored_size(),
        "shard": expr(f"int({partition_col} div {ranges_per_shard})"),
        "slot": get(_array_literal(first_slots), col(partition_col)) + row_index,
    }
    return (
        keyed_docs.withColumn(
            partition_col,
            range_index(col(key), [splitter.key for splitter in splitters]),
        )
        .repartitionById(num_ranges, partition_col)
        .withColumns(shard_columns)
        .drop(key, partition_col)
    )
