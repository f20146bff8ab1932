"""Salted joins for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing reuses the join's partitioning, which often does not hold in graph workloads. Salting
works with any query plan, and its only overhead when no key is hot is hot key detection.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from kithgraph.functions.numbers import or_zero
from kithgraph.settings import HOT_KEY_ROWS
from kithgraph.sources.sizes import broadcast_if_small, is_small

JoinKey = str | Sequence[str]

SALT = "_salt"

# Any key beyond this limit has under 0.01% of the rows. It joins unsalted, with the same result.
MAX_HOT_KEYS = 10_000

# Target number of salts for each multiple of the hot key row threshold.
SALTS_PER_THRESHOLD = 8

# Maximum total salts across all hot keys, which bounds row replication in a join.
SALT_BUDGET = 250_000

# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLED_PER_THRESHOLD = 100


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(key: JoinKey) -> str:
    return f"xxhash64({', '.join(_get_key_columns(key))})"


def _key_hash_in_sql(key: JoinKey, hashes: Iterable[int]) -> str:
    return (
        f"{_key_hash_sql(key)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )


def _allocate_salts(skew_ratios: Mapping[int, float]) -> dict[int, int]:
    """Allocate salt counts in powers of two, so that a few set lookups resolve any key's count."""
    rate = min(SALTS_PER_THRESHOLD, SALT_BUDGET / max(sum(skew_ratios.values()), 1))
    shares = {key_hash: rate * ratio for key_hash, ratio in skew_ratios.items()}
    return {
        key_hash: 2 ** int(math.log2(share))
        for key_hash, share in shares.items()
        if share >= 2
    }


def _is_deterministic_type(kind: DataType) -> bool:
    """Check whether a type is safe to partition on. Floats and sketches can vary on task retry."""
    if isinstance(kind, ArrayType):
        return _is_deterministic_type(kind.elementType)
    if isinstance(kind, StructType):
        return all(
            _is_deterministic_type(struct_field.dataType) for struct_field in kind
        )
    return isinstance(kind, (IntegralType, StringType, TimestampType))


def _align_key_types(
    left: DataFrame, right: DataFrame, on: JoinKey
) -> tuple[DataFrame, DataFrame]:
    """Cast mismatched join keys to long, as equal integers of different widths hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    casts = {
        name: col(name).cast("long")
        for name in _get_key_columns(on)
        if left_types[name] != right_types[name]
    }
    return (
        (left.withColumns(casts), right.withColumns(casts)) if casts else (left, right)
    )


def content_hash(df: DataFrame) -> Column:
    """Hash each row's deterministic columns so that partitioning is stable across task retries."""
    names = (
        column.name for column in df.schema if _is_deterministic_type(column.dataType)
    )
    return xxhash64(*(f"`{name.replace('`', '``')}`" for name in names))


def _with_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    return df.withColumn(
        SALT, or_zero(when(salt_count > 1, pmod(content_hash(df), salt_count)))
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys that have too many rows for a single task.

    Hot keys only affect partitioning. Join results are the same whichever keys are marked hot.

    Attributes:
        salts: mapping from each hot key's hash to its number of salts.
    """

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *keys: JoinKey, weight: str | None = None) -> HotKeys:
        """Estimate which values are hot in any of ``keys``, each a column or a list of columns.

        ``weight`` is a SQL expression for each row's fan-out, the number of rows it will expand to.
        """
        if is_small(df):
            return cls()
        threshold = HOT_KEY_ROWS.get(df.sparkSession)
        fraction = 1.0 if weight else min(1.0, SAMPLED_PER_THRESHOLD / threshold)
        hashes = ", ".join(map(_key_hash_sql, keys))
        skew_ratios = (
            df.sample(fraction=fraction, seed=0)
            .selectExpr(f"explode(array({hashes})) AS hash", f"{weight or 1} AS rows")
            .groupBy("hash")
            .agg((F.sum("rows") / (fraction * threshold)).alias("excess"))
            .filter("excess > 1")
            .orderBy(desc("excess"))
            .take(MAX_HOT_KEYS)
        )
        return cls(_allocate_salts(dict(skew_ratios)))

    def __bool__(self) -> bool:
        return bool(self.salts)

    def holds(self, key: JoinKey) -> Column:
        """Check whether a row's ``key`` is hot."""
        return expr(_key_hash_in_sql(key, self.salts)) if self else lit(False)

    def salts_of(self, key: JoinKey) -> Column:
        """Return the number of salts for a row's ``key``, or 1 if it is not hot."""
        if not self:
            return lit(1)
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.salts.items():
            hashes_by_count[count].append(key_hash)
        cases = (
            f"WHEN {_key_hash_in_sql(key, hashes)} THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: JoinKey,
        how: str = "inner",
        salt_count: Column | None = None,
    ) -> DataFrame:
        """Run a salted ``left.join(right, on, how)`` for an inner, left, semi or anti join.

        Hot key rows in ``left`` get one salt each, and those in ``right`` are replicated to every
        salt. ``salt_count`` overrides :meth:`salts_of` and must depend only on the join key.
        """
        if not self:
            return left.join(right, _get_key_columns(on), how)
        if is_small(right):
            # Spark broadcasts the right side, so hot key rows are not shuffled.
            return left.drop(SALT).join(right, _get_key_columns(on), how)
        left, right = _align_key_types(left, right, on)
        salt_count = self.salts_of(on) if salt_count is None else salt_count
        if SALT not in left.columns:
            left = _with_salt(left, salt_count)
        replicated = right.withColumn(
            SALT, explode(sequence(lit(0), salt_count.cast("long") - 1))
        )
        return left.join(replicated, [*_get_key_columns(on), SALT], how).drop(SALT)

    def spread(
        self,
        df: DataFrame,
        on: JoinKey,
        salt_count: Column,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Salt and repartition narrow rows ahead of a :meth:`join` that makes them much wider.

        AQE sizes partitions from the pre-join data and would create too few. The join must use
        the same ``salt_count``. ``num_partitions`` defaults to ``spark.sql.shuffle.partitions``.
        """
        key = _get_key_columns(on)
        if self:
            df, key = _with_salt(df, salt_count), [*key, SALT]
        num_partitions = num_partitions or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return df.repartition(num_partitions, *key)

    @contextmanager
    def pinned(self, df: DataFrame, on: JoinKey) -> Iterator[DataFrame]:
        """Yield a cached, pre-partitioned ``df`` that repeated joins can use without reshuffling.

        Caching is only an optimization: partitions on a lost executor are recomputed from lineage.
        """
        if is_small(df):
            yield df
            return
        key = _get_key_columns(on)
        if self:
            df = _with_salt(df, self.salts_of(on))
            key = [*key, SALT]
        cached = df.repartition(*key).sortWithinPartitions(*key).persist()
        try:
            yield cached
        finally:
            cached.unpersist()

    def join_both(
        self,
        pairs: DataFrame,
        user_attrs: DataFrame,
        how: str = "inner",
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``user_attrs`` to both users of each pair, suffixing columns ``_a`` and ``_b``.

        ``scope`` lists additional join key columns.
        """
        value_cols = [
            name for name in user_attrs.columns if name not in ("user_id", *scope)
        ]
        user_attrs = broadcast_if_small(user_attrs)
        for side in "ab":
            rename_map = {
                "user_id": f"user_{side}",
                **{name: f"{name}_{side}" for name in value_cols},
            }
            renamed = user_attrs.withColumnsRenamed(rename_map)
            pairs = self.join(pairs, renamed, [*scope, f"user_{side}"], how)
        return pairs

    def join_friend(
        self, entries: DataFrame, user_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``user_attrs`` to each row on its ``friend_id``."""
        friend_attrs = broadcast_if_small(user_attrs).withColumnRenamed(
            "user_id", "friend_id"
        )
        return self.join(entries, friend_attrs, "friend_id", how)

    def without_copies(self, df: DataFrame, key: JoinKey) -> DataFrame:
        """Deduplicate hot key rows only, since exact duplicates would all get the same salt."""
        if not self:
            return df
        return df.filter(~self.holds(key)).unionByName(
            df.filter(self.holds(key)).distinct()
        )


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKey, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run :meth:`HotKeys.join`. ``left`` should be cheap to read twice."""
    return HotKeys.find(left, on).join(left, right, on, how)
