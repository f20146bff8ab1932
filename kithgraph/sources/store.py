"""Parquet tables that a job updates incrementally and commits atomically.

A job writes only changed rows, each time to a new *segment*, and then publishes a small manifest
that lists the segments of every table. Nothing is overwritten, so a job that fails midway leaves
the previous version readable and can safely be rerun.

Segments are hash-partitioned into *buckets* on a table's first key column. A key lookup reads only
the matching buckets, and a bucket is compacted only once it has accumulated enough changes.
"""

import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from kithgraph.functions.ids import hash_bucket
from kithgraph.settings import BUCKET_BYTES, COMPACT_AFTER
from kithgraph.sources import files
from kithgraph.sources.sizes import input_bytes, estimate_task_count

# Segment path -> bucket folder name -> size in bytes, for the buckets still in use.
Segments = dict[str, dict[str, int]]

# Changes are merged into the base once the base is at most this many times their size.
BASE_TO_CHANGES = 4

# Segments written by this run, keyed by path. Only these are ever deleted.
_own_pieces: dict[str, files.ManagedFolder] = {}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and non-null upsert key columns."""

    name: str
    schema: str
    keys: Sequence[str] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        fields = StructType.fromDDL(self.schema)
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )

    def bucket(self, num_buckets: int) -> Column:
        """Return each row's bucket id, based on the hash of the first key column."""
        if num_buckets == 1:
            return lit(0)
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        return hash_bucket(num_buckets, col(key_field.name).cast(key_field.dataType))


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table. Segments are ordered oldest first."""

    schema: str
    keys: Sequence[str]
    buckets: int = 1
    base: Segments = field(default_factory=dict)
    changes: Segments = field(default_factory=dict)
    writes: int = 0

    @property
    def change_schema(self) -> str:
        return f"{self.schema}, _live boolean, _write long"


def _get_folder_sizes(
    pieces: Segments, buckets: set[str] | None = None
) -> dict[str, int]:
    """Map each bucket folder's path to its size in bytes, optionally limited to ``buckets``."""
    return {
        f"{segment}/{bucket}": size
        for segment, sizes in pieces.items()
        for bucket, size in sizes.items()
        if buckets is None or bucket in buckets
    }


def _get_total_bytes(pieces: Segments, buckets: set[str] | None = None) -> int:
    return sum(_get_folder_sizes(pieces, buckets).values())


def _exclude_buckets(pieces: Segments, buckets: set[str]) -> Segments:
    remaining = {
        path: {b: sizes[b] for b in sizes if b not in buckets}
        for path, sizes in pieces.items()
    }
    return {path: sizes for path, sizes in remaining.items() if sizes}


def _get_latest_changes(table: Table, changes: DataFrame) -> DataFrame:
    recency = rank().over(Window.partitionBy(*table.keys).orderBy(desc("_write")))
    return (
        changes.withColumn("_recency", recency).filter("_recency = 1").drop("_recency")
    )


class TableStore:
    """The latest published tables under ``folder``, plus this instance's unpublished writes.

    A folder supports any number of concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.version = self._last_version()
        self.batch_id, self._listings = self._manifest(self.version)

    def table(self, name: str) -> Table:
        """Return the definition of an existing table in this store."""
        if name not in self._listings:
            available = ", ".join(sorted(self._listings)) or "no tables"
            raise ValueError(f"{self.folder} has no table {name}; it holds {available}")
        return Table(name, self._listings[name].schema, self._listings[name].keys)

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``only`` filters on some or all key columns and should be cheap to evaluate twice. If it
        includes the first key column, non-matching buckets are pruned. Rows are filtered as they
        are scanned, so broadcasting ``only`` avoids shuffling the rest of the table.
        """
        num_buckets = self._listing(table).buckets
        buckets = None
        if only is not None and num_buckets > 1 and table.keys[0] in only.columns:
            bucket_ids = (
                only.select(table.bucket(num_buckets)).distinct().take(num_buckets)
            )
            buckets = {f"bucket={bucket_id}" for (bucket_id,) in bucket_ids}
        return self._current(table, buckets, only)

    def layers(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the base rows and the latest change per key, for the caller to merge.

        A change replaces the base rows with the same key, or deletes them if ``_live`` is false.
        """
        entry = self._listing(table)
        changes = self._scan(entry.change_schema, entry.changes)
        latest = (
            _get_latest_changes(table, changes) if len(entry.changes) > 1 else changes
        )
        return self._scan(table.schema, entry.base), latest.drop("_write")

    def size(self, table: Table) -> int:
        """Return the table's size in bytes, as recorded in the manifest."""
        entry = self._listing(table)
        return _get_total_bytes(entry.base | entry.changes)

    def replace(
        self, table: Table, df: DataFrame, size: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        The bucket count is derived from ``size`` in bytes, by default the input size of ``df``.
        """
        num_buckets = self._buckets_for(
            table, input_bytes(df) if size is None else size
        )
        entry = _ManifestEntry(table.schema, table.keys, num_buckets)
        tasks_per_bucket = math.ceil(estimate_task_count(df) / entry.buckets)
        entry.base = self._write(table, entry, table.conform(df), tasks_per_bucket)
        self._listings[table.name] = entry
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without keys and return the written rows.

        Compaction is tiered: only segments of similar size are merged. This keeps the segment
        count low without rewriting a long history to add a few rows.
        """
        entry = self._listing(table)
        written = self._write(table, entry, table.conform(df))
        entry.base |= written
        entry.writes += len(written)
        tier_writes = entry.writes
        merge_factor = COMPACT_AFTER.get(self.spark) + 1
        while written and tier_writes % merge_factor == 0:
            to_merge = {
                path: entry.base.pop(path) for path in list(entry.base)[-merge_factor:]
            }
            entry.base |= self._write(table, entry, self._scan(table.schema, to_merge))
            tier_writes //= merge_factor
        return self._scan(table.schema, written)

    def upsert(
        self, table: Table, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys, and return the written rows.

        Stored rows with keys in ``cleared`` are deleted even if ``df`` has no replacement.
        """
        changes = table.conform(df).withColumn("_live", lit(True))
        if cleared is not None:
            tombstones = cleared.selectExpr(*table.keys, "false AS _live")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        entry = self._listing(table)
        entry.writes += 1
        sequenced = changes.withColumn("_write", lit(entry.writes).cast("long"))
        written = self._write(table, entry, sequenced)
        entry.changes |= written
        segment_counts = Counter(
            bucket for sizes in entry.changes.values() for bucket in sizes
        )
        threshold = COMPACT_AFTER.get(self.spark)
        if to_compact := {
            bucket for bucket, count in segment_counts.items() if count > threshold
        }:
            self._tidy(table, to_compact)
        return (
            self._scan(entry.change_schema, written)
            .filter("_live")
            .drop("_live", "_write")
        )

    def compact(self, table: Table) -> None:
        """Rewrite the buckets that have changes, dropping superseded and deleted rows."""
        changes = self._listing(table).changes
        self._merge_into_base(
            table, {bucket for sizes in changes.values() for bucket in sizes}
        )

    def publish(self, batch_id: int | None = None) -> None:
        """Atomically commit all pending writes and record the completed micro-batch id."""
        if batch_id is not None:
            self.batch_id = batch_id
        tables = {name: asdict(entry) for name, entry in self._listings.items()}
        manifest = {"batch_id": self.batch_id, "tables": tables}
        files.write_metadata_file(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1

    def expire(self, versions: int = 1) -> list[str]:
        """Expire data not referenced by the last ``versions`` versions or by pending writes.

        Only data written by this run is deleted. Paths from earlier runs are returned for the
        folder's owner to delete, which is safe once the older versions have no readers.
        """
        published = range(max(self.version - versions, 0) + 1, self.version + 1)
        retained = [
            self._listings,
            *(self._manifest(version)[1] for version in published),
        ]
        segments = (
            entry.base | entry.changes
            for tables in retained
            for entry in tables.values()
        )
        referenced = {
            folder for group in segments for folder in _get_folder_sizes(group)
        }
        unowned_paths = []
        for folder in sorted(
            set(files.glob_relative_paths(self.spark, self.folder, "*/*/bucket=*"))
            - referenced
        ):
            segment, _, bucket = f"{self.folder}/{folder}".rpartition("/")
            if segment not in _own_pieces:
                unowned_paths.append(f"{segment}/{bucket}")
            elif len(files.glob_relative_paths(self.spark, segment, "bucket=*")) > 1:
                _own_pieces[segment].remove(bucket)
            else:
                _own_pieces.pop(segment).remove()
        return unowned_paths

    def _current(
        self, table: Table, buckets: set[str] | None, only: DataFrame | None = None
    ) -> DataFrame:
        def scan_matching(schema: str, pieces: Segments) -> DataFrame:
            df = self._scan(schema, pieces, buckets)
            if only is None:
                return df
            return df.join(only, only.columns, "left_semi").select(df.columns)

        entry = self._listing(table)
        base = scan_matching(table.schema, entry.base)
        if not _get_folder_sizes(entry.changes, buckets):
            return base
        changes = scan_matching(entry.change_schema, entry.changes)
        latest = (
            _get_latest_changes(table, changes) if len(entry.changes) > 1 else changes
        )
        unchanged = base.join(changes, list(table.keys), "left_anti")
        return latest.filter("_live").select(base.columns).unionByName(unchanged)

    def _tidy(self, table: Table, buckets: set[str]) -> None:
        """Compact ``buckets``, merging only their changes if these are small relative to the base.

        Otherwise merge them into the base, rebucketing if the table needs at least twice as many
        buckets.
        """
        entry = self._listing(table)
        if BASE_TO_CHANGES * _get_total_bytes(
            entry.changes, buckets
        ) < _get_total_bytes(entry.base, buckets):
            changes = self._scan(entry.change_schema, entry.changes, buckets)
            merged = self._write(table, entry, _get_latest_changes(table, changes))
            entry.changes = _exclude_buckets(entry.changes, buckets) | merged
        elif self._buckets_for(table, self.size(table)) >= 2 * entry.buckets:
            self.replace(table, self.read(table))
        else:
            self._merge_into_base(table, buckets)

    def _merge_into_base(self, table: Table, buckets: set[str]) -> None:
        entry = self._listing(table)
        merged = self._write(table, entry, self._current(table, buckets))
        entry.base = _exclude_buckets(entry.base, buckets) | merged
        entry.changes = _exclude_buckets(entry.changes, buckets)

    def _buckets_for(self, table: Table, size: int) -> int:
        max_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if table.keys
            else 1
        )
        return max(1, min(max_buckets, math.ceil(size / BUCKET_BYTES.get(self.spark))))

    def _listing(self, table: Table) -> _ManifestEntry:
        return self._listings.setdefault(
            table.name, _ManifestEntry(table.schema, table.keys)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"

    def _manifest(self, version: int) -> tuple[int, dict[str, _ManifestEntry]]:
        """Load the last batch id and the table entries of a version. Version 0 has neither."""
        if not version:
            return -1, {}
        manifest = json.loads(
            files.read_metadata_file(self.spark, self._manifest_path(version))
        )
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return manifest["batch_id"], entries

    def _last_version(self) -> int:
        """Binary-search the versions (contiguous from 1) for the latest, without listing files."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _scan(
        self, schema: str, pieces: Segments, buckets: set[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{folder}" for folder in _get_folder_sizes(pieces, buckets)
        ]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(
        self,
        table: Table,
        entry: _ManifestEntry,
        df: DataFrame,
        tasks_per_bucket: int = 1,
    ) -> Segments:
        """Write ``df`` as a new segment, unless it is empty.

        Each task sorts its whole output, so large loads split each bucket into ``tasks_per_bucket``
        partitions.
        """
        table_path = f"{self.folder}/{table.name}"
        segment = files.ManagedFolder(
            self.spark, table_path, f"{self.version + 1:010d}"
        )
        bucketed = df.withColumn("bucket", table.bucket(entry.buckets))
        if entry.buckets > 1 and tasks_per_bucket > 1:
            partition_id = col("bucket") * tasks_per_bucket + hash_bucket(
                tasks_per_bucket, *df.columns
            )
            bucketed = bucketed.repartitionById(
                entry.buckets * tasks_per_bucket, partition_id.cast("int")
            )
        elif entry.buckets > 1:
            # Unlike repartition, rebalance splits a skewed bucket across several tasks.
            bucketed = bucketed.hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(segment.path)
        written_buckets = files.glob_relative_paths(
            self.spark, segment.path, "bucket=*"
        )
        if not written_buckets:
            segment.remove()
            return {}
        _own_pieces[segment.path] = segment
        sizes = {
            bucket: files.size(self.spark, f"{segment.path}/{bucket}")
            for bucket in written_buckets
        }
        return {segment.path.removeprefix(f"{self.folder}/"): sizes}
