"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor, as a checkpoint does. Unlike a checkpoint
it can be read by column, tells the optimizer its true size, and can be freed once it is used up.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kithgraph.sources.files import ManagedFolder
from kithgraph.sources.sizes import broadcast_if_few, is_small

# Skip dictionary encoding (IDs rarely repeat within a page) and _SUCCESS markers (never read).
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def allocate_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A place that does not exist yet, and whose content lasts until the application ends."""
    scratch_root = _get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, scratch_root)
    if run_key not in _run_folders:
        run_folder = ManagedFolder(spark, scratch_root, "kithgraph")
        run_folder.remove_at_exit()
        _run_folders[run_key] = run_folder
    folder = ManagedFolder(spark, _run_folders[run_key].path, label)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so long-running jobs do not leak them."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each table write within the block.

    Otherwise shuffle files from every iteration accumulate until the driver runs garbage
    collection. An explicit session setting is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _write(rows: DataFrame, folder: ManagedFolder, spark: SparkSession) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back with ``spark`` or their own session."""
    spark = spark or rows.sparkSession
    return _write(rows, allocate_scratch_folder(spark, "table"), spark)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse in hot key detection. Small inputs skip both steps."""
    return rows if is_small(rows) else materialize(rows)


@dataclass(frozen=True)
class Saved:
    """A materialized scratch table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    folder: ManagedFolder

    @property
    def lookup(self) -> DataFrame:
        """The rows of a narrow table, with a broadcast hint if within the broadcast row limit."""
        return broadcast_if_few(self.rows, self.count)

    def discard(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self.folder.remove()

    def succeeded_by(self, rows: DataFrame, **totals: Column) -> Saved:
        """Materialize the next iteration's state, then discard this table."""
        next_state = materialize_with_stats(rows, **totals)
        self.discard()
        return next_state


def materialize_with_stats(rows: DataFrame, **totals: Column) -> Saved:
    """Like :func:`materialize`, but also compute the row count and ``totals`` in the same pass."""
    observation = Observation()
    metric_exprs = [total.alias(name) for name, total in totals.items()]
    observed_df = rows.observe(observation, expr("count(*) AS _count"), *metric_exprs)
    folder = allocate_scratch_folder(rows.sparkSession, "table")
    materialized_df = _write(observed_df, folder, rows.sparkSession)
    metrics = dict(observation.get)
    return Saved(materialized_df, metrics.pop("_count"), metrics, folder)


def read_saved_tables(tables: Sequence[Saved]) -> DataFrame:
    """Read one or more saved tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t.folder.path for t in tables)
    )
