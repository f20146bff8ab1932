"""Base class for streaming jobs that read a file stream and publish tables.

A job has two stages. :meth:`StreamJob.prepare` defines a streaming query, which can use Spark's
state store to deduplicate events and maintain running aggregates. :meth:`StreamJob.update` then
applies each micro-batch's changed rows to the job's Parquet tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kithgraph.settings import KEPT_VERSIONS
from kithgraph.sources import files
from kithgraph.sources.scratch import materialize, scratch_scope
from kithgraph.sources.store import Table, TableStore
from kithgraph.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

# Event-time column for each source log. Export lines have no timestamp.
EVENT_TIMES = {
    "friend_events": "event_time",
    "pair_requests": "requested_at",
    "profile_updates": "changed_at",
}

# Keep state on executor disks rather than on the heap, unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults for any unset config keys.

    A query copies the session config on startup, so the defaults are only needed until then.
    """
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since file streams require a directory or a glob."""
    if not files.is_file(spark, path):
        return path
    parent_dir, _, filename = files.qualify_path(spark, path).rpartition("/")
    return f"{parent_dir}/{{{filename[0]}}}{filename[1:]}"


class StreamJob(ABC):
    """Applies each micro-batch of a source log to the tables under ``folder`` exactly once.

    A batch's writes are published atomically with its batch ID. A batch that fails partway
    publishes nothing, and a replay of an already published batch is skipped.

    Attributes:
        source: the name of the log that the job consumes.
        output: the job's main output table.
    """

    source: ClassVar[str]
    output: ClassVar[Table]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def seed(self, store: TableStore) -> None:
        """Initialize the tables before the first batch. By default they start empty."""

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Read the files arriving in ``path`` as a stream. Defaults to Parquet."""
        return reader.schema(SCHEMAS[self.source]).parquet(path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query whose new and updated rows form each micro-batch.

        By default, return the source stream unchanged.
        """
        return stream_df

    @abstractmethod
    def update(self, store: TableStore, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def store(self) -> TableStore:
        """Return the job's table store at its latest published version."""
        return TableStore(self.spark, self.folder)

    def result(self) -> DataFrame:
        """Return the latest published version of the main output table."""
        return self.store().read(self.output)

    def start(
        self,
        path: str,
        files_per_batch: int = FILES_PER_BATCH,
        trigger_interval: str | None = None,
        horizon: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the files in ``path``, resuming from the last checkpoint.

        Args:
            trigger_interval: a processing-time interval such as ``"1 minute"``. If omitted, the
                job stops after processing all available files.
            horizon: a watermark delay such as ``"30 days"``. For stateful jobs, Spark evicts state
                older than the watermark and may drop late rows. If omitted, every row is
                processed regardless of how late it arrives.
        """
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        stream_df = self.read(reader, _to_stream_path(self.spark, path))
        if horizon is not None:
            if self.source not in EVENT_TIMES:
                raise ValueError(
                    f"{self.source} has no time to which a horizon could apply"
                )
            stream_df = stream_df.withWatermark(EVENT_TIMES[self.source], horizon)
        self._seed_once()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _use_state_defaults(self.spark):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self._process)
                .option("checkpointLocation", f"{self.folder}/_progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process the files in ``path`` that are new since the last run, and return the result."""
        self.start(path, files_per_batch).awaitTermination()
        return self.result()

    def _seed_once(self) -> None:
        store = self.store()
        if not store.version:
            with scratch_scope():
                self.seed(store)
                store.publish()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self.store()
        with scratch_scope():
            # Evaluate each batch exactly once, even on replay, because doing so commits its state.
            materialized_df = materialize(batch_df, self.spark)
            if batch_id > store.batch_id:
                self.update(store, materialized_df)
                store.publish(batch_id)
        versions_to_keep = KEPT_VERSIONS.get(self.spark)
        if store.version % versions_to_keep == 0:
            store.expire(versions_to_keep)
