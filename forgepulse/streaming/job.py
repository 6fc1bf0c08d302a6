"""Shared support for streaming jobs: checkpointing and exactly-once batch processing.

No job sets a watermark, because events must be counted no matter how late they arrive.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.files import FileSystemClient
from forgepulse.operators.dedup import first_per_key
from forgepulse.scratch import scratch_folder, scratch_scope
from forgepulse.sources.tables import ParquetTable

# State grows with the event count, so use RocksDB to keep it on disk and off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = Lock()

BATCH_BYTES = 8 << 30


class LandingFolder(Protocol):
    """A folder where each load is published atomically under a unique name."""

    folder: str

    def names(self) -> list[str]:
        """Return the names of the available loads, in processing order."""

    def stream(self, names: Sequence[str] | None = None) -> DataFrame:
        """Stream the rows of the named loads (default: all)."""


def split_backlog(sizes: Mapping[str, int], step_bytes: int) -> list[list[str]]:
    """Split a backlog into ordered batches of about ``step_bytes``, keeping each load whole."""
    batches: list[list[str]] = []
    remaining_bytes = 0
    for name, size in sizes.items():
        if size > remaining_bytes or not batches:
            batches.append([])
            remaining_bytes = step_bytes
        batches[-1].append(name)
        remaining_bytes -= size
    return batches


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it.

    With ``order_by``, emit the key's entire first row in that order. An aggregation is used because
    ``dropDuplicates`` would keep an arbitrary row from the batch and shuffle all duplicates of a
    hot key to a single task.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    if order_by:
        return (
            first_per_key(timestamped_df, keys, order_by, is_new)
            .filter("_is_new")
            .select(stream_df.columns)
        )
    return timestamped_df.groupBy(*keys).agg(is_new).filter("_is_new").select(*keys)


@contextmanager
def _temporary_state_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Set state store options for a query started in the ``with`` block, restoring them on exit."""
    with _conf_lock:
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        _apply_conf(spark, settings)
        try:
            yield
        finally:
            _apply_conf(spark, original_settings)


def _apply_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


class StreamJob(ABC):
    """A streaming job that writes to ``table`` and checkpoints to ``folder``.

    Spark replays interrupted micro-batches. To make writes idempotent, each batch ID is committed
    with its rows, and batches that are already committed are not reapplied.
    """

    def __init__(self, table: ParquetTable, folder: str) -> None:
        self.spark = table.spark
        self.table = table
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        """Commit one transformed batch to ``table``, together with the progress markers in ``marks``."""

    def refresh(self) -> None:
        """Update the tables derived from ``table``. Must be idempotent."""

    def result(self) -> DataFrame:
        """Return the job's committed output."""
        return self.table.read()

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch and read it back in the job's session to use adaptive query execution."""
        path = scratch_folder(self.spark)
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process available input and stop.

        The number of ``state_partitions`` is fixed on the first run and defaults to the session's
        shuffle partition count.
        """
        self.refresh()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with _temporary_state_conf(self.spark, state_partitions):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()

    def work_off(
        self,
        source: LandingFolder,
        step_bytes: int = BATCH_BYTES,
        state_partitions: int | None = None,
    ) -> None:
        """Process a backlog in ordered batches of about ``step_bytes``, keeping each load whole.

        Spark batches files by modification time, which can split a load, so each batch is a separate
        run of the stream over only its own files. A failure loses at most that batch's work.
        """
        fs = FileSystemClient(self.spark)
        log_dir = f"{self.folder}/progress/steps"
        log_files = [name for name in fs.names_in(log_dir) if name.endswith(".json")]
        processed = {
            name
            for log_file in log_files
            for name in fs.read_json(f"{log_dir}/{log_file}")
        }
        pending = [name for name in source.names() if name not in processed]
        sizes = {name: fs.size(f"{source.folder}/{name}") for name in pending}
        self.refresh()
        for batch_number, names in enumerate(
            split_backlog(sizes, step_bytes), start=len(log_files)
        ):
            self.catch_up(source.stream(names), state_partitions)
            fs.write_json(f"{log_dir}/{batch_number:010d}.json", names)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Key the marker by query ID: a new checkpoint resets batch IDs but also gets a new query ID.
        marker_key = "stream " + self.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(self.spark):
            # Materialize replayed batches too, since evaluating a batch is what commits the state store.
            materialized_df = self.settle(batch_df)
            if batch_id > self.table.version().marks.get(marker_key, -1):
                self.apply(materialized_df, {marker_key: batch_id})
            self.refresh()
