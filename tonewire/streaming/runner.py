"""Define, start and monitor streaming jobs."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tonewire.settings import DEFAULT_INTERVAL_S
from tonewire.sources.batches import Batch
from tonewire.sources.storage import Folder

log = logging.getLogger(__name__)

# Writes a batch and returns its row count. If already written, returns None without reading it.
BatchWriter = Callable[[DataFrame, Batch], int | None]

_REPORT_INTERVAL_S = 5
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoints: the checkpoint root folder; each job uses a subfolder with its name.
        interval_s: the trigger interval in seconds, or None to process available data and stop.
        state_partitions: the number of state store partitions for a new checkpoint; defaults to
            the session's number of shuffle partitions.
    """

    checkpoints: Folder
    interval_s: float | None = DEFAULT_INTERVAL_S
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job that passes each micro-batch of ``rows`` to ``write``.

    A ``stateful`` job runs in update mode, so each batch holds the aggregation groups that changed.
    """

    name: str
    rows: DataFrame
    write: BatchWriter
    stateful: bool = False

    def start(self, options: StreamOptions) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        spark = self.rows.sparkSession
        checkpoint = options.checkpoints / self.name
        batch_handler = partial(
            self._handle, f"{self.name}-{_get_checkpoint_id(checkpoint)}"
        )
        stream_writer = self.rows.writeStream.foreachBatch(batch_handler)
        if options.interval_s is None:
            stream_writer.trigger(availableNow=True)
        else:
            stream_writer.trigger(
                processingTime=f"{round(options.interval_s * 1000)} milliseconds"
            )
        if not self.stateful:
            return stream_writer.start(checkpointLocation=checkpoint.path)
        with _START_LOCK, _temporary_session_settings(
            spark, _get_state_store_settings(spark, options)
        ):
            return stream_writer.start(
                checkpointLocation=checkpoint.path, outputMode="update"
            )

    def run(self, options: StreamOptions) -> None:
        """Start the job and block in :func:`monitor_queries` until it terminates."""
        monitor_queries(self.start(options))

    def _handle(self, writer_id: str, batch_df: DataFrame, batch_id: int) -> None:
        rows_written = self.write(batch_df, Batch(writer_id, batch_id))
        if rows_written is not None:
            log.info("%s: batch %d wrote %d rows", self.name, batch_id, rows_written)
            return
        log.info("%s: batch %d was stored already", self.name, batch_id)
        if self.stateful:
            # Spark updates state by evaluating the batch, so a retried one must still be evaluated.
            batch_df.write.save(format="noop", mode="append")


def monitor_queries(*queries: StreamingQuery) -> None:
    """Log observed metrics until all queries terminate. If one fails, stop the rest and raise."""
    last_logged_batch = {query.runId: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_REPORT_INTERVAL_S):
                active_queries.append(query)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_logged_batch[query.runId]
                    and progress.numInputRows
                ):
                    last_logged_batch[query.runId] = progress.batchId
                    _log_progress(progress)
    finally:
        for query in queries:
            query.stop()


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed everything that arrived before this call.

    Waits twice because a source poll already in flight can satisfy the first wait, but not the second.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def _log_progress(progress: StreamingQueryProgress) -> None:
    for name, metrics in progress.observedMetrics.items():
        log.info("batch %d saw %s: %s", progress.batchId, name, metrics.asDict())
    n_dropped = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    if n_dropped:
        log.warning(
            "batch %d ignored %d groups of rows as too late",
            progress.batchId,
            n_dropped,
        )


def _get_checkpoint_id(checkpoint: Folder) -> str:
    """Get or create a stable ID for the checkpoint, since each one numbers its batches from 0."""
    marker_folder = checkpoint / "writer"
    if not marker_folder.names():
        (marker_folder / uuid.uuid4().hex).create()
    return marker_folder.names()[0]


def _get_state_store_settings(
    spark: SparkSession, options: StreamOptions
) -> dict[str, str]:
    """Return the state store settings for a stateful job. Session values override the defaults."""
    defaults = {
        # State may outgrow the heap, and RocksDB keeps it on disk.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # Changelog checkpointing speeds up frequent batches, but each start must replay the changes.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": (
            "false" if options.interval_s is None else "true"
        ),
        # No job emits output without input, and state eviction can wait for the next batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so restoring is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
