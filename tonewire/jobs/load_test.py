"""Load test that replays headlines at a fixed rate and measures scorer latency and throughput."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.functions.epoch import SECOND_MS
from tonewire.functions.sentiment import sentiment_counts
from tonewire.model import SentimentModel
from tonewire.operators.joins import join_lookup_table
from tonewire.schemas import RESULTS_SCHEMA
from tonewire.settings import DEFAULT_INTERVAL_S, DEFAULT_REPLAY_RATE
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch
from tonewire.sources.day_table import DayPartitionedTable
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.message_log import FolderLog
from tonewire.sources.storage import Folder
from tonewire.streaming.replay import ReplayDataset, Replay
from tonewire.streaming.runner import StreamOptions, wait_until_caught_up
from tonewire.streaming.scorer import scoring_job

_BATCH_TIMES_SCHEMA = "batch_no bigint, stored_at_ms bigint"


class TimedResultTable:
    """A result table that also records each batch's write time."""

    def __init__(self, folder: Folder) -> None:
        self._results = DayPartitionedTable(
            folder / "results", f"{RESULTS_SCHEMA}, batch_no bigint"
        )
        self._times = BatchTable(folder / "times", _BATCH_TIMES_SCHEMA)

    def append(self, df: DataFrame, batch: Batch) -> int | None:
        batch_df = df.withColumn("batch_no", F.lit(batch.number).cast("bigint"))
        rows_written = self._results.append(batch_df, batch)
        timing_row = {
            "batch_no": batch.number,
            "stored_at_ms": time.time_ns() // 1_000_000,
        }
        self._times.append(
            create_local_dataframe(df.sparkSession, [timing_row], _BATCH_TIMES_SCHEMA),
            batch,
        )
        return rows_written

    def read(self) -> DataFrame:
        """Return the results joined with their batch's ``stored_at_ms``."""
        return join_lookup_table(self._results.read(), self._times.read(), "batch_no")


def run_load_test(
    dataset: ReplayDataset,
    model: SentimentModel,
    folder: Folder,
    rate: int = DEFAULT_REPLAY_RATE,
    interval_s: float = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Replay ``dataset`` once through a dedicated message log and scorer in an empty ``folder``.

    The replay and scorer run concurrently and share only the log. Returns a single-row report with
    the sent and stored counts and the latency from message ingestion to batch write.
    """
    message_log = FolderLog(folder / "log")
    result_table = TimedResultTable(folder)
    checkpoints = folder / "checkpoints"
    query = scoring_job(message_log.stream(), model, result_table).start(
        StreamOptions(checkpoints, interval_s)
    )
    try:
        Replay(dataset, message_log, rate, cycles=1).run(checkpoints)
        wait_until_caught_up(query)
    finally:
        query.stop()
    return build_load_test_report(message_log.read(), result_table.read())


def build_load_test_report(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Compute delivery, latency and throughput metrics. ``results`` must have ``stored_at_ms``."""
    latency_ms = F.col("stored_at_ms") - F.col("ingested_at")
    elapsed_s = (F.max("stored_at_ms") - F.min("ingested_at")) / SECOND_MS
    return results.agg(
        F.lit(messages.count()).cast("bigint").alias("sent"),
        F.count("*").alias("stored"),
        *sentiment_counts(),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(latency_ms).alias("mean_delay_ms"),
        F.max(latency_ms).alias("max_delay_ms"),
        F.try_divide(F.count("*"), elapsed_s).alias("rows_per_second"),
    )
