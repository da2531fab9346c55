"""Replay the CSV sentences into the message log for demos and load tests."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.operators.labelled import CSV_KEY
from tonewire.operators.messages import encode_news
from tonewire.operators.ordering import number_rows
from tonewire.schemas import REPLAY_SOURCE
from tonewire.settings import DEFAULT_REPLAY_RATE
from tonewire.sources.batches import Batch, Sink
from tonewire.sources.storage import Draft, Folder
from tonewire.streaming.runner import StreamJob, StreamOptions

# Optional trace columns that a message log can store with each replayed message.
REPLAY_TRACE_SCHEMA = "cycle_no int, file_id bigint, line_no bigint, seq bigint"

_POLL_INTERVAL_S = 0.05


@dataclass(frozen=True)
class ReplayDataset:
    """Sentences in pseudorandom order, stored sorted by their zero-based ``position``."""

    rows: DataFrame
    length: int

    @classmethod
    def shuffle(cls, sentences: DataFrame, folder: Folder) -> ReplayDataset:
        """Write the shuffled sentences to a new ``folder``, so their order survives restarts."""
        sort_keys = [F.xxhash64(*CSV_KEY), *CSV_KEY]
        headlines = sentences.select(*CSV_KEY, F.col("text").alias("headline"))
        staging = Draft(folder.parent)
        numbered = number_rows(headlines, sort_keys, "position")
        numbered.sortWithinPartitions("position").write.parquet(staging.path)
        staging.publish(folder)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> ReplayDataset:
        """Load a dataset written by :meth:`shuffle`."""
        df = folder.spark.read.parquet(folder.path)
        return cls(df, df.count())

    def stretch(self, first_seq: int, last_seq: int) -> DataFrame:
        """Return an inclusive range of the repeating dataset, with ``seq`` and ``cycle_no`` added.

        The position filter is pushed down to the scan, so a short range avoids a full read.
        """
        first_cycle, start = divmod(first_seq, self.length)
        last_cycle, end = divmod(last_seq, self.length)
        position = F.col("position")
        df = self.rows
        if first_cycle == last_cycle:
            df = df.filter(position.between(start, end))
        elif first_cycle + 1 == last_cycle:
            df = df.filter((position >= start) | (position <= end))
        cycles = F.sequence(
            first_cycle + (position < start).cast("bigint"),
            last_cycle - (position > end).cast("bigint"),
        )
        cycle = F.col("cycle_no")
        return df.withColumn("cycle_no", F.explode(cycles)).withColumns(
            {"seq": cycle * self.length + position, "cycle_no": cycle.try_cast("int")}
        )


class Replay:
    """Replays a dataset at ``rate`` messages per second, ``cycles`` times or indefinitely.

    Each one-second batch continues where the previous one ended, without catching up after downtime
    or a slow batch. Each value of ``cycles`` defines a separate replay with its own checkpoint.
    """

    def __init__(
        self,
        dataset: ReplayDataset,
        log: Sink,
        rate: int = DEFAULT_REPLAY_RATE,
        cycles: int | None = None,
    ) -> None:
        if dataset.length and rate < 1:
            raise ValueError("a replay must send at least one message a second")
        self._name = "replay" if cycles is None else f"replay-{cycles}-cycles"
        self._playlist = dataset
        self._log = log
        self._rate = rate
        self._last_seq = math.inf if cycles is None else cycles * dataset.length - 1
        self._last_batch = math.inf

    def run(self, checkpoints: Folder) -> None:
        """Run until the last cycle is checkpointed. Do nothing if the dataset is empty."""
        if not self._playlist.length:
            return
        reader = checkpoints.spark.readStream
        rate_stream = reader.load(format="rate-micro-batch", rowsPerBatch=self._rate)
        timestamped = rate_stream.withColumn(
            "sent_at", F.unix_millis(F.current_timestamp())
        )
        options = StreamOptions(checkpoints, interval_s=1)
        query = StreamJob(self._name, timestamped, self._send).start(options)
        try:
            while not query.awaitTermination(_POLL_INTERVAL_S):
                if (
                    progress := query.lastProgress
                ) and progress.batchId >= self._last_batch:
                    break
        finally:
            query.stop()

    def _send(self, batch_df: DataFrame, batch: Batch) -> int | None:
        first_seq, last_seq, sent_at = batch_df.agg(
            F.min("value"), F.max("value"), F.max("sent_at")
        ).first()
        if last_seq >= self._last_seq:
            last_seq = self._last_seq
            self._last_batch = min(self._last_batch, batch.number)
        if first_seq > last_seq:
            return 0
        news = self._playlist.stretch(first_seq, last_seq).withColumns(
            {"timestamp_ms": F.lit(sent_at), "source": F.lit(REPLAY_SOURCE)}
        )
        return self._log.append(encode_news(news.sortWithinPartitions("seq")), batch)
