"""Publish each minute's message count once, after its grace period has expired.

Messages are bucketed by publication time, but lateness is measured by log append time. A watermark
cannot express that, since it uses one time column for both, so the open minutes are tracked in a
small, separate state table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.epoch import MINUTE_MS, floor_div, epoch_to_timestamp
from tonewire.operators.messages import valid_news
from tonewire.schemas import NEWS_SCHEMA
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch, cached
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.merge_table import MergeTable
from tonewire.sources.storage import Folder
from tonewire.streaming.runner import StreamJob

GRACE_MINUTES = 60

_MINUTE_US = MINUTE_MS * 1_000
_OPEN_MINUTES_SCHEMA = "minute bigint, on_time bigint"


class MinuteCounter:
    """Per-minute count job and its tables: ``closed`` minutes, ``late`` messages, ``open`` minutes.

    ``open`` always includes the earliest minute that still accepts messages, even with a count of
    0. That row persists the watermark, so out-of-order messages cannot reopen a closed minute.
    """

    def __init__(self, folder: Folder, grace_minutes: int = GRACE_MINUTES) -> None:
        self.closed = BatchTable(folder / "closed", "time timestamp, on_time bigint")
        self.late = BatchTable(folder / "late", f"time timestamp, {NEWS_SCHEMA}")
        self.open = MergeTable(folder / "open", _OPEN_MINUTES_SCHEMA)
        self._grace_minutes = grace_minutes

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that counts valid messages and closes minutes as log append time advances."""
        # A minute accepts messages up to and including the instant its grace period ends.
        first_open = (
            floor_div(F.unix_micros("appended_at") - 1, _MINUTE_US)
            - self._grace_minutes
        )
        news = valid_news(messages).withColumns(
            {
                "minute": floor_div(F.col("ingested_at"), MINUTE_MS),
                "first_open": first_open,
            }
        )
        return StreamJob("minutes", news, self._take)

    def finish(self) -> None:
        """Publish the remaining open minutes. Call only when no more input will arrive."""
        self._publish(self.open.read(), Batch("end-of-input"))

    def report(self) -> DataFrame:
        """Return ``(time, on_time, late)`` for minutes that are published or have late messages."""
        late = self.late.read().select("time", F.lit(1).alias("late"))
        combined = self.closed.read().unionByName(late, allowMissingColumns=True)
        return combined.groupBy("time").agg(
            F.zeroifnull(F.sum("on_time")).alias("on_time"),
            F.count("late").alias("late"),
        )

    def _take(self, news: DataFrame, batch: Batch) -> int | None:
        """Process a micro-batch idempotently.

        Open minutes are written last, so a retry either starts from the same state or is skipped.
        """
        if self.open.has(batch):
            return None
        with cached(news):
            (watermark,) = news.agg(F.max("first_open")).first()
            return 0 if watermark is None else self._advance(news, watermark, batch)

    def _advance(self, news: DataFrame, watermark: int, batch: Batch) -> int | None:
        """Add ``news`` to the counts and close the minutes before ``watermark``."""
        minute = F.col("minute")
        open_counts = self.open.read()
        (previous_watermark,) = open_counts.agg(F.min(minute)).first()
        if previous_watermark is not None:
            watermark = max(previous_watermark, watermark)

        is_late = minute < F.greatest("first_open", F.lit(previous_watermark))
        self.late.append(
            news.filter(is_late).withColumn("time", _minute_timestamp()), batch
        )

        on_time = news.filter(~is_late).select(minute, F.lit(1).alias("on_time"))
        watermark_row = create_local_dataframe(
            news.sparkSession,
            [{"minute": watermark, "on_time": 0}],
            _OPEN_MINUTES_SCHEMA,
        )
        combined = on_time.unionByName(open_counts).unionByName(watermark_row)
        counts = combined.groupBy(minute).agg(F.sum("on_time").alias("on_time"))
        rows_written = self._publish(counts.filter(minute < watermark), batch)
        self.open.replace(counts.filter(minute >= watermark), batch)
        return rows_written

    def _publish(self, counts: DataFrame, batch: Batch) -> int | None:
        return self.closed.append(
            counts.filter("on_time > 0").withColumn("time", _minute_timestamp()), batch
        )


def _minute_timestamp() -> Column:
    return epoch_to_timestamp(F.col("minute"), MINUTE_MS)
