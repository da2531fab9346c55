"""Deterministic stream deduplication.

``dropDuplicates`` keeps an arbitrary duplicate within a batch. This module uses an aggregation to
keep the earliest, which also combines the duplicates of a hot key before the shuffle. In update
mode it emits every group that a batch updated; a group is new if all its rows have that batch's tag.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.operators.delivery import STORY_KEY
from tonewire.operators.messages import valid_news
from tonewire.sources.batches import Sink
from tonewire.streaming.runner import StreamJob

RESEND_WINDOW_S = 3_600

_LOG_ORDER = ("appended_at", "partition_id", "msg_offset")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the first batch that contains the key."""
    value_columns = [name for name in stream.columns if name not in (*keys, *order_by)]
    groups = (
        stream.withColumn("tag", _batch_tag())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order_by, *value_columns)).alias("first"),
            (F.min("tag") == F.max("tag")).alias("is_new"),
        )
    )
    return groups.filter("is_new").select(*keys, "first.*")


def drop_resends(
    news: DataFrame, window_s: int = RESEND_WINDOW_S, max_disorder: str = "0 seconds"
) -> DataFrame:
    """Drop messages that follow a duplicate, kept or dropped, by at most ``window_s`` seconds.

    Time is divided into periods of that length. Only a story's first message in a period can be
    kept, and it only needs comparing with the story's last message in the previous period. State is
    therefore one row per story and two-period sliding window, evicted when the window expires.

    Messages must arrive in ``appended_at`` order. If log partitions can lag behind one another,
    the watermark delay ``max_disorder`` must cover the lag.
    """
    period = F.make_dt_interval(secs=F.lit(window_s))
    tag = _batch_tag()
    sliding_window = F.window(
        "appended_at", f"{2 * window_s} seconds", f"{window_s} seconds"
    )
    windowed = news.withWatermark("appended_at", max_disorder).withColumns(
        {"pair": sliding_window, "tag": tag}
    )
    in_second_period = F.col("appended_at") >= F.col("pair.start") + period
    groups = windowed.groupBy("pair", *STORY_KEY).agg(
        F.max(F.when(~in_second_period, F.col("appended_at"))).alias("previous_at"),
        F.min(F.when(in_second_period, F.struct(*_LOG_ORDER))).alias("first"),
        F.min(F.when(in_second_period, F.col("tag"))).alias("least_tag"),
        F.max(F.when(in_second_period, F.col("tag"))).alias("greatest_tag"),
    )
    is_new = (F.col("least_tag") == tag) & (F.col("greatest_tag") == tag)
    previous_at = F.col("previous_at")
    is_original = previous_at.isNull() | (
        F.col("first.appended_at") > previous_at + period
    )
    return groups.filter(is_new & is_original).select("first.*", *STORY_KEY)


def resend_filter_job(
    messages: DataFrame, sink: Sink, max_disorder: str = "0 seconds"
) -> StreamJob:
    """Build a job that appends valid, decoded messages to ``sink``, minus resends within an hour."""
    deduplicated = drop_resends(valid_news(messages), max_disorder=max_disorder)
    return StreamJob("resends", deduplicated, sink.append, stateful=True)


def _batch_tag() -> Column:
    """Return a numeric tag that is constant within a micro-batch and unique across batches.

    The tag hashes a random run ID and the batch timestamp, Spark's only per-batch value. Tags are
    only compared for equality, so clock skew or a clock moving backwards does not matter.
    """
    return F.xxhash64(F.lit(uuid.uuid4().hex), F.current_timestamp())
