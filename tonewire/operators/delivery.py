"""Delivery audits from the message log to the result table: data loss, duplicates and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    period_start,
)
from tonewire.operators.messages import is_valid
from tonewire.operators.ordering import find_gaps
from tonewire.schemas import RESULT_COLUMNS

# Neither side has a primary key, so messages and results are matched on their shared columns.
STORY_KEY = ("headline", "ingested_at", "source")

LOAD_METRICS_SCHEMA = "interval_start timestamp, messages bigint, accepted bigint, rejected bigint, n_bytes bigint"
LOAD_INTERVAL_MS = 10 * SECOND_MS

# Limits the relative rank error of approximate quantiles to 1/2000.
_QUANTILE_ACCURACY = 2_000


def reconcile_stories(news: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``messages``, ``stored_rows`` and the first arrival time for each story in the log.

    Uses a union and one aggregation instead of a join, so partial aggregation reduces even a
    heavily duplicated story to a single row per task.
    """
    combined_df = news.select(*STORY_KEY, "appended_at").unionByName(
        results.select(*STORY_KEY), allowMissingColumns=True
    )
    stories = combined_df.groupBy(*STORY_KEY).agg(
        F.count("appended_at").alias("messages"),
        F.count_if(F.col("appended_at").isNull()).alias("stored_rows"),
        F.min("appended_at").alias("first_appended_at"),
    )
    return stories.filter(F.col("messages") > 0)


def find_missing_stories(news: DataFrame, results: DataFrame) -> DataFrame:
    """Return the distinct stories in the log that have no matching result."""
    return (
        reconcile_stories(news, results)
        .filter(F.col("stored_rows") == 0)
        .select(*STORY_KEY)
    )


def reconcile_by_hour(news: DataFrame, results: DataFrame) -> DataFrame:
    """Count messages and stored, lost and surplus rows by hour of first arrival."""
    count_diff = F.col("stored_rows") - F.col("messages")
    hour = period_start(F.unix_millis("first_appended_at"), HOUR_MS)
    return (
        reconcile_stories(news, results)
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("lost"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus"),
        )
    )


def count_duplicates(results: DataFrame) -> DataFrame:
    """Return each distinct result with its row count in ``copies``."""
    return results.groupBy(*RESULT_COLUMNS).agg(F.count("*").alias("copies"))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    offsets = messages.select("partition_id", "msg_offset", "appended_at")
    gap_start = F.col("before.msg_offset") + 1
    gap_end = F.col("after.msg_offset") - 1
    return find_gaps(offsets, ["partition_id"], "msg_offset").select(
        "partition_id",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("n_missing"),
        F.col("before.appended_at").alias("before_at"),
        F.col("after.appended_at").alias("after_at"),
    )


def compute_load_metrics(decoded_df: DataFrame) -> DataFrame:
    """Count total, valid and invalid messages and payload bytes per 10-second interval."""
    interval = period_start(F.unix_millis("appended_at"), LOAD_INTERVAL_MS)
    return decoded_df.groupBy(interval.alias("interval_start")).agg(
        F.count("*").alias("messages"),
        F.count_if(is_valid()).alias("accepted"),
        F.count_if(~is_valid()).alias("rejected"),
        F.sum(F.zeroifnull(F.octet_length("value"))).alias("n_bytes"),
    )


def count_late_messages(
    news: DataFrame, lateness_thresholds_s: Sequence[int]
) -> DataFrame:
    """Count late messages and the chart minutes they affect for each lateness threshold."""
    published_ms = F.col("ingested_at")
    appended_ms = F.unix_millis("appended_at")
    minute_counts = news.groupBy(floor_div(published_ms, MINUTE_MS)).agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(published_ms < appended_ms - seconds * SECOND_MS).alias(
                f"late_{seconds}"
            )
            for seconds in lateness_thresholds_s
        ),
    )
    lateness_metrics = (
        F.struct(
            F.lit(seconds).cast("bigint").alias("allowance_s"),
            F.zeroifnull(F.sum(f"late_{seconds}")).alias("late"),
            (F.sum(f"late_{seconds}") / F.sum("messages")).alias("late_share"),
            F.count_if(F.col(f"late_{seconds}") > 0).alias("minutes_hit"),
        )
        for seconds in lateness_thresholds_s
    )
    return minute_counts.agg(F.array(*lateness_metrics).alias("losses")).select(
        F.inline("losses")
    )


def estimate_delay_quantiles(news: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 latency from publication to log append for each source."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delay_ms = F.try_subtract(F.unix_millis("appended_at"), "ingested_at")
    quantiles = F.percentile_approx(
        delay_ms, list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return news.groupBy("source").agg(
        F.count("*").alias("messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )
