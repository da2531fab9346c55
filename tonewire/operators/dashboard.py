"""Dashboard panels computed from the result table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions.epoch import MINUTE_MS, epoch_to_timestamp, period_start
from tonewire.functions.sentiment import (
    SENTIMENTS,
    format_confidence,
    round_confidence,
    sentiment_counts,
    format_sentiment,
)
from tonewire.operators.ordering import number_rows, top_per_group
from tonewire.sources.storage import materialize

PANEL_ROWS = 50
DEFAULT_VIEW_MINUTES = 60

TIMELINE_SCHEMA = "time timestamp, positive bigint, negative bigint, neutral bigint"
SOURCE_TOTALS_SCHEMA = (
    "source string, n_rows bigint, positive bigint, negative bigint, neutral bigint, "
    "latest_ms bigint"
)

_TIE_BREAKERS = ("source", "headline", "sentiment", "confidence")


def filter_time_range(
    results: DataFrame, since_ms: int | None = None, until_ms: int | None = None
) -> DataFrame:
    """Filter results to ``[since_ms, until_ms)``. The predicate is pushed down to the scan."""
    if since_ms is not None:
        results = results.filter(F.col("ingested_at") >= since_ms)
    if until_ms is not None:
        results = results.filter(F.col("ingested_at") < until_ms)
    return results


def count_sentiments(results: DataFrame) -> DataFrame:
    """Return a single row with the positive, negative and neutral counts."""
    return results.agg(*sentiment_counts())


def compute_sentiment_shares(results: DataFrame) -> DataFrame:
    """Unpivot :func:`count_sentiments` and add each sentiment's percentage of the total."""
    counts = count_sentiments(results).withColumn(
        "total", sum(F.col(name) for name in SENTIMENTS)
    )
    unpivoted_df = counts.unpivot("total", list(SENTIMENTS), "sentiment", "n_rows")
    share = F.try_divide(100 * F.col("n_rows"), "total")
    return unpivoted_df.select("sentiment", "n_rows", share.alias("share_pct"))


def timeline(results: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Count results by sentiment for each UTC minute that has data.

    On a stream, ``max_lateness`` (such as ``"7 days"``) sets a watermark that bounds the state by
    dropping late results. Old headlines are common, so there is no watermark by default.
    """
    bucketed_df = results.withColumn(
        "time", period_start(F.col("ingested_at"), MINUTE_MS)
    )
    if max_lateness:
        bucketed_df = bucketed_df.withWatermark("time", max_lateness)
    return bucketed_df.groupBy("time").agg(*sentiment_counts())


def build_recent_timeline(
    results: DataFrame, minutes: int = DEFAULT_VIEW_MINUTES
) -> DataFrame:
    """Return :func:`timeline` for the ``minutes`` up to the latest result, with nulls for gaps."""
    (latest_ms,) = results.agg(F.max("ingested_at")).first()
    if latest_ms is None:
        return timeline(results)
    end = latest_ms // MINUTE_MS + 1
    time_spine = results.sparkSession.range(end - minutes, end, numPartitions=1).select(
        epoch_to_timestamp(F.col("id"), MINUTE_MS).alias("time")
    )
    recent_df = filter_time_range(results, since_ms=(end - minutes) * MINUTE_MS)
    return time_spine.join(timeline(recent_df), "time", "left").orderBy("time")


def compute_source_totals(results: DataFrame) -> DataFrame:
    """Return the row count, sentiment counts and latest timestamp for each source."""
    return results.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        *sentiment_counts(),
        F.max("ingested_at").alias("latest_ms")
    )


def newest_results(results: DataFrame, count: int = PANEL_ROWS) -> DataFrame:
    """Return the latest ``count`` results, newest first. Each task emits only its local top N."""
    return results.orderBy(F.desc("ingested_at"), *_TIE_BREAKERS).limit(count)


def get_latest_headlines(results: DataFrame, count: int = PANEL_ROWS) -> DataFrame:
    """Return :func:`newest_results` with a timestamp and a rounded confidence."""
    return newest_results(results, count).select(*_headline_columns())


def build_all_panels(
    results: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Union the ``distribution``, ``per_minute`` and ``latest`` panels into one DataFrame.

    ``panel`` identifies the panel and ``row_no`` numbers its rows from 1: minutes oldest first,
    headlines newest first. Columns that belong to other panels are null. ``store`` materializes
    the per-minute counts.
    """
    minute_counts = number_rows(timeline(results), ["time"], "row_no", store)
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in SENTIMENTS)
    rank = F.row_number().over(Window.orderBy(F.desc("ingested_at"), *_TIE_BREAKERS))

    def panel_keys(panel: str, row_no: Column) -> list[Column]:
        return [F.lit(panel).alias("panel"), row_no.cast("int").alias("row_no")]

    chart_df = minute_counts.select(
        *panel_keys("per_minute", F.col("row_no") + 1), "time", *SENTIMENTS
    )
    distribution_df = minute_counts.agg(*panel_keys("distribution", F.lit(1)), *totals)
    latest_df = newest_results(results).select(
        *panel_keys("latest", rank), *_headline_columns()
    )
    return chart_df.unionByName(distribution_df, True).unionByName(latest_df, True)


def get_latest_by_source(results: DataFrame, count: int = PANEL_ROWS) -> DataFrame:
    """Return the latest results for each source, numbered from 1 and formatted for display."""
    order_by = [F.desc("ingested_at"), *_TIE_BREAKERS]
    return top_per_group(results, ["source"], order_by, count, "row_no").select(
        "source",
        "row_no",
        epoch_to_timestamp(F.col("ingested_at")).alias("time"),
        "headline",
        format_sentiment(F.col("sentiment")).alias("sentiment_text"),
        format_confidence(F.col("confidence")).alias("confidence_text"),
    )


def _headline_columns() -> list[Column | str]:
    time = epoch_to_timestamp(F.col("ingested_at")).alias("time")
    confidence = round_confidence(F.col("confidence")).alias("confidence")
    return [time, "source", "headline", "sentiment", confidence]
