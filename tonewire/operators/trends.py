"""Time-series and per-publisher aggregations over the stored results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    epoch_to_timestamp,
    utc_day,
)
from tonewire.functions.sentiment import SENTIMENTS, net_sentiment, sentiment_counts
from tonewire.operators.ordering import find_gaps
from tonewire.schemas import REPLAY_SOURCE

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1_000
_WINDOWS_PER_BLOCK = 24
# Round z-scores before comparing to the threshold so floating-point error cannot affect alerts.
_COMPARISON_DECIMALS = 9


def find_live_feed_gaps(results: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes with no live headline, ignoring replayed headlines."""
    live_results = results.filter(F.col("source") != REPLAY_SOURCE)
    gaps = find_gaps(live_results.select(_minute()).distinct(), [], "minute")
    start = F.col("before.minute") + 1
    end = F.col("after.minute")
    return gaps.select(
        epoch_to_timestamp(start, MINUTE_MS).alias("gap_start"),
        epoch_to_timestamp(end, MINUTE_MS).alias("gap_end"),
        (end - start).alias("gap_minutes"),
    )


def compute_rolling_sentiment(results: DataFrame, minutes: int = 60) -> DataFrame:
    """Compute counts and net sentiment over the trailing ``minutes`` for each minute with data."""
    counts = results.groupBy(_minute()).agg(
        F.count("*").alias("n_rows"), *sentiment_counts()
    )
    sum_cols = ("n_rows", "positive", "negative")
    totals = _with_trailing_sums(
        counts, [], "minute", minutes, {name: name for name in sum_cols}
    )
    return totals.select(
        epoch_to_timestamp(F.col("minute"), MINUTE_MS).alias("time"),
        *sum_cols,
        net_sentiment().alias("net_sentiment"),
    )


def detect_sentiment_shifts(
    results: DataFrame,
    baseline_hours: int = 24,
    min_rows: int = 20,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Compare each source's hourly share of negative rows with the preceding ``baseline_hours``.

    ``z_score`` is the two-proportion z-test statistic. It is null if the baseline is empty, or if
    none or all of the rows are negative. ``alert`` requires ``min_rows`` in both periods and flags
    a shift in either direction.
    """
    hour = floor_div(F.col("ingested_at"), HOUR_MS).alias("hour")
    counts = results.groupBy("source", hour).agg(
        F.count("*").alias("n_rows"), *sentiment_counts()
    )
    sum_cols = {"all_rows": "n_rows", "all_negative": "negative"}
    hourly_totals = _with_trailing_sums(
        counts, ["source"], "hour", baseline_hours + 1, sum_cols
    )

    n_rows = F.col("n_rows")
    n_negative = F.col("negative")
    n_baseline = F.col("all_rows") - n_rows
    pooled_share = F.col("all_negative") / F.col("all_rows")
    share = n_negative / n_rows
    baseline_share = F.try_divide(F.col("all_negative") - n_negative, n_baseline)
    variance = (
        pooled_share
        * (1 - pooled_share)
        * (1 / n_rows + F.try_divide(F.lit(1), n_baseline))
    )
    z_score = F.try_divide(share - baseline_share, F.sqrt(variance))
    is_significant = F.round(F.abs(z_score), _COMPARISON_DECIMALS) >= min_z_score
    alert = (F.least(n_rows, n_baseline) >= min_rows) & F.coalesce(
        is_significant, F.lit(False)
    )
    return hourly_totals.select(
        "source",
        epoch_to_timestamp(F.col("hour"), HOUR_MS).alias("time"),
        "n_rows",
        share.alias("negative_share"),
        n_baseline.alias("baseline_rows"),
        baseline_share.alias("baseline_share"),
        z_score.alias("z_score"),
        alert.alias("alert"),
    )


def compute_lead_times(results: DataFrame) -> DataFrame:
    """Compute each live source's story counts and its mean lag on stories shared with others.

    A story is one headline on one UTC day. Sources tied for the earliest time all count as first.
    Rows are deduplicated before the join, so even the most repeated story has one row per source.
    """
    story_keys = ["headline", "event_day"]
    live_results = results.filter(F.col("source") != REPLAY_SOURCE).select(
        "*", _event_day()
    )
    reports = live_results.groupBy(*story_keys, "source").agg(
        F.min("ingested_at").alias("reported_at")
    )
    stories = reports.groupBy(*story_keys).agg(
        F.when(F.count("*") > 1, F.min("reported_at")).alias("first_shared_at")
    )
    lag_ms = F.col("reported_at") - F.col("first_shared_at")
    return (
        reports.join(stories, story_keys, "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_stories"),
            F.count(lag_ms).alias("shared_stories"),
            F.count_if(lag_ms == 0).alias("first_stories"),
            (F.avg(lag_ms) / SECOND_MS).alias("mean_lag_s"),
        )
    )


def summarize_daily_by_source(results: DataFrame) -> DataFrame:
    """Aggregate volume, sentiment and mean confidence by source and UTC day."""
    daily_stats = results.groupBy("source", _event_day()).agg(
        F.count("*").alias("n_rows"),
        *sentiment_counts(),
        F.avg("confidence").alias("confidence"),
    )
    return daily_stats.select(
        "source",
        "event_day",
        "n_rows",
        *SENTIMENTS,
        net_sentiment().alias("net_sentiment"),
        F.col("confidence").alias("mean_confidence"),
    )


def summarize_by_origin(results: DataFrame) -> DataFrame:
    """Summarize the sentiment distribution of live versus replayed headlines."""
    origin = F.when(F.col("source") == REPLAY_SOURCE, "replay").otherwise("live")
    origin_stats = results.groupBy(origin.alias("origin"), "sentiment").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("headline").alias("distinct_headlines"),
        F.avg("confidence").alias("mean_confidence"),
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("origin"))
    return origin_stats.select(
        "origin",
        "sentiment",
        "n_rows",
        "distinct_headlines",
        share.alias("origin_share"),
        "mean_confidence",
    )


def compute_daily_drift(results: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute daily sentiment shares and their total variation distance from the label shares."""
    labels = examples.select(F.col("label").alias("sentiment"))
    baseline = _sentiment_shares(labels).first()
    l1_distance = sum(
        F.abs(F.col(f"{name}_share") - F.lit(baseline[f"{name}_share"]))
        for name in SENTIMENTS
    )
    return _sentiment_shares(results, _event_day()).withColumn("drift", l1_distance / 2)


def estimate_distinct_headlines(results: DataFrame) -> DataFrame:
    """Count rows and estimate distinct headlines per source using a HyperLogLog sketch."""
    # Hash the headline first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("headline"), _DISTINCT_SKETCH_BITS)
    return results.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("distinct_headlines"),
    )


def estimate_confidence_quantiles(results: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of confidence per UTC day and sentiment."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "confidence", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return results.groupBy(_event_day(), "sentiment").agg(
        F.count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )


def _with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    n_periods: int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over the last ``n_periods`` periods, including the current one.

    ``sum_cols`` maps output names to input columns. Periods are partitioned into blocks that are
    summed independently. Rows near the end of a block are replicated into the next one so that
    windows crossing the boundary are complete.
    """
    current_block = floor_div(F.col(period_col), _WINDOWS_PER_BLOCK * n_periods)
    last_block = floor_div(
        F.col(period_col) + (n_periods - 1), _WINDOWS_PER_BLOCK * n_periods
    )
    replicated = df.withColumn(
        "block", F.explode(F.sequence(current_block, last_block))
    )
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy(period_col)
        .rangeBetween(1 - n_periods, 0)
    )
    totals = replicated.withColumns(
        {name: F.sum(col).over(window) for name, col in sum_cols.items()}
    )
    return totals.filter(F.col("block") == current_block).drop("block")


def _sentiment_shares(df: DataFrame, *keys: Column) -> DataFrame:
    n_rows = F.count("*")
    shares = (
        F.try_divide(F.count_if(F.col("sentiment") == name), n_rows).alias(
            f"{name}_share"
        )
        for name in SENTIMENTS
    )
    valid_df = df.filter(F.col("sentiment").isin(*SENTIMENTS))
    return valid_df.groupBy(*keys).agg(n_rows.alias("n_rows"), *shares)


def _minute() -> Column:
    return floor_div(F.col("ingested_at"), MINUTE_MS).alias("minute")


def _event_day() -> Column:
    return utc_day(F.col("ingested_at")).alias("event_day")
