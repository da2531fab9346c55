"""Queries that analyse trends in the stored results over time and across publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.functions.epoch import utc_day
from tonewire.operators import trends, vocabulary
from tonewire.plans.inputs import examples
from tonewire.sources.tables import read_stop_words, read_table, read_text_table

TERMS_PER_DAY_AND_SENTIMENT = 10
FREQUENT_TERM_SHARE = 0.002


def timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the live feed, exposing outages that replayed rows would mask."""
    return trends.find_live_feed_gaps(read_table(spark, data_dir, "sentiment_results"))


def rolling_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment per minute over a trailing one-hour window."""
    return trends.compute_rolling_sentiment(
        read_table(spark, data_dir, "sentiment_results")
    )


def source_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, sentiment and mean confidence by publisher and day."""
    return trends.summarize_daily_by_source(
        read_table(spark, data_dir, "sentiment_results")
    )


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a publisher's share of negative news deviates from the preceding day."""
    return trends.detect_sentiment_shifts(
        read_table(spark, data_dir, "sentiment_results")
    )


def publisher_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which publishers run a story first and how far the others lag behind."""
    return trends.compute_lead_times(read_table(spark, data_dir, "sentiment_results"))


def live_versus_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment distributions of live and replayed headlines to show replay bias."""
    return trends.summarize_by_origin(read_table(spark, data_dir, "sentiment_results"))


def sentiment_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the sentiment distribution relative to the labelled sentences."""
    results_df = read_table(spark, data_dir, "sentiment_results")
    return trends.compute_daily_drift(
        results_df, examples(spark, data_dir, for_text_work=False)
    )


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by document frequency for each day and sentiment."""
    results_df = read_text_table(spark, data_dir, "sentiment_results")
    return vocabulary.get_top_terms_by_doc_freq(
        results_df.withColumn("event_day", utc_day(F.col("ingested_at"))),
        ["event_day", "sentiment"],
        "headline",
        read_stop_words(spark, data_dir),
        TERMS_PER_DAY_AND_SENTIMENT,
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms with a frequency of at least 0.2% in stored headlines."""
    results_df = read_text_table(spark, data_dir, "sentiment_results")
    stop_words = read_stop_words(spark, data_dir)
    return vocabulary.find_frequent_terms(
        results_df, "headline", stop_words, FREQUENT_TERM_SHARE
    )


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct headline count per publisher."""
    return trends.estimate_distinct_headlines(
        read_table(spark, data_dir, "sentiment_results")
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the model's confidence per day and sentiment."""
    return trends.estimate_confidence_quantiles(
        read_table(spark, data_dir, "sentiment_results")
    )
