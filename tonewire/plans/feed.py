"""Queries on the polled news feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.jobs.articles import article_table, merge_polls
from tonewire.operators import feed
from tonewire.operators.messages import decode_published_news
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch
from tonewire.sources.message_log import FolderLog
from tonewire.sources.partitioned import sort_out
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import read_table, read_text_table
from tonewire.streaming import ingest
from tonewire.streaming.playback import MIN_BATCHES, Playback, build_range_filters


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll's response was accepted, or the reason it was rejected."""
    return _read_decoded_polls(spark, data_dir).select(
        "poll_id", "http_status", "outcome", "n_items", "bad_items"
    )


def salvage_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid items, even from rejected polls, and quarantine invalid items and bodies."""
    valid_items, _ = sort_out(
        feed.explode_and_validate_items(_read_decoded_polls(spark, data_dir)),
        F.col("reason").isNull(),
        create_scratch_folder(spark, "salvage") / "items",
    )
    return valid_items.drop("reason", "raw_text")


def feed_restart_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poller session's published articles and those another session published first."""
    return feed.count_cross_session_duplicates(_read_decoded_polls(spark, data_dir))


def upsert_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles batch by batch in poll order and return the latest version of each."""
    table = article_table(create_scratch_folder(spark, "articles"))
    polls = read_text_table(spark, data_dir, "feed_polls")
    batch_filters = build_range_filters(
        read_table(spark, data_dir, "feed_polls"), F.col("poll_id"), MIN_BATCHES
    )
    for batch_id, batch_filter in enumerate(batch_filters):
        merge_polls(table, polls.filter(batch_filter), Batch("polls", batch_id))
    return table.read().drop("poll_id", "item_pos")


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into the message log, deduplicating articles per session, and return the log."""
    playback = Playback(spark, data_dir, "feed_polls", order_by="polled_at")
    message_log = FolderLog(playback.folder / "log", ingest.INGEST_TRACE_SCHEMA)
    playback.run(ingest.ingest_job(playback.stream, message_log))
    return decode_published_news(message_log.read()).select(
        "session_id", "article_id", "headline", "timestamp_ms", "source", "value"
    )


def stream_dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed articles across sessions and restarts, keeping the first occurrence."""
    playback = Playback(spark, data_dir, "feed_polls", order_by="polled_at")
    articles = BatchTable(playback.folder / "articles", ingest.NEW_ARTICLES_SCHEMA)
    playback.run(ingest.new_articles_job(playback.stream, articles))
    return articles.read()


def _read_decoded_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.decode_polls(read_text_table(spark, data_dir, "feed_polls"))
