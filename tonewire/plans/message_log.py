"""Queries that read, write and audit the message log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.concurrency import run_concurrently
from tonewire.jobs.results import republish
from tonewire.operators import delivery, messages
from tonewire.operators.labelled import parse_csv_sentences
from tonewire.plans.inputs import read_logged_news
from tonewire.schemas import NEWS_SCHEMA
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.message_log import FolderLog
from tonewire.sources.partitioned import sort_out
from tonewire.sources.storage import Folder, create_scratch_folder
from tonewire.sources.tables import read_table, read_text_table
from tonewire.streaming.closed_minutes import MinuteCounter
from tonewire.streaming.dedup import resend_filter_job
from tonewire.streaming.ingest import ingest_job
from tonewire.streaming.panels import PanelTables
from tonewire.streaming.playback import Playback
from tonewire.streaming.replay import REPLAY_TRACE_SCHEMA, ReplayDataset, Replay

LATENESS_ALLOWANCES_S = (0, 60, 600, 3_600, 86_400, 604_800)


def parse_news_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every logged message that has a headline into the classifier's input columns."""
    parsed_df = messages.prepare_classifier_input(
        read_text_table(spark, data_dir, "news_topic")
    )
    return parsed_df.drop("appended_at")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into valid and quarantine tables, and return rejected messages with reasons."""
    decoded_df = messages.decode_news(read_text_table(spark, data_dir, "news_topic"))
    _, rejected_df = sort_out(
        messages.with_rejected_payload(decoded_df),
        messages.is_valid(),
        create_scratch_folder(spark, "quarantine") / "messages",
    )
    n_bytes = F.octet_length("value").cast("bigint").alias("n_bytes")
    return rejected_df.select("partition_id", "msg_offset", "reason", n_bytes)


def publish_news_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored results' headlines to a new log and read them back."""
    log = FolderLog(create_scratch_folder(spark, "log"))
    republish(read_text_table(spark, data_dir, "sentiment_results"), log)
    return messages.decode_published_news(log.read()).select(
        "headline", "timestamp_ms", "source", "value"
    )


def stream_replay_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV sentences twice in the same shuffled order and return the resulting log."""
    folder = create_scratch_folder(spark, "replay")
    log = FolderLog(folder / "log", REPLAY_TRACE_SCHEMA)
    _replay(data_dir, folder, log, cycles=2)
    return messages.decode_published_news(log.read()).select(
        "cycle_no", "file_id", "line_no", "seq", "headline", "timestamp_ms", "source"
    )


def both_producers_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feed ingestion and one replay cycle against a shared log, and return counts by source."""
    playback = Playback(spark, data_dir, "feed_polls", order_by="polled_at")
    log = FolderLog(playback.folder / "log")
    run_ingest = partial(playback.run, ingest_job(playback.stream, log))
    run_replay = partial(_replay, data_dir, playback.folder, log, cycles=1)
    run_concurrently(spark, [run_ingest, run_replay])
    return (
        messages.decode_published_news(log.read())
        .groupBy("source")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("headline").alias("distinct_headlines"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the log, which the scorer silently skips."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "news_topic"))


def lateness_loss_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and chart minutes lost at each of six allowed-lateness thresholds."""
    return delivery.count_late_messages(
        read_logged_news(spark, data_dir), LATENESS_ALLOWANCES_S
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between publication and log arrival, per publisher."""
    return delivery.estimate_delay_quantiles(read_logged_news(spark, data_dir))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid messages by dropping those resent within an hour."""
    playback = Playback(spark, data_dir, "news_topic", order_by="appended_at")
    deduped_table = BatchTable(playback.folder / "kept", NEWS_SCHEMA)
    playback.run(resend_filter_job(playback.stream, deduped_table))
    return deduped_table.read().drop("appended_at")


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late messages per publication minute, allowing an hour after window end."""
    playback = Playback(spark, data_dir, "news_topic", order_by="appended_at")
    counter = MinuteCounter(playback.folder / "minutes")
    playback.run(counter.job(playback.stream))
    counter.finish()
    return counter.report()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scorer load per ten-second window: accepted and rejected messages and their bytes."""
    playback = Playback(spark, data_dir, "news_topic")
    panels = PanelTables(playback.folder / "panels")
    playback.run(panels.load_job(playback.stream))
    return panels.load.read()


def _replay(data_dir: str, folder: Folder, log: FolderLog, cycles: int) -> None:
    """Replay the CSV sentences to ``log`` at 1.5 cycles per second."""
    sentences_df = parse_csv_sentences(
        read_text_table(folder.spark, data_dir, "training_csv")
    )
    dataset = ReplayDataset.shuffle(sentences_df, folder / "playlist")
    rate = dataset.length + dataset.length // 2
    Replay(dataset, log, rate, cycles).run(folder / "checkpoints")
