"""Tests for streaming jobs across micro-batches, restarts and crashes. All input is synthetic."""

import logging
import random
import re
from dataclasses import replace
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparison import (
    collect_sorted_rows,
    collect_sorted_values,
    get_writer_task_ids,
)
from tests.rows import (
    StreamInput,
    timestamp_at,
    feed_response_body,
    create_df,
    item,
    epoch_ms_at,
    news,
)
from tonewire import schemas
from tonewire.operators import dashboard
from tonewire.operators.messages import decode_published_news
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch
from tonewire.sources.message_log import FolderLog, start_from_latest_offsets
from tonewire.streaming import dedup, ingest
from tonewire.streaming.closed_minutes import MinuteCounter
from tonewire.streaming.drills import CrashSimulator
from tonewire.streaming.panels import PanelTables
from tonewire.streaming.playback import Playback
from tonewire.streaming.runner import StreamJob, StreamOptions, monitor_queries

HOUR = 3_600
MODEL = brute_force.build_model_from_word_weights(
    {"positive": 0, "negative": 0}, {"loss": [0, 1]}
)


@pytest.fixture
def log(spark, tmp_path):
    return StreamInput(spark, tmp_path / "messages", schemas.MESSAGES_SCHEMA)


@pytest.fixture
def polls(spark, tmp_path):
    return StreamInput(spark, tmp_path / "polls", schemas.FEED_POLLS_SCHEMA)


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, "tonewire")
    return caplog


def test_messages_that_expire_unread_are_skipped(spark, folder, tmp_path, catch_up):
    log = FolderLog(folder / "log")
    sink = BatchTable(folder / "read", "value binary")
    for producer in ("expiring", "lasting"):
        log.append(
            create_df(spark, "value binary", [(producer.encode(),)]), Batch(producer)
        )

    def expire_then_write(batch_df, batch):
        for file in tmp_path.glob("log/*/expiring-0/*.parquet"):
            file.unlink()
        return sink.append(batch_df, batch)

    StreamJob("reader", log.stream(), expire_then_write).run(catch_up)
    assert collect_sorted_values(sink.read(), "value") == [b"lasting"]


def test_reader_starting_from_latest_offsets_loses_no_messages_on_restart(
    spark, folder, catch_up
):
    log = FolderLog(folder / "log")
    sink = BatchTable(folder / "read", "value binary")
    for producer in ("before", "while stopped", "later"):
        log.append(
            create_df(spark, "value binary", [(producer.encode(),)]), Batch(producer)
        )
        messages_df = start_from_latest_offsets(
            log.stream(), log.read(), folder / "start"
        )
        StreamJob("reader", messages_df, sink.append).run(catch_up)
    assert collect_sorted_values(sink.read(), "value") == [b"later", b"while stopped"]


def test_ingestion_deduplicates_per_session_across_a_crash(
    polls, folder, catch_up, reports
):
    log = FolderLog(folder / "log")
    simulator = CrashSimulator(ingest.ingest_job(polls.stream, log), batch_number=0)
    polls.deliver(
        (0, 1, timestamp_at(60), 200, feed_response_body(item(1, "Second version"))),
        (1, 1, timestamp_at(0), 200, feed_response_body(item(1, "First version"))),
        (
            2,
            1,
            timestamp_at(120),
            200,
            feed_response_body(item(2, "Rejected with its poll"), None),
        ),
        (3, 1, timestamp_at(180), None, None),
    )
    simulator.run(catch_up)
    polls.deliver(
        (
            4,
            1,
            timestamp_at(240),
            200,
            feed_response_body(item(1, "Third version"), item(2, "Accepted later")),
        ),
        (5, 2, timestamp_at(240), 200, feed_response_body(item(1, "New session"))),
    )
    simulator.run(catch_up)

    published_df = decode_published_news(log.read())
    assert collect_sorted_values(published_df, "headline") == [
        "Accepted later",
        "First version",
        "New session",
    ]
    assert (
        len(set(collect_sorted_rows(published_df, "partition_id", "msg_offset"))) == 3
    )
    assert (
        "saw polls: {'total': 4, 'failed': 1, 'not_array': 0, 'bad_item': 1}"
        in reports.text
    )


def test_article_dedup_state_persists_across_trigger_modes(polls, folder, catch_up):
    articles = BatchTable(folder / "articles", ingest.NEW_ARTICLES_SCHEMA)
    job = ingest.new_articles_job(polls.stream, articles)
    for n, interval_s in enumerate([0.1, None, 0.1]):
        polls.deliver(
            (
                n,
                n,
                timestamp_at(n * 999 * HOUR),
                200,
                feed_response_body(*map(item, range(n + 1))),
            )
        )
        query = job.start(replace(catch_up, interval_s=interval_s))
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(articles.read(), "article_id", "poll_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_resends_are_dropped_regardless_of_batch_boundaries(log, folder, catch_up):
    rng = random.Random(0)
    seconds = sorted(rng.randrange(60) * 900 + rng.randrange(2) for _ in range(90))
    messages = [
        (offset, second, rng.choice("aaabbcde"))
        for offset, second in enumerate(seconds)
    ]
    expected = [
        offset
        for offset, second, headline in messages
        if not any(
            prev_headline == headline and second - prev_second <= HOUR
            for _, prev_second, prev_headline in messages[:offset]
        )
    ]
    sink = BatchTable(folder / "kept", schemas.NEWS_SCHEMA)
    simulator = CrashSimulator(
        dedup.resend_filter_job(log.stream, sink), batch_number=1
    )
    for batch in batched(messages, 25):
        log.deliver(
            *(
                (0, offset, timestamp_at(second), news(headline, 0))
                for offset, second, headline in batch
            )
        )
        simulator.run(catch_up)
    assert collect_sorted_values(sink.read(), "msg_offset") == expected


def test_resend_filter_keeps_non_duplicate_when_clock_moves_backwards(
    log, folder, tmp_path, catch_up
):
    sink = BatchTable(folder / "kept", schemas.NEWS_SCHEMA)
    job = dedup.resend_filter_job(log.stream, sink)
    log.deliver((0, 0, timestamp_at(0), news("Loss")))
    job.run(catch_up)
    log.deliver((0, 1, timestamp_at(HOUR + 1), news("Loss")))
    with pytest.raises(StreamingQueryException):
        replace(job, write=lambda batch_df, batch: 1 // 0).run(catch_up)
    # The failed batch is retried with its checkpointed timestamp, so rewrite that to 1970.
    offsets_dir = tmp_path / "checkpoints" / "resends" / "offsets"
    offset_log_entry = (offsets_dir / "1").read_text()
    (offsets_dir / "1").write_text(
        re.sub(r'"batchTimestampMs":\d+', '"batchTimestampMs":1', offset_log_entry)
    )
    (offsets_dir / ".1.crc").unlink()
    job.run(catch_up)
    assert collect_sorted_values(sink.read(), "msg_offset") == [0, 1]


def test_resend_filter_evicts_expired_state(log, folder, catch_up):
    job = dedup.resend_filter_job(
        log.stream, BatchTable(folder / "kept", schemas.NEWS_SCHEMA)
    )
    state_row_counts = []
    for hour, count in ((0, 50), (3, 1), (4, 1)):
        log.deliver(
            *(
                (hour, n, timestamp_at(hour * HOUR), news(f"{hour} {n}"))
                for n in range(count)
            )
        )
        query = job.start(catch_up)
        monitor_queries(query)
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts[0] >= 50 and state_row_counts[-1] <= 4


def test_minute_window_is_emitted_once_and_evicted_from_state(log, folder, catch_up):
    counter = MinuteCounter(folder / "minutes")
    simulator = CrashSimulator(counter.job(log.stream), batch_number=1)

    def run_batch(*times):
        log.deliver(
            *(
                (0, 0, timestamp_at(append_time), news("Loss", epoch_ms_at(event_time)))
                for event_time, append_time in times
            )
        )
        simulator.run(catch_up)
        return collect_sorted_rows(counter.closed.read())

    assert run_batch((0, 1), (59, 60 + HOUR), (9 * HOUR, 5)) == []
    assert run_batch((30, 60 + HOUR), (31, 61 + HOUR), (60, 61 + HOUR)) == [
        (timestamp_at(0), 3)
    ]
    assert (
        min(collect_sorted_values(counter.open.read(), "minute"))
        == epoch_ms_at(60) // 60_000
    )
    # This message was appended on time, but is read after its window has been emitted.
    assert run_batch((32, 40)) == [(timestamp_at(0), 3)]

    counter.finish()
    counter.finish()
    assert collect_sorted_rows(counter.closed.read()) == [
        (timestamp_at(0), 3),
        (timestamp_at(60), 1),
        (timestamp_at(9 * HOUR), 1),
    ]
    assert collect_sorted_values(counter.late.read(), "ingested_at") == [
        epoch_ms_at(31),
        epoch_ms_at(32),
    ]


def test_panel_updates_are_idempotent_and_include_late_rows(
    spark, folder, tmp_path, catch_up
):
    results = StreamInput(spark, tmp_path / "results", schemas.RESULTS_SCHEMA)
    panels = PanelTables(folder / "panels")
    job_factories = (panels.timeline_job, panels.totals_job, panels.newest_job)
    simulators = [
        CrashSimulator(make_job(results.stream), batch_number=0)
        for make_job in job_factories
    ]
    delivered_rows = []
    for seconds in (range(0, 400, 10), range(-999 * HOUR, 999 * HOUR, 111 * HOUR)):
        rows = [
            ("Loss", "negative", 0.5, epoch_ms_at(second), f"Wire {second % 3}")
            for second in seconds
        ]
        results.deliver(*rows)
        for simulator in simulators:
            simulator.run(catch_up)
        delivered_rows += rows
        delivered_df = create_df(spark, schemas.RESULTS_SCHEMA, delivered_rows)
        assert collect_sorted_rows(panels.timeline.read()) == collect_sorted_rows(
            dashboard.timeline(delivered_df)
        )
        assert collect_sorted_rows(panels.totals.read()) == collect_sorted_rows(
            dashboard.compute_source_totals(delivered_df)
        )
        assert collect_sorted_rows(panels.newest.read()) == collect_sorted_rows(
            dashboard.newest_results(delivered_df)
        )


def test_rows_dropped_by_watermark_are_logged(
    spark, folder, tmp_path, catch_up, reports
):
    results = StreamInput(spark, tmp_path / "results", schemas.RESULTS_SCHEMA)
    panels = PanelTables(folder / "panels")
    for second in (9 * HOUR, 9 * HOUR, 0):
        results.deliver(("Loss", "negative", 0.5, epoch_ms_at(second), "Wire"))
        panels.timeline_job(results.stream, max_lateness="1 hour").run(catch_up)
    assert collect_sorted_rows(panels.timeline.read()) == [
        (timestamp_at(9 * HOUR), 0, 2, 0)
    ]
    assert "as too late" in reports.text


def test_job_failure_stops_other_queries_and_preserves_session_config(
    spark, log, folder
):
    original_conf = spark.conf.getAll
    log.deliver((0, 0, timestamp_at(0), None))
    options = StreamOptions(folder / "checkpoints", interval_s=0.1, state_partitions=1)
    failing_job = StreamJob("failing", log.stream, lambda batch_df, batch: 1 // 0)
    healthy_job = PanelTables(folder / "panels").load_job(log.stream)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        monitor_queries(failing_job.start(options), healthy_job.start(options))
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("file_rows", "order_by"), [(70, None), (1, None), (9, "appended_at")]
)
def test_playback_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path, file_rows, order_by
):
    rows = [(0, offset, timestamp_at(offset // 4), None) for offset in range(70)]
    writer = create_df(spark, schemas.MESSAGES_SCHEMA, rows).coalesce(1).write
    writer.option("maxRecordsPerFile", file_rows).parquet(
        str(tmp_path / "news_topic.parquet")
    )
    playback = Playback(spark, str(tmp_path), "news_topic", order_by)
    batches = []

    def record_batch(batch_df, _):
        batches.append(collect_sorted_values(batch_df, "msg_offset"))
        return len(batches[-1])

    assert playback.run(StreamJob("recorder", playback.stream, record_batch)) == 3
    offsets = [offset for batch in batches for offset in batch]
    assert len(batches) == 3
    assert (offsets if order_by else sorted(offsets)) == list(range(70))


@pytest.mark.parametrize("order_by", [None, "msg_offset"])
def test_playback_writes_each_file_in_a_separate_task(spark, tmp_path, order_by):
    rng = random.Random(0)
    rows = [(0, offset, timestamp_at(0), rng.randbytes(2_000)) for offset in range(200)]
    create_df(spark, schemas.MESSAGES_SCHEMA, rows).write.parquet(
        str(tmp_path / "news_topic.parquet")
    )
    playback = Playback(spark, str(tmp_path), "news_topic", order_by)
    assert playback.run() == 3
    task_ids = get_writer_task_ids(playback.delivered())
    assert task_ids == list(range(len(task_ids)))
    assert collect_sorted_values(playback.delivered(), "msg_offset") == list(range(200))
