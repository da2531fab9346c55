"""Tests for the database, Kafka and news feed connectors.

The database is embedded. Kafka and HTTP are mocked, so those tests verify the requests made, not
how a real server handles them. All addresses and tokens are dummy values.
"""

import io
import uuid
from dataclasses import replace
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pytest
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, create_df, news
from tonewire.schemas import FEED_POLLS_SCHEMA, MESSAGES_SCHEMA, RESULTS_SCHEMA
from tonewire.settings import DatabaseSettings, FeedSettings, KafkaSettings
from tonewire.sources import feed_polls, message_log
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch

RESULT = ("Loss", "negative", 0.5, 0, "Wire")
KAFKA = KafkaSettings("broker.invalid:9092", "news", {"maxOffsetsPerTrigger": "500"})


@pytest.fixture
def settings():
    return DatabaseSettings(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def test_kafka_stream_starts_at_latest_offset_and_tolerates_data_loss(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    session = Mock()
    session.readStream.load.return_value = create_df(
        spark, schema, [(None, b"{}", 3, 17, timestamp_at(0))]
    )
    assert collect_sorted_rows(message_log.KafkaLog(session, KAFKA).stream()) == [
        (3, 17, timestamp_at(0), b"{}")
    ]
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": KAFKA.servers,
        "subscribe": "news",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_batch_read_starts_at_earliest_offset(spark):
    session = Mock()
    message_log.KafkaLog(session, KAFKA).read()
    assert session.read.load.call_args.kwargs["startingOffsets"] == "earliest"


def test_kafka_append_writes_messages_without_key(folder):
    mock_df = Mock()
    message_log.open_log(KAFKA, folder).append(mock_df, Batch("job"))
    mock_df.select.assert_called_once_with("value")
    options = mock_df.select().persist().write.save.call_args.kwargs
    assert (options["format"], options["topic"], options["kafka.acks"]) == (
        "kafka",
        "news",
        "1",
    )


def test_poller_stores_every_outcome_without_logging_token(folder, monkeypatch, caplog):
    feed = FeedSettings(
        "https://feed.invalid/news?key={token}", "made up/token", interval_s=0
    )
    url = "https://feed.invalid/news?key=made%20up%2Ftoken"
    ok_response = HTTPError(url, 200, "OK", {}, io.BytesIO('["é"]'.encode()))
    rate_limit_error = HTTPError(
        url, 429, "Too many requests", {}, io.BytesIO(b"slow down")
    )
    mock_urlopen = Mock(side_effect=lambda *_, **__: next(outcomes)())
    outcomes = iter(
        [
            lambda: ok_response,
            Mock(side_effect=rate_limit_error),
            Mock(side_effect=URLError(url)),
        ]
    )
    monkeypatch.setattr(feed_polls, "urlopen", mock_urlopen)

    feed_polls.poll_feed(feed, folder, polls=3)

    mock_urlopen.assert_called_with(url, timeout=feed.timeout_s)
    stored_polls = collect_sorted_rows(BatchTable(folder, FEED_POLLS_SCHEMA).read())
    assert [poll[3:] for poll in stored_polls] == [
        (200, '["é"]'),
        (429, "slow down"),
        (None, None),
    ]
    assert len({poll[1] for poll in stored_polls}) == 1
    assert "URLError" in caplog.text and "token" not in caplog.text
