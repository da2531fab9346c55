"""Tests for replaying sentences into the message log."""

import time
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.rows import create_df
from tonewire.operators.messages import decode_published_news
from tonewire.plans.message_log import stream_replay_headlines
from tonewire.plans.training_data import read_replay_headlines
from tonewire.sources.message_log import FolderLog
from tonewire.streaming.replay import REPLAY_TRACE_SCHEMA, ReplayDataset, Replay


def create_playlist(folder, texts):
    rows = [(1, line_no, text) for line_no, text in enumerate(texts, 2)]
    sentences_df = create_df(
        folder.spark, "file_id bigint, line_no bigint, text string", rows
    )
    return ReplayDataset.shuffle(sentences_df, folder / "playlist")


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_two_cycles_send_every_sentence_in_the_same_shuffled_order(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sentences = collect_sorted_rows(read_replay_headlines(spark, data_dir))
    count = len(sentences)
    started_ms = time.time() * 1_000
    messages = stream_replay_headlines(spark, data_dir).orderBy("seq").collect()

    assert [(row.seq, row.cycle_no) for row in messages] == [
        (n, n // count) for n in range(2 * count)
    ]
    lines = [(row.file_id, row.line_no, row.headline) for row in messages]
    assert lines[:count] == lines[count:] != sentences
    assert sorted(lines[:count]) == sentences
    assert {row.source for row in messages} == {"synthetic"}
    timestamps_ms = [
        started_ms,
        *(row.timestamp_ms for row in messages),
        time.time() * 1_000,
    ]
    assert timestamps_ms == sorted(timestamps_ms)


def test_empty_input_produces_no_messages(spark, empty_dir):
    assert stream_replay_headlines(spark, empty_dir).collect() == []


def test_reads_any_sequence_range_with_wraparound(folder):
    dataset = create_playlist(folder, "abcde")
    headlines = [
        headline
        for _, headline in collect_sorted_rows(dataset.rows, "position", "headline")
    ]
    for first_seq, last_seq in (
        (0, 0),
        (1, 3),
        (3, 6),
        (4, 9),
        (2, 18),
        (2**40, 2**40 + 1),
    ):
        expected = [(seq, headlines[seq % 5]) for seq in range(first_seq, last_seq + 1)]
        assert (
            collect_sorted_rows(dataset.stretch(first_seq, last_seq), "seq", "headline")
            == expected
        )


def test_respects_rate_limit_and_longer_replay_starts_from_zero(folder):
    log = FolderLog(folder / "log", REPLAY_TRACE_SCHEMA)
    dataset = create_playlist(folder, "abcde")
    Replay(dataset, log, rate=2, cycles=1).run(folder / "checkpoints")
    counts_by_timestamp = Counter(
        collect_sorted_values(decode_published_news(log.read()), "timestamp_ms")
    )
    assert list(counts_by_timestamp.values()) == [2, 2, 1]
    assert len({sent_ms // 1_000 for sent_ms in counts_by_timestamp}) == 3

    Replay(dataset, log, rate=7, cycles=2).run(folder / "checkpoints")
    assert collect_sorted_values(log.read(), "seq") == sorted([*range(5), *range(10)])


def test_restart_resumes_from_checkpoint_in_same_order(folder):
    log = FolderLog(folder / "log", REPLAY_TRACE_SCHEMA)

    def append_then_fail(df, batch):
        log.append(df, batch)
        raise OSError("a made-up outage")

    failing_replay = Replay(
        create_playlist(folder, "abcde"),
        Mock(append=append_then_fail),
        rate=3,
        cycles=2,
    )
    with pytest.raises(StreamingQueryException, match="a made-up outage"):
        failing_replay.run(folder / "checkpoints")
    Replay(ReplayDataset.load(folder / "playlist"), log, rate=8, cycles=2).run(
        folder / "checkpoints"
    )
    messages = collect_sorted_rows(decode_published_news(log.read()), "seq", "headline")
    assert messages == [(seq, messages[seq % 5][1]) for seq in range(10)]


def test_rate_must_be_positive(folder):
    with pytest.raises(ValueError, match="at least one message"):
        Replay(create_playlist(folder, "a"), FolderLog(folder / "log"), rate=0)
