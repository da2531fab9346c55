"""Report tests on small synthetic inputs, with hand-computed results for ties and boundaries."""

from datetime import date

import pytest

from tests.brute_force import bucket
from tests.comparison import collect_sorted_rows
from tests.rows import (
    timestamp_at,
    feed_response_body,
    item,
    epoch_ms_at,
    news,
    write_tables,
)
from tonewire.plans.registry import discover_queries

HOUR = 3_600
# Two terms whose hashes collide with 1,000 and 10,000 buckets, but not at the larger sizes.
TWIN, OTHER_TWIN = "unit61", "unit74"
MODEL_TABLES = {
    "stop_words": [("the",)],
    "saved_models": [
        (7, timestamp_at(0), ["old"], [0.0]),
        (2, timestamp_at(1), ["up", "down"], [0.5, 0.0]),
    ],
    "model_weights": [
        (7, bucket("stale"), 1.0, [9.0]),
        (2, bucket("gain"), 2.0, [1.0, -1.0]),
        (2, bucket("rise"), 1.0, [2.0, -2.0]),
        (2, bucket("edge"), 0.5, [1.5, 0.0]),
        (2, bucket("loss"), 3.0, [-1.0, 1.0]),
        (2, bucket("rare"), 0.0, [9.0, 9.0]),
        (2, bucket("the"), 1.0, [9.0, 9.0]),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            discover_queries()[query_name](
                spark, write_tables(tmp_path, MODEL_TABLES | tables)
            )
        )

    return run_query


def make_topic_rows(*values):
    return [(0, offset, timestamp_at(0), value) for offset, value in enumerate(values)]


def make_result_row(headline, source="Wire", sentiment="neutral", time=epoch_ms_at(0)):
    return headline, sentiment, 0.5, time, source


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_confidence_calibration(run):
    predictions = [
        (2, "up", 0.0, [1.0, 0.0]),  # a confidence of 1 falls in the top bin
        (
            2,
            "up",
            1.9,
            [0.1, 0.9],
        ),  # the bin's lower bound is inclusive; 1.9 maps to "down"
        (2, "down", 1.0, [0.11, 0.89]),
        (2, "up", 2.0, [0.5, 0.5]),  # an out-of-range prediction counts as incorrect
        (2, "Up", 0.0, [1.0, 0.0]),
        (2, None, 0.0, [1.0, 0.0]),
        (2, "up", 0.0, []),
        (3, "up", 0.0, [1.0, 0.0]),
    ]
    rows = [
        (n, model_id, "", None, None, *rest)
        for n, (model_id, *rest) in enumerate(predictions)
    ]
    assert run("confidence_calibration", scored_rows=rows) == approx_rows(
        (2, 5, 1, 0.5, 0.0, 1.0, 2 / 4),
        (2, 8, 1, 0.89, 1.0, 3 / 4, 2 / 3),
        (2, 9, 2, 0.95, 0.5, 2 / 4, 1 / 2),
    )


def test_lateness_loss_by_allowance(run):
    delays_ms = [-5, 0, 1, 60_000, 60_001, 60_001, 3_600_000, 604_800_001]
    messages = make_topic_rows(
        *(news("Loss", epoch_ms_at(0) - delay) for delay in delays_ms), news("", 0)
    )
    # A sub-millisecond delay counts as zero.
    messages.append((1, 0, timestamp_at(0.000999), news("Loss", epoch_ms_at(0))))
    assert run("lateness_loss_by_allowance", news_topic=messages) == approx_rows(
        (0, 6, 6 / 9, 4),
        (60, 4, 4 / 9, 3),
        (600, 2, 2 / 9, 2),
        (3_600, 1, 1 / 9, 1),
        (86_400, 1, 1 / 9, 1),
        (604_800, 1, 1 / 9, 1),
    )


def test_lateness_loss_share_is_null_without_valid_messages(run):
    losses = run("lateness_loss_by_allowance", news_topic=make_topic_rows(b"{}"))
    assert [row[1:] for row in losses] == [(0, None, 0)] * 6


def test_hash_collisions(run):
    sentences = [
        (1, f"{TWIN} the {TWIN.upper()} loss", "up"),
        (2, f"{OTHER_TWIN} loss a", ""),
        (3, "unlabelled words", None),
        (4, None, "up"),
    ]
    assert run("hash_collisions", labelled_sentences=sentences) == [
        (1_000, 3, 2, 1, 2, 3),
        (10_000, 3, 2, 1, 2, 3),
        (100_000, 3, 3, 0, 0, 0),
        (1_000_000, 3, 3, 0, 0, 0),
    ]


def test_explain_predictions(run):
    explanations = {
        "Rise and gain": ("up", "gain", 2.0),  # ties are broken alphabetically
        "Edge, edge, EDGE: gain": ("up", "edge", 2.25),
        "Gain, loss": ("down", "loss", 3.0),
        "Gain rise loss": (
            "up",
            "gain",
            2.0,
        ),  # the strongest term favours the other label
        "The rare stale word": ("up", None, None),
        "!!": ("up", None, None),
    }
    messages = make_topic_rows(*map(news, explanations), news("Gain", None))
    expected = [(0, offset, *row) for offset, row in enumerate(explanations.values())]
    assert run("explain_predictions", news_topic=messages) == expected


def test_model_top_terms(run):
    weights = [*MODEL_TABLES["model_weights"], (2, bucket(TWIN), 1.0, [0.0, 0.25])]
    results = [
        make_result_row(f"The rare gain {OTHER_TWIN} {TWIN}"),
        *[make_result_row("rise edge")] * 2,
    ]
    assert run("model_top_terms", sentiment_results=results, model_weights=weights) == [
        ("down", 1, TWIN, bucket(TWIN), 0.25, 1),
        ("down", 2, OTHER_TWIN, bucket(TWIN), 0.25, 1),
        ("up", 1, "rise", bucket("rise"), 2.0, 2),
        ("up", 2, "gain", bucket("gain"), 2.0, 1),
        ("up", 3, "edge", bucket("edge"), 0.75, 2),
    ]


def test_model_top_terms_are_limited_to_twenty(run):
    words = [f"word{n}" for n in range(21)]
    weights = [(2, bucket(word), 1.0, [n + 1.0, 0.0]) for n, word in enumerate(words)]
    top_terms = run(
        "model_top_terms",
        sentiment_results=[make_result_row(" ".join(words))],
        model_weights=weights,
    )
    assert [row[2] for row in top_terms] == words[:0:-1]


def test_model_feature_coverage(run):
    results = [
        *[make_result_row("Gain gain, the rare")] * 2,
        make_result_row("Stale news"),
        make_result_row("The a", "Wire "),
    ]
    assert run("model_feature_coverage", sentiment_results=results) == [
        ("Wire", 3, 8, 4, 1, 0.5),
        ("Wire ", 1, 0, 0, 1, None),
    ]


def test_feed_restart_repeats(run):
    polls = [
        (1, timestamp_at(60), feed_response_body(item(1), item(1), item(2))),
        (
            2,
            timestamp_at(60),
            feed_response_body(item(2), item(3)),
        ),  # same timestamp: the lower poll id sorts first
        (
            1,
            timestamp_at(-60),
            feed_response_body(item(3), None),
        ),  # rejected, so its articles do not count as seen
        (
            2,
            timestamp_at(0),
            feed_response_body(item(1)),
        ),  # landed late, but was polled first
        (2, timestamp_at(120), "[]"),
        (3, timestamp_at(0), None),
    ]
    rows = [
        (n, session, time, 200, body) for n, (session, time, body) in enumerate(polls)
    ]
    assert run("feed_restart_repeats", feed_polls=rows) == [
        (1, 2, 1, 3, 2, 1),
        (2, 3, 3, 3, 3, 1),
        (3, 1, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(("usable", "drifts"), [(4, [0.5, 0.25]), (0, [None, None])])
def test_sentiment_mix_drift(run, usable, drifts):
    labels = [
        *["positive", "negative", "neutral", "neutral"][:usable],
        "Positive",
        None,
    ]
    sentences = [
        (-1, None, "positive"),
        *((n, "", label) for n, label in enumerate(labels)),
    ]
    predictions = [
        ("neutral", -1),
        ("positive", 0),
        ("neutral", 86_399_999),
        ("unknown", 86_400_000),
    ]
    results = [
        make_result_row("Loss", sentiment=sentiment, time=time)
        for sentiment, time in predictions
    ]
    assert run(
        "sentiment_mix_drift", labelled_sentences=sentences, sentiment_results=results
    ) == [
        (date(1969, 12, 31), 1, 0.0, 0.0, 1.0, drifts[0]),
        (date(1970, 1, 1), 2, 0.5, 0.0, 0.5, drifts[1]),
    ]


def test_conflicting_labels_report_most_frequent_label_unless_tied(run):
    labels_by_text = {
        "agreed": ["up", "up", None],
        "outvoted": ["up", "down", "up", "Up"],
        "tied": ["up", "down", "down", "up", ""],
        None: ["up", "down"],
    }
    rows = [
        (text, label) for text, labels in labels_by_text.items() for label in labels
    ]
    actual = run(
        "conflicting_labels",
        labelled_sentences=[(n, *row) for n, row in enumerate(rows)],
    )
    assert actual == [("outvoted", 4, 3, "up", 0.5), ("tied", 5, 3, None, 0.4)]


def test_headlines_to_label_ranks_unlabelled_live_headlines_by_lowest_confidence(run):
    results = [make_result_row(f"filler {n:02d}") for n in range(25)]
    results += [make_result_row("twice")] * 2 + [
        make_result_row("a replay", "synthetic"),
        make_result_row("a known one"),
    ]
    results += [
        make_result_row("wavering"),
        ("wavering", "positive", 0.4, epoch_ms_at(24 * HOUR), "Wire"),
    ]
    results.append(make_result_row("next day", time=epoch_ms_at(24 * HOUR)))
    sentences = [(1, "a known one", "neutral"), (2, "filler 00", None)]
    actual = run(
        "headlines_to_label", sentiment_results=results, labelled_sentences=sentences
    )
    first_day = [("wavering", 0.4, 2), ("twice", 0.5, 2)]
    first_day += [(f"filler {n:02d}", 0.5, 1) for n in range(18)]
    assert actual == [
        *[
            (date(2025, 3, 11), priority, *row)
            for priority, row in enumerate(first_day, 1)
        ],
        (date(2025, 3, 12), 1, "next day", 0.5, 1),
    ]


def test_shift_alert_requires_20_rows_and_a_baseline_within_24_hours(run):
    def make_hourly_results(source, hour, n_negative, n_neutral):
        sentiments = ["negative"] * n_negative + ["neutral"] * n_neutral
        return [
            make_result_row("h", source, sentiment, epoch_ms_at(hour * HOUR))
            for sentiment in sentiments
        ]

    results = (
        make_hourly_results("A", 0, 5, 15)
        + make_hourly_results("A", 24, 15, 5)
        + make_hourly_results("A", 49, 0, 20)
    )
    results += (
        make_hourly_results("B", 0, 19, 0)
        + make_hourly_results("B", 1, 0, 30)
        + make_hourly_results("C", 0, 0, 20)
        + make_hourly_results("C", 1, 0, 20)
    )
    actual = run("sentiment_shift_alerts", sentiment_results=results)
    assert [(row[0], *row[2:]) for row in actual] == [
        ("A", 20, 0.25, 0, None, None, False),
        ("A", 20, 0.75, 20, 0.25, pytest.approx(10**0.5), True),
        ("A", 20, 0.0, 0, None, None, False),
        ("B", 19, 1.0, 0, None, None, False),
        ("B", 30, 0.0, 19, 1.0, pytest.approx(-7), False),
        ("C", 20, 0.0, 0, None, None, False),
        ("C", 20, 0.0, 20, 0.0, None, False),
    ]


def test_lead_times_count_each_story_once_per_publisher_and_day(run):
    publications = [
        ("A", 10),
        ("A", 90),
        ("B", 10),
        ("C", 70),
        ("synthetic", 0),
        ("D", 24 * HOUR),
    ]
    results = [
        make_result_row("merger", source, time=epoch_ms_at(second))
        for source, second in publications
    ]
    results += [
        make_result_row("recall", "C"),
        make_result_row("recall", "A", time=epoch_ms_at(5)),
        make_result_row("own", "A"),
    ]
    assert run("publisher_lead_times", sentiment_results=results) == [
        ("A", 3, 2, 1, 2.5),
        ("B", 1, 1, 1, 0.0),
        ("C", 2, 2, 1, 30.0),
        ("D", 1, 0, 0, None),
    ]
