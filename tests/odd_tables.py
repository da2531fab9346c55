"""A small edge-case dataset: nulls, ties, boundary values, malformed input and skewed keys.

All text, including the malformed input, is synthetic.
"""

import random

from tests.brute_force import bucket
from tests.rows import timestamp_at, feed_response_body, item, epoch_ms_at, news

STOP_WORDS = ("and", "of", "the")
HOUR = 3_600

TEXTS = [
    "Profit rose and the outlook is strong",
    "LOSS widened, loss of the year",
    "  Board meets\ton Monday\n",
    'He said "growth" \\ <b>growth</b>',
    "Café profit 利润 \U0001f4c8 \N{KELVIN SIGN}elvin İstanbul",
    "Won't Q3-2024 snake_case a b",
    "the and of",
    "!!",
    " ",
    "growth loss",
    "profit " * 9_000 + "loss",
]

_KEYWORDS_BY_LABEL = {
    "neutral": ["board", "meets", "monday", "report", "annual"],
    "positive": ["profit", "rose", "growth", "strong", "record"],
    "negative": ["loss", "fell", "widened", "weak", "layoffs"],
}


def generate_training_examples(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate class-imbalanced ``(text, label)`` pairs, each mostly using its label's keywords."""
    rng = random.Random(seed)
    vocabulary = [
        *STOP_WORDS,
        *(word for words in _KEYWORDS_BY_LABEL.values() for word in words),
    ]
    return [
        (
            " ".join(
                rng.choices(_KEYWORDS_BY_LABEL[label], k=2)
                + rng.choices(vocabulary, k=4)
            ),
            label,
        )
        for label in rng.choices(list(_KEYWORDS_BY_LABEL), weights=[6, 3, 1], k=count)
    ]


_CSV_FILES = {
    1: [
        "\ufeffSentence,Sentiment",
        '"Profit rose, he said ""twice""",positive',
        "back\\slash \\,neutral",
        "0071,neutral,surplus,fields",
        "   ,neutral",
        "",
        ",negative",
        '"",negative',
        "no label",
        "empty label,",
        'quoted empty label,""',
        '"unclosed, quote,positive',
        'unclosed label,"negative',
        "a stray label,Positive",
        "\U0001f4c8\U0001f4c8\U0001f4c8\U0001f4c8\U0001f4c8,positive",
        f'"{"loss, " * 5_000}",negative',
    ],
    2: ["Sentence,Sentiment"],
    3: ["sentence;sentiment", *["Board meets again,neutral"] * 60],
    5: ["Sentence,Sentiment", *map(",".join, generate_training_examples(150, seed=1))],
}
TRAINING_CSV = [
    (4, 7, "a file without its first line,neutral"),
    *(
        (file_id, line_no, line)
        for file_id, lines in _CSV_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ),
]

_SENTENCES = [
    *((text, "neutral") for text in TEXTS),
    *(("profit fell", label) for label in (None, "", "mixed", "Positive", "neutral ")),
    (None, "positive"),
    (None, None),
    ("", "negative"),
    *[("Board meets again", "neutral")] * 70,
    *generate_training_examples(150, seed=2),
]
LABELLED_SENTENCES = [(3 * index - 20, *row) for index, row in enumerate(_SENTENCES)]

DOCUMENTS = list(enumerate([None, "", *TEXTS, *TEXTS[:4], *[f"{'x' * 40} profit"] * 8]))

_BIG_ID = 2**53 + 1
_POLLS = [
    (
        1,
        timestamp_at(0),
        200,
        feed_response_body(
            item(1), item(2, ""), item(1, "a second version in one body")
        ),
    ),
    (
        1,
        timestamp_at(60),
        500,
        feed_response_body(
            item(_BIG_ID, TEXTS[3]), item(_BIG_ID - 1, TEXTS[4], url="x")
        ),
    ),
    (
        2,
        timestamp_at(60),
        200,
        feed_response_body(
            item(_BIG_ID, "polled at the same time"), item(3, source="s" * 51)
        ),
    ),
    (1, timestamp_at(120), None, None),
    (
        1,
        timestamp_at(180),
        200,
        feed_response_body(item(4, "lost with its neighbour"), None),
    ),
    (
        1,
        timestamp_at(240),
        200,
        feed_response_body(
            item("5"), item(6.0), item(7, 7), item(8, source=None), {"id": 9}
        ),
    ),
    (
        1,
        timestamp_at(300),
        200,
        feed_response_body(
            item(10), 5, "text", [item(11)], feed_response_body(item(12))[1:-1]
        ),
    ),
    (2, timestamp_at(360), 200, " [ ] "),
    (3, timestamp_at(420), 200, "null"),
    (3, timestamp_at(480), 200, ""),
    (3, timestamp_at(540), 200, feed_response_body(item(13))[:-9]),
    (3, timestamp_at(600), 502, "<html>Bad gateway</html>"),
    (3, timestamp_at(660), 200, feed_response_body(item(14))[1:-1]),
    (3, timestamp_at(720), 200, feed_response_body(item(15)) + " and more"),
    (
        3,
        timestamp_at(780),
        200,
        feed_response_body(item(16)) + "," + feed_response_body(item(17)),
    ),
    (
        1,
        timestamp_at(840),
        200,
        feed_response_body(item(4, "Loss widened", datetime=0), item(-1, datetime=-61)),
    ),
    *(
        (
            2,
            timestamp_at(900 + 60 * n),
            200,
            feed_response_body(item(1, f"Growth, version {n}")),
        )
        for n in range(10)
    ),
    (
        2,
        timestamp_at(-HOUR),
        200,
        feed_response_body(item(1, "landed last but polled first")),
    ),
]
FEED_POLLS = [(poll_id, *poll) for poll_id, poll in enumerate(_POLLS)]

_MESSAGE_VALUES = [
    *map(news, TEXTS),
    None,
    b"",
    b"null",
    b"17",
    b"{}",
    b"[" + news("in an array") + b"]",
    news("cut off")[:-4],
    news("not UTF-8: ?").replace(b"?", b"\xff"),
    news("single quotes").replace(b'"', b"'"),
    news("a capital").replace(b"headline", b"Headline"),
    b" \n" + news("padded") + b" and trailing text",
    news("a real \ufffd"),
    b'{"headline": "alone"}',
    b'{"extra": {"headline": 1}, "timestamp": 5, "headline": "no source"}',
    *(news(headline) for headline in (None, "", 5, True)),
    *(news("a bad time", timestamp) for timestamp in (None, "17", 1.5, 17.0, 2**63)),
    *(
        news("an odd time", timestamp)
        for timestamp in (0, -1, 1_741_651_200, epoch_ms_at(400 * HOUR))
    ),
    *(
        news("an odd source", epoch_ms_at(0), source)
        for source in (None, "", 7, "s" * 51)
    ),
    news("fifty code points", epoch_ms_at(0), "\U0001f4c8" * 50),
]
_TIMESTAMPED_VALUES = [
    (timestamp_at(7), news("Profit resent")),
    (timestamp_at(7 + HOUR), news("Profit resent")),
    (timestamp_at(7 + 2 * HOUR), news("Profit resent")),
    (timestamp_at(7.000001 + 3 * HOUR), news("Profit resent")),
    (timestamp_at(60), news("exactly a minute late", epoch_ms_at(0))),
    (timestamp_at(60 + HOUR), news("just in time", epoch_ms_at(59.999))),
    (timestamp_at(60.000001 + HOUR), news("just too late", epoch_ms_at(59.999))),
    (timestamp_at(2 * HOUR), news("Loss as a model is saved")),
]
_BOUNDARY_OFFSETS = [0, 1, 4_095, 4_096, 4_098, 2**32 - 1, 2**32, 2**60]
NEWS_TOPIC = [
    *(
        (0, 100 + n + n // 7, timestamp_at(n), value)
        for n, value in enumerate(_MESSAGE_VALUES)
    ),
    *(
        (1, offset, *message)
        for offset, message in zip(_BOUNDARY_OFFSETS, _TIMESTAMPED_VALUES, strict=True)
    ),
    *(
        (
            2 + n % 2,
            n // 2,
            timestamp_at(30),
            news(TEXTS[0], epoch_ms_at(5), "synthetic"),
        )
        for n in range(30)
    ),
]

SENTIMENT_RESULTS = [
    *((text, "neutral", 0.5, epoch_ms_at(0), "Wire") for text in TEXTS[:7]),
    *(
        (text, "negative", 0.6665, epoch_ms_at(HOUR * n), "wire ")
        for n, text in enumerate(TEXTS)
    ),
    ("", "unknown", 0.0, epoch_ms_at(20 * HOUR), ""),
    ("A stray sentiment", "Positive", 1.0, epoch_ms_at(20 * HOUR - 59 * 60), "Wire"),
    ("An hour too early", "positive", 0.0005, epoch_ms_at(19 * HOUR), "Wire"),
    *(
        ("Loss long ago", "negative", 0.9995, epoch_ms, "Wire")
        for epoch_ms in (-60_001, -1, 0, 59_999)
    ),
    *[(TEXTS[0], "positive", 0.7, epoch_ms_at(5), "synthetic")] * 55,
    *(
        (f"Growth {n % 9}", "positive", n / 100, epoch_ms_at(90 * (n % 4)), "Busy")
        for n in range(70)
    ),
]

_LABELS = ["neutral", "positive", "negative"]
SAVED_MODELS = [
    (1, timestamp_at(-9 * HOUR), [*_LABELS, "mixed"], [0.0] * 4),
    (
        2,
        timestamp_at(-8 * HOUR),
        ["a label of more than twenty characters", "neutral"],
        [0.0] * 2,
    ),
    (9, timestamp_at(10), ["negative", "positive"], [0.1, 0.1]),
    (4, timestamp_at(2 * HOUR), _LABELS[::-1], [-0.5, 0.0, 0.5]),
    (5, timestamp_at(2 * HOUR), _LABELS, [0.25, 0.25, -0.5]),
]
MODEL_WEIGHTS = [
    (9, bucket("profit"), 1.0, [-1.0, 1.0]),
    (4, bucket("loss"), 2.0, [1.0, -0.5, -0.5]),
    (5, bucket("profit"), 1.5, [-0.25, 0.75, -0.5]),
    (5, bucket("rose"), 1.5, [-0.25, 0.75, -0.5]),
    (5, bucket("growth"), 2.0, [-0.5, 1.0, -0.5]),
    (5, bucket("loss"), 2.0, [-0.5, -1.0, 1.5]),
    (5, bucket("board"), 0.0, [9.0, 0.0, 0.0]),
    (5, bucket("the"), 1.0, [0.0, 0.0, 9.0]),
]

_SCORED = [
    (5, "Profit", epoch_ms_at(0), "Wire", "positive", 1.0, [0.1, 0.7, 0.2]),
    (5, "Profit", epoch_ms_at(1), "Wire ", "neutral", 1.9, [0.1, 0.7, 0.2]),
    (5, TEXTS[4], epoch_ms_at(2), None, "neutral", -0.5, [1.0, 0.0, 0.0]),
    (5, TEXTS[-1], -1, "\U0001f4c8" * 50, "negative", -1.0, [0.3, 0.3, 0.4]),
    (5, "", None, "Wire", "positive", 3.0, [1e-300, 2e-300, 1.0]),
    (5, "Too few probabilities", epoch_ms_at(3), "s" * 51, "positive", 1e30, [0.5]),
    (5, "No probabilities", epoch_ms_at(4), "Wire", "negative", 2.0, []),
    (5, "A foreign label", epoch_ms_at(5), "", "mixed", 0.0, [0.5, 0.25, 0.25]),
    (1, "Unlabelled", epoch_ms_at(6), "Wire", None, 3.0, [0.1, 0.1, 0.1, 0.7]),
    (2, "A long label", epoch_ms_at(7), "Wire", "neutral", 0.0, [0.6, 0.4]),
    (77, "An unlisted model", epoch_ms_at(8), "Wire", "neutral", 0.0, [0.6, 0.4]),
    *[(1, "Board meets", epoch_ms_at(9), "Wire", "neutral", 0.0, [0.4, 0.2, 0.2, 0.2])]
    * 8,
]
SCORED_ROWS = [(row_id, *row) for row_id, row in enumerate(_SCORED)]

MODEL_TABLES = {
    "saved_models": SAVED_MODELS,
    "model_weights": MODEL_WEIGHTS,
    "stop_words": [(word,) for word in STOP_WORDS],
}
TABLES = {
    **MODEL_TABLES,
    "training_csv": TRAINING_CSV,
    "labelled_sentences": LABELLED_SENTENCES,
    "documents": DOCUMENTS,
    "feed_polls": FEED_POLLS,
    "news_topic": NEWS_TOPIC,
    "sentiment_results": SENTIMENT_RESULTS,
    "scored_rows": SCORED_ROWS,
}
