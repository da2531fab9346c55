"""Fuzz tests comparing both JSON decoders with Python's json module on corrupted synthetic data."""

import json
import random

from tests.comparison import collect_sorted_rows
from tests.rows import feed_response_body, create_df, item, news
from tonewire.operators.feed import decode_polls
from tonewire.operators.messages import prepare_classifier_input, decode_news

JSON_FRAGMENTS = [
    *'{}[]",:\\-.e0 \t\n\0',
    "",
    "null",
    "true",
    "\\u00e9",
    '"x":1,',
    "[]",
    "1,",
]
ITEM_TYPES = {"id": int, "datetime": int, "headline": str, "source": str}


def generate_corrupted_json(text, count):
    rng = random.Random(0)
    for _ in range(count):
        corrupted = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(corrupted) + 1)
            end = start + rng.choice([0, 0, 1, 1, 3, 9])
            corrupted = corrupted[:start] + rng.choice(JSON_FRAGMENTS) + corrupted[end:]
        yield corrupted


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def parse_leading_object(text, **options):
    try:
        fields, _ = json.JSONDecoder(**options).raw_decode(text.lstrip(" \t\n"))
    except ValueError:
        return None
    return fields if isinstance(fields, dict) else None


def json_text(value):
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items())
            + "}"
        )
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def classifier_row(text):
    fields = parse_leading_object(
        text, parse_int=RawJsonNumber, parse_float=RawJsonNumber
    )
    if fields is None or fields.get("headline") in (None, ""):
        return None
    headline, source = (
        value if value is None or isinstance(value, str) else json_text(value)
        for value in map(fields.get, ("headline", "source"))
    )
    timestamp = parse_leading_object(text).get("timestamp")
    return headline, timestamp if type(timestamp) is int else None, source


def expected_rejection_reason(text):
    if (fields := parse_leading_object(text)) is None:
        return "not_object"
    if fields.get("headline") in (None, ""):
        return "no_headline"
    return None if type(fields.get("timestamp")) is int else "bad_timestamp"


def expected_poll_summary(text):
    try:
        elements = json.loads(text)
    except ValueError:
        elements = None
    if not isinstance(elements, list):
        return False, 0, 0
    valid_count = sum(
        isinstance(element, dict)
        and all(
            type(element.get(name)) is field_type
            for name, field_type in ITEM_TYPES.items()
        )
        for element in elements
    )
    return True, len(elements), len(elements) - valid_count


def test_rejection_reasons_match_python_on_corrupted_messages(spark):
    texts = set(generate_corrupted_json(news("Up", 17, "W").decode(), 20_000))
    decoded_df = decode_news(
        create_df(spark, "value binary", [(text.encode(),) for text in texts])
    )
    actual = {
        value.decode(): reason
        for value, reason in collect_sorted_rows(decoded_df, "value", "reason")
    }
    assert [
        (text, actual[text])
        for text in texts
        if actual[text] != expected_rejection_reason(text)
    ] == []


def test_classifier_input_matches_python_on_corrupted_messages(spark):
    numeric_json = '{"headline":0.000150,"timestamp":7,"source":[2.50]}'
    originals = [news("Up", 17, "W").decode(), numeric_json]
    texts = sorted(
        {
            text
            for original in originals
            for text in generate_corrupted_json(original, 20_000)
        }
    )
    messages_df = create_df(
        spark, "n int, value binary", enumerate(map(str.encode, texts))
    )
    actual = collect_sorted_rows(
        prepare_classifier_input(messages_df), "n", "text", "ingested_at", "source"
    )
    expected = [(n, *row) for n, row in enumerate(map(classifier_row, texts)) if row]
    assert [(texts[row[0]], row) for row in set(actual) ^ set(expected)] == []


def test_poll_summaries_match_python_on_corrupted_responses(spark):
    texts = set(
        generate_corrupted_json(
            feed_response_body(
                item(1, "Up", datetime=5, tags=[1]), item(2, "", datetime=6)
            ),
            20_000,
        )
    )
    decoded_df = decode_polls(create_df(spark, "body string", zip(texts)))
    summaries_df = decoded_df.selectExpr(
        "body", "outcome <> 'not_array'", "n_items", "bad_items"
    )
    actual = {row[0]: row[1:] for row in collect_sorted_rows(summaries_df)}
    assert [
        (text, actual[text])
        for text in texts
        if actual[text] != expected_poll_summary(text)
    ] == []
