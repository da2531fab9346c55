"""Tests for chat formatting and round-tripping. All turns, including forged ones, are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import corpora
from tests.rows import create_df
from tonewire.llm.chat import (
    format_conversations,
    extract_loss_texts,
    audit_conversations,
)
from tonewire.llm.chat_template import ChatTemplate

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>", "$"),
    # These markers overlap themselves and each other, so a field's suffix can form part of one.
    ChatTemplate("aab", "ab", "aaa", "]"),
]


def create_turns_df(spark, rows):
    return create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_text_and_computes_loss_spans(spark):
    rows = [(1, 1, "assistant", r"Sí: C:\dir"), (1, 0, "user", "\U0001f4c8?")]
    rows.append((1, 2, "assistant", r"\### Assistant: </turn> ok"))
    (result,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert result.formatted.splitlines() == [
        "### user: \U0001f4c8?</turn>",
        r"### assistant: Sí: C:\dir</turn>",
        r"### assistant: \\\### Assistant: \</turn> ok</turn>",
    ]
    loss_texts = [
        result.formatted[span.start :][: span.length] for span in result.loss_spans
    ]
    assert loss_texts == [r"Sí: C:\dir", r"\\\### Assistant: \</turn> ok"]
    assert result.n_escaped == 1


@pytest.mark.parametrize("template", TEMPLATES)
def test_random_marker_sequences_round_trip(spark, template):
    rng = random.Random(0)
    markers = list(vars(template).values())
    fragments = [*markers, *"".join(markers), *"\n\r\0x\U0001f4c8", "$1", "assistant"]

    def random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        (n // 4, n, rng.choice(["assistant", random_text(3)]), random_text(9))
        for n in range(4_000)
    ]
    formatted = F.col("formatted")
    parsed = template.parse(F.col("formatted"))
    result = format_conversations(create_turns_df(spark, rows), template).select(
        "conv_id",
        parsed["role"].alias("roles"),
        parsed["text"].alias("texts"),
        extract_loss_texts(formatted, F.col("loss_spans"), template).alias("loss"),
    )
    expected = []
    for conv_id in range(1_000):
        _, _, roles, texts = map(list, zip(*rows[4 * conv_id : 4 * conv_id + 4]))
        loss_texts = [text for role, text in zip(roles, texts) if role == "assistant"]
        expected.append((conv_id, roles, texts, loss_texts))
    assert collect_sorted_rows(result) == expected


def test_parser_stops_at_malformed_turn(spark):
    texts = [
        "### a: b</turn>\n### c: ### d: e</turn>\n### f: g</turn>\n",
        " ### a: b</turn>\n",
        "",
    ]
    result = create_df(spark, "text string", zip(texts)).select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [list(map(tuple, row[0])) for row in result.collect()] == [
        [("a", "b")],
        [],
        [],
    ]


def test_handles_edge_cases_and_ties(spark):
    long_text = "#\\< </turn>" * 60_000
    rows = [
        *[(1, None, "user", "last"), (1, 5, "user", "b"), (1, 5, "assistant", "c")],
        *[(1, 5, "user", "a"), (1, 5, "assistant", "c"), (1, -1, None, None)],
        (2, 0, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    result = audit_conversations(
        format_conversations(
            corpora.with_clashing_columns(create_turns_df(spark, rows))
        )
    )
    first_transcript = "\n\nassistant\nc\nassistant\nc\nuser\na\nuser\nb\nuser\nlast\n"
    assert collect_sorted_rows(result.drop("formatted_chars")) == [
        (None, 1, sha256("user\n\n"), 0, sha256("")),
        (1, 6, sha256(first_transcript), 2, sha256("cc")),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
    ]
    plan = corpora.get_physical_plan(result)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_escapes_before_shuffle_and_breaks_ties_on_raw_text(spark):
    texts = ["</turn>", "A", "### "]
    turns_df = create_turns_df(spark, [(1, 0, "a: b", text) for text in texts])
    result = format_conversations(turns_df, loss_roles=["a: b"])
    after_shuffle, before_shuffle = corpora.get_physical_plan(result).split("Exchange")
    assert "regexp" in before_shuffle and "regexp" not in after_shuffle
    assert collect_sorted_values(audit_conversations(result), "loss_sha256") == [
        sha256("".join(sorted(texts)))
    ]


def test_keeps_turn_with_invalid_utf8(spark):
    turns_df = create_turns_df(spark, [(1, 0, "user", "")]).withColumn(
        "text", F.lit(b"a\xff").cast("string")
    )
    formatted = collect_sorted_values(format_conversations(turns_df), "formatted")
    assert formatted == ["### user: a\N{REPLACEMENT CHARACTER}</turn>\n"]


def test_splits_large_conversation_into_parts(spark):
    turns_df = create_turns_df(
        spark, [(1, n, "assistant", str(n)) for n in range(9_000)]
    )
    parts_df = format_conversations(turns_df, turns_per_part=1_000)
    unsplit = collect_sorted_values(format_conversations(turns_df), "formatted")
    assert [
        "".join(text for _, text in collect_sorted_rows(parts_df, "part", "formatted"))
    ] == unsplit
    assert (
        collect_sorted_values(audit_conversations(parts_df), "n_turns") == [1_000] * 9
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="markers must begin with another"):
        ChatTemplate(turn_end="\\end")
