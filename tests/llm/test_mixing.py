"""Test raking (iterative proportional fitting) to multiple targets against a NumPy reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, prose
from tests.rows import create_df
from tonewire.llm.mixing import mix_to_targets, with_tokens_and_topic


def create_token_counts_df(spark, rows):
    return create_df(
        spark,
        "doc_id bigint, source string, lang string, topic int, n_tokens int",
        rows,
    )


def sum_tokens_by(df, column, weight):
    return dict(
        collect_sorted_rows(df.groupBy(column).agg(F.sum(F.col("n_tokens") * weight)))
    )


def test_probabilities_and_sample_match_all_target_marginals(spark):
    rng = random.Random(0)
    rows = []
    tokens = np.zeros((3, 2, 2))
    for n in range(30_000):
        source = rng.choices(range(3), [6, 3, 1])[0]
        lang = int(rng.random() < 0.2 + 0.2 * source)
        topic = int(rng.random() < 0.3)
        rows.append(
            (n, "abc"[source], ["en", "fr"][lang], topic, rng.randrange(50 + 90 * lang))
        )
        tokens[source, lang, topic] += rows[-1][-1]
    targets = {"source": {"a": 2, "b": 2, "c": 1, "absent": 9}, "lang": 0, "topic": 0.5}
    mixed_df = mix_to_targets(
        create_token_counts_df(spark, rows), targets, share=0.25, tolerance=1e-4
    )

    weights = [np.array([2, 2, 1]), np.ones(2), np.sqrt(tokens.sum(axis=(0, 1)))]
    target_marginals = [0.25 * tokens.sum() * w / w.sum() for w in weights]
    raked = tokens.copy()
    for axis in [0, 1, 2] * 50:
        view = np.moveaxis(raked, axis, -1)
        view *= target_marginals[axis] / view.sum(axis=(0, 1))
    actual = collect_sorted_rows(mixed_df.select(*targets, "probability").distinct())
    assert [row[-1] for row in actual] == pytest.approx(
        (raked / tokens).ravel(), rel=1e-3
    )
    for column, marginal in zip(targets, target_marginals):
        sampled_tokens = sum_tokens_by(mixed_df, column, F.col("sampled").cast("int"))
        assert list(sampled_tokens.values()) == pytest.approx(marginal, rel=0.06)
    assert "Python" not in corpora.get_physical_plan(mixed_df)


def test_handles_edge_cases_and_source_smaller_than_target(spark):
    rows = [(n, "large", None, None, 10) for n in [*range(96), 0, 0, None, None]]
    rows += [
        (200, None, "en", 0, 100),
        (201, "unwanted", "en", 0, 900),
        (202, "void", "", 0, None),
    ]
    df = corpora.with_clashing_columns(create_token_counts_df(spark, rows))
    mixed_df = mix_to_targets(df, {"source": {"large": 1, None: 1, "void": 1}})
    assert collect_sorted_rows(mixed_df.select("source", "probability").distinct()) == [
        *[(None, 1.0), ("large", 0.5), ("unwanted", 0.0), ("void", 0.0)]
    ]
    sampling_decisions = set(collect_sorted_rows(mixed_df, "doc_id", "sampled"))
    assert (
        len(sampling_decisions) == 100
        and {(200, True), (201, False), (202, False)} < sampling_decisions
    )
    assert mixed_df.count() == len(rows)
    corpora.assert_keeps_other_columns(mixed_df, "probability")


@pytest.mark.parametrize(
    ("max_epochs", "copies", "tokens"),
    [(1, {1}, 1_000), (2, {2}, 2_000), (4, {2, 3}, 2_500)],
)
def test_small_source_is_upsampled_toward_target(spark, max_epochs, copies, tokens):
    rows = [(n, "large" if n % 10 else "small", "en", 0, 1) for n in range(10_000)]
    mixed_df = mix_to_targets(
        create_token_counts_df(spark, rows), {"source": 0}, max_epochs=max_epochs
    )
    sampled_tokens = sum_tokens_by(mixed_df, "source", F.col("n_copies"))
    assert sampled_tokens == pytest.approx({"large": 2_500, "small": tokens}, rel=0.04)
    assert set(collect_sorted_rows(mixed_df, "source", "n_copies", "sampled")) == {
        *[("large", 0, False), ("large", 1, True)],
        *[("small", count, True) for count in copies],
    }


def test_token_counts_and_topics_use_full_text(spark):
    texts = [
        None,
        " \n",
        "a\tb  c",
        prose(0, 60_000),
        " ".join(reversed(prose(0, 60_000).split())),
    ]
    annotated_df = with_tokens_and_topic(
        create_documents_df(spark, enumerate(texts)), n_topics=1_000
    )
    _, n_tokens, topics = zip(
        *collect_sorted_rows(annotated_df, "doc_id", "n_tokens", "topic")
    )
    assert n_tokens == (0, 0, 3, 60_000, 60_000)
    assert topics[:3] == (None,) * 3 and 0 <= topics[3] == topics[4] < 1_000


def test_empty_input_returns_no_rows(spark):
    assert mix_to_targets(
        create_token_counts_df(spark, []), {"source": 0, "lang": {"en": 1}}
    ).isEmpty()
