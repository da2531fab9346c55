"""Scoring and inspection tests that check hand-built models against a pure-Python reference."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.odd_tables import STOP_WORDS, TEXTS
from tests.rows import create_df
from tonewire.functions.murmur import term_bucket
from tonewire.model import SentimentModel
from tonewire.operators import inspection
from tonewire.operators.features import with_term_bucket
from tonewire.operators.scoring import score

UP_DOWN_MODEL = brute_force.build_model_from_word_weights(
    {"up": 0, "down": 0}, {"profit": [1, 0], "loss": [0, 1]}
)


def create_headlines_df(spark, texts):
    return create_df(spark, "n int, headline string", enumerate(texts))


def test_buckets_match_murmur3_for_every_word_length(spark):
    words = ["growth", "loss", *("abcdefghijklm"[:length] for length in range(2, 14))]
    buckets = dict(
        collect_sorted_rows(
            with_term_bucket(create_df(spark, "term string", zip(words)))
        )
    )
    assert buckets == {word: brute_force.bucket(word) for word in words}
    assert (buckets["growth"], buckets["loss"]) == (320, 5_329)


@pytest.mark.parametrize("n_buckets", [7, 10_000, 2**31 - 1])
def test_bucket_expression_matches_hashing_stage(spark, n_buckets):
    terms_df = spark.range(5_000).selectExpr(
        "left(sha2(string(id), 256), 1 + id % 23) AS term"
    )
    buckets_df = with_term_bucket(terms_df, n_buckets).withColumn(
        "own", term_bucket(terms_df.term, n_buckets)
    )
    assert buckets_df.filter("bucket_no = own").count() == 5_000


@pytest.mark.parametrize("n_labels", [1, 2, 4])
def test_scores_match_python_reference(spark, n_labels):
    rng = np.random.default_rng(n_labels)
    model = SentimentModel(
        labels=tuple("abcd"[:n_labels]),
        intercepts=rng.normal(size=n_labels),
        idf=rng.random(16),
        coefficients=rng.normal(size=(n_labels, 16)),
        stop_words=STOP_WORDS,
    )
    scored_rows = collect_sorted_rows(score(create_headlines_df(spark, TEXTS), model))
    assert [row[1] for row in scored_rows] == TEXTS
    for _, text, *prediction in scored_rows:
        assert tuple(prediction) == pytest.approx(brute_force.verdict(model, text))


def test_ties_and_texts_without_terms_predict_first_label(spark):
    scored_df = score(
        create_headlines_df(spark, ["loss and profit", "!!", "", None]), UP_DOWN_MODEL
    )
    assert (
        collect_sorted_rows(scored_df, "sentiment", "confidence") == [("up", 0.5)] * 4
    )


def test_long_text_is_not_truncated(spark):
    text = "profit loss " * 50_000 + "loss"
    (row,) = score(create_headlines_df(spark, [text]), UP_DOWN_MODEL).collect()
    assert (row.sentiment, row.confidence) == (
        "down",
        pytest.approx(1 / (1 + np.exp(-1))),
    )


def test_models_with_different_stop_words_can_be_compared(spark):
    new_model = replace(UP_DOWN_MODEL, stop_words=("loss",))
    changes_df = inspection.count_prediction_changes(
        create_headlines_df(spark, ["loss", "profit"]), UP_DOWN_MODEL, new_model
    )
    assert collect_sorted_rows(changes_df, "old_sentiment", "new_sentiment") == [
        ("down", "up"),
        ("up", "up"),
    ]


def test_model_rejects_mismatched_shapes():
    with pytest.raises(ValueError, match="one intercept per label"):
        replace(UP_DOWN_MODEL, intercepts=np.zeros(3))
    with pytest.raises(ValueError, match="per label and bucket"):
        replace(UP_DOWN_MODEL, idf=np.zeros(5))
