"""Tests that operators which split large groups across tasks match a single-pass computation."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import create_df
from tonewire.bounds import collect_bounded
from tonewire.operators import evaluation, joins, ordering, trends, vocabulary


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_rows_are_numbered_across_partitions(cluster):
    values = random.Random(0).sample(range(-(10**9), 10**9), 2_000)
    df = create_df(cluster, "x bigint", [(value,) for value in values])
    numbered_df = ordering.number_rows(df, [F.desc("x")], "place")
    assert collect_sorted_rows(numbered_df, "place", "x") == list(
        enumerate(sorted(values, reverse=True))
    )


def test_finds_gaps_of_any_size(cluster):
    rng = random.Random(0)
    boundaries = [
        sign * 2**bits for bits in (0, 12, 13, 32, 33, 52, 62) for sign in (1, -1)
    ]
    groups = {
        "scattered": sorted(
            {boundary + rng.randint(-3, 3) for boundary in boundaries * 4}
        ),
        "whole": list(range(4_000, 9_000)),
        "ends": [-(2**63), 2**63 - 1],
        "single": [7],
    }
    rows = [(name, x) for name, positions in groups.items() for x in positions]
    gaps_df = ordering.find_gaps(
        create_df(cluster, "name string, x bigint", rows), ["name"], "x"
    )
    adjacent_pairs = (
        (name, *pair) for name in groups for pair in pairwise(groups[name])
    )
    expected = sorted(
        (name, low, high) for name, low, high in adjacent_pairs if high > low + 1
    )
    assert (
        collect_sorted_rows(
            gaps_df.selectExpr("name", "before.x AS low", "after.x AS high")
        )
        == expected
    )


def test_auc_matches_brute_force_pairwise_comparison(cluster):
    rng = random.Random(0)
    scores = [0.0, 5e-324, 1e-300, 0.5, 0.5 + 1e-16, 0.5 + 1e-9, 0.5001, 1.0]
    scores += [rng.random() for _ in range(8)]
    rows = [(["a"], rng.choice("ab"), [rng.choice(scores)]) for _ in range(300)]
    schema = "class_labels array<string>, true_label string, probability array<double>"
    positives, negatives = (
        [p for _, label, (p,) in rows if label == name] for name in "ab"
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )

    (result,) = evaluation.compute_roc_auc(
        create_df(cluster, schema, rows), []
    ).collect()
    assert (result.members, result.non_members) == (len(positives), len(negatives))
    assert result.auc == pytest.approx(
        u_statistic / (len(positives) * len(negatives)), rel=1e-12
    )


def test_rolling_counts_span_block_boundaries(cluster):
    minutes = random.Random(0).choices(range(-200, 200), k=600)
    rows = [(minute * 60_000, "positive") for minute in minutes]
    results_df = create_df(cluster, "ingested_at bigint, sentiment string", rows)
    rolling_df = trends.compute_rolling_sentiment(results_df, minutes=3)
    expected = [
        (end * 60, sum(0 <= end - m < 3 for m in minutes))
        for end in sorted(set(minutes))
    ]
    assert (
        collect_sorted_rows(rolling_df.select(F.unix_seconds("time"), "n_rows"))
        == expected
    )


@pytest.mark.parametrize("max_common", [1, 10, 1_000])
def test_idf_is_identical_for_broadcast_and_shuffle_joins(cluster, max_common):
    term_stats = [("crowded", 60, 0.0), ("x" * 99, 30, 0.5), ("rare", 2, 3.0)]
    stats_df = create_df(
        cluster, "term string, doc_freq bigint, idf double", term_stats
    )
    expected = [
        (term, idf) for term, doc_freq, idf in term_stats for _ in range(doc_freq)
    ]
    terms_df = create_df(
        cluster, "term string", [("unlisted",), *((term,) for term, _ in expected)]
    )
    assert collect_sorted_rows(
        vocabulary.join_idf(terms_df, stats_df, max_common)
    ) == sorted(expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_lookup_is_identical_for_broadcast_and_salted_joins(
    cluster, max_broadcast_bytes
):
    labels = ["neutral"] * 90 + ["positive", "stray", None]
    weights = {"neutral": 0.5, "positive": 2.0, "unused": 9.0}
    df = create_df(
        cluster, "label string, id int", [(label, n) for n, label in enumerate(labels)]
    )
    lookup_df = create_df(cluster, "label string, weight double", weights.items())
    joined_df = joins.join_lookup_table(df, lookup_df, "label", max_broadcast_bytes)
    assert joined_df.columns == ["label", "id", "weight"]
    assert collect_sorted_rows(joined_df, "id", "weight") == list(
        enumerate(map(weights.get, labels))
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_bounded(spark.range(4), 3, "labels")
