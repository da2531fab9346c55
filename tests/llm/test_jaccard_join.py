"""Test the Jaccard join against a brute-force reference, and prefix signatures in isolation."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, prose, generate_words
from tonewire.llm import jaccard_join, prefix_signatures, set_tiles
from tonewire.llm.jaccard_join import (
    JaccardConfig,
    find_similar_groups,
    find_similar_pairs,
)

THRESHOLDS = st.fractions(Fraction(1, 5), 1, max_denominator=10)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(rows, config):
    sets = {doc_id: shingles(text, config.shingle_words) for doc_id, text in rows}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return sets, {
        pair: score for pair, score in scores.items() if score >= config.ratio
    }


def generate_near_duplicate_chains(count):
    """Generate small-vocabulary texts by editing earlier ones, so similar pairs form chains."""
    rng = random.Random(0)
    vocabulary = generate_words(0, 12)
    texts = [rng.choices(vocabulary, k=size) for size in (1, 4, 9, 17, 33, 66, 130)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        inserted = rng.choices(vocabulary, k=rng.randrange(3))
        words[position : position + rng.randrange(2)] = inserted
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), count), map(" ".join, texts)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.integers(1, 150), THRESHOLDS)
def test_similar_sets_share_a_signature_after_pruning(rng, n_common, threshold):
    tokens = [rng.getrandbits(63) for _ in range(int(n_common / threshold))]
    sizes = dict(zip(tokens, sorted(rng.choices([1, 2, 3], [1, 3, 9], k=len(tokens)))))
    # Worst case: tokens unique to one set come first in the token order.
    set_by_token = {
        token: rng.randrange(2) for token in tokens[: len(tokens) - n_common]
    }
    small, large = sorted(
        ([t for t in tokens if set_by_token.get(t, n) == n] for n in (0, 1)), key=len
    )

    def get_unpruned_signatures(members):
        signatures = prefix_signatures.generate_signatures(
            members, [sizes[t] for t in members], 0, threshold
        )
        return {
            signature
            for signature, n_missing in signatures
            if n_missing <= len(members) - n_common
        }

    assert get_unpruned_signatures(small) & get_unpruned_signatures(large)


def test_single_frequent_token_is_not_a_signature():
    def get_signatures(tokens, size):
        signatures = prefix_signatures.generate_signatures(
            tokens, [size] * len(tokens), 0, Fraction(4, 5)
        )
        return {signature for signature, _ in signatures}

    rng = random.Random(0)
    left, right = ([7, *(rng.getrandbits(63) for _ in range(999))] for _ in range(2))
    assert get_signatures(left, 1) & get_signatures(right, 1)
    assert not get_signatures(left, 2) & get_signatures(right, 2)
    assert len(get_signatures(left, 3)) < 3 * len(left)


@pytest.mark.parametrize(
    "similarity",
    [
        JaccardConfig(3, 0.9),
        JaccardConfig(5, 0.8, 2, 9_000),
        JaccardConfig(1, 0.5, rare_count=4),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicate_chains(250)
    sets, edges = brute_force_similar_pairs(rows, similarity)
    expected = corpora.connected_components(sets, edges)
    actual = collect_sorted_rows(
        find_similar_groups(create_documents_df(spark, rows), similarity)
    )
    assert actual == sorted(
        (doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sets
    )


def test_representative_pairs_cover_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "_BLOCK_SETS", 4)
    monkeypatch.setattr(set_tiles, "_COLUMNS_AT_ONCE", 16)
    rows = generate_near_duplicate_chains(250)
    config = JaccardConfig(3, 0.8, rare_count=4)
    sets, edges = brute_force_similar_pairs(rows, config)
    representatives = {
        a: min(b for b in sets if b == a or sets[a] and sets[b] == sets[a])
        for a in sets
    }
    actual = find_similar_pairs(create_documents_df(spark, rows), config)
    assert collect_sorted_rows(actual.members) == sorted(representatives.items())
    expected_pairs = [
        (a, b, float(j))
        for (a, b), j in edges.items()
        if (a, b) == (representatives[a], representatives[b])
    ]
    assert (
        collect_sorted_rows(actual.pairs) == sorted(expected_pairs)
        and len(expected_pairs) > 200
    )


def test_handles_edge_cases_and_threshold_ties(spark):
    twelve_words = generate_words("tie", 12)
    long_text = generate_words("long", 60_000)
    expected = [
        (None, prose("tie", 12), None),
        (1, None, 1),
        (2, "", 2),
        (3, " \t\n\v\f\r", 3),
        (4, "Two words", 4),
        (5, "two\r\n\vWORDS ", 4),
        (6, "two\N{NO-BREAK SPACE}words", 6),
        (7, "É", 7),
        (8, "é", 8),
        (9, "é\0", 9),
        (10, " ".join(twelve_words), 10),
        (
            11,
            " ".join(twelve_words[:-1]),
            10,
        ),  # 9 of 10 shingles meets the inclusive threshold
        (11, " ".join(twelve_words[:-1]), 10),
        (12, " ".join(twelve_words[:-2]), 12),
        (13, " ".join(long_text), 13),
        (14, " ".join(long_text[:58_000]), 13),
        (15, " ".join(long_text[:50_000] + generate_words("end", 10_000)), 15),
        (16, "again " * 9_000, 16),
    ]
    df = corpora.with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    )
    actual = collect_sorted_rows(find_similar_groups(df, JaccardConfig(3, 0.9)))
    assert [row[::2] for row in actual] == [row[::2] for row in expected]
    assert [row[1] for row in actual] == [len(shingles(row[1], 3)) for row in expected]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of sets in each tile created by a join."""
    sizes = []

    def spy_tile_members(*args):
        members_df = set_tiles.tile_members(*args)
        sizes.extend(collect_sorted_values(members_df.groupBy("tile").count(), "count"))
        return members_df

    monkeypatch.setattr(jaccard_join, "tile_members", spy_tile_members)
    return sizes


def test_large_cluster_without_pivot_is_compared_in_bounded_tiles(
    spark, tile_sizes, monkeypatch
):
    monkeypatch.setattr(set_tiles, "_BLOCK_SETS", 100)
    rng, rows = random.Random(0), []
    for n in range(600):
        words = generate_words("crowd", 100)
        for position in rng.sample(range(5, 95, 6), 2):
            words[position] = f"visitor{n}"
        rows.append((n, " ".join(words)))
    sets, edges = brute_force_similar_pairs(rows, JaccardConfig())
    actual = collect_sorted_rows(
        find_similar_groups(create_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert (
        actual == sorted(corpora.connected_components(sets, edges).items())
        and len(edges) > 1_000
    )
    assert max(tile_sizes) < 250 and sum(tile_sizes) < 20 * len(rows)


def test_large_cluster_with_pivot_is_deduplicated_without_tiles(spark, tile_sizes):
    near_duplicates = [
        (n, f"{prose('crowd', 200)} visitor{n}") for n in range(10, 1_010)
    ]
    other_rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, None), (None, prose(1, 50))]
    df = corpora.with_clashing_columns(
        create_documents_df(spark, near_duplicates + other_rows)
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(df)
    assert collect_sorted_values(deduplicated_df, "doc_id") == [None, 1, 2, 10]
    assert tile_sizes == []
    corpora.assert_keeps_other_columns(deduplicated_df)


def test_rows_with_same_id_are_kept_or_dropped_together(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in "abc")
    expected = [(None, None), (None, text_a), (1, text_a), (1, text_c), (3, "")]
    rows = [
        *expected,
        *expected[:-1],
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (4, text_c),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, rows).withColumn("id", F.lit(2))
    )
    actual = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert set(actual) == set(expected) and len(actual) == len(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_similar_groups(create_documents_df(spark, []))) == []
    )
