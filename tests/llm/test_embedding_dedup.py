"""Tests for rotation codes and near-duplicate vector search, checked against all-pairs cosines."""

import math

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm import corpora
from tests.rows import create_df
from tonewire.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from tonewire.llm.rotation_codes import (
    RandomRotation,
    estimate_cosines,
    standard_errors,
)


def create_embeddings_df(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = corpora.connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(row.sum()), roots[n], roots[n] == n) for n, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("dimensions", [5, 64])
@pytest.mark.parametrize("cosine", [0.2, 0.95])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    basis_vector = np.eye(dimensions)[:1]
    pair = np.vstack(
        [
            basis_vector,
            random_vectors_at_cosine(np.random.default_rng(0), basis_vector, cosine),
        ]
    )
    encodings = [RandomRotation(dimensions, seed).encode(pair) for seed in range(600)]
    errors = np.array(
        [estimate_cosines(codes, dimensions)[0, 1] - cosine for codes in encodings]
    )
    std_errors = np.array(
        [standard_errors(codes, dimensions, cosine)[0] for codes in encodings]
    )
    assert abs(errors.mean()) < 4 * errors.std() / math.sqrt(len(errors))
    assert (
        0.8 < (errors / std_errors).std() < 1.1 and (abs(errors) < 4 * std_errors).all()
    )


def test_codes_prune_nearly_all_unrelated_pairs():
    codes = RandomRotation(64, 0).encode(
        normalize_vectors(np.random.default_rng(0).normal(size=(1_000, 64)))
    )
    upper_bounds = (
        estimate_cosines(codes, 64) + 4 * standard_errors(codes, 64, 0.95)[:, None]
    )
    assert np.triu(upper_bounds >= 0.95, 1).sum() < 10


def test_matches_brute_force_on_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(200, 24)))
    dense_cluster = random_vectors_at_cosine(
        rng, centroids[[0] * 150], rng.uniform(0.96, 1, (150, 1))
    )
    chain = [centroids[1:2]]
    while len(chain) < 12:
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = rng.permutation(
        np.vstack([centroids, 3 * dense_cluster, centroids[[2] * 40], *chain])
    )
    config = CosineSearchConfig(recall=1 - 1e-7, confidence=5, cell_size=16)
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())), config
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(vectors)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(3_000, 64)))
    cosines = np.where(np.arange(3_000) < 2_000, 0.95 + 1e-9, 0.95 - 1e-9)[:, None]
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(rng, base_vectors, cosines)]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, enumerate(vectors.tolist()))
        )
    )
    match_counts = [row[1] for row in actual]
    assert sum(match_counts[:2_000]) >= 0.995 * 2_000
    assert max(match_counts) == 1 and sum(match_counts[2_000:3_000]) == 0


def test_handles_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 0.0]), (None, None)]
    rows += [
        (20, [1e-300, 0.0]),
        (21, [1e300, 0.0]),
        *[(22, [4.0, 3.0])] * 2,
        (22, None),
    ]
    rows += [(23, [-1.0, 0.0]), (24, [1.0, 0.0, 0.0]), (25, [2.0]), (26, [5.0])]
    embeddings_df = corpora.with_clashing_columns(create_embeddings_df(spark, rows))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df, CosineSearchConfig(threshold=0.8))
    ) == [
        (None, 0, None, False),
        *((n, 0, n, True) for n in range(14)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
        *[(23, 0, 23, True), (24, 0, 24, True), (25, 1, 25, True), (26, 1, 25, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(create_embeddings_df(spark, []))
        )
        == []
    )
