"""Tests for SimHash, its Hamming index and benchmark decontamination, using synthetic items."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, prose, generate_words
from tests.rows import create_df
from tonewire.llm import simhash
from tonewire.llm.decontamination import MatchConfig, flag_contaminated


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def collect_matches(result):
    rows = collect_sorted_rows(
        result, "doc_id", "matches.item_id", "matches.similarity"
    )
    return [
        (doc_id, list(zip(item_ids, similarities)))
        for doc_id, item_ids, similarities in rows
    ]


def brute_force_matches(rows, items, threshold):
    """Compare every sliding window of every document against every benchmark item."""

    def get_shingles(text):
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    doc_freq = Counter(
        shingle for _, item in items for shingle in set(get_shingles(item))
    )
    weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / n))
        for shingle, n in doc_freq.items()
    }

    def compute_similarity(text, item):
        item_shingles = set(get_shingles(item))
        doc_shingles = get_shingles(text)
        n_words = len(item.split())
        window_size = n_words + 2 * (n_words // 4) - 4
        overlaps = (
            item_shingles.intersection(doc_shingles[i : i + window_size])
            for i in range(len(doc_shingles))
        )
        return max(sum(map(weights.get, overlap)) for overlap in overlaps) / sum(
            map(weights.get, item_shingles)
        )

    def find_matches(text):
        ranked = sorted(
            (-compute_similarity(text, item), item_id) for item_id, item in items
        )
        return [
            (item_id, -neg_score)
            for neg_score, item_id in ranked
            if -neg_score >= threshold
        ]

    return [(doc_id, find_matches(text)) for doc_id, text in rows]


@pytest.mark.parametrize("most_words", [1, 4, 63])
def test_fingerprint_is_bitwise_majority(spark, most_words):
    rng = random.Random(0)
    sizes = (n % (most_words + 1) for n in range(130))
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)] for size in sizes
    ]

    def bitwise_majority(hashes):
        votes = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
        return to_signed_int64(
            sum((2 * count > len(hashes)) << bit for bit, count in enumerate(votes))
        )

    hashes_df = create_df(spark, "n int, hashes array<bigint>", enumerate(windows))
    expected = list(enumerate(map(bitwise_majority, windows)))
    assert (
        collect_sorted_rows(simhash.with_fingerprint(hashes_df, most_words)) == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10, 31])
def test_fingerprints_within_hamming_radius_share_index_key(spark, radius):
    rng, pairs = random.Random(0), []
    for _ in range(3_000):
        bits = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        pairs.append((to_signed_int64(bits), to_signed_int64(bits ^ flip_mask)))
    index_keys = simhash.index_keys(F.col("a"), F.lit(63), radius)
    same_size_keys, other_size_keys = (
        simhash.block_keys(F.col("b"), F.lit(n), radius) for n in (63, 62)
    )
    result = create_df(spark, "a bigint, b bigint", pairs).select(
        F.size(index_keys).alias("n_keys"),
        F.arrays_overlap(index_keys, same_size_keys).alias("meets"),
        F.arrays_overlap(index_keys, other_size_keys).alias("meets_other_size"),
    )
    assert set(collect_sorted_rows(result)) == {
        (simhash.index_key_count(radius), True, False)
    }


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(max_index_rows=1_000)])
def test_detects_exact_copies_at_every_length_and_offset(spark, matching):
    lengths = [3, *range(8, 100, 3), 400]
    items = [(length, prose(f"item {length}", length)) for length in lengths]
    cases = [(length, offset) for length in lengths for offset in range(18)]
    rows = [
        (n, f"{prose(n, offset)} {dict(items)[length]} {prose(-n, n % 3 * 20)}")
        for n, (length, offset) in enumerate(cases)
    ]
    clean_rows = [(-n, prose(f"clean {n}", 300)) for n in range(1, 100)]
    result = flag_contaminated(
        create_documents_df(spark, rows + clean_rows),
        create_benchmark_df(spark, items),
        matching,
    )
    actual = collect_sorted_rows(
        result.filter("contaminated").select("doc_id", F.inline("matches"))
    )
    assert [row[:3] for row in actual] == [
        (n, length, 1.0) for n, (length, _) in enumerate(cases)
    ]
    assert all(abs(row[3] - cases[row[0]][1]) <= row[1] // 4 for row in actual)


def test_detects_most_copies_with_single_word_edit(spark):
    rng = random.Random(0)
    items = [(n, prose(n, rng.randrange(30, 60))) for n in range(200)]
    rows = []
    for n, text in items:
        edited, position = text.split(), rng.randrange(30)
        edited[position : position + (n % 3 > 0)] = ["edit"] * (n % 3 < 2)
        rows.append(
            (n, f"{prose(-n, 20 + n % 11)} {' '.join(edited)} {prose(n + 0.5, 20)}")
        )
    result = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert result.filter("contaminated").count() >= 0.9 * len(rows)


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_matches_brute_force_on_consecutive_word_edits(spark, threshold):
    # The benchmark items and their edited copies are synthetic.
    rng, rows = random.Random(0), []
    items = [
        (n, f"{prose('instruction', n % 2 * 12)} {prose(n, 25 + 2 * n)}")
        for n in range(40)
    ]
    for _, text in items:
        for n_added, n_removed in [
            (3, 3),
            (4, 4),
            (5, 5),
            (3, 0),
            (4, 0),
            (5, 0),
            (0, 4),
        ]:
            edited, n = text.split(), len(rows)
            position = len(edited) // 2 + rng.randint(-6, 2)
            edited[position : position + n_removed] = generate_words(
                f"edit {n}", n_added
            )
            prefix = generate_words(f"before {n}", n % 170)
            suffix = generate_words(f"after {n}", n % 3 * 20)
            rows.append((n, " ".join(prefix + edited + suffix)))
    config = MatchConfig(threshold=threshold)
    actual = collect_matches(
        flag_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, items), config
        )
    )
    expected = brute_force_matches(rows, items, threshold)
    n_actual, n_expected = (
        sum(bool(matches) for _, matches in results) for results in (actual, expected)
    )
    assert n_actual == n_expected > len(rows) / 2
    assert actual == expected


def test_item_fragments_count_together_only_within_one_window(spark):
    item = generate_words("item", 40)
    cases = [(gap, offset) for gap in (20, 21, 23, 24) for offset in range(61)]
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, offset),
                    *item[:20],
                    *generate_words("gap", gap),
                    *item[20:],
                ]
            ),
        )
        for n, (gap, offset) in enumerate(cases)
    ]
    result = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, " ".join(item))]),
    )
    actual = collect_sorted_rows(result.select("doc_id", F.inline("matches")))
    # Shingles (of 36) in a 60-word window, by gap. A gap of 24 leaves 28, below the threshold.
    shingles_by_gap = {20: 32, 21: 31, 23: 29}
    assert actual == [
        (n, 1, shingles_by_gap[gap] / 36, offset)
        for n, (gap, offset) in enumerate(cases)
        if gap < 24
    ]


def test_shingles_are_idf_weighted(spark):
    instruction = prose("instruction", 44)
    items = [(n, f"{instruction} {prose(n, 10)}") for n in range(3)]
    rows = [
        (0, f"{instruction} {prose(0, 9)}"),
        (1, f"{instruction} {prose('other', 10)}"),
    ]
    config = MatchConfig(threshold=0.75)
    result = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), config
    )
    common_idf = math.log(1 + 3 / 3)
    unique_idf = math.log(1 + 3 / 1)
    similarity = pytest.approx(
        1 - unique_idf / (40 * common_idf + 10 * unique_idf), abs=1e-3
    )
    assert collect_matches(result) == [(0, [(0, similarity)]), (1, [])]


def test_handles_edge_cases_and_ties(spark):
    item = prose("item", 30)
    boundary_words = generate_words("tie", 54)
    question = prose("question", 13)
    answer = prose("answer", 12)
    items = [
        (2, item),
        (2, item),
        (1, item),
        (3, None),
        (4, "?!"),
        (None, prose("nameless", 20)),
    ]
    items += [(5, f"{question}\n{answer}"), (6, " ".join(boundary_words))]
    items += [(n, f"{prose('instruction', 15)}\n{prose(n, 15)}") for n in (7, 8)]
    expected = [
        (None, None, []),
        (None, prose("nameless", 20), [(None, 1.0)]),
        (1, "", []),
        (2, "?!", []),
        (3, item.upper().replace(" ", ",\n "), [(1, 1.0), (2, 1.0)]),
        (3, item.upper().replace(" ", ",\n "), [(1, 1.0), (2, 1.0)]),
        (4, answer, []),
        (4, question, [(5, 1.0)]),
        (5, f"{prose('long', 60_000)} {item}", [(1, 1.0), (2, 1.0)]),
        (6, " ".join(reversed(item.split())), []),
        (7, " ".join(boundary_words[:44]), [(6, 0.8)]),
        (8, " ".join(boundary_words[:43]), []),
        (9, prose("instruction", 15), []),
    ]
    docs = corpora.with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    )
    result = flag_contaminated(
        docs, corpora.with_clashing_columns(create_benchmark_df(spark, items))
    )
    assert collect_matches(result) == [row[::2] for row in expected]
    corpora.assert_keeps_other_columns(result, "matches")


def test_handles_empty_inputs(spark):
    rows = [(1, prose(1, 30))]
    result = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    )
    assert collect_sorted_values(result, "contaminated") == [False]
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()
