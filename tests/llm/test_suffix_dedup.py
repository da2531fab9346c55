"""Test suffix-array deduplication against a brute-force reference, and run merging in isolation."""

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import create_documents_df, prose, with_clashing_columns
from tonewire.llm import suffix_runs
from tonewire.llm.suffix_dedup import remove_repeated_passages
from tonewire.llm.suffix_sample import SuffixSampler

WIDTH = 5
STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=WIDTH, max_size=WIDTH).map(
    bytes
)
RUNS = st.lists(st.lists(STRINGS, max_size=12).map(sorted), min_size=1, max_size=11)


def lcp_array(strings):
    return [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *strings])]


def brute_force_dedup(rows, length):
    """Return (doc_id, n_bytes, removed span starts, removed span ends, kept bytes) for each row."""

    def sort_key(row):
        return row[0] is None, row[0] or 0

    seen, results = set(), []
    for _, group_rows in groupby(sorted(rows, key=sort_key), sort_key):
        group_substrings = set()
        for doc_id, text in group_rows:
            data = (text or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - length + 1):
                group_substrings.add(substring := data[start : start + length])
                if substring in seen:
                    removal_mask[start : start + length] = b"\1" * length
            boundaries = [
                n
                for n, pair in enumerate(pairwise([0, *removal_mask, 0]))
                if pair[0] != pair[1]
            ]
            kept_bytes = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            results.append(
                (doc_id, len(data), boundaries[::2], boundaries[1::2], kept_bytes)
            )
        seen |= group_substrings
    return sorted(results, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))


def run_suffix_dedup(df, *args, **kwargs):
    result_df = remove_repeated_passages(df, *args, **kwargs)
    return collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
    )


@settings(deadline=None, database=None)
@given(RUNS)
def test_merging_front_coded_runs_returns_sorted_records_and_lcps(runs):
    strings = [string for run in runs for string in run]
    records = np.zeros(len(strings), [("suffix", "u1", (WIDTH,)), ("number", "<i4")])
    records["suffix"] = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, WIDTH)
    records["number"] = range(len(strings))
    starts = np.unique(np.cumsum([0, *map(len, runs)]))[:-1]
    if strings:
        encoded = suffix_runs.encode_runs(records, starts)
        merged, lcps = suffix_runs.merge_runs(encoded, records.dtype)
        assert list(map(bytes, merged["suffix"])) == sorted(strings)
        assert [strings[index] for index in merged["number"]] == sorted(strings)
        assert sorted(merged["number"]) == list(range(len(strings)))
        assert lcps.tolist() == lcp_array(sorted(strings))


def test_loser_tree_does_not_reread_known_prefixes():
    read_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            read_offsets.append(index.start if isinstance(index, slice) else index)
            return super().__getitem__(index)

    rng = random.Random(0)
    prefix = b"forty bytes that all the strings share.."
    runs = [sorted(prefix + rng.randbytes(2) for _ in range(100)) for _ in range(7)]
    readers = [zip(lcp_array(run), map(TrackedBytes, run)) for run in runs]
    _, _, merged = suffix_runs.loser_tree_merge(readers, len(prefix) + 2)
    assert merged == b"".join(sorted(sum(runs, [])))
    # Only the six comparisons that build the tree have no known LCP; each reads two strings twice.
    assert sum(offset < len(prefix) for offset in read_offsets) == 6 * 4


@pytest.mark.parametrize("length", [2, 7, 50])
def test_every_window_has_a_context_independent_anchor(length):
    sampler = SuffixSampler(length, crowd=9)
    data = np.frombuffer(prose(0, 14_000).encode(), np.uint8)
    anchors = dict(zip(*(values.tolist() for values in sampler.anchors(data))))
    for start in [
        *range(32_700, 32_800),
        *range(0, len(data) - length, 211),
        len(data) - length,
    ]:
        (offset,), (value,) = sampler.anchors(data[start : start + length])
        assert anchors[start + offset] == value


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (12, {}),
        (12, {"batch_bytes": 700, "fan_out": 3, "crowd": 4}),
        (3, {"batch_bytes": 4_000}),
    ],
)
def test_small_alphabet_texts_match_brute_force(spark, length, options):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("aab\0é", k=rng.randrange(150)))) for n in range(120)
    ]
    assert run_suffix_dedup(
        create_documents_df(spark, rows), length, **options
    ) == brute_force_dedup(rows, length)


def test_edge_cases_and_frequent_passages_match_brute_force(spark):
    passage = prose("passage", 60)
    long_text = prose("long", 40_000)
    rows = [
        *(
            (n, f"{prose(n, n % 9)} {passage[n % 30 :]} {prose(-n, 9)}")
            for n in range(100, 250)
        ),
        *(
            (n, "a copy that a third of all rows are, word for word")
            for n in range(300, 400)
        ),
        *[
            (-5, long_text),
            (1, long_text[77:] + "new end"),
            (2, None),
            (3, ""),
            (4, "short"),
        ],
        *[(5, "a" * 300_000), (6, "a" * 50), (7, "a" * 49), (8, prose(8, 30) * 3)],
        *[(9, prose(9, 30)), (9, prose(9, 30)), (9, f"{prose(9, 30)} {prose(8, 30)}")],
        *[(None, prose(9, 30)), (None, None), (10, passage[:30]), (11, passage[30:60])],
    ]
    df = with_clashing_columns(create_documents_df(spark, rows))
    assert run_suffix_dedup(df, batch_bytes=64_000, crowd=32) == brute_force_dedup(
        rows, 50
    )


def test_matches_use_original_input_and_require_minimum_length(spark):
    rows = [(1, "abcd"), (2, "abcdef"), (3, "cdef bcd"), (4, "ef b"), (5, "abcdabcd")]
    assert [
        row[-1] for row in run_suffix_dedup(create_documents_df(spark, rows), 4)
    ] == [*(b"abcd", b"ef", b" bcd", b"", b"")]


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(create_documents_df(spark, [])) == []
