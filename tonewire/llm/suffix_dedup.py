"""Exact substring deduplication across documents, using a distributed suffix array.

1. Partition the texts into batches and count their anchors across the corpus. This prunes the
   suffixes that cannot be part of any repeat (:mod:`tonewire.llm.suffix_sample`).
2. Sort each batch's remaining suffixes and shuffle them as front-coded runs.
3. Merge the runs with loser trees (:mod:`tonewire.llm.suffix_runs`). A merge node sends to at most
   ``fan_out`` others, so runs stay long at any scale and a larger corpus uses more levels.
4. The last level holds the sharded suffix array and LCP array. Scan them for repeats and send the
   matches back to the batches, which remove them.

Hashes are only used to prune and route suffixes. Every removal is verified by a byte comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonewire.llm.arrays import flatten_lists, collect_lists_by_key, run_starts
from tonewire.llm.batches import BATCH_BYTES, DocumentBatches, TextBatch
from tonewire.llm.butterfly import ButterflyNetwork
from tonewire.llm.suffix_runs import encode_runs, merge_runs
from tonewire.llm.suffix_sample import SuffixSampler
from tonewire.llm.token_counts import count_tokens, magnitudes

_RUNS_SCHEMA = "node int, run binary"
_REPEATS_SCHEMA = "batch int, tickets array<int>, behind array<int>, ahead array<int>"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    batch_bytes: int = BATCH_BYTES,
    fan_out: int = 256,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a lower id.

    Reads ``doc_id`` and ``text`` (as UTF-8) and ignores other columns. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``removed`` (maximal removed spans, as half-open byte ranges
    ``[start, end)``) and ``kept`` (the remaining bytes; a removal may split a multi-byte character).

    Matches are found in the original input and never span documents. Repeats within one document
    are kept. Null text is treated as empty, and long texts are never truncated. Rows with the same
    id, such as duplicate rows, are not deduplicated against each other. Null ids sort last. Empty
    input returns no rows. The keyword-only arguments affect work distribution, never the result.
    """
    sampler = SuffixSampler(min_bytes, crowd)
    batches = DocumentBatches(documents, batch_bytes)
    sorter = _MergeSort(sampler, ButterflyNetwork.over(batches.count, fan_out))

    anchor_counts = count_tokens(batches, lambda texts: sampler.anchors(texts.data)[1])
    runs = batches.map_with(anchor_counts, sorter.first_runs, _RUNS_SCHEMA)
    for level in range(1, sorter.route.levels):
        runs = runs.groupBy("node").applyInArrow(sorter.merger(level), _RUNS_SCHEMA)
    repeats = runs.groupBy("node").applyInArrow(
        lambda table: _find_repeats(sampler, table), _REPEATS_SCHEMA
    )
    counts_and_repeats = anchor_counts.unionByName(repeats, allowMissingColumns=True)
    return batches.map_with(
        counts_and_repeats, partial(_remove_repeats, sampler), _CLEANED_SCHEMA
    )


@dataclass(frozen=True)
class _MergeSort:
    """Routes sorted suffix runs to their shards, merging and repartitioning them at each level."""

    sample: SuffixSampler
    route: ButterflyNetwork

    def first_runs(self, texts: TextBatch, anchor_counts: pa.Table) -> pa.Table:
        chunks = self.sample.sort(texts, magnitudes(anchor_counts))
        runs = [self._split(chunk.records, texts.batch, 0) for chunk in chunks]
        return pa.concat_tables(runs or [_runs_to_table([], [])])

    def merger(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_split(table: pa.Table) -> pa.Table:
            records, _ = merge_runs(table["run"].to_pylist(), self.sample.dtype)
            return self._split(records, table["node"][0].as_py(), level)

        return merge_and_split

    def _split(self, records: np.ndarray, node: int, level: int) -> pa.Table:
        target_nodes = self.route.next_nodes(
            node, level, self.sample.meeting_points(records)
        )
        order = np.argsort(target_nodes, kind="stable")
        starts = run_starts(target_nodes[order])
        return _runs_to_table(
            target_nodes[order[starts]], encode_runs(records[order], starts)
        )


def _runs_to_table(nodes: np.ndarray | list[int], runs: list[bytes]) -> pa.Table:
    return pa.table(
        {"node": pa.array(nodes, pa.int32()), "run": pa.array(runs, pa.binary())}
    )


def _find_repeats(sample: SuffixSampler, runs: pa.Table) -> pa.Table:
    """Merge one suffix array shard and return the suffixes inside repeats, grouped by batch."""
    records, lcps = merge_runs(runs["run"].to_pylist(), sample.dtype)
    bytes_before, bytes_after = sample.repeats(records, lcps)
    matches = np.flatnonzero(bytes_after)
    matches = matches[np.argsort(records["batch"][matches])]
    record_ids = records["ticket"][matches]
    return collect_lists_by_key(
        "batch",
        records["batch"][matches],
        tickets=record_ids,
        behind=bytes_before[matches],
        ahead=bytes_after[matches],
    )


def _remove_repeats(
    sample: SuffixSampler, texts: TextBatch, findings: pa.Table
) -> pa.Table:
    removal_mask = _build_removal_mask(sample, texts, findings)
    removed_spans, cleaned_texts = [], []
    for start, end in pairwise(texts.offsets.tolist()):
        doc_mask = removal_mask[start:end]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        removed_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        cleaned_texts.append(texts.data[start:end][~doc_mask].tobytes())
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.table(
        {
            "doc_id": texts.doc_ids,
            "n_bytes": np.diff(texts.offsets),
            "removed": pa.array(removed_spans, pa.list_(span_type)),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )


def _build_removal_mask(
    sample: SuffixSampler, texts: TextBatch, findings: pa.Table
) -> np.ndarray:
    """Return a mask of repeated bytes, re-sorting the batch to map record ids back to positions."""
    record_ids, match_before, match_after = (
        flatten_lists(findings[name]) for name in ("tickets", "behind", "ahead")
    )
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    for chunk in sample.sort(texts, magnitudes(findings)):
        records = chunk.records
        record_idx = chunk.record_of_place
        match_idx = record_ids - records["ticket"][0]
        in_chunk = (match_idx >= 0) & (match_idx < len(records))
        before, after = np.zeros((2, len(records)), np.int32)
        before[match_idx[in_chunk]], after[match_idx[in_chunk]] = (
            match_before[in_chunk],
            match_after[in_chunk],
        )
        before = np.where(
            chunk.is_later_copy, records["n_before"][record_idx], before[record_idx]
        )
        after = np.where(
            chunk.is_later_copy, records["n_suffix"][record_idx], after[record_idx]
        )
        np.add.at(coverage_deltas, chunk.places - before, np.int32(1))
        np.add.at(coverage_deltas, chunk.places + after, np.int32(-1))
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
