"""Select the suffixes that must be sorted to find every repeated substring of a given length.

A string's *anchor* (minimizer) is its half-length substring with the smallest hash. It depends only
on the string, so equal strings have equal anchors at equal offsets, and adjacent strings usually
share one. It is therefore enough to sort the suffixes, with their preceding bytes, that start at an
anchor occurring at least twice in the corpus. No repeats are missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tonewire.llm.arrays import LOW_BYTE_MASKS, sliding_uint64, mix64, run_starts
from tonewire.llm.batches import TextBatch
from tonewire.llm.suffix_runs import compute_lcp_array, argsort_rows

# Texts are scanned in chunks that fit in the CPU cache; a position in a chunk uses this many bits.
_POSITION_BITS = 16
_CHUNK_BYTES = 1 << (_POSITION_BITS - 1)
_SORT_BATCH_SIZE = 1 << 17
_MAX_ID = np.iinfo(np.int64).max


class SortedSuffixes(NamedTuple):
    """Sorted, deduplicated suffix records and the batch positions that map to each record."""

    records: np.ndarray
    places: np.ndarray
    record_of_place: np.ndarray
    # Whether a document with a lower id in this batch contains the same bytes.
    is_later_copy: np.ndarray


class SuffixSampler:
    """Selects candidate suffixes for finding repeated substrings of ``length`` bytes.

    All suffixes with the same anchor must be co-located in one task. To avoid skew, when an anchor
    occurs more than ``crowd`` times, each substring around it becomes a separate suffix. These only
    need to be co-located with their exact duplicates, of which each sorted run keeps one.
    """

    def __init__(self, length: int, crowd: int) -> None:
        if not 2 <= length <= _CHUNK_BYTES:
            raise ValueError(f"the length must be from 2 to {_CHUNK_BYTES} bytes")
        self.length = length
        self.crowd = crowd
        self.look_back = length // 2
        self.anchor_bytes = length - self.look_back
        self.dtype = np.dtype(
            [
                ("suffix", "u1", (length,)),
                (
                    "before",
                    "u1",
                    (self.look_back,),
                ),  # preceding bytes, in reverse order
                (
                    "n_suffix",
                    "<u2",
                ),  # valid (in-document) byte counts of the two fields above
                ("n_before", "<u2"),
                ("is_anchor", "?"),
                ("doc_id", "<i8"),  # lowest id in the batch containing these bytes
                ("batch", "<i4"),
                ("ticket", "<i4"),  # sequential record id within the batch
            ]
        )

    def anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions and hashes for all substrings of ``data``.

        Substrings that span two texts add a few harmless extra anchors.
        """
        chunk_anchors = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
            chunk = data[start : start + _CHUNK_BYTES + self.length - 1]
            n_windows = len(chunk) - self.anchor_bytes + 1
            minima = (
                _hash_windows(chunk, slice(n_windows), self.anchor_bytes)
                << _POSITION_BITS
            )
            minima |= np.arange(n_windows, dtype=np.uint64)
            span = 1
            while step := min(span, self.look_back + 1 - span):
                minima = np.minimum(minima[:-step], minima[step:])
                span += step
            chunk_anchors.append(
                start + minima[run_starts(minima)].astype(np.uint16).astype(np.int64)
            )
        positions = np.concatenate(chunk_anchors)
        positions = positions[run_starts(positions)]
        return positions, _hash_windows(data, positions, self.anchor_bytes)

    def sort(
        self, texts: TextBatch, log_counts: np.ndarray
    ) -> Iterator[SortedSuffixes]:
        """Yield the batch's candidate suffixes in sorted chunks of bounded size.

        ``log_counts`` holds ``ceil(log2(corpus count))`` for each distinct anchor in the batch.
        """
        anchors, hashes = self.anchors(texts.data)
        anchor_log_counts = log_counts[np.unique(hashes, return_inverse=True)[1]]
        is_hot = anchor_log_counts > np.log2(self.crowd)
        near_hot_anchor = np.zeros(len(texts.data), bool)
        for offset in range(self.look_back + 1):
            near_hot_anchor[np.maximum(anchors[is_hot] - offset, 0)] = True
        repeated = anchors[(anchor_log_counts > 0) & ~is_hot]

        next_record_id = 0
        for is_anchor, positions in (
            (True, repeated),
            (False, np.flatnonzero(near_hot_anchor)),
        ):
            for start in range(0, len(positions), _SORT_BATCH_SIZE):
                chunk = self._sort_part(
                    texts, positions[start : start + _SORT_BATCH_SIZE], is_anchor
                )
                chunk.records["ticket"] = next_record_id + np.arange(len(chunk.records))
                next_record_id += len(chunk.records)
                yield chunk

    def meeting_points(self, records: np.ndarray) -> np.ndarray:
        """Return partition hashes that are equal for all records that must be compared."""
        data = records["suffix"].ravel()
        positions = np.arange(0, len(data), self.length)
        anchor_hash, full_hash = (
            _hash_windows(data, positions, n) for n in (self.anchor_bytes, self.length)
        )
        return mix64(np.where(records["is_anchor"], anchor_hash, full_hash))

    def repeats(
        self, records: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the bytes before and after each sorted suffix's start that repeat an earlier document.

        The substrings starting ``offset`` bytes before two suffixes are equal if the suffixes fall
        in the same LCP interval with ``length - offset`` common bytes, and their preceding
        ``offset`` bytes match.
        """
        n_records = len(records)
        n_before, n_suffix, doc_ids = (
            records[name].astype(np.int64)
            for name in ("n_before", "n_suffix", "doc_id")
        )
        before_order = argsort_rows(records["before"])
        before_lcps = compute_lcp_array(records["before"][before_order])
        before_rank = np.argsort(before_order)
        bytes_before = np.zeros(n_records, np.int32)
        bytes_after = np.zeros(n_records, np.int32)
        for offset in range(self.look_back + 1):
            remaining = self.length - offset
            group_keys = (
                np.cumsum(lcps < remaining) * n_records
                + np.cumsum(before_lcps < offset)[before_rank]
            )
            in_bounds = np.flatnonzero((n_before >= offset) & (n_suffix >= remaining))
            _, group_ids = np.unique(group_keys[in_bounds], return_inverse=True)
            min_doc_ids = np.full(n_records, _MAX_ID)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[in_bounds])
            duplicates = in_bounds[doc_ids[in_bounds] > min_doc_ids[group_ids]]
            bytes_before[duplicates] = offset
            bytes_after[duplicates] = np.maximum(bytes_after[duplicates], remaining)
        return bytes_before, bytes_after

    def _sort_part(
        self, texts: TextBatch, positions: np.ndarray, is_anchor: bool
    ) -> SortedSuffixes:
        doc_indices = texts.owners(positions)
        records = np.zeros(len(positions), self.dtype)
        records["n_suffix"] = np.minimum(
            texts.offsets[doc_indices + 1] - positions, self.length
        )
        records["n_before"] = np.minimum(
            positions - texts.offsets[doc_indices], self.look_back * is_anchor
        )
        padded = np.pad(texts.data, (self.look_back, self.length))
        windows = sliding_window_view(padded, self.look_back + self.length)[positions]
        before, suffix = np.hsplit(windows, [self.look_back])
        for name, values in (("suffix", suffix), ("before", before[:, ::-1])):
            records[name] = values * (
                np.arange(values.shape[1]) < records[f"n_{name}"][:, None]
            )
        records["is_anchor"], records["batch"] = is_anchor, texts.batch
        records["doc_id"] = texts.doc_ids.fill_null(_MAX_ID).to_numpy()[doc_indices]

        # Positions are ordered by document id, so the first of any duplicates has the lowest id.
        content_bytes = self.dtype.fields["doc_id"][1]
        content = records.view(np.uint8).reshape(len(records), -1)[:, :content_bytes]
        order = argsort_rows(content)
        is_first = compute_lcp_array(content[order]) < content_bytes
        distinct = records[order[is_first]]
        record_idx = np.cumsum(is_first) - 1
        is_duplicate = records["doc_id"][order] > distinct["doc_id"][record_idx]
        has_min_length = (records["n_before"] + records["n_suffix"])[
            order
        ] >= self.length
        return SortedSuffixes(
            distinct, positions[order], record_idx, is_duplicate & has_min_length
        )


def _hash_windows(
    data: np.ndarray, positions: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash the ``width``-byte window starting at each of ``positions``."""
    words = sliding_uint64(data)
    hashes = np.uint64(width)
    for offset in range(0, width, 8):
        hashes = mix64(
            hashes
            ^ (words[offset:][positions] & LOW_BYTE_MASKS[min(8, width - offset)])
        )
    return hashes
