"""Compute word shingle sets, as 64-bit hashes, for a batch of texts."""

from typing import NamedTuple

import numpy as np

from tonewire.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    positions_within_runs,
    run_starts,
)
from tonewire.llm.batches import TextBatch


class ShingleSets(NamedTuple):
    """A batch's sorted, distinct ``shingles``, with per-document membership in CSR format.

    The sorted shingle indices of document ``i`` are ``members[offsets[i]:offsets[i + 1]]``.
    """

    shingles: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: TextBatch, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of ``shingle_size`` words; a shorter text is one shingle.

    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    doc_indices = np.repeat(np.arange(len(n_words)), n_shingles)
    starts = word_offsets[doc_indices] + positions_within_runs(n_shingles)
    words_in_text = n_words[doc_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + offset, mode="clip") * (offset < words_in_text)
        )

    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | shingle_indices)
    pairs = pairs[run_starts(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(n_words) + 1) << 32)
    return ShingleSets(shingles, pairs & 0xFFFFFFFF, offsets)


def _word_hashes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the index of each document's first word."""
    data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # A word's hash is the sum of its 8-byte chunks, each mixed with its distance from the word's end.
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * positions_within_runs(n_chunks)
    remaining = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets]
    chunks = mix64(
        mix64(chunks & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.astype(np.uint64)
    )
    word_hashes = np.add.reduceat(chunks, np.cumsum(n_chunks) - n_chunks)
    return word_hashes, np.searchsorted(starts, texts.offsets)
