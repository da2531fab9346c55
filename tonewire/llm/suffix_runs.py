"""Front-code sorted suffix runs for the shuffle and merge them with a loser tree.

Each suffix is a record in a NumPy structured array. The fixed-width ``suffix`` field is the sort
key, and the remaining fields are payload.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

_LCP_DTYPE = np.dtype("<u2")
_EXHAUSTED = (-1, b"")


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix in lexicographic order."""
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable"
    )


def compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each matrix row with the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def encode_runs(records: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Front-code and compress the sorted runs that begin at ``starts``.

    Each suffix is stored as its LCP with the previous suffix, plus its remaining bytes.
    """
    suffixes = records["suffix"]
    lcps = compute_lcp_array(suffixes).astype(_LCP_DTYPE)
    lcps[starts] = 0
    tail_mask = np.arange(suffixes.shape[1]) >= lcps[:, None]
    columns = [lcps, *(records[name] for name in _payload_fields(records.dtype))]
    compressor = zstandard.ZstdCompressor(level=1)
    runs = []
    for start, end in pairwise([*starts.tolist(), len(records)]):
        parts = [
            np.array(end - start, "<u4"),
            *(column[start:end] for column in columns),
        ]
        parts.append(suffixes[start:end][tail_mask[start:end]])
        runs.append(compressor.compress(b"".join(part.tobytes() for part in parts)))
    return runs


def merge_runs(runs: Sequence[bytes], dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode and merge ``runs``, returning the sorted records and their LCP array."""
    (width,) = dtype["suffix"].shape
    layout = {
        "lcp": _LCP_DTYPE,
        **{name: dtype[name] for name in _payload_fields(dtype)},
    }
    columns = {name: [] for name in layout}
    decompressor = zstandard.ZstdDecompressor()
    readers = []
    for run in map(decompressor.decompress, runs):
        n_records = int.from_bytes(run[:4], "little")
        offset = 4
        for name, field_dtype in layout.items():
            columns[name].append(np.frombuffer(run, field_dtype, n_records, offset))
            offset += n_records * field_dtype.itemsize
        readers.append(
            _decode_front_coded(columns["lcp"][-1].tolist(), run[offset:], width)
        )

    source_runs, lcps, suffixes = loser_tree_merge(readers, width)
    records = np.empty(len(source_runs), dtype)
    records["suffix"] = np.frombuffer(suffixes, np.uint8).reshape(-1, width)
    output_indices = np.argsort(source_runs, kind="stable")
    for name in _payload_fields(dtype):
        records[name][output_indices] = np.concatenate(columns[name])
    return records, np.array(lcps)


def loser_tree_merge(
    runs: Sequence[Iterator[tuple[int, bytes]]], width: int
) -> tuple[list[int], list[int], bytearray]:
    """Merge sorted (LCP, string) runs into source run indices, LCPs and concatenated strings.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner
    (Ng and Kakehi, 2008). Along the path of the last emitted string, these LCPs are all relative to
    that string, as is the LCP of the next string in its run. The string with the longer LCP is
    smaller, with no byte comparison needed. Ties are resolved by comparing the bytes after the LCP.
    """
    n_runs = len(runs)
    heads = [b""] * n_runs
    # Empty nodes hold a sentinel that always wins, so the first string to reach one is stored there.
    losers = [None] * n_runs
    loser_lcps = [width + 1] * n_runs
    source_runs, lcps, merged = [], [], bytearray()
    pending_runs = list(range(n_runs))
    while pending_runs:
        run = pending_runs.pop()
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = run + n_runs
        while node := node >> 1:
            stored_lcp = loser_lcps[node]
            if stored_lcp < lcp:
                continue
            if stored_lcp > lcp:
                run, lcp, losers[node], loser_lcps[node] = (
                    losers[node],
                    stored_lcp,
                    run,
                    lcp,
                )
                if run is None:
                    break
            elif 0 <= lcp < width:
                stored_run = losers[node]
                key = heads[run][lcp]
                stored_key = heads[stored_run][lcp]
                if key == stored_key:
                    key = int.from_bytes(heads[run][lcp + 1 :])
                    stored_key = int.from_bytes(heads[stored_run][lcp + 1 :])
                    loser_lcps[node] = (
                        width - ((key ^ stored_key).bit_length() + 7) // 8
                    )
                if stored_key < key:
                    run, losers[node] = stored_run, run
        if run is not None and lcp >= 0:
            source_runs.append(run)
            lcps.append(lcp)
            merged += heads[run]
            pending_runs.append(run)
    return source_runs, lcps, merged


def _decode_front_coded(
    lcps: list[int], tails: bytes, width: int
) -> Iterator[tuple[int, bytes]]:
    suffix, end = b"", 0
    for lcp in lcps:
        start, end = end, end + width - lcp
        suffix = suffix[:lcp] + tails[start:end]
        yield lcp, suffix


def _payload_fields(dtype: np.dtype) -> list[str]:
    return [name for name in dtype.names if name != "suffix"]
