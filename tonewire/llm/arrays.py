"""NumPy and Arrow helpers for the work inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each place in ``data``, the eight bytes from there as an integer; zeros past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... starting anew for each of the runs with the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def collect_lists_by_key(
    name: str, sorted_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """One row per distinct key, with that key's values of each column as a list."""
    starts = run_starts(sorted_keys)
    offsets = np.append(starts, len(sorted_keys)).astype(np.int32)
    lists = {
        column: pa.ListArray.from_arrays(offsets, each)
        for column, each in columns.items()
    }
    return pa.table({name: sorted_keys[starts].astype(np.int32), **lists})


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The values of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def find_component_roots(is_link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, the first row of its connected component."""
    roots = np.arange(len(is_link))
    for root in np.flatnonzero(is_link.any(axis=1)):
        reached = [root] if roots[root] == root else []
        while len(reached):
            reached = np.flatnonzero(is_link[reached].any(axis=0) & (roots != root))
            roots[reached] = root
    return roots
