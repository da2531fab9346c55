"""Build each document's shingle set and prefix signatures using corpus-wide shingle counts."""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tonewire.llm.batches import DocumentBatches, TextBatch
from tonewire.llm.prefix_signatures import (
    combination_sizes,
    max_missing_tokens,
    generate_signatures,
)
from tonewire.llm.shingles import build_shingle_sets
from tonewire.llm.token_counts import count_tokens, magnitudes

_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "postings": pa.list_(
            pa.struct({"signature": pa.int64(), "lacking": pa.int32()})
        ),
    }
)


def profile_sets(
    batches: DocumentBatches, shingle_size: int, threshold: Fraction, rare_count: int
) -> DataFrame:
    """Return a profile with ``doc_id`` and ``n_shingles`` for every row.

    Rows that could match another document also get their ``shingles``, a ``digest`` of them, and
    one posting per signature. Most documents have too many unique shingles to be candidates.
    """

    def extract_shingles(batch: TextBatch) -> np.ndarray:
        sets = build_shingle_sets(batch, shingle_size)
        return sets.shingles[sets.members]

    def build_candidate_fields(
        shingles: np.ndarray, log_frequencies: np.ndarray
    ) -> dict:
        n_unique = len(shingles) - int(np.count_nonzero(log_frequencies))
        if n_unique > max_missing_tokens(len(shingles), threshold):
            return {}
        order = np.argsort(log_frequencies, kind="stable")[n_unique:]
        combo_sizes = combination_sizes(log_frequencies[order], rare_count).tolist()
        return {
            "digest": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
            "shingles": shingles,
            "postings": list(
                generate_signatures(
                    shingles[order].tolist(), combo_sizes, n_unique, threshold
                )
            ),
        }

    def profile_batch(batch: TextBatch, counts: pa.Table) -> pa.Table:
        sets = build_shingle_sets(batch, shingle_size)
        shingles = sets.shingles[sets.members].view(np.int64)
        log_frequencies = magnitudes(counts)[sets.members]
        rows = []
        for doc_id, (start, end) in zip(
            batch.doc_ids.to_pylist(), pairwise(sets.offsets.tolist())
        ):
            row = {"doc_id": doc_id, "n_shingles": end - start}
            if doc_id is not None and end > start:
                row |= build_candidate_fields(
                    shingles[start:end], log_frequencies[start:end]
                )
            rows.append(row)
        return pa.Table.from_pylist(rows, _PROFILES_SCHEMA)

    counts = count_tokens(batches, extract_shingles)
    return batches.map_with(
        counts, profile_batch, from_arrow_schema(_PROFILES_SCHEMA).toDDL()
    )
