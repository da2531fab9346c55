"""Compute corpus-wide counts of each batch's tokens, which are 64-bit hashes.

Each batch sends its distinct tokens and local counts to shards partitioned by the tokens' high
bits. The shards sum the counts and respond with one byte per token, in request order. For a large
corpus, intermediate nodes perform partial aggregation, so even a token present in every batch
reaches any one node at most ``_FAN_OUT`` times.

Shards identify tokens by their low 32 bits, so about one in 5,000 collides and shares a count with
another. Counts are therefore never underestimated, and equal tokens always get the same count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonewire.llm.arrays import flatten_lists, collect_lists_by_key
from tonewire.llm.batches import DocumentBatches, TextBatch
from tonewire.llm.butterfly import ButterflyNetwork

# Cap the fan-out so that each of a batch's requests still contains dozens of tokens.
_FAN_OUT = 1 << 14
_ANSWERS = "batch int, node int, magnitudes array<tinyint>"


def count_tokens(
    batches: DocumentBatches, tokenize: Callable[[TextBatch], np.ndarray]
) -> DataFrame:
    """Return corpus-wide counts of the ``tokenize`` output per ``batch``; see :func:`magnitudes`."""
    network = ButterflyNetwork.over(batches.count, _FAN_OUT)

    def request_counts(texts: TextBatch) -> pa.Table:
        return _build_requests(
            network, 0, texts.batch, *np.unique(tokenize(texts), return_counts=True)
        )

    return _resolve_count_requests(
        batches.map(request_counts, _request_schema(network, 0)), network, 0
    )


def magnitudes(responses: pa.Table) -> np.ndarray:
    """Return the log2 counts of a batch's distinct tokens, in ascending token order.

    Values are rounded up: 0 for one occurrence, 1 for two, 2 for three or four.
    """
    return flatten_lists(responses.sort_by("node")["magnitudes"])


def _resolve_count_requests(
    questions: DataFrame, network: ButterflyNetwork, level: int
) -> DataFrame:
    """Respond directly at the shard level; otherwise forward requests and relay the responses."""
    grouped = questions.groupBy("node")
    next_level = level + 1
    if next_level == network.levels:
        return grouped.applyInArrow(
            lambda requests: _build_responses(requests, None), _ANSWERS
        )

    def forward(requests: pa.Table) -> pa.Table:
        tokens, _, counts = _sum_token_counts(requests)
        return _build_requests(
            network, next_level, requests["node"][0].as_py(), tokens, counts
        )

    responses = _resolve_count_requests(
        grouped.applyInArrow(forward, _request_schema(network, next_level)),
        network,
        next_level,
    )
    return grouped.cogroup(responses.groupBy("batch")).applyInArrow(
        _build_responses, _ANSWERS
    )


def _request_schema(network: ButterflyNetwork, level: int) -> str:
    token_type = "int" if level + 1 == network.levels else "bigint"
    return f"node int, tokens array<{token_type}>, counts array<int>, batch int"


def _build_requests(
    network: ButterflyNetwork,
    level: int,
    sender: int,
    tokens: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    requests = collect_lists_by_key(
        "node",
        network.next_nodes(sender, level, tokens),
        tokens=tokens.astype(np.int32 if level + 1 == network.levels else np.int64),
        counts=counts.clip(max=np.iinfo(np.int32).max).astype(np.int32),
    )
    return requests.append_column("batch", [np.full(len(requests), sender, np.int32)])


def _sum_token_counts(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each requested token's index into them, and their total counts."""
    requested = flatten_lists(questions["tokens"])
    tokens, inverse = np.unique(
        requested.view(f"u{requested.itemsize}"), return_inverse=True
    )
    return (
        tokens,
        inverse,
        np.bincount(inverse, weights=flatten_lists(questions["counts"])),
    )


def _build_responses(questions: pa.Table, heard: pa.Table | None) -> pa.Table:
    _, inverse, counts = _sum_token_counts(questions)
    log_counts = (
        np.ceil(np.log2(counts)).astype(np.int8) if heard is None else magnitudes(heard)
    )
    offsets = questions["tokens"].combine_chunks().offsets.to_numpy()
    log_count_lists = pa.ListArray.from_arrays(
        offsets - offsets[0], log_counts[inverse]
    )
    return questions.select(["batch", "node"]).append_column(
        "magnitudes", log_count_lists
    )
