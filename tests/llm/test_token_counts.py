"""Test corpus-wide token count lookups with direct and multi-hop routing."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import create_documents_df
from tonewire.llm import token_counts
from tonewire.llm.arrays import mix64
from tonewire.llm.batches import DocumentBatches
from tonewire.llm.butterfly import ButterflyNetwork
from tonewire.llm.token_counts import count_tokens, magnitudes


def test_hash_routes_to_same_shard_from_every_node():
    network = ButterflyNetwork.over(100, fan_out=5)
    hashes = mix64(np.arange(2_000, dtype=np.uint64))
    destinations = set()
    for nodes in range(100):
        for level in range(network.levels):
            nodes = network.next_nodes(nodes, level, hashes)
            assert len(set(nodes)) == 5 ** (level + 1)
        destinations.add(tuple(nodes))
    assert len(destinations) == 1


@pytest.mark.parametrize("fan_out", [3, 1_000])
def test_every_batch_receives_global_counts_for_its_tokens(spark, monkeypatch, fan_out):
    monkeypatch.setattr(token_counts, "_FAN_OUT", fan_out)
    rng = random.Random(0)
    token_ids = [
        [int(rng.paretovariate(0.4)) for _ in range(n % 30)] for n in range(200)
    ]
    df = create_documents_df(
        spark, enumerate(" ".join(map(str, ids)) + " " for ids in token_ids)
    )

    def hash_tokens(texts):
        return mix64(np.array(texts.data.tobytes().split()).astype(np.uint64))

    def build_magnitude_table(texts, responses):
        tokens = np.unique(hash_tokens(texts)).view(np.int64)
        return pa.table({"token": tokens, "magnitude": magnitudes(responses)})

    batches = DocumentBatches(df, batch_bytes=1_000)
    result_df = batches.map_with(
        count_tokens(batches, hash_tokens),
        build_magnitude_table,
        "token long, magnitude byte",
    )
    counts = Counter(
        mix64(np.array(sum(token_ids, []), np.uint64)).view(np.int64).tolist()
    )
    assert set(collect_sorted_rows(result_df)) == {
        (t, math.ceil(math.log2(n))) for t, n in counts.items()
    }
    assert batches.count > 9
