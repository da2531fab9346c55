"""Butterfly routing of lists from batches to shards over multiple shuffle stages.

A single all-to-all shuffle between millions of batches and shards would leave one element per list.
Instead, each node has a bounded fan-out, and each level resolves one digit of the target shard ID.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class ButterflyNetwork(NamedTuple):
    """A network of ``base ** levels`` nodes with a fan-out of ``base`` at each level."""

    base: int
    levels: int

    @classmethod
    def over(cls, n_nodes: int, fan_out: int) -> ButterflyNetwork:
        """Build the shallowest network of at least ``n_nodes`` within the ``fan_out`` limit."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        levels = max(1, math.ceil(math.log(n_nodes, fan_out)))
        return cls(math.ceil(n_nodes ** (1 / levels)), levels)

    def next_nodes(self, node: int, level: int, hashes: np.ndarray) -> np.ndarray:
        """Return the next hop from ``node`` per 64-bit hash. Sorted hashes give sorted hops."""
        shards = ((hashes >> 32) * np.uint64(self.base**self.levels) >> 32).astype(
            np.int32
        )
        stride = self.base ** (self.levels - 1 - level)
        return (
            node + (shards // stride % self.base - node // stride % self.base) * stride
        )
