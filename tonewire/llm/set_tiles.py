"""Co-locate sets that share a signature without enumerating candidate pairs.

Sets are partitioned into blocks of bounded size, with similar sets assigned to the same blocks. Two
blocks with a common signature form a *tile* containing only the relevant sets, and a task computes
all of a tile's intersections in one matrix product. For ``n`` sets sharing a signature, this
shuffles about ``n * n / 512`` sets across many tasks, versus ``n * n`` for explicit pairs.

A *posting* is a row with a ``signature``, a set's ``id`` and ``n_shingles``, ``largest_partner``
(the size of the largest set for which this can be the first common signature), and a ``cluster``
of sets that do not need to be compared with each other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm.arrays import flatten_lists, run_starts
from tonewire.llm.frames import salted_join
from tonewire.sources.storage import Scratch

# Target number of sets per block, reduced as needed to stay within the shingle budget.
_BLOCK_SETS = 512
_BLOCK_SHINGLES = 1 << 19
_COLUMNS_AT_ONCE = 2048


def tile_members(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (``tile``, ``id``) rows so any two similar sets in different clusters share a tile."""
    cross_cluster_postings = scratch.store(
        salted_join(
            postings, _find_cross_cluster_signatures(postings), "signature", "id"
        )
    )
    block_postings = scratch.store(
        cross_cluster_postings.join(_assign_blocks(cross_cluster_postings), "id")
    )

    # Members of a signature's largest cluster only probe blocks containing other clusters, so a
    # huge group of near-duplicates is never paired with itself, even in intermediate join output.
    is_outside_largest = F.col("cluster") != F.col("largest_cluster")
    block_summaries = block_postings.groupBy(
        F.struct("signature", is_outside_largest.alias("is_outside")).alias("key"),
        F.col("block").alias("other_block"),
    ).agg(
        F.min("n_shingles").alias("least_size"),
        F.max("largest_partner").alias("greatest_reach"),
        F.array(F.min("cluster"), F.max("cluster")).alias("clusters"),
    )
    probe_flags = F.when(is_outside_largest, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probes = block_postings.withColumn("is_outside", F.explode(probe_flags))
    probes = probes.withColumn("key", F.struct("signature", "is_outside"))
    candidates = salted_join(probes, block_summaries, "key", "id").filter(
        (F.col("largest_partner") >= F.col("least_size"))
        & (F.col("greatest_reach") >= F.col("n_shingles"))
        & (F.col("clusters") != F.array("cluster", "cluster"))
    )
    tile = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    return candidates.select(tile.alias("tile"), "id").distinct()


def intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    members = flatten_lists(sets)
    order = np.argsort(members)
    set_indices = np.repeat(
        np.arange(len(sets)), pc.list_value_length(sets).to_numpy()
    )[order]
    frequencies = np.diff(run_starts(members[order]), append=len(members))
    set_indices = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, len(frequencies) - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _find_cross_cluster_signatures(postings: DataFrame) -> DataFrame:
    """Return the signatures that can link different clusters, with their ``n_sets``."""
    cluster_stats = postings.groupBy("signature", "cluster").agg(
        F.count("*").alias("n_sets"),
        F.min("n_shingles").alias("n_shingles"),
        F.max("largest_partner").alias("largest_partner"),
    )
    is_cross_cluster = (F.count("*") > 1) & (
        F.max("largest_partner") >= F.min("n_shingles")
    )
    signature_stats = cluster_stats.groupBy("signature").agg(
        F.sum("n_sets").alias("n_sets"),
        F.max(F.struct("n_sets", "cluster"))["cluster"].alias("largest_cluster"),
        is_cross_cluster.alias("is_contested"),
    )
    return signature_stats.filter("is_contested").drop("is_contested")


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each set a ``block`` based on its size class and its most frequent signature."""
    top_signature = F.max(F.struct("n_sets", "signature"))["signature"]
    size_bound = F.pow(2, F.ceil(F.log2(F.max("n_shingles"))))
    blocking_keys = postings.groupBy("id").agg(
        F.struct(top_signature.alias("signature"), size_bound.alias("size")).alias(
            "home"
        )
    )
    blocks_per_set = F.greatest(
        F.lit(1 / _BLOCK_SETS), F.col("home.size") / _BLOCK_SHINGLES
    )
    block_counts = blocking_keys.groupBy("home").agg(
        F.ceil(F.count("*") * blocks_per_set).alias("n_blocks")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), "n_blocks"))
    return salted_join(blocking_keys, block_counts, "home", "id").select(
        "id", block.alias("block")
    )
