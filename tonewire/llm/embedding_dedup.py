"""Deduplicate embeddings by cosine similarity, keeping one vector per connected component.

1. Deduplicate identical vectors, then quantize them (:mod:`tonewire.llm.rotation_codes`).
2. Bucket the codes into the cells of several random-hyperplane LSH tables. Oversized cells are
   split into blocks, and each pair of blocks is a tile of bounded size. There is no training step,
   and cells are never truncated.
3. Within each tile, use the codes to prune pairs whose upper confidence bound is below threshold.
4. Fetch full vectors only for the remaining candidates and compute exact cosines. A tile emits a
   neighbour count and one component edge per vector, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm.arrays import find_component_roots, flatten_lists
from tonewire.llm.components import smallest_reachable
from tonewire.llm.frames import salted_join
from tonewire.llm.rotation_codes import (
    QuantizedVectors,
    RandomRotation,
    estimate_cosines,
    standard_errors,
)
from tonewire.sources.storage import Scratch, materialize

_CODES_SCHEMA = (
    "node bigint, dimensions int, signs binary, factor float, levels binary, step float, "
    "cells array<int>"
)
_CANDIDATES_SCHEMA = "tile string, node bigint, partners binary"
_LINKS_SCHEMA = "node bigint, links bigint, root bigint"


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for finding vectors whose cosine similarity is at least ``threshold``.

    The number of LSH tables is chosen so that a pair exactly at the threshold shares a cell with
    probability ``recall``. A pair is verified exactly unless its estimate is more than
    ``confidence`` standard errors below the threshold. Recall is higher for more similar pairs.
    Cells target ``cell_size`` vectors, and are split into blocks above twice that size.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 4.0
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def planes_and_tables(self, n_vectors: int) -> tuple[int, int]:
        if n_vectors <= self.cell_size:
            return 0, 1
        n_planes = math.ceil(math.log2(n_vectors / self.cell_size))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return n_planes, math.ceil(
            math.log(1 - self.recall) / math.log(1 - collision_prob)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` per ``vec_id``.

    Reads ``vec_id`` and ``embedding``, and ignores other columns. Every match is verified in double
    precision, and the threshold is inclusive. Vectors of different lengths never match. Null, empty
    and zero vectors, and those with a null or non-finite element, match nothing.
    Duplicate ids are reduced to their greatest vector. Null ids collapse into one row that has no
    matches or component and is not kept. Empty input returns no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    rows = embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(F.when(is_valid, F.col("embedding"))).alias("vector")
    )
    with Scratch(embeddings.sparkSession) as scratch:
        digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
        rows = scratch.store(rows.withColumn("digest", digest))
        vectors = scratch.store(
            rows.filter("vector IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        edges = scratch.store(
            _link_similar_vectors(vectors.drop("digest"), config, scratch)
        )
        components = smallest_reachable(edges.selectExpr("node AS a", "root AS b"))
        results_by_digest = (
            vectors.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .select(
                "digest",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "node").alias("component"),
            )
        )
        members = salted_join(
            rows.drop("vector"), results_by_digest, "digest", "vec_id", "left"
        )
        component_id = F.coalesce("component", "vec_id")
        return materialize(
            members.select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (F.isnotnull("vec_id") & (component_id == F.col("vec_id"))).alias(
                    "kept"
                ),
            )
        )


def _link_similar_vectors(
    vectors: DataFrame, config: CosineSearchConfig, scratch: Scratch
) -> DataFrame:
    """Return the match count (``links``) and local component ``root`` per tile and ``node``."""
    encode = partial(_encode, *config.planes_and_tables(vectors.count()), config.seed)
    codes = scratch.store(vectors.mapInArrow(encode, _CODES_SCHEMA))
    tiles = _assign_tiles(codes, 2 * config.cell_size).groupBy("tile")
    candidates = tiles.applyInArrow(
        lambda tile: _find_candidate_pairs(config, tile), _CANDIDATES_SCHEMA
    )
    candidate_tiles = candidates.join(vectors, "node").groupBy("tile")
    return candidate_tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(config.threshold, tile), _LINKS_SCHEMA
    )


def _encode(
    n_planes: int, n_tables: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rotations = {}
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimensions in pc.unique(lengths).to_pylist():
            rows = batch.filter(pc.equal(lengths, dimensions))
            unit_vectors = _matrix(rows["vector"])
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            if dimensions not in rotations:
                rotations[dimensions] = RandomRotation(dimensions, seed)
            codes = rotations[dimensions].encode(unit_vectors)
            rng = np.random.default_rng([seed, dimensions, n_tables])
            hyperplanes = rng.standard_normal((n_tables, dimensions, n_planes))
            cells = [
                (unit_vectors @ planes > 0) @ (1 << np.arange(n_planes))
                for planes in hyperplanes
            ]
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "dimensions": np.full(len(rows), dimensions, np.int32),
                    "signs": list(map(bytes, codes.signs)),
                    "factor": codes.factor.astype(np.float32),
                    "levels": list(map(bytes, codes.levels)),
                    "step": codes.step.astype(np.float32),
                    "cells": list(np.stack(cells, axis=1).astype(np.int32)),
                }
            )


def _assign_tiles(codes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each code to every ``tile`` it belongs to, tagged with its ``side`` of the tile."""
    bucketed = codes.select(
        "*", F.posexplode("cells").alias("table", "number")
    ).withColumn("cell", F.concat_ws("/", "dimensions", "table", "number"))
    n_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks")
    with_counts = salted_join(
        bucketed, bucketed.groupBy("cell").agg(n_blocks), "cell", "node"
    )
    replicated = with_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    other_block = F.col("other")
    tile = F.concat_ws(
        "/", "cell", F.least(block, other_block), F.greatest(block, other_block)
    )
    side = F.sign(block - other_block).cast("tinyint")
    return replicated.select(
        tile.alias("tile"), side.alias("side"), "table", *codes.columns
    )


def _find_candidate_pairs(config: CosineSearchConfig, tile: pa.Table) -> pa.Table:
    """Return the nodes in candidate pairs, each with a bitmap of its higher-id candidates."""
    tile = tile.sort_by("node")
    dimensions = tile["dimensions"][0].as_py()
    table_index = tile["table"][0].as_py()
    factor, step, side = (tile[name].to_numpy() for name in ("factor", "step", "side"))
    codes = QuantizedVectors(
        _byte_matrix(tile["signs"]), factor, _byte_matrix(tile["levels"]), step
    )
    margins = config.confidence * standard_errors(codes, dimensions, config.threshold)
    is_candidate = (
        estimate_cosines(codes, dimensions) >= (config.threshold - margins)[:, None]
    )
    is_candidate = np.triu(is_candidate, 1) & (side[:, None] == -side)
    # A pair that collides in several LSH tables is processed only in the first.
    for cell in (
        flatten_lists(tile["cells"]).reshape(len(tile), -1).T[:table_index].copy()
    ):
        is_candidate &= cell[:, None] != cell
    candidate_indices = np.flatnonzero(
        is_candidate.any(axis=0) | is_candidate.any(axis=1)
    )
    bitmaps = map(
        bytes,
        np.packbits(is_candidate[np.ix_(candidate_indices, candidate_indices)], axis=1),
    )
    nodes = tile.select(["tile", "node"]).take(candidate_indices)
    return nodes.append_column("partners", pa.array(list(bitmaps), pa.binary()))


def _verify_candidate_pairs(threshold: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    vectors = _matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.unpackbits(
        _byte_matrix(tile["partners"]), axis=1, count=len(tile)
    ).view(bool)
    adjacency &= vectors @ vectors.T / np.outer(norms, norms) >= threshold
    adjacency = adjacency | adjacency.T
    n_links = adjacency @ tile["copies"].to_numpy()
    edges = pa.table(
        {
            "node": nodes,
            "links": n_links,
            "root": nodes[find_component_roots(adjacency)],
        }
    )
    return edges.filter(n_links > 0)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    rows = flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
