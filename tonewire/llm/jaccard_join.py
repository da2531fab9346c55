"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle frequencies are counted across the corpus, and each document gets prefix signatures from its
rarest shingles (:mod:`tonewire.llm.prefix_signatures`). Most documents have so many unique shingles
that they get no signatures and are pruned. Identical sets are then deduplicated, and sets sharing a
signature are verified by intersection (:mod:`tonewire.llm.set_tiles`). Shingles are compared as
64-bit hashes.

All functions read ``doc_id`` and ``text``. Texts are never truncated. Null or blank texts have no
shingles and match nothing; rows with a null id also match nothing. Rows that share an id are
treated as one document, which can match on any of its texts. Empty input returns no rows.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tonewire.llm.arrays import find_component_roots
from tonewire.llm.batches import BATCH_BYTES, DocumentBatches
from tonewire.llm.components import smallest_reachable
from tonewire.llm.frames import salted_join
from tonewire.llm.set_profiles import profile_sets
from tonewire.llm.set_tiles import intersection_sizes, tile_members
from tonewire.sources.storage import Scratch, materialize

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching documents by Jaccard similarity of ``shingle_words``-word shingles.

    ``threshold`` is inclusive. The other fields affect performance only, not the result. A shingle
    is considered rare if it occurs in at most ``rare_count`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rare_count: int = 64
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that ties are resolved with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Similar pairs of representative documents, and the documents they represent.

    ``pairs`` (``a``, ``b``, ``jaccard``) holds the matching representatives, with ``a < b``.
    ``members`` (``doc_id``, ``representative``) maps each id to the smallest id with the same set.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. :func:`find_similar_groups` is cheaper for groups."""
    with Scratch(documents.sparkSession) as scratch:
        join = _JaccardJoin(documents, config, scratch)
        tiles = join.tiles(join.postings.withColumn("cluster", F.col("id")))
        pairs = tiles.applyInArrow(
            lambda tile: _find_tile_pairs(tile, config.ratio),
            "a bigint, b bigint, jaccard double",
        )
        singletons = join.profiles.filter("digest IS NULL").select(
            "doc_id", F.col("doc_id").alias("id")
        )
        members = join.copies().union(singletons).toDF("doc_id", "representative")
        return SimilarPairs(materialize(pairs.distinct()), materialize(members))


def find_similar_groups(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest reachable id) per row.

    To avoid all-pairs comparison in large near-duplicate groups, each set is first verified against
    the most central set it shares a signature with. Sets that match the same centre already form a
    connected cluster. Tiles are then needed only across clusters, and emit one edge per set.
    """
    with Scratch(documents.sparkSession) as scratch:
        join = _JaccardJoin(documents, config, scratch)
        centre_edges = scratch.store(join.links_to_centres())
        clustered = join.postings.join(centre_edges.toDF("id", "cluster"), "id", "left")
        clustered = scratch.store(
            clustered.withColumn("cluster", F.coalesce("cluster", "id"))
        )
        cross_cluster_edges = join.tiles(clustered).applyInArrow(
            lambda tile: _find_tile_component_edges(tile, config.ratio),
            "a bigint, b bigint",
        )
        components = smallest_reachable(
            centre_edges.union(cross_cluster_edges).union(join.copies())
        )
        sizes = materialize(join.profiles.select("doc_id", "n_shingles"))
    return sizes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the full rows of each group's smallest id, deduplicated on ``doc_id`` and ``text``."""
    duplicate_ids = (
        find_similar_groups(documents, config)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    representatives = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return representatives.dropDuplicates(["doc_id", "text"])


class _JaccardJoin:
    """Materialized shingle sets and signatures of a corpus, and the join stages that use them."""

    def __init__(
        self, documents: DataFrame, config: JaccardConfig, scratch: Scratch
    ) -> None:
        self._ratio, self._scratch = config.ratio, scratch
        batches = DocumentBatches(documents, config.batch_bytes)
        self.profiles = scratch.store(
            profile_sets(batches, config.shingle_words, self._ratio, config.rare_count)
        )
        first_values = (
            F.first(name).alias(name) for name in ("n_shingles", "shingles", "postings")
        )
        by_digest = self.profiles.filter("digest IS NOT NULL").groupBy("digest")
        self._sets = scratch.store(
            by_digest.agg(F.min("doc_id").alias("id"), *first_values)
        )

        # Size filter: solve the threshold inequality for the other set's size at maximum overlap.
        size, (numerator, denominator) = (
            F.col("n_shingles"),
            self._ratio.as_integer_ratio(),
        )
        max_total_size = F.call_function(
            "div",
            (size - F.col("lacking")) * (numerator + denominator),
            F.lit(numerator),
        )
        postings = self._sets.select("id", size, F.inline("postings"))
        self.postings = postings.withColumn("largest_partner", max_total_size - size)

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` that has signatures to the ``id`` of its shingle set."""
        members = self.profiles.filter("digest IS NOT NULL").select("doc_id", "digest")
        set_ids = self._sets.select("digest", "id")
        return salted_join(members, set_ids, "digest", "doc_id").select("doc_id", "id")

    def links_to_centres(self) -> DataFrame:
        """Pair each set ``a`` with its candidate ``b`` with fewest unique shingles, if similar."""
        posting = F.struct("lacking", "id", "n_shingles", "largest_partner")
        centres = (
            self.postings.groupBy("signature")
            .agg(F.min(posting).alias("centre"), F.count("*").alias("n_sets"))
            .filter("n_sets > 1")
        )
        pairs = self._scratch.store(
            salted_join(self.postings, centres, "signature", "id")
            .filter(
                "n_shingles <= centre.largest_partner AND centre.n_shingles <= largest_partner"
            )
            .groupBy(F.col("id").alias("a"))
            .agg(F.min("centre")["id"].alias("b"))
            .filter("a != b")
        )
        sets = self._sets.select("id", "shingles")
        pairs = salted_join(pairs, sets.toDF("b", "b_set"), "b", "a")
        pairs = pairs.join(sets.toDF("a", "a_set"), "a")
        overlap = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
        total_size = F.size("a_set").cast("bigint") + F.size("b_set")
        return pairs.filter(_is_similar(overlap, total_size, self._ratio)).select(
            "a", "b"
        )

    def tiles(self, postings: DataFrame) -> GroupedData:
        """Return the shingle sets grouped by tile."""
        members = self._scratch.store(tile_members(postings, self._scratch))
        sets = self._sets.select("id", "n_shingles", "shingles")
        return salted_join(members, sets, "id", "tile").groupBy("tile")


def _is_similar(overlap: Counts, total_size: Counts, threshold: Fraction) -> Counts:
    """Check whether two sets reach the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _compute_tile_overlaps(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's set ids, pairwise intersection sizes and pairwise sums of set sizes."""
    tile = tile.sort_by("id")
    sizes = tile["n_shingles"].to_numpy()
    return (
        tile["id"].to_numpy(),
        intersection_sizes(tile["shingles"]),
        np.add.outer(sizes, sizes),
    )


def _find_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, overlap, total_size = _compute_tile_overlaps(tile)
    a, b = np.nonzero(
        _is_similar(overlap, total_size, threshold) & np.less.outer(ids, ids)
    )
    return pa.table(
        {
            "a": ids[a],
            "b": ids[b],
            "jaccard": overlap[a, b] / (total_size - overlap)[a, b],
        }
    )


def _find_tile_component_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, overlap, total_size = _compute_tile_overlaps(tile)
    roots = ids[find_component_roots(_is_similar(overlap, total_size, threshold))]
    return pa.table({"a": ids, "b": roots}).filter(ids != roots)
