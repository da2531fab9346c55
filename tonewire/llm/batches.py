"""Hash-partition a corpus into batches of bounded size.

One Spark row per shingle or byte is too expensive, so operators at that granularity process whole
batches with NumPy and shuffle lists. Batch assignment depends only on the document, and each batch
is read in a deterministic order, so a retried task emits the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm.frames import shuffle_partitions

BATCH_BYTES = 4 << 20

# Per-row overhead, so that empty texts also count toward the batch size.
_ROW_BYTES = 64
# Lower bound on batch size when shrinking batches to use every shuffle partition.
_MIN_BATCH_BYTES = 256 << 10


class TextBatch(NamedTuple):
    """A batch of documents sorted by ID, with their UTF-8 texts concatenated into one buffer."""

    batch: int
    doc_ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TextBatch:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table["text"].to_pylist()
        return cls(
            batch=table["batch"][0].as_py(),
            doc_ids=table["doc_id"].combine_chunks(),
            data=np.frombuffer(b"".join(texts), np.uint8),
            offsets=np.cumsum([0, *map(len, texts)]),
        )

    def owners(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each byte offset into ``data``."""
        return np.searchsorted(self.offsets, byte_offsets, side="right") - 1


class DocumentBatches:
    """Documents (``doc_id``, ``text``) grouped into batches of roughly ``batch_bytes``.

    The batch count scales with the corpus. Null texts are treated as empty. Texts are never split,
    so a long one can push its batch over the target size. All uses within one query share a single
    shuffle of the texts.
    """

    def __init__(self, documents: DataFrame, batch_bytes: int = BATCH_BYTES) -> None:
        df = documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        )
        total_bytes = df.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
        target_parallelism = 4 * shuffle_partitions(df.sparkSession)
        self.count = max(
            1,
            math.ceil(total_bytes / batch_bytes),
            min(target_parallelism, total_bytes // _MIN_BATCH_BYTES),
        )
        batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._groups = df.withColumn("batch", batch_id).groupBy("batch")

    def map(self, func: Callable[[TextBatch], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every batch."""
        return self._groups.applyInArrow(
            lambda table: func(TextBatch.of(table)), schema
        )

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[TextBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the batches with ``other`` on ``batch`` and apply ``func`` to each group."""
        cogrouped = self._groups.cogroup(other.groupBy("batch"))
        return cogrouped.applyInArrow(
            lambda left, right: func(TextBatch.of(left), right), schema
        )
