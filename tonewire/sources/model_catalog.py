"""Model history, stored as a model metadata table and a weights table."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.bounds import collect_bounded
from tonewire.model import SentimentModel
from tonewire.settings import DEFAULT_BUCKETS

MAX_WEIGHTED_MODELS = 100_000
# Optional columns in the models table, for models with non-default feature settings.
FEATURE_COLUMNS = "n_buckets int, stop_words array<string>"


@dataclass(frozen=True)
class CatalogEntry:
    """A saved model's metadata, without weights. ``saved_at_us`` is in epoch microseconds."""

    model_id: int
    saved_at_us: int
    labels: Sequence[str]
    intercepts: Sequence[float]
    n_buckets: int | None = None
    stop_words: Sequence[str] | None = None


class ModelCatalog:
    """Finds and loads saved models, ordered by save time and then by id."""

    def __init__(
        self, models: DataFrame, weights: DataFrame, stop_words: Sequence[str]
    ) -> None:
        self.stop_words = tuple(stop_words)
        self.models = models
        self.weights = weights
        saved_at_us = F.unix_micros("saved_at").alias("saved_at_us")
        feature_cols = (
            ["n_buckets", "stop_words"] if "n_buckets" in models.columns else []
        )
        self._entries = models.select(
            "model_id", saved_at_us, "class_labels", "intercepts", *feature_cols
        )

    def newest(self, limit: int) -> list[CatalogEntry]:
        """Return up to ``limit`` entries, newest first."""
        sorted_df = self._entries.orderBy(F.desc("saved_at_us"), F.desc("model_id"))
        return [CatalogEntry(*row) for row in sorted_df.take(limit)]

    def with_weights(self) -> list[CatalogEntry]:
        """Return the entries whose weights are still stored, oldest first."""
        with_weights_df = self._entries.join(self.weights, "model_id", "left_semi")
        rows = collect_bounded(
            with_weights_df, MAX_WEIGHTED_MODELS, "models with weights"
        )
        entries = (CatalogEntry(*row) for row in rows)
        return sorted(entries, key=lambda entry: (entry.saved_at_us, entry.model_id))

    def load(self, entry: CatalogEntry) -> SentimentModel:
        """Load the entry's model. Missing buckets get zero weight; out-of-range buckets raise."""
        n_buckets = entry.n_buckets or DEFAULT_BUCKETS
        model_weights_df = self.weights.filter(F.col("model_id") == entry.model_id)
        weights = model_weights_df.select("bucket_no", "idf", "coefficients")
        idf = np.zeros(n_buckets)
        coefficients = np.zeros((len(entry.labels), n_buckets))
        for bucket, bucket_idf, bucket_coefficients in collect_bounded(
            weights, n_buckets, "buckets"
        ):
            if not 0 <= bucket < n_buckets:
                raise ValueError(
                    f"model {entry.model_id} has bucket {bucket} of only {n_buckets}"
                )
            idf[bucket] = bucket_idf
            coefficients[:, bucket] = bucket_coefficients
        stop_words = (
            self.stop_words if entry.stop_words is None else tuple(entry.stop_words)
        )
        return SentimentModel(
            tuple(entry.labels),
            np.array(entry.intercepts),
            idf,
            coefficients,
            stop_words,
        )

    def load_newest(self) -> SentimentModel:
        entries = self.newest(1)
        if not entries:
            raise LookupError("no model has been saved")
        return self.load(entries[0])
