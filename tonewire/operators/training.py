"""Train the classifier on examples, which are rows with a non-null ``text`` and ``label``."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.bounds import collect_bounded
from tonewire.functions.binding import collection_literal
from tonewire.model import SentimentModel
from tonewire.operators.features import TERM_VECTOR, with_term_vector
from tonewire.session import get_max_heap_bytes
from tonewire.settings import DEFAULT_BUCKETS, TrainingOptions
from tonewire.sources.storage import Scratch, materialize

# Estimated bytes per weight: the solver needs about 30 doubles, and scoring needs a few copies.
_MODEL_TOO_LARGE_MESSAGE = 30 * 8
_MODEL_BYTES_PER_WEIGHT = 4 * 8
_TOO_LARGE = "whose model needs more spark.driver.memory"
# Each iteration is a Spark job; below this many rows, task startup overhead exceeds compute time.
_MIN_TASK_ROWS = 20_000
# Tree aggregation depth for gradients; reduces a million tasks' partial sums to about a hundred.
_GRADIENT_TREE_DEPTH = 3


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its class weights and per-iteration objective history."""

    model: SentimentModel
    class_weights: dict[str, float]
    objectives: list[float]


def fit(
    examples: DataFrame,
    stop_words: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> FitResult:
    """Fit TF-IDF and a softmax regression to all ``examples``."""
    with Scratch(examples.sparkSession) as scratch:
        train_df = examples.select("text", "label")
        vectors = materialize_vectors(
            train_df, stop_words, options.n_buckets, scratch.store
        )
        return TrainingSet(vectors, stop_words, options).fit(options)


def materialize_vectors(
    examples: DataFrame,
    stop_words: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Replace each example's text with its term vector and materialize the result.

    Writing to scratch space avoids re-tokenizing on later passes or after executor loss.
    """
    return materialize_fn(
        with_term_vector(examples, "text", stop_words, n_buckets).drop("text")
    )


class TrainingSet:
    """Output of :func:`materialize_vectors` with its label counts and IDF, reusable across fits.

    Labels are indexed by descending frequency, then by name. Any number of labels is supported as
    long as the model, with one weight per label and bucket, can be trained in the session's memory.
    Pass ``label_counts`` to reuse precomputed row counts per label.
    """

    def __init__(
        self,
        vectors: DataFrame,
        stop_words: Sequence[str],
        feature_options: TrainingOptions,
        label_counts: DataFrame | None = None,
    ) -> None:
        self._stop_words = tuple(stop_words)
        if label_counts is None:
            label_counts = vectors.groupBy("label").count()
        self._memory = get_max_heap_bytes(vectors.sparkSession)
        max_labels = self._memory // (
            feature_options.n_buckets * _MODEL_BYTES_PER_WEIGHT
        )
        counts = collect_bounded(label_counts, max_labels, f"labels, {_TOO_LARGE}")
        self._counts = dict(sorted(counts, key=lambda row: (-row[1], row[0])))
        self._n_rows = sum(self._counts.values())
        self._idf = np.zeros(feature_options.n_buckets)
        if self._n_rows:
            vectors = vectors.coalesce(math.ceil(self._n_rows / _MIN_TASK_ROWS))
            idf_model = idf_stage(feature_options).fit(vectors)
            self._idf = idf_model.idf.toArray()
            vectors = idf_model.transform(vectors)
        self._rows = vectors

    def fit(self, options: TrainingOptions) -> FitResult:
        """Fit the logistic regression. ``balance_classes`` gives each class equal total weight."""
        labels = tuple(self._counts)
        class_weights = {
            label: (
                self._n_rows / (len(labels) * count) if options.balance_classes else 1.0
            )
            for label, count in self._counts.items()
        }
        # With a single class there is no decision boundary, so all-zero parameters are optimal.
        intercepts = np.zeros(len(labels))
        objective_history = [0.0] * len(labels)
        coefficients = np.zeros((len(labels), len(self._idf)))
        if len(labels) > 1:
            # Buckets with zero IDF are 0 in every row, so exclude them from the solver's input.
            active_buckets = np.flatnonzero(self._idf).tolist() or [0]
            if (
                len(labels) * len(active_buckets) * _MODEL_TOO_LARGE_MESSAGE
                > self._memory
            ):
                raise ValueError(f"found {len(labels)} labels, {_TOO_LARGE}")
            lr_model = regression_stage(options).fit(
                self._weighted(class_weights, active_buckets)
            )
            intercepts = lr_model.interceptVector.toArray()
            coefficients[:, active_buckets] = lr_model.coefficientMatrix.toArray()
            objective_history = list(lr_model.summary.objectiveHistory)
        model = SentimentModel(
            labels, intercepts, self._idf, coefficients, self._stop_words
        )
        return FitResult(model, class_weights, objective_history)

    def _weighted(
        self, class_weights: dict[str, float], active_buckets: list[int]
    ) -> DataFrame:
        labels = collection_literal(list(class_weights), "array<string>")
        label_index = (F.array_position(labels, F.col("label")) - 1).cast("int")
        weight = collection_literal(list(class_weights.values()), "array<double>")[
            label_index
        ]
        slicer = VectorSlicer(
            inputCol="features", outputCol="used", indices=active_buckets
        )
        train_df = slicer.transform(self._rows).select("used", label_index, weight)
        return train_df.toDF("features", "label_index", "weight")


def idf_stage(options: TrainingOptions) -> IDF:
    """Build the IDF estimator that rescales term vectors into ``features``."""
    return IDF(
        inputCol=TERM_VECTOR, outputCol="features", minDocFreq=options.min_doc_freq
    )


def regression_stage(options: TrainingOptions) -> LogisticRegression:
    """Build the logistic regression estimator over ``features``, ``label_index`` and ``weight``."""
    return LogisticRegression(
        family="multinomial",
        labelCol="label_index",
        weightCol="weight",
        regParam=options.l2,
        maxIter=options.max_iterations,
        tol=options.tolerance,
        aggregationDepth=_GRADIENT_TREE_DEPTH,
    )
