"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
in short chunks so that the dictionary affects the end of a long text as much as its start. The main
feature is the difference in compressed size per input byte. Repetitive text compresses well with
any dictionary, so the space saving with the good dictionary is a second feature. A logistic
regression, fitted on out-of-fold features, converts the two into a probability.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 32 << 10
_COMPRESSION_LEVEL = 3
# Frame and block header overhead per compressed chunk.
_HEADER_BYTES = 9
# Smoothing term added to the text length, so small savings on very short texts carry little weight.
_DAMPING_BYTES = 200
_FOLDS = 4
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 50
_FOLD_FIT_SCHEMA = "left_out int, bad binary, good binary, evidence array<double>, is_good array<boolean>"


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two Zstandard dictionaries of about the same size."""

    bad: bytes
    good: bytes

    def evidence(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return each text's features: intercept, size difference and good-dictionary saving."""
        compressors = [_create_compressor(self.bad), _create_compressor(self.good)]
        rows = []
        for text in texts:
            chunks = _split_into_chunks(text)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, chunks)))
                - _HEADER_BYTES * len(chunks)
                for compressor in compressors
            )
            scale = len(text) + _DAMPING_BYTES
            rows.append(
                (1, (bad_size - good_size) / scale, (len(text) - good_size) / scale)
            )
        return np.array(rows, float).reshape(-1, 3)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and feature weights (64 KB), serialized with each task."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return _logistic((self.dictionaries.evidence(texts) * self.weights).sum(axis=1))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    Training uses a sample of at most ``max_examples`` labelled rows, whose untruncated texts total
    at most ``max_bytes``. Sampling is deterministic, based on a hash of the id. Null ids and labels
    other than 0 and 1 are ignored, null text is treated as empty, and ids are deduplicated by
    keeping the first text in sort order. Unless both classes are present, every text gets the same
    score: the smoothed fraction of good examples, which is 0.5 if the sample is empty.
    """
    examples = _sample_labelled_examples(documents, labels, max_examples, max_bytes)
    # One task per held-out fold, plus a final task that trains on all examples.
    replicated = examples.withColumn(
        "left_out", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS)))
    )
    fits = sorted(
        replicated.groupBy("left_out")
        .applyInArrow(_fit_without_fold, _FOLD_FIT_SCHEMA)
        .collect()
    )
    features = np.array([value for fit in fits for value in fit.evidence]).reshape(
        -1, 3
    )
    is_good = np.array([label for fit in fits for label in fit.is_good], bool)
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if not n_good or not n_bad:
        return QualityModel(
            CompressionDictionaries(b"", b""),
            (np.log((n_good + 1) / (n_bad + 1)), 0, 0),
        )
    dictionaries = CompressionDictionaries(bytes(fits[-1].bad), bytes(fits[-1].good))
    return QualityModel(dictionaries, _calibrate(features, is_good))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, computed solely from the full ``text``.

    Null text is scored as empty. Identical texts get the same score, and no rows are shuffled or
    dropped.
    """

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() or b"" for text in texts))

    return documents.withColumn("score", quality_score(F.col("text").cast("binary")))


def _sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "quality"]
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.select("doc_id", "quality")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    text = F.coalesce(F.min("text"), F.lit("")).cast("binary")
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(text.alias("text"))
        .filter(F.length("text") <= max_bytes)
    )
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy(*sort_keys))
    return examples.withColumn("bytes", cumulative_bytes).filter(
        F.col("bytes") <= max_bytes
    )


def _fit_without_fold(examples: pa.Table) -> pa.Table:
    """Train dictionaries on all other folds and compute features for the held-out fold."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("bytes", "doc_id", "quality")]
    )
    texts = np.array(examples["text"].to_pylist(), object)
    is_good = examples["quality"].to_numpy() == 1
    held_out_fold = examples["left_out"][:1]
    fold_ids = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _FOLDS
    is_held_out = fold_ids == held_out_fold[0].as_py()
    dictionaries = _train_dictionaries(texts[~is_held_out], is_good[~is_held_out])
    return pa.table(
        {
            "left_out": held_out_fold,
            "bad": [dictionaries.bad],
            "good": [dictionaries.good],
            "evidence": [dictionaries.evidence(texts[is_held_out]).ravel()],
            "is_good": [is_good[is_held_out]],
        }
    )


def _train_dictionaries(
    texts: np.ndarray, is_good: np.ndarray
) -> CompressionDictionaries:
    """Train one dictionary per class.

    Lines shared by multiple texts are excluded because boilerplate carries no quality signal.
    """
    line_counts = Counter(
        line for text in set(texts) for line in set(text.split(b"\n"))
    )

    def chunk_unique_lines(text: bytes) -> list[bytes]:
        return _split_into_chunks(
            b"\n".join(line for line in text.split(b"\n") if line_counts[line] == 1)
        )

    chunks_by_class = [
        [
            chunk
            for text in texts[is_good == label]
            for chunk in chunk_unique_lines(text)
        ]
        for label in (False, True)
    ]
    size = min(
        _DICTIONARY_BYTES, *(sum(map(len, chunks)) // 2 for chunks in chunks_by_class)
    )
    return CompressionDictionaries(
        *(_train_zstd_dictionary(chunks, size) for chunks in chunks_by_class)
    )


def _train_zstd_dictionary(chunks: Sequence[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(chunks)[:size]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling: logistic regression by Newton's method with a small ridge penalty."""
    ridge = _RIDGE_PENALTY * features.var(axis=0) + 1e-6
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _logistic(features @ weights)
        gradient = features.T @ (scores - is_good) + ridge * weights
        hessian = (features.T * scores * (1 - scores)) @ features + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return tuple(weights.tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
