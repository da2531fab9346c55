"""Plain Python reference implementation of the classifier, used to validate the Spark code."""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import cache

import numpy as np

from tonewire.model import SentimentModel

_MASK = 0xFFFFFFFF


@cache
def murmur3(data: bytes, seed: int = 42) -> int:
    """Return MurmurHash3 (x86, 32-bit) as a signed integer, using the published constants."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & _MASK

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & _MASK, 15)
            * 0x1B873593
        )
        state &= _MASK
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & _MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK
    return state - (state >> 31 << 32)


def bucket(term: str, n_buckets: int = 10_000) -> int:
    return murmur3(term.encode()) % n_buckets


def extract_terms(text: str, stop_words: Collection[str]) -> list[str]:
    return [
        word
        for word in re.findall("[a-z0-9_]{2,}", text.lower())
        if word not in stop_words
    ]


def bucket_counts(
    texts: Sequence[str], stop_words: Collection[str], n_buckets: int = 10_000
) -> np.ndarray:
    """Return a term frequency matrix with one row per text and one column per hash bucket."""
    counts = np.zeros((len(texts), n_buckets))
    for row, text in enumerate(texts):
        for term in extract_terms(text, stop_words):
            counts[row, bucket(term, n_buckets)] += 1
    return counts


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def verdict(model: SentimentModel, text: str) -> tuple[str, float]:
    """Return the predicted label and its probability."""
    (counts,) = bucket_counts([text], model.stop_words, model.n_buckets)
    probs = softmax(model.intercepts + model.coefficients @ (counts * model.idf))
    return model.labels[probs.argmax()], probs.max()


def build_model_from_word_weights(
    intercepts: Mapping[str, float],
    word_weights: Mapping[str, Sequence[float]],
    stop_words: Sequence[str] = (),
) -> SentimentModel:
    """Build a model over the labels in ``intercepts``. Each word adds its weights to the logits."""
    idf = np.zeros(10_000)
    coefficients = np.zeros((len(intercepts), 10_000))
    for word, label_weights in word_weights.items():
        idf[bucket(word)], coefficients[:, bucket(word)] = (
            2.0,
            np.array(label_weights) / 2,
        )
    biases = np.array(list(intercepts.values()))
    return SentimentModel(
        tuple(intercepts), biases, idf, coefficients, tuple(stop_words)
    )


def f1_scores(
    pairs: Sequence[tuple[str, str]], labels: Sequence[str]
) -> dict[str, float]:
    """Compute the F1 score of each label from (true, predicted) label pairs."""
    counts = Counter(label for pair in pairs for label in pair)
    return {
        label: 2 * pairs.count((label, label)) / max(counts[label], 1)
        for label in labels
    }


def accuracy(pairs: Sequence[tuple[str, str]]) -> float:
    return sum(y_true == y_pred for y_true, y_pred in pairs) / len(pairs)


class ReferenceRegression:
    """Multinomial logistic regression for small datasets, using dense nonzero-IDF features."""

    def __init__(
        self,
        examples: Sequence[tuple[str, str]],
        stop_words: Sequence[str],
        n_buckets: int = 10_000,
        l2: float = 0.01,
        balanced: bool = True,
    ) -> None:
        texts, labels = zip(*examples)
        class_counts = Counter(labels)
        self.labels = tuple(
            sorted(class_counts, key=lambda label: (-class_counts[label], label))
        )
        self.stop_words = tuple(stop_words)

        counts = bucket_counts(texts, stop_words, n_buckets)
        doc_freq = (counts > 0).sum(axis=0)
        self.idf = np.where(
            doc_freq < 2, 0.0, np.log((len(texts) + 1) / (doc_freq + 1))
        )
        self._known = np.flatnonzero(self.idf)
        self._features = np.column_stack(
            [np.ones(len(texts)), (counts * self.idf)[:, self._known]]
        )
        self._truth = np.array(
            [[label == cls for cls in self.labels] for label in labels], float
        )

        weights = np.array(
            [1 / class_counts[label] if balanced else 1.0 for label in labels]
        )
        self._weights = weights / weights.sum()
        self._penalties = l2 * np.diag(np.cov(self._features.T, aweights=weights))

    def objective(self, model: SentimentModel) -> float:
        """Return weighted mean cross-entropy plus the L2 penalty on standardized coefficients."""
        rows = [model.labels.index(label) for label in self.labels]
        parameters = np.column_stack(
            [model.intercepts, model.coefficients[:, self._known]]
        )[rows]
        true_probs = (softmax(self._features @ parameters.T) * self._truth).sum(axis=1)
        return (
            -self._weights @ np.log(true_probs)
            + (self._penalties * parameters**2).sum() / 2
        )

    def minimum(self) -> float:
        return self.objective(self.optimum())

    def optimum(self) -> SentimentModel:
        """Fit by gradient descent, preconditioned by a fixed Hessian bound so it cannot diverge."""
        weighted = self._features * self._weights[:, None]
        preconditioner = np.linalg.pinv(
            weighted.T @ self._features / 2 + np.diag(self._penalties)
        )
        parameters = np.zeros((len(self.labels), self._features.shape[1]))
        for _ in range(2_000):
            errors = softmax(self._features @ parameters.T) - self._truth
            parameters -= (
                errors.T @ weighted + self._penalties * parameters
            ) @ preconditioner
        coefficients = np.zeros((len(self.labels), len(self.idf)))
        coefficients[:, self._known] = parameters[:, 1:]
        intercepts = parameters[:, 0]
        return SentimentModel(
            self.labels, intercepts, self.idf, coefficients, self.stop_words
        )
