"""The fitted sentiment classifier."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """Softmax regression on hashed TF-IDF features, with all parameters needed for scoring.

    Model size is proportional to labels times buckets, regardless of the training set size.

    Attributes:
        labels: the class labels; their order breaks ties and varies between models.
        intercepts: one per label.
        idf: the inverse document frequency of each bucket, or 0 for rare and unseen buckets.
        coefficients: one row per label and one column per bucket.
        stop_words: the tokens removed before feature hashing.
    """

    labels: tuple[str, ...]
    intercepts: np.ndarray
    idf: np.ndarray
    coefficients: np.ndarray
    stop_words: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.intercepts.shape != (len(self.labels),):
            raise ValueError("a model needs one intercept per label")
        if self.coefficients.shape != (len(self.labels), self.n_buckets):
            raise ValueError("a model needs one coefficient per label and bucket")

    @property
    def n_buckets(self) -> int:
        return len(self.idf)

    @property
    def strengths(self) -> np.ndarray:
        """IDF-weighted coefficients: the score added per term occurrence, by label and bucket."""
        return self.coefficients * self.idf

    def to_json(self) -> str:
        """Serialize the model to JSON that round-trips losslessly through :meth:`from_json`."""
        return json.dumps(vars(self), default=np.ndarray.tolist, allow_nan=False)

    @classmethod
    def from_json(cls, json_str: str) -> SentimentModel:
        fields = json.loads(json_str)
        return cls(
            labels=tuple(fields["labels"]),
            intercepts=np.array(fields["intercepts"]),
            idf=np.array(fields["idf"]),
            coefficients=np.array(fields["coefficients"]),
            stop_words=tuple(fields["stop_words"]),
        )
