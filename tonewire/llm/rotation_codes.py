"""Binary quantization of randomly rotated unit vectors, and cosine estimates with error bounds.

A vector's code is the sign of each rotated coordinate. Its correction factor is the cosine between
the vector and its code. Dividing a code's inner product with another vector by that factor gives an
unbiased estimate of their cosine similarity with a known error bound (RaBitQ; Gao and Long, 2024).
The other vector is quantized to four bits per coordinate with stochastic rounding, which keeps the
estimate unbiased.
"""

from typing import NamedTuple

import numpy as np

_TOP_LEVEL = 15


class QuantizedVectors(NamedTuple):
    """Per-vector packed ``signs``, correction ``factor``, packed ``levels`` and ``step`` size."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray


class RandomRotation:
    """A uniformly random rotation, seeded so that every task generates the same one."""

    def __init__(self, dimensions: int, seed: int) -> None:
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        self._matrix = q * np.sign(np.diag(r))
        self._dither = rng.random(dimensions)

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        rotated = unit_vectors @ self._matrix
        step = 2 * np.abs(rotated).max(axis=1) / _TOP_LEVEL
        levels = np.floor(rotated / step[:, None] + _TOP_LEVEL / 2 + self._dither)
        levels = np.pad(levels.clip(0, _TOP_LEVEL).astype(np.uint8), ((0, 0), (0, 1)))
        return QuantizedVectors(
            signs=np.packbits(rotated > 0, axis=1),
            factor=np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]),
            levels=levels[:, :-1:2] << 4 | levels[:, 1::2],
            step=step,
        )


def estimate_cosines(codes: QuantizedVectors, dimensions: int) -> np.ndarray:
    """Estimate pairwise cosines. Entry ``[i, j]`` uses the signs of ``i`` and levels of ``j``."""
    signs = np.unpackbits(codes.signs, axis=1, count=dimensions) * 2.0 - 1
    levels = np.dstack([codes.levels >> 4, codes.levels & _TOP_LEVEL]).reshape(
        len(signs), -1
    )
    scaled_signs = signs / (codes.factor[:, None] * np.sqrt(dimensions))
    dequantized = (levels[:, :dimensions] - _TOP_LEVEL / 2) * codes.step[:, None]
    return scaled_signs.astype(np.float32) @ dequantized.astype(np.float32).T


def standard_errors(
    codes: QuantizedVectors, dimensions: int, min_cosine: float
) -> np.ndarray:
    """Bound the standard error of each row of estimates, for pairs at or above ``min_cosine``."""
    sign_variance = (
        (1 - codes.factor**2).clip(0) * (1 - min_cosine**2) / max(dimensions - 1, 1)
    )
    rounding_variance = codes.step.max() ** 2 / 4
    return np.sqrt(sign_variance + rounding_variance) / codes.factor
