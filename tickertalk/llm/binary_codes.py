"""Binary quantization of randomly rotated vectors (one bit per dimension) for cosine similarity estimation.

The estimator and its error bound follow Gao and Long (2024), "RaBitQ: quantizing high-dimensional
vectors with a theoretical error bound for approximate nearest neighbor search".
"""

import math
from typing import NamedTuple

import numpy as np

from tickertalk.llm.arrays import mix64

_QUANTIZATION_LEVELS = 126


class QuantizedVectors(NamedTuple):
    """A batch of quantized vectors, one row per vector.

    `signs` holds the bit-packed binary codes. `factors` holds the correction factors: the cosine similarity
    between each vector and its code. The query side of an estimate uses the rotated vector quantized to
    int8, reconstructed as `levels` times `steps`.
    """

    signs: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    steps: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, first scaling by a power of two to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation matrix, with the output dimension rounded up to a multiple of 64."""
    gaussian = np.random.default_rng([seed, dimension]).standard_normal(
        (-(-dimension // 64) * 64, dimension)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, ids: np.ndarray) -> QuantizedVectors:
    """Quantize rotated unit vectors. Stochastic rounding, seeded by id, keeps the levels unbiased."""
    dimension = rotated.shape[1]
    steps = np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS
    dither = (
        mix64(mix64(ids)[:, None] + np.arange(1, dimension + 1)) & (2**32 - 1)
    ) / 2**32
    levels = np.floor(rotated / steps[:, None] + dither).astype(np.int8)
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / math.sqrt(dimension),
        levels,
        steps,
    )


def estimate_cosines(codes: QuantizedVectors) -> np.ndarray:
    """Return unbiased pairwise cosine estimates. Entry `[i, j]` uses the signs of `i` and the levels of `j`."""
    signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
    products = signs @ codes.levels.astype(np.float32).T
    products *= codes.steps.astype(np.float32)
    products /= (codes.factors * math.sqrt(signs.shape[1])).astype(np.float32)[:, None]
    return products


def candidate_pair_mask(
    codes: QuantizedVectors, threshold: float, miss_probability: float
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least `threshold`.

    The bound has two terms: the binary code's error, a random direction orthogonal to the vector, and the
    levels' independent rounding errors. Each term is exceeded with probability at most `miss_probability / 2`.
    """
    num_deviations = math.sqrt(2 * math.log(2 / miss_probability))
    orthogonal_error = np.sqrt(
        np.maximum(1 - codes.factors**2, 0)
        * (1 - threshold**2)
        / (codes.levels.shape[1] - 1)
    )
    margins = (
        num_deviations * (orthogonal_error + codes.steps.max() / 2) / codes.factors
    )
    return estimate_cosines(codes) >= (threshold - margins).astype(np.float32)[:, None]
