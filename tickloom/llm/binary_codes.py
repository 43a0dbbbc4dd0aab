"""Binary quantization of unit vectors with unbiased inner product estimates (Gao and Long, 2024).

After a random rotation, each vector is encoded as the sign bits of its components. The inner
product of the code with another vector, divided by a stored correction `factor`, is an unbiased
estimate of the true inner product with known variance. The other vector is quantized to four bits
per component using stochastic rounding, which keeps the estimate unbiased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CODE_SCHEMA = "signs BINARY, factor FLOAT, levels BINARY, step FLOAT"
_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


def rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random isometry into a multiple of 64 dimensions, seeded to match across tasks."""
    num_bits = -(-dimension // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class QuantizedVectors:
    """A batch of quantized vectors, with one row per vector."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def encode(cls, rotated: np.ndarray, seed: int) -> QuantizedVectors:
        num_bits = rotated.shape[1]
        magnitudes = np.abs(rotated)
        step = 2 * magnitudes.max(axis=1) / _MAX_QUANTIZATION_LEVEL
        dither = np.random.default_rng([seed, num_bits]).random(num_bits)
        levels = (rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + dither).clip(
            0, _MAX_QUANTIZATION_LEVEL
        )
        factor = magnitudes.sum(axis=1) / np.sqrt(num_bits)
        return cls(rotated > 0, factor, levels.astype(np.uint8), step)

    @classmethod
    def read(cls, rows: pa.RecordBatch) -> QuantizedVectors:
        signs, levels = (
            np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8).reshape(
                rows.num_rows, -1
            )
            for name in ("signs", "levels")
        )
        levels = np.hstack([levels >> 4, levels & _MAX_QUANTIZATION_LEVEL])
        factor = rows["factor"].to_numpy()
        step = rows["step"].to_numpy()
        return cls(np.unpackbits(signs, axis=1), factor, levels, step)

    def columns(self) -> dict[str, pa.Array]:
        high_nibbles, low_nibbles = np.hsplit(self.levels, 2)
        return {
            "signs": pa.array(map(bytes, np.packbits(self.signs, axis=1)), pa.binary()),
            "factor": pa.array(self.factor.astype(np.float32)),
            "levels": pa.array(
                map(bytes, high_nibbles << 4 | low_nibbles), pa.binary()
            ),
            "step": pa.array(self.step.astype(np.float32)),
        }

    def __getitem__(self, rows: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(
            self.signs[rows], self.factor[rows], self.levels[rows], self.step[rows]
        )

    def estimates(self, other: QuantizedVectors) -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and those in `other`."""
        scale = (self.factor * self.signs.shape[1] ** 0.5)[:, None]
        scaled_signs = (2 * self.signs.astype(np.float32) - 1) / scale
        dequantized = (
            other.levels.astype(np.float32) - _MAX_QUANTIZATION_LEVEL / 2
        ) * other.step[:, None]
        return scaled_signs @ dequantized.T

    def may_reach(
        self, other: QuantizedVectors, threshold: float, deviations: float
    ) -> np.ndarray:
        """Return a mask of the estimates at most `deviations` standard deviations below `threshold`.

        Uses the variance of a pair exactly at the threshold, since more similar pairs have less.
        """
        sign_variance = (
            (1 - threshold**2)
            * (1 - self.factor**2).clip(0)
            / (self.signs.shape[1] - 1)
        )
        rounding_variance = other.step.max() ** 2 / 4
        std_dev = np.sqrt(sign_variance + rounding_variance) / self.factor
        return self.estimates(other) >= (threshold - deviations * std_dev)[:, None]
