"""Binary quantisation of randomly rotated vectors, with unbiased estimates and error bounds.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024). A vector's direction from the centroid is randomly
rotated, and its code is the sign of each coordinate. With ``a`` the cosine between that direction
and its code, a query's inner product with the code, divided by ``a``, estimates its inner product
with the direction. The standard error is at most ``sqrt((1 - a^2) / (bits - 1)) / a``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Tolerance for float32 rounding error in the estimates, relative to the two vector norms.
ROUNDING_TOLERANCE = 1e-5
ESTIMATES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class QuantisedVectors:
    """Packed sign ``bits``, one row per vector, with three correction terms per vector."""

    bits: np.ndarray
    scale: np.ndarray
    offset: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantiser:
    """RaBitQ quantiser. ``rotation`` has orthonormal rows and one output dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, bits: int, seed: int) -> "Quantiser":
        """Create a quantiser whose codes have at least ``bits`` bits and one bit per dimension."""
        bits = -(-max(bits, len(centre)) // 64) * 64
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, basis.T.astype(np.float32))

    def encode(self, vectors: np.ndarray) -> QuantisedVectors:
        rotated, norms = self._directions(vectors)
        bits = rotated.shape[1]
        cosine = np.abs(rotated).sum(axis=1, dtype=float).clip(1) / np.sqrt(bits)
        std_error = np.sqrt((1 - cosine**2).clip(0) / (bits - 1)) / cosine
        return QuantisedVectors(
            np.packbits(rotated > 0, axis=1),
            scale=norms / (cosine * np.sqrt(bits)),
            offset=((vectors - self.centre) * self.centre).sum(axis=1),
            error=(norms + self._least_length) * (std_error + ROUNDING_TOLERANCE),
        )

    def estimate(
        self, queries: np.ndarray, codes: QuantisedVectors
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's estimated inner products with the encoded vectors and their errors."""
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32)
        signs *= 2
        signs -= 1
        batch_size = max(ESTIMATES_PER_STEP // len(signs), 1)
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            rotated, norms = self._directions(batch)
            for products, norm, centre_product in zip(
                rotated @ signs.T, norms, batch @ self.centre
            ):
                estimates = (
                    products * codes.scale * norm + codes.offset + centre_product
                )
                yield estimates, codes.error * (norm + self._least_length)

    @property
    def _least_length(self) -> float:
        """Epsilon added to norms to cover rounding error even when a vector equals the centroid."""
        return ROUNDING_TOLERANCE * np.linalg.norm(self.centre)

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        unit_vectors = residuals / np.where(norms > 0, norms, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, norms
