"""Cross-polytope locality-sensitive hashing (LSH) for unit vectors.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015. Each vector is rotated and hashed to the nearest signed axis. Three rounds of
random sign flips and a fast Hadamard transform approximate a random rotation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_FLIPS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    num_rows, num_columns = matrix.shape
    result = matrix / np.sqrt(num_rows, dtype=matrix.dtype)
    for level in range(num_rows.bit_length() - 1):
        halves = result.reshape(1 << level, 2, (num_rows >> level + 1) * num_columns)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(num_rows, num_columns)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for `tables` hash tables of 2^`bits` buckets, for `width`-dimensional vectors.

    A bucket id concatenates the vertex indices of several polytopes. The last polytope has only as
    many axes as the remaining bits can encode.
    """

    width: int
    bits: int
    tables: int
    seed: int = 0

    @staticmethod
    def bits_per_polytope(width: int) -> int:
        return (width - 1).bit_length() + 1

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket id of each unit vector."""
        ids = np.zeros(len(vectors), np.int64)
        for scores in self._vertex_nearness(vectors, table_idx):
            ids = ids * scores.shape[1] + scores.argmax(axis=1)
        return ids

    def probes(
        self, vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        """Return the `num_probes` buckets most likely to contain each unit vector's neighbors.

        Buckets are ordered by ascending cost. A vertex's cost is its squared score gap to the
        nearest vertex, and a bucket's cost is the sum over its vertices.
        """
        ids, costs = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1), np.float32
        )
        for scores in self._vertex_nearness(vectors, table_idx):
            gaps = (scores.max(axis=1, keepdims=True) - scores) ** 2
            vertices = np.argsort(gaps, axis=1, kind="stable")[:, :num_probes]
            gaps = np.take_along_axis(gaps, vertices, axis=1)
            # Both lists are sorted, so at least i * j pairs cost no more than pair (i, j).
            min_rank = np.outer(
                np.arange(costs.shape[1]) + 1, np.arange(gaps.shape[1]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(min_rank <= num_probes)
            ids = ids[:, prefix_idx] * scores.shape[1] + vertices[:, vertex_idx]
            costs = costs[:, prefix_idx] + gaps[:, vertex_idx]
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            ids, costs = [
                np.take_along_axis(array, top_idx, axis=1) for array in (ids, costs)
            ]
        return ids

    def _vertex_nearness(
        self, vectors: np.ndarray, table_idx: int
    ) -> Iterator[np.ndarray]:
        """Yield the inner products of the vectors with the vertices of each polytope in a table."""
        polytope_bits = self.bits_per_polytope(self.width)
        padded = np.zeros((1 << polytope_bits - 1, len(vectors)), np.float32)
        padded[: self.width] = vectors.T
        for bit_offset in range(0, self.bits, polytope_bits):
            rng = np.random.default_rng([self.seed, table_idx, bit_offset])
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_SIGN_FLIPS, len(padded), 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[
                : 1 << min(self.bits - bit_offset, polytope_bits) - 1
            ].T
            yield np.hstack([projections, -projections])
