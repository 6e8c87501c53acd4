"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven et al., 2015)."""

import math
from collections.abc import Iterator

import numpy as np

ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    result = np.ascontiguousarray(columns / math.sqrt(len(columns)))
    for level in range(len(columns).bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper += lower
        lower *= -2
        lower += upper
    return result


class CrossPolytopeHash:
    """LSH tables that bucket a vector by its nearest signed axes after pseudo-random rotations.

    Vectors are mapped to the unit sphere by inverse stereographic projection around the median of
    ``sample``. This preserves neighbourhoods, so small angles on the sphere mean small Euclidean
    distances regardless of vector norm. Each table concatenates enough hashes to produce roughly
    ``buckets`` buckets.
    """

    def __init__(self, sample: np.ndarray, buckets: float, tables: int, seed: int):
        self.center = np.median(sample, axis=0)
        radii = np.linalg.norm(sample - self.center, axis=1)
        self.radius = np.median(radii[radii > 0]) if radii.any() else 1.0
        self.width = 1 << sample.shape[1].bit_length()
        self.axes = []
        while not self.axes or buckets > 1.5:
            self.axes.append(min(self.width, math.ceil(buckets / 2)))
            buckets /= 2 * self.axes[-1]
        self.buckets = math.prod(2 * n_axes for n_axes in self.axes)
        shape = (tables, len(self.axes), ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = (vectors - self.center) / self.radius
        factor = 2 / (1 + np.square(scaled).sum(axis=1))
        projected = np.zeros((self.width, len(vectors)), np.float32)
        projected[: scaled.shape[1]], projected[-1] = scaled.T * factor, 1 - factor
        return projected

    def _closeness(self, projected: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash in a table, yield the rotated vectors' coordinates on each signed axis."""
        for n_axes, round_signs in zip(self.axes, self.signs[table]):
            rotated = projected
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T

    def probe(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, indexed by vector, table and rank.

        The first probe is the vector's own bucket. Bucket ids are unique across tables.
        """

        def top_indices(scores: np.ndarray) -> np.ndarray:
            if probes == 1:
                return scores.argmax(axis=1, keepdims=True)
            return np.argsort(-scores, axis=1, kind="stable")[:, :probes]

        projected = self._on_sphere(vectors)
        rows = np.arange(len(vectors))[:, None]
        buckets_by_table = []
        for table in range(len(self.signs)):
            scores, buckets = np.zeros(rows.shape), np.full(rows.shape, table)
            for axis_scores in self._closeness(projected, table):
                vertices = top_indices(axis_scores)
                sums = scores[:, :, None] + axis_scores[rows, vertices][:, None, :]
                prefix, vertex = np.divmod(
                    top_indices(sums.reshape(len(rows), -1)), vertices.shape[1]
                )
                scores = sums[rows, prefix, vertex]
                buckets = (
                    buckets[rows, prefix] * axis_scores.shape[1]
                    + vertices[rows, vertex]
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)
