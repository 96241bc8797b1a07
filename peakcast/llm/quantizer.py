"""Inverted lists with product quantization (IVF-PQ) for unit vectors (Jégou, Douze and Schmid 2011)."""

from dataclasses import dataclass

import numpy as np

CODEWORDS = 256

_ITERATIONS = 6
_BATCH_ROWS = 2048


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (
        points[start : start + _BATCH_ROWS]
        for start in range(0, len(points), _BATCH_ROWS)
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, using the first ``n_clusters`` points as the initial centroids."""
    centroids = points[:n_clusters].copy()
    for _ in range(_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer with one coarse centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> "Quantizer":
        """Train the centroids and codebooks on ``sample``, which must be in random order."""
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        subvectors = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        codebooks = (
            _k_means(np.ascontiguousarray(subvector), CODEWORDS).astype(np.float64)
            for subvector in subvectors
        )
        return cls(centroids.astype(np.float64), tuple(codebooks))

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    def probe(
        self, points: np.ndarray, radius: float, share: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned list and a mask of the lists to probe for neighbours within ``radius``.

        ``share`` is the largest fraction of the radius expected to extend across a cell boundary. Centroids within the
        radius of each other split a single cluster along its direction of variance, so the full distance may extend
        across the boundary between them.
        """
        distances = squared_distances(points, self.centres)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            squared_distances(self.centres[list_ids], self.centres)
        )
        margin = radius * np.maximum(
            share * centroid_distances, np.minimum(centroid_distances, radius)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True) <= margin + 1e-12,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code and the norm of its reconstruction error."""
        subvectors = self._residual_parts(points, list_ids)
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def coded_distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact points to a list's PQ codes, with one table lookup per subspace."""
        total = np.zeros((len(codes), len(points)))
        for subvector, codebook, code in zip(
            self._residual_parts(points, list_id), self.codebooks, codes.T
        ):
            total += squared_distances(codebook, subvector)[code]
        return np.sqrt(total.T)

    def _residual_parts(
        self, points: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.array_split(
            points - self.centres[list_ids], len(self.codebooks), axis=1
        )
