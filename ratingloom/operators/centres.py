"""Two-level spherical k-means over unit vectors: coarse regions, each split into finer cells."""

import math
from typing import NamedTuple

import numpy as np

from ratingloom.functions.linalg import normalize_rows

KMEANS_ITERATIONS = 8
# Number of similarity scores held in memory per chunk.
CHUNK_SCORES = 1 << 22
NO_CELL = -1


class CentreTree(NamedTuple):
    """Centroids of the `regions` and of the `cells` in each; `is_open` is false for padding cells.

    A cell's id is its region index times `width`, plus its index within the region.
    """

    regions: np.ndarray
    cells: np.ndarray
    is_open: np.ndarray

    @classmethod
    def train(cls, points: np.ndarray, n_cells: int) -> "CentreTree":
        """Fit about `n_cells` cells to randomly ordered points; larger regions get more cells."""
        regions, labels = _spherical_kmeans(points, math.isqrt(n_cells))
        region_points = [points[labels == region] for region in range(len(regions))]
        cell_centres = [
            _spherical_kmeans(p, math.ceil(n_cells * len(p) / len(points)))[0]
            for p in region_points
        ]
        counts = np.array([len(centres) for centres in cell_centres])
        is_open = np.arange(counts.max()) < counts[:, None]
        cells = np.zeros((*is_open.shape, points.shape[1]))
        cells[is_open] = np.vstack(cell_centres)
        return cls(regions, cells, is_open)

    @property
    def width(self) -> int:
        """The maximum number of cells in any region."""
        return self.is_open.shape[1]

    def closest_regions(self, points: np.ndarray) -> np.ndarray:
        """Rank all regions for each point, nearest first and those with no open cells last."""
        similarity = np.where(
            self.is_open.any(axis=1), points @ self.regions.T, -np.inf
        )
        return np.argsort(-similarity, kind="stable")

    def closest_cells(
        self, points: np.ndarray, beam_width: int, top_k: int
    ) -> np.ndarray:
        """Return each point's `top_k` nearest cells within its `beam_width` nearest regions.

        Entries with no open cell are `NO_CELL`.
        """
        n_chunks = (
            1
            + len(points)
            * (beam_width * self.width + len(self.regions))
            // CHUNK_SCORES
        )
        chunks = np.array_split(points, n_chunks)
        return np.vstack(
            [self._closest_cells(chunk, beam_width, top_k) for chunk in chunks]
        )

    def _closest_cells(
        self, points: np.ndarray, beam_width: int, top_k: int
    ) -> np.ndarray:
        top_regions = self.closest_regions(points)[:, :beam_width]
        scores = np.empty((*top_regions.shape, self.width))
        for region in np.unique(top_regions):
            rows, ranks = np.nonzero(top_regions == region)
            similarity = points[rows] @ self.cells[region].T
            scores[rows, ranks] = np.where(self.is_open[region], similarity, -np.inf)
        scores = scores.reshape(len(points), top_regions.shape[1] * self.width)
        top_indices = np.argsort(-scores, kind="stable")[:, :top_k]
        cell_ids = (
            np.take_along_axis(top_regions, top_indices // self.width, 1) * self.width
            + top_indices % self.width
        )
        return np.where(
            np.take_along_axis(scores, top_indices, 1) > -np.inf, cell_ids, NO_CELL
        )


def _spherical_kmeans(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of at most `k` non-empty clusters and each point's label."""
    centres = np.unique(points[:k], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(points, 1 + len(points) * len(centres) // CHUNK_SCORES)
        nearest = np.concatenate(
            [(chunk @ centres.T).argmax(axis=1) for chunk in chunks]
        )
        nonempty_clusters, labels = np.unique(nearest, return_inverse=True)
        # Add a small multiple of the previous centroid so that opposite points do not sum to zero.
        sums = 1e-3 * centres[nonempty_clusters]
        np.add.at(sums, labels, points)
        centres = normalize_rows(sums)
    return centres, labels
