"""Exact batched inner-product search using shared candidate lists (Abuzaid et al., 2019).

Anchors are clustered by direction. The largest angle between a cluster's members and its centroid
gives an upper bound on each candidate's score that holds for all members. Candidates are sorted by
this bound once per cluster. The members scan the sorted list together, one matrix product per
batch, and each stops early once the bound shows that no remaining candidate can enter its results.
"""

import math
from collections.abc import Callable

import numpy as np

from ratingloom.llm.embeddings import INT64_INFO, cast_to_exact_dtype, clip_to_int64

ANCHORS_PER_CLUSTER = 128
CLUSTERING_ROUNDS = 3
# The scan stride starts at INITIAL_STRIDE and doubles until a batch has about STRIDE_SCORES scores.
INITIAL_STRIDE = 64
STRIDE_SCORES = 1 << 17
# Bounds are raised by this fraction of the candidate's norm to absorb rounding error in the angles.
ROUNDING_TOLERANCE = 1e-6

# Takes anchor indices and candidate indices, and returns a boolean mask of the eligible pairs.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TopKCandidates:
    """The running top `k` candidates for each anchor and score window.

    `floors` and `ceilings` are inclusive bounds, with one row per anchor and one column per window.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, k: int):
        self.floors, self.ceilings = floors, ceilings
        # Empty slots hold the window's lower bound and a sentinel id that loses every tie.
        self.scores = np.repeat(floors[:, :, None], k, axis=2)
        self.ids = np.full(self.scores.shape, INT64_INFO.max)
        self.filled = np.zeros(self.scores.shape, bool)

    def bars(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's pruning threshold: lower scores cannot enter its results."""
        is_valid_window = self.floors[anchors] <= self.ceilings[anchors]
        return np.where(is_valid_window, self.scores[anchors, :, -1], np.inf).min(
            axis=1
        )

    def offer(
        self,
        anchors: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Update the top `k` from a score matrix with one row per anchor and one column per id."""
        k = self.scores.shape[2]
        for window in range(self.scores.shape[1]):
            kth_score, kth_id = (
                array[anchors, window, -1:] for array in (self.scores, self.ids)
            )
            in_range = (
                eligible
                & (scores >= kth_score)
                & (scores <= self.ceilings[anchors, window, None])
            )
            rows, columns = np.divmod(np.flatnonzero(in_range), len(ids))
            qualifies = (scores[rows, columns] > kth_score[rows, 0]) | (
                ids[columns] <= kth_id[rows, 0]
            )
            rows = rows[qualifies]
            columns = columns[qualifies]
            changed = np.unique(anchors[rows])
            anchor_idx = np.concatenate([anchors[rows], np.repeat(changed, k)])
            current = self.scores, self.ids, self.filled
            incoming = scores[rows, columns], ids[columns], np.ones(len(rows), bool)
            merged = [
                np.append(new, old[changed, window])
                for new, old in zip(incoming, current)
            ]
            descending_key = ~merged[0] if scores.dtype.kind == "i" else -merged[0]
            order = np.lexsort((merged[1], descending_key, anchor_idx))
            top_idx = order[
                np.searchsorted(anchor_idx[order], changed)[:, None] + np.arange(k)
            ]
            for old, values in zip(current, merged):
                old[changed, window] = values[top_idx]


class SharedListSearch:
    """Batched candidate search for a set of anchors. `n_scored` counts exact scores computed."""

    def __init__(
        self, anchors: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray
    ):
        self.is_whole = anchors.dtype.kind == "i"
        self.anchors, self.candidates = cast_to_exact_dtype(anchors, candidates)
        self.candidate_ids = candidate_ids
        self.anchor_norms, self.anchor_directions = _norms_and_directions(anchors)
        self.norms, self.directions = _norms_and_directions(candidates)
        self.n_scored = 0

    def search(self, top_k: TopKCandidates, candidate_filter: CandidateFilter) -> None:
        """Fill each anchor's windows in `top_k` with its highest-scoring eligible candidates."""
        n_clusters = math.ceil(len(self.anchors) / ANCHORS_PER_CLUSTER)
        centroids, labels = cluster_directions(self.anchor_directions, n_clusters)
        for cluster in np.unique(labels):
            members = np.flatnonzero(labels == cluster)
            self._walk(
                members,
                self._bounds(centroids[cluster], members),
                top_k,
                candidate_filter,
            )

    def _bounds(self, centroid: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score against a unit-norm cluster member."""
        nonzero_members = members[self.anchor_norms[members] > 0]
        radius = _angles(self.anchor_directions[nonzero_members], centroid).max(
            initial=0.0
        )
        min_angles = np.maximum(_angles(self.directions, centroid) - radius, 0.0)
        return self.norms * (np.cos(min_angles) + ROUNDING_TOLERANCE)

    def _walk(
        self,
        members: np.ndarray,
        bounds: np.ndarray,
        top_k: TopKCandidates,
        candidate_filter: CandidateFilter,
    ) -> None:
        order = np.argsort(-bounds)
        offset = 0
        stride = INITIAL_STRIDE
        while offset < len(order):
            upper_bounds = self.anchor_norms[members] * bounds[order[offset]]
            if self.is_whole:
                upper_bounds = np.maximum(upper_bounds, INT64_INFO.min)
            members = members[upper_bounds >= top_k.bars(members)]
            if not len(members):
                return
            batch = order[offset : offset + stride]
            scores = self.anchors[members] @ self.candidates[batch].T
            scores = clip_to_int64(scores) if self.is_whole else scores
            top_k.offer(
                members,
                self.candidate_ids[batch],
                scores,
                candidate_filter(members, batch),
            )
            self.n_scored += scores.size
            offset += stride
            stride = max(INITIAL_STRIDE, min(2 * stride, STRIDE_SCORES // len(members)))


def cluster_directions(
    directions: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means with farthest-first seeding; return unit centroids and labels."""
    max_similarity = np.where(directions.any(axis=1), -np.inf, np.inf)
    centroids = np.empty((n_clusters, directions.shape[1]))
    for centroid in centroids:
        centroid[:] = directions[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, directions @ centroid)
    for _ in range(CLUSTERING_ROUNDS):
        labels = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, directions)
        _, centroids = _norms_and_directions(sums)
    return centroids, labels


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's L2 norm and unit direction. Both are zero for a zero vector."""
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1.0)[:, None]


def _angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1.0, 1.0))
