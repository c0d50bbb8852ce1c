"""Test the task-local matrix helpers against naive loops and dense linear algebra."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ratingloom.functions import linalg

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
scores = st.floats(-3, 3) | st.sampled_from(
    [-np.inf, 0.0, 1.0, 1 + 4e-10, 1 - 4e-10, 1e70]
)


@hypothesis_settings
@given(
    matrix=arrays(
        float, st.tuples(st.integers(0, 4), st.integers(0, 120)), elements=scores
    ),
    k=st.integers(1, 6),
)
def test_top_k_columns_matches_full_sort(matrix, k):
    expected = []
    for row_idx, row in enumerate(matrix):
        ranked = sorted(
            np.flatnonzero(row > -np.inf), key=lambda col: -np.rint(row[col] * 1e9)
        )
        expected += [(row_idx, rank, column) for rank, column in enumerate(ranked[:k])]
    assert list(zip(*linalg.top_k_columns(matrix, k))) == expected


def test_sparse_operations_with_skewed_row_lengths(monkeypatch):
    monkeypatch.setattr(linalg, "CHUNK_CELLS", 50)
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (60, 200)) * (
        rng.random((60, 200)) < rng.random((60, 1))
    )
    weights[:, 0] = 1
    values = rng.normal(size=weights.shape)
    vectors = rng.normal(size=(200, 3))
    rows, columns = np.nonzero(weights)
    matrix = linalg.build_sparse_rows(
        rows, 60, columns, weights[rows, columns], values[rows, columns]
    )

    assert np.allclose(
        linalg.multiply(matrix, vectors), (values * (weights > 0)) @ vectors
    )
    for fitted, weight, value in zip(
        linalg.fit_rows(matrix, vectors, 0.1), weights, values
    ):
        gram = vectors.T * weight @ vectors + 0.1 * weight.sum() * np.eye(3)
        assert np.allclose(gram @ fitted, vectors.T @ (weight * value))


def test_strided_ids_hash_evenly_across_buckets():
    sizes = np.bincount(linalg.scatter(np.arange(-4000, 4000) * 1024, 8))
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()


def test_elastic_net_solutions_satisfy_optimality_conditions():
    samples = np.random.default_rng(0).normal(size=(200, 6, 9)).cumsum(axis=2)
    moments = samples.transpose(0, 2, 1) @ samples
    l1 = np.repeat([0.0, 0.5, 5.0, 5000.0], 50)
    fitted = linalg.solve_elastic_net(moments, np.full(200, 0.5), l1)
    gradients = 2 * (
        np.einsum("rij,rj->ri", moments[:, :-1, :-1], fitted) - moments[:, :-1, -1]
    )
    gradients += fitted + l1[:, None] * np.sign(fitted)
    assert (np.abs(gradients) <= l1[:, None] * (fitted == 0) + 2e-3).all()
    sparsity = (fitted == 0).reshape(4, -1).mean(axis=1)
    assert sparsity[0] == 0 < sparsity[1] < sparsity[2] < sparsity[3] == 1
