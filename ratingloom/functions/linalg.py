"""Linear algebra on the bounded blocks of data processed by a single Spark task."""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.functions.metrics import TIE_DECIMALS

# Cells gathered per batch, small enough for their vectors to fit in the CPU cache.
CHUNK_CELLS = 8192
LANES_PER_PLACE = 16
# Minimum number of rows per batched linear solve.
SOLVED_ROWS = 64
# Batch size and per-coordinate convergence tolerance for coordinate descent.
DESCENT_ROWS = 512
DESCENT_TOLERANCE = 1e-6
# Number of sweeps between exact solves for the non-zero coefficients (the active set).
SWEEPS_PER_ACTIVE_SET_STEP = 6


class SparseRows(NamedTuple):
    """CSR-style sparse matrix. Row r has `lengths[r]` cells, stored from offset `starts[r]`."""

    starts: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    values: np.ndarray


def build_sparse_rows(
    rows: np.ndarray,
    n_rows: int,
    columns: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
) -> SparseRows:
    """Build a sparse matrix from cells that are already sorted by row."""
    lengths = np.bincount(rows, minlength=n_rows)
    return SparseRows(np.cumsum(lengths) - lengths, lengths, columns, weights, values)


def take_rows(matrix: SparseRows, rows: np.ndarray) -> SparseRows:
    """Select rows from a matrix without copying their cells."""
    return matrix._replace(starts=matrix.starts[rows], lengths=matrix.lengths[rows])


def get_cell_indices(matrix: SparseRows, rows: np.ndarray) -> np.ndarray:
    """Return the cell indices of the given rows, concatenated row by row."""
    lengths = matrix.lengths[rows]
    shifts = matrix.starts[rows] - np.cumsum(lengths) + lengths
    return np.arange(lengths.sum()) + np.repeat(shifts, lengths)


def get_padded_cell_indices(
    matrix: SparseRows, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell indices of the given rows as a padded 2D array, with a validity mask."""
    offsets = np.arange(matrix.lengths[rows].max())
    mask = offsets < matrix.lengths[rows, None]
    return (matrix.starts[rows, None] + offsets) * mask, mask


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2D array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, so dot products are cosine similarities."""
    matrix = matrix.astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def encode(ids: np.ndarray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ids, returning the sorted distinct ids and each input's index in them."""
    distinct = pc.unique(ids).sort()
    return distinct.to_numpy(), pc.index_in(ids, distinct).to_numpy()


def scatter(ids: np.ndarray, n_parts: int, salt: int = 0) -> np.ndarray:
    """Assign ids to partitions with Fibonacci hashing, which spreads patterned ids evenly.

    Use a different `salt` to subdivide one of the resulting partitions.
    """
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, salt + 1, 1 << 64))
    hashes = ids.astype(np.uint64) * multiplier >> np.uint64(32)
    return hashes.astype(np.int64) % n_parts


def _iter_padded_batches(
    matrix: SparseRows,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket rows by length and pad them for batched matrix multiplication.

    Yields row indices, cell indices, and a mask that is false for padding.
    """
    size_class = np.ceil(2 * np.log2(matrix.lengths + 3))
    for size in np.unique(size_class):
        bucket_rows = np.flatnonzero(size_class == size)
        batch_size = 1 + CHUNK_CELLS // (matrix.lengths[bucket_rows].max() + 16)
        for start in range(0, len(bucket_rows), batch_size):
            rows = bucket_rows[start : start + batch_size]
            yield rows, *get_padded_cell_indices(matrix, rows)


def multiply(matrix: SparseRows, vectors: np.ndarray) -> np.ndarray:
    """Compute the sparse-dense product `matrix @ vectors`, ignoring cell weights."""
    product = np.empty((len(matrix.starts), vectors.shape[1]))
    for rows, cells, mask in _iter_padded_batches(matrix):
        values = matrix.values[cells] * mask
        product[rows] = (
            values[:, None, :] @ vectors.take(matrix.columns[cells], axis=0)
        )[:, 0]
    return product


def row_moments(
    matrix: SparseRows, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compute moments for the weighted regression of each row's values on its columns' vectors.

    Yields row indices, total weights, and each row's sum of `w * z * z'` over its cells, where
    `z` is the column's vector followed by the cell's value. The sums are additive across tasks.
    """
    for rows, weights, (moments,) in multi_table_row_moments(
        matrix, [pad_vectors(vectors)]
    ):
        yield rows, weights, moments


def pad_vectors(vectors: np.ndarray) -> np.ndarray:
    """Append two zero columns and one zero row, as required by `multi_table_row_moments`."""
    return np.pad(vectors, ((0, 1), (0, 2)))


def _nonzero_columns(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of columns with any non-zero value, or `[0]` if there are none."""
    columns = np.flatnonzero(vectors.any(axis=0))
    return columns if len(columns) else np.arange(1)


def multi_table_row_moments(
    matrix: SparseRows, tables: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Compute `row_moments` for several tables from `pad_vectors`, reading each cell only once."""
    for rows, cells, mask in _iter_padded_batches(matrix):
        weights = matrix.weights[cells] * mask
        columns = np.where(mask, matrix.columns[cells], -1)
        values = (matrix.values[cells] * mask).astype(tables[0].dtype)
        # Most cells have unit weight and padding is already zero, so few points need scaling.
        to_scale = np.nonzero(weights != mask)
        scales = np.sqrt(weights[to_scale]).astype(values.dtype)[:, None]
        moments = []
        for table in tables:
            points = table.take(columns, axis=0)
            points[:, :, -2] = values
            points[to_scale] *= scales
            # The extra column bypasses NumPy's symmetric product path, which is slow at this size.
            moments.append((points[:, :, :-1].transpose(0, 2, 1) @ points)[:, :, :-1])
        yield rows, weights.sum(axis=1), moments


def solve_ridge(moments: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the ridge coefficients for each moment matrix from `row_moments`."""
    system = moments.astype(np.float64)
    np.einsum("rii->ri", system)[:, :-1] += penalties[:, None]
    return _solve_bordered(system)


def _solve_bordered(system: np.ndarray) -> np.ndarray:
    """Solve symmetric systems whose right-hand sides are stored in the last row and column.

    Cholesky factorization of the bordered matrix leaves only the back substitution to do.
    """
    system[:, -1, -1] = np.finfo(np.float64).max
    try:
        lower = np.linalg.cholesky(system)
    except np.linalg.LinAlgError:
        # With a very small penalty, rounding errors can break positive definiteness.
        return np.linalg.solve(system[:, :-1, :-1], system[:, :-1, -1:])[:, :, 0]
    solution = lower[:, -1, :-1].T.copy()
    for i in reversed(range(len(solution))):
        solution[i] /= lower[:, i, i]
        solution[:i] -= lower[:, i, :i].T * solution[i]
    return solution.T


def solve_elastic_net(
    moments: np.ndarray, l2: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return elastic net coefficients: `solve_ridge` with an additional per-row L1 penalty.

    Runs cyclic coordinate descent with soft thresholding, warm-started from the ridge solution.
    Descent identifies the zero coefficients early but then converges slowly, so an active-set
    step is applied every few sweeps to accelerate it.
    """
    rows = np.flatnonzero(l1)
    rank = moments.shape[1] - 1
    if not len(rows):
        return solve_ridge(moments, l2)
    # Factors that are zero in all of the fixed vectors stay zero and can be skipped.
    active = np.flatnonzero(np.einsum("rii->ri", moments)[:, :-1].any(axis=0))
    if 0 < len(active) < rank:
        fitted = np.zeros((len(moments), rank))
        indices = np.append(active, rank)
        fitted[:, active] = solve_elastic_net(
            moments[:, indices[:, None], indices], l2, l1
        )
        return fitted
    fitted = solve_ridge(moments, l2)
    system = np.ascontiguousarray(moments[rows, :-1].transpose(1, 2, 0), np.float64)
    curvature = np.einsum("iir->ir", system[:, :-1]) + l2[rows]
    threshold = l1[rows] / 2
    system[np.arange(rank), np.arange(rank)] = 0
    # Append -1 as a coefficient so one dot product gives a coordinate's partial residual.
    current = np.vstack([fitted[rows].T, np.full(len(rows), -1.0)]).copy()
    for sweep in count(1):
        previous = current.copy()
        for i, equation in enumerate(system):
            residual = np.einsum("jr,jr->r", equation, current)
            current[i] = (
                np.minimum(np.maximum(residual, -threshold), threshold) - residual
            ) / curvature[i]
        unconverged = np.abs(current - previous).max(axis=0) > DESCENT_TOLERANCE
        if 2 * np.count_nonzero(unconverged) <= len(rows):
            fitted[rows] = current[:-1].T
            state = rows, system, curvature, threshold, current, unconverged
            rows, system, curvature, threshold, current, unconverged = (
                x.compress(unconverged, axis=-1) for x in state
            )
        if not len(rows):
            return fitted
        if sweep % SWEEPS_PER_ACTIVE_SET_STEP == 0:
            pending = rows[unconverged]
            current[:-1, unconverged] = _active_set_step(
                moments[pending], l2[pending], l1[pending], current[:-1, unconverged].T
            ).T


def _active_set_step(
    moments: np.ndarray, l2: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Step towards the optimum for the sign pattern of `start` without increasing the objective."""
    signs, rank = np.sign(start), start.shape[1]
    active = np.pad(signs != 0, ((0, 0), (0, 1)), constant_values=True)
    system = (moments * (active[:, :, None] & active[:, None, :])).astype(np.float64)
    np.einsum("rii->ri", system)[:, :-1] += np.where(active[:, :-1], l2[:, None], 1.0)
    system[:, :-1, -1] -= l1[:, None] / 2 * signs
    system[:, -1, :-1] = system[:, :-1, -1]
    target = _solve_bordered(system)
    # The objective decreases at least until the first zero crossing, and often well beyond it.
    sign_flips = target * signs < 0
    crossings = np.divide(
        start, start - target, out=np.ones_like(start), where=sign_flips
    )
    step = crossings.min(axis=1, keepdims=True)
    truncated = np.where(
        sign_flips & (crossings == step), 0.0, start + step * (target - start)
    )
    candidates = np.stack([truncated, np.where(sign_flips, 0.0, target)], axis=1)
    costs = np.vecdot(
        candidates,
        candidates @ system[:, :rank, :rank] - 2 * system[:, None, -1, :rank],
    )
    return candidates[np.arange(len(candidates)), costs.argmin(axis=1)]


def fit_rows(
    matrix: SparseRows, vectors: np.ndarray, penalty: float, l1: float = 0.0
) -> np.ndarray:
    """Fit a least-squares vector per row, scaling the L2 and L1 penalties by its total weight."""
    return fit_rows_multi_table(matrix, [vectors], [(penalty, l1)])[0]


def fit_rows_multi_table(
    matrix: SparseRows,
    vectors: Sequence[np.ndarray],
    penalties: Sequence[tuple[float, float]],
) -> list[np.ndarray]:
    """Run `fit_rows` for several vector tables in one pass, each with its own (L2, L1) penalty."""
    fitted = [
        np.zeros((len(matrix.starts), table.shape[1]), table.dtype) for table in vectors
    ]
    # All-zero columns get a zero coefficient, so skip gathering and multiplying them.
    active_cols = [_nonzero_columns(table) for table in vectors]
    tables = [
        pad_vectors(table.take(cols, axis=1))
        for table, cols in zip(vectors, active_cols)
    ]
    batches = multi_table_row_moments(matrix, tables)
    batch_size = DESCENT_ROWS if any(l1 for _, l1 in penalties) else SOLVED_ROWS
    for rows, weights, *moments in _coalesce_batches(
        ((*x[:2], *x[2]) for x in batches), batch_size
    ):
        for coefs, cols, table_moments, (l2, l1) in zip(
            fitted, active_cols, moments, penalties
        ):
            coefs[rows[:, None], cols] = solve_elastic_net(
                table_moments, l2 * weights, l1 * weights
            )
    return fitted


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, ...]], n_rows: int
) -> Iterator[Sequence]:
    def concat_buffered() -> Sequence:
        return (
            [np.concatenate(parts) for parts in zip(*buffer)]
            if len(buffer) > 1
            else buffer[0]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(rows) for rows, *_ in buffer) >= n_rows:
            yield concat_buffered()
            buffer = []
    if buffer:
        yield concat_buffered()


def count_below(
    ascending: np.ndarray, rows: np.ndarray, values: np.ndarray | float
) -> np.ndarray:
    """Count the entries smaller than each value in its sorted row, using binary search."""
    counts = np.zeros(len(rows), np.int64)
    width = ascending.shape[1]
    for bit in reversed(range(width.bit_length())):
        probe = np.minimum(counts + (1 << bit), width)
        counts = np.where(ascending[rows, probe - 1] < values, probe, counts)
    return counts


def top_k_columns(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` columns of each row as (row, zero-based rank, column).

    Ties are broken by lowest column index. Columns scored negative infinity are excluded.
    """
    n_rows, width = scores.shape
    cutoff = np.full((n_rows, 1), np.finfo(scores.dtype).min)
    if width > k:
        # Assign columns to lanes round-robin. The top k lane maxima come from distinct columns, so
        # scores below the kth (minus a tie tolerance) can be pruned, leaving few columns to sort.
        n_lanes = min(width, LANES_PER_PLACE * k)
        lane_size = width // n_lanes
        maxima = (
            scores[:, : lane_size * n_lanes]
            .reshape(n_rows, lane_size, n_lanes)
            .max(axis=1)
        )
        cutoff = np.maximum(
            cutoff, np.partition(maxima, -k)[:, -k, None] - 2 * 10.0**-TIE_DECIMALS
        )
    rows, columns = np.unravel_index(np.flatnonzero(scores >= cutoff), scores.shape)
    order = np.lexsort((-np.rint(scores[rows, columns] * 10.0**TIE_DECIMALS), rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    in_top_k = ranks < k
    return rows[in_top_k], ranks[in_top_k], columns[order][in_top_k]
