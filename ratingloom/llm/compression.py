"""Compressing integer vectors into short codes by product quantization.

A vector is cut into parts, and each part is replaced by the number of its nearest codebook entry.
That entry is found by LAESA (Mico, Oncina and Vidal, 1994). A part's distances to a few fixed
pivots are computed once and stored with it. In each round only the entries are measured against the
pivots; by the triangle inequality, the differences bound every distance from below. Entries are
then evaluated exactly in the order of their bounds, until the next bound exceeds the best distance.

No vector is ever shuffled: a round scans the stored parts and moves one sum per entry and task.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.linalg import to_list_array, to_matrix
from ratingloom.llm.batches import packed
from ratingloom.llm.embeddings import (
    cast_to_exact_dtype,
    filter_finite_vectors,
    infer_element_type,
    padded_matrix,
    clip_to_int64,
)
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.sources.commits import OutputTable

N_SUBVECTORS = 4
N_ROUNDS = 4
N_PIVOTS = 12
# A code uses one byte per subvector.
MAX_ENTRIES = 256
# Subvectors are searched in chunks. Each search step evaluates candidates up to the next offset.
SUBVECTORS_PER_CHUNK = 512
SEARCH_STEP_OFFSETS = (0, 8, 24, 48, 80, 112, 144, 176, 216, MAX_ENTRIES)
# Pivot distances are quantized into equal-width bins (rings) so that a bound fits in one byte.
N_RINGS = 256
# Subtract 1 because adjacent rings share a boundary; the remainder allows for float32 rounding.
RING_SLACK = 1.001
# float32 represents every integer below this limit exactly.
FLOAT32_EXACT_INT_LIMIT = 2.0**24
HALF_BITS = 32
CODEBOOK_SCHEMA = (
    "is_pivot boolean, part bigint, number bigint, components array<bigint>"
)


class PivotSearch:
    """Exact nearest-neighbour search over one codebook. `n_evaluated` counts exact distances.

    `gaps[pivot, ring, entry]` is the entry's distance from that ring, measured in rings. A
    subvector's lower bounds are therefore the element-wise maximum of one stored row per pivot.
    """

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries = entries
        pivot_dists = distances(entries, pivots)
        # The last ring is unbounded, so a few outliers do not loosen the bounds of other entries.
        self.ring_width = 2 * max(float(np.median(pivot_dists)), 1.0) / N_RINGS
        gaps = (
            np.arange(N_RINGS, dtype=np.int16)[:, None]
            - self._rings(pivot_dists)[:, None]
        )
        self.gaps = np.abs(gaps).astype(np.uint8)
        self.n_evaluated = 0

    def nearest(
        self, subvectors: np.ndarray, pivot_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest entry index (lowest on ties) and squared distance."""
        subvectors, entries = _cast_to_narrowest_exact_dtype(subvectors, self.entries)
        chunks = [
            slice(start, start + SUBVECTORS_PER_CHUNK)
            for start in range(0, len(subvectors), SUBVECTORS_PER_CHUNK)
        ]
        results = [
            self._walk(subvectors[chunk], entries, self.bounds(pivot_dists[chunk]))
            for chunk in chunks
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def bounds(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return subvector-to-entry lower bounds in rings, before subtracting `RING_SLACK`."""
        bounds = np.zeros((len(pivot_dists), len(self.entries)), np.uint8)
        for gaps, rings in zip(self.gaps, self._rings(pivot_dists)):
            np.maximum(bounds, gaps.take(rings, axis=0), out=bounds)
        return bounds

    def _rings(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return the ring index of each point, with one row per pivot."""
        return np.minimum(pivot_dists.T / self.ring_width, N_RINGS - 1).astype(
            np.int16, order="C"
        )

    def _walk(
        self, subvectors: np.ndarray, entries: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Keys pack the squared distance and entry index, so the minimum breaks ties by index.
        int_dtype = object if subvectors.dtype == object else np.int64
        subvector_terms, entry_terms = (
            MAX_ENTRIES * (x * x).sum(axis=1).astype(int_dtype)
            for x in (subvectors, entries)
        )
        entry_terms += np.arange(len(entries))
        order = np.argsort(bounds, axis=1, kind="stable")
        active = np.arange(len(subvectors))
        keys = np.empty(len(subvectors), int_dtype)
        for start, end in pairwise(SEARCH_STEP_OFFSETS):
            candidates = order[active, start:end]
            products = (entries.take(candidates, axis=0) @ subvectors[active, :, None])[
                :, :, 0
            ].astype(int_dtype)
            self.n_evaluated += candidates.size
            min_keys = subvector_terms[active] + (
                entry_terms[candidates] - 2 * MAX_ENTRIES * products
            ).min(axis=1)
            keys[active] = np.minimum(keys[active], min_keys) if start else min_keys
            if end >= len(entries):
                break
            radius = (
                np.sqrt((keys[active] // MAX_ENTRIES).astype(float)) / self.ring_width
            )
            active = active[bounds[active, order[active, end]] <= radius + RING_SLACK]
        return (keys % MAX_ENTRIES).astype(np.intp), keys // MAX_ENTRIES


def _cast_to_narrowest_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to the narrowest dtype that keeps their row dot products exact."""
    exact_matrices = cast_to_exact_dtype(*matrices)
    if all((x * x).sum(axis=1).max() < FLOAT32_EXACT_INT_LIMIT for x in exact_matrices):
        return [x.astype(np.float32) for x in exact_matrices]
    return exact_matrices


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot as float32."""
    points, pivots = cast_to_exact_dtype(points, pivots)
    squared_dists = [
        np.square(points - pivot).sum(axis=1).astype(float) for pivot in pivots
    ]
    return np.sqrt(np.column_stack(squared_dists)).astype(np.float32)


def select_pivots(entries: np.ndarray, n_pivots: int) -> np.ndarray:
    """Greedily select entries as pivots, maximizing the total distance to previous pivots."""
    selected = [0]
    total_dists = np.zeros(len(entries))
    while len(selected) < min(n_pivots, len(entries)):
        total_dists += distances(entries, entries[selected[-1:]])[:, 0]
        total_dists[selected] = -np.inf
        selected.append(int(total_dists.argmax()))
    return entries[selected]


@dataclass(frozen=True)
class Codebooks:
    """Integer `entries` and fixed `pivots`, both indexed by (subspace, point, component)."""

    entries: np.ndarray
    pivots: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of a full vector."""
        return len(self.entries) * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the digest of all entries, serialized as comma-separated decimal numbers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the entries and pivots as the current version of the Parquet table at `path`."""
        if not self.entries.size:
            raise ValueError("codebooks without entries cannot be stored")
        tables = []
        for is_pivot, points in ((False, self.entries), (True, self.pivots)):
            subspaces, indices = np.indices(points.shape[:2]).reshape(2, -1)
            keys = {
                "is_pivot": np.full(len(subspaces), is_pivot),
                "part": subspaces,
                "number": indices,
            }
            tables.append(
                pa.table(
                    keys | {"components": to_list_array(points[subspaces, indices])}
                )
            )
        df = spark.createDataFrame(pa.concat_tables(tables), CODEBOOK_SCHEMA)
        OutputTable(spark, path).replace(df.coalesce(1), self.sha256())

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sha256: str | None = None
    ) -> "Codebooks":
        """Load the current codebooks from `path`, or the version `sha256` for older codes."""
        table = OutputTable(spark, path)
        commits = [
            commit for commit in table.history() if sha256 in (None, commit.label)
        ]
        if not commits:
            raise FileNotFoundError(f"no such codebooks at {path}")
        rows = table.read(commits[-1:]).orderBy("part", "number").toArrow()
        points = to_matrix(rows["components"])
        is_pivot = rows["is_pivot"].to_numpy()
        shape = len(rows["part"].unique()), -1, points.shape[1]
        codebooks = cls(
            points[~is_pivot].reshape(shape), points[is_pivot].reshape(shape)
        )
        if codebooks.sha256() != commits[-1].label:
            raise ValueError(
                f"the codebooks at {path} have changed since they were stored"
            )
        return codebooks

    def encode(self, vectors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors as `compress_vectors` does. Their length must not exceed `width`."""
        return self._coded(self._located(_filter_valid_vectors(vectors, carry)), carry)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Return `vec_id` and the `embedding` reconstructed from `code`, dropping null codes."""
        entries = self.entries

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                indices = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8)
                subvectors = entries[
                    np.arange(len(entries)), indices.reshape(len(batch), -1)
                ]
                vectors = to_list_array(subvectors.reshape(len(batch), -1))
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})

        valid_df = codes.select(F.col("vec_id").cast("bigint"), "code").filter(
            "code IS NOT NULL"
        )
        return valid_df.mapInArrow(
            decode_batches, "vec_id bigint, embedding array<bigint>"
        )

    def _parts(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        if batch["embedding"].value_lengths().to_numpy().max() > self.width:
            raise ValueError(
                f"these codebooks take vectors of at most {self.width} components"
            )
        return np.hsplit(padded_matrix(batch, self.width), len(self.entries))

    def _located(self, df: DataFrame) -> DataFrame:
        """Add a `to_pivots` column with the distances from each subvector to its pivots."""

        def add_pivot_dists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                pivot_dists = np.hstack(
                    list(map(distances, self._parts(batch), self.pivots))
                )
                yield batch.append_column("to_pivots", to_list_array(pivot_dists))

        return df.mapInArrow(
            add_pivot_dists, f"{df.schema.toDDL()}, to_pivots array<float>"
        )

    def _assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the subvectors, nearest entry indices and squared distances for each subspace."""
        subspace_dists = np.hsplit(to_matrix(batch["to_pivots"]), len(self.entries))
        for subvectors, pivot_dists, *codebook in zip(
            self._parts(batch), subspace_dists, self.entries, self.pivots
        ):
            yield subvectors, *PivotSearch(*codebook).nearest(subvectors, pivot_dists)

    def _refined(self, pivot_dists_df: DataFrame) -> "Codebooks":
        """Set each entry to the floored mean of its subvectors. Unused entries are unchanged."""
        n_parts, n_entries, subvector_dim = self.entries.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Sum the high and low 32 bits separately so that per-task totals do not overflow.
            counts, high, low = np.zeros(
                (3, n_parts, n_entries, subvector_dim), np.int64
            )
            for batch in filter(len, batches):
                for i, (subvectors, nearest, _) in enumerate(self._assign(batch)):
                    counts[i] += np.bincount(nearest, minlength=n_entries)[:, None]
                    np.add.at(high[i], nearest, subvectors >> HALF_BITS)
                    np.add.at(low[i], nearest, subvectors & ((1 << HALF_BITS) - 1))
            is_used = counts > 0
            sums = [
                np.flatnonzero(is_used),
                counts[is_used],
                high[is_used],
                low[is_used],
            ]
            yield pa.record_batch(sums, ["cell", "n", "high", "low"])

        partial_sums_df = pivot_dists_df.select("embedding", "to_pivots").mapInArrow(
            sum_partition, "cell bigint, n bigint, high bigint, low bigint"
        )
        total = F.expr(f"sum(high::decimal(20, 0) * {1 << HALF_BITS} + low) AS total")
        totals_df = partial_sums_df.groupBy("cell").agg(total, F.sum("n").alias("n"))
        means = totals_df.selectExpr(
            "cell", "total DIV n - int(total % n < 0) AS mean"
        ).toArrow()
        entries = self.entries.copy()
        entries.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
        return replace(self, entries=entries)

    def _coded(self, pivot_dists_df: DataFrame, carry: Sequence[str]) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                _, nearest, errors = zip(*self._assign(batch))
                indices = np.column_stack(nearest).astype(np.uint8)
                codes = packed(
                    indices.ravel(), np.arange(len(batch) + 1) * len(nearest)
                )
                error = clip_to_int64(
                    sum(clip_to_int64(err).astype(object) for err in errors)
                )
                passthrough = batch.drop_columns(["embedding", "to_pivots"])
                yield passthrough.append_column("code", codes).append_column(
                    "error", pa.array(error)
                )

        passthrough_df = pivot_dists_df.drop("embedding", "to_pivots")
        encoded_df = pivot_dists_df.mapInArrow(
            encode_batches,
            f"{passthrough_df.schema.toDDL()}, code binary, error bigint",
        )
        output_cols = ["vec_id", "code", "error"]
        return encoded_df.select(*output_cols, *passthrough_df.columns[1:]).toDF(
            *output_cols, *carry
        )


class CompressedVectors(NamedTuple):
    """Trained codebooks and the `codes` of the training vectors."""

    codebooks: Codebooks
    codes: DataFrame


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = N_SUBVECTORS,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = N_ROUNDS,
    n_pivots: int = N_PIVOTS,
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on all rows of `vec_id` and an integer `embedding`, and encode them.

    Codebooks are initialized from the `n_entries` vectors with the smallest IDs. Each iteration
    assigns every subvector to its nearest entry and updates the entries to the floored means. The
    codes contain `vec_id`, `code` (one byte per subvector), the squared `error`, and the
    passthrough columns in `carry`. All arithmetic is exact, but errors saturate at the int64
    maximum. `n_pivots` only affects performance.

    Ties resolve to the lowest entry index. Rows with a null ID, vector or component are dropped.
    Vectors are zero-padded to the maximum length, rounded up to a multiple of `n_parts`. Duplicate
    rows are kept in both training and output. Fewer than `n_entries` rows give smaller codebooks,
    and empty input gives empty codebooks and no codes. Other columns are ignored.
    """
    if min(n_parts, n_entries, n_pivots, n_rounds + 1) < 1 or n_entries > MAX_ENTRIES:
        raise ValueError(
            f"sizes must be positive, with at most {MAX_ENTRIES} entries a codebook"
        )
    valid_df = _filter_valid_vectors(vectors, carry)
    subvector_dim = math.ceil(
        (valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1) / n_parts
    )
    seeds_df = (
        valid_df.select("vec_id", "embedding")
        .orderBy("vec_id", "embedding")
        .limit(n_entries)
    )
    if not Sized.of_numbers(
        seeds_df, n_entries, n_parts * subvector_dim
    ).fits_broadcast:
        raise ValueError(
            "the codebooks for such long vectors exceed the broadcast limit"
        )
    entries = np.stack(
        np.hsplit(padded_matrix(seeds_df.toArrow(), n_parts * subvector_dim), n_parts)
    )
    if not entries.size:
        empty_codebooks = Codebooks(entries, entries)
        return CompressedVectors(
            empty_codebooks, empty_codebooks.encode(vectors.limit(0), carry)
        )
    codebooks = Codebooks(
        entries, np.stack([select_pivots(codebook, n_pivots) for codebook in entries])
    )
    pivot_dists_df = materialize(codebooks._located(valid_df)).df
    for _ in range(n_rounds):
        codebooks = codebooks._refined(pivot_dists_df)
    return CompressedVectors(
        codebooks, materialize(codebooks._coded(pivot_dists_df, carry)).df
    )


def _filter_valid_vectors(vectors: DataFrame, carry: Sequence[str]) -> DataFrame:
    if infer_element_type(vectors) != "bigint":
        raise TypeError(
            "only integer vectors can be compressed; see embeddings.quantized"
        )
    passthrough_cols = [
        vectors[name].alias(f"carried_{i}") for i, name in enumerate(carry)
    ]
    return filter_finite_vectors(vectors, "bigint", *passthrough_cols)
