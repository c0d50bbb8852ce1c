"""Test that a Python worker holds only a few blocks in memory, regardless of task size."""

import numpy as np
import pyarrow as pa
import pytest

from ratingloom.operators import blocks
from ratingloom.operators.blocks import BlockMatrix
from ratingloom.session import TASK_ROWS
from tests.helpers import settings

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_dense_matrix(spark, n_users: int) -> BlockMatrix:
    """Build a synthetic matrix in which every user rates 100 movies."""
    ratings = spark.range(100 * n_users).selectExpr(
        "id DIV 100 AS user_id", "id % 100 AS movie_id", "1 AS weight", "3D AS total"
    )
    effects = spark.range(n_users).selectExpr("id AS user_id", "0D AS b_u")
    return BlockMatrix(ratings, effects, 100 * n_users)


def test_task_receives_blocks_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes], "n_blocks": [len(batch)]})

    with make_dense_matrix(spark, 20_000) as matrix:
        sizes = matrix.blocks.coalesce(1).mapInArrow(
            get_batch_sizes, "n_bytes bigint, n_blocks bigint"
        )
        max_bytes, n_blocks = sizes.selectExpr("max(n_bytes)", "sum(n_blocks)").first()
    assert n_blocks == matrix.n_blocks
    assert max_bytes < 16 << 20


def test_batch_limit_is_restored_only_after_last_overlapping_context_exits(spark):
    original_limit = spark.conf.get(BATCH_BYTES)
    first = make_dense_matrix(spark, 1).__enter__()
    second = make_dense_matrix(spark, 2)
    with second:
        first.__exit__()
        assert spark.conf.get(BATCH_BYTES) == str(4 << 20)
    assert spark.conf.get(BATCH_BYTES) == original_limit


@pytest.mark.parametrize("fan_in", [blocks.FAN_IN, 2])
def test_partial_sums_are_merged_with_bounded_memory(spark, monkeypatch, fan_in):
    original_merge = blocks._add_up
    n_users = 960
    n_blocks = 48
    width = 4000

    def merge_with_memory_limit(rows, *args):
        if rows.nbytes > 6 << 20:
            raise MemoryError(f"a worker holds {rows.nbytes} bytes of sums")
        return original_merge(rows, *args)

    def count_by_movie(block):
        return np.outer(np.bincount(block.movies), np.ones(width))

    monkeypatch.setattr(blocks, "_add_up", merge_with_memory_limit)
    monkeypatch.setattr(blocks, "HELD_NUMBERS", 0)
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    with settings(spark, {TASK_ROWS: 100 * n_users // n_blocks}):
        with make_dense_matrix(spark, n_users) as matrix:
            totals = matrix.sum_by_movie(count_by_movie, 100 * width)
            actual = totals.selectExpr("movie_id", "array_distinct(features)").collect()
    assert sorted(map(tuple, actual)) == [
        (movie_id, [n_users]) for movie_id in range(100)
    ]


def test_running_total_handles_new_movies_and_empty_partial_sums():
    partial_sums = [
        blocks._Sums(np.array(ids, np.int64), np.ones((len(ids), 2)), np.ones(1))
        for ids in ([], [5, 7], [], [3, 5])
    ]
    total = blocks._sum_batches(
        (partial.packed(0, 0) for partial in partial_sums), np.float64
    )
    assert [part.tolist() for part in total] == [
        [3, 5, 7],
        [[1, 1], [2, 2], [1, 1]],
        [4],
    ]
