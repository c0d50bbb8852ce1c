"""Test the deduplication hash index: byte-exact matching, bucket splits and incremental writes."""

from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest

from ratingloom.llm.exact_dedup import BucketDirectory, TextIndex, find_copies
from tests.helpers import Stopped, assert_same_rows, stopping_before
from tests.llm.helpers import table


def expected_dedup_rows(rows, select_canonical=max) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return [
        (
            doc_id,
            select_canonical(ids),
            len(ids),
            doc_id == select_canonical(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory([1])
    for bucket, slots in [(1, [2, 3]), (3, [2, 2, 6, 7]), (2, [4, 5, 6, 7])]:
        directory.split(bucket)
        assert directory.slots.tolist() == slots
    directory.split(5, times=2)
    assert directory.slots.tolist() == [*[4] * 4, 20, 21, 22, 23, *[6] * 4, *[7] * 4]
    assert (
        BucketDirectory(set(directory.slots.tolist())).slots.tolist()
        == directory.slots.tolist()
    )


def test_handles_edge_case_rows_and_cleans_up_intermediate_files(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (6, long_text),
        (7, long_text),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("scratch-*"))
    actual = find_copies(
        table(spark, "documents", [*rows, (None, "a")]), "first", bucket_bytes=999
    )
    assert_same_rows(actual, expected_dedup_rows(rows, min))
    assert len(set(checkpoint_dir.glob("scratch-*")) - paths_before) == 1


def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path):
    rows = [(i, f"{i % 40:0{i % 8}}" if i % 3 else "hot") for i in range(150)]
    documents = table(spark, "documents", rows)
    index = TextIndex(spark, str(tmp_path), bucket_bytes=500, hash_bits=2)
    index.insert(documents, "all")
    assert sorted(index.buckets()) == [4, 5, 6, 7]
    assert_same_rows(index.look_up(documents), expected_dedup_rows(rows))


def test_incremental_insert_rewrites_only_affected_buckets_and_is_idempotent(
    spark, tmp_path
):
    first_batch = [(i, f"text {i % 50}") for i in range(70)]
    second_batch = [(100, "text 3"), (101, "new")]
    index = TextIndex(spark, str(tmp_path / "index"), bucket_bytes=2500)
    index.insert(table(spark, "documents", first_batch), "first")
    buckets_before = index.buckets()
    row_counts = [
        spark.read.parquet(f"{tmp_path}/index/{path}").count()
        for path in buckets_before.values()
    ]
    assert sum(row_counts) == 50 and max(row_counts) <= 12

    with stopping_before("index"), pytest.raises(Stopped):
        index.insert(table(spark, "documents", second_batch), "second")
    assert index.buckets() == buckets_before
    for _ in range(2):
        index.insert(table(spark, "documents", second_batch), "second")
    assert 1 <= len(buckets_before.items() - index.buckets().items()) <= 2

    actual = index.look_up(
        table(spark, "documents", [*first_batch, *second_batch, (102, "")])
    )
    assert_same_rows(
        actual,
        [
            *expected_dedup_rows(first_batch + second_batch),
            (102, 102, 0, True, sha256().hexdigest()),
        ],
    )
