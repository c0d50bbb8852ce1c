"""Build per-document word-shingle sets, ordered by ascending document frequency.

Documents are partitioned into blocks. Each block counts its shingles locally and sends each
distinct shingle to the task that aggregates its hash range, which returns the corpus-wide
frequency. A shingle common to most documents is thus shuffled once per block, not per document.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.hashing import splitmix64
from ratingloom.llm.batches import (
    TextBuffer,
    arrow_schema,
    build_byte_table,
    lengths_to_offsets,
    packed,
    run_offsets,
    sorted_distinct,
    rebatch_by_text_bytes,
    unpacked,
)
from ratingloom.llm.corpus import WHITESPACE, select_texts
from ratingloom.llm.spread import repartition_and_group, random_group
from ratingloom.session import compute_task_count

# Defaults for the number of words per shingle and the near-duplicate similarity threshold.
SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
# Blocks are sized so that their word count roughly matches the target row count per task.
BYTES_PER_WORD = 6
ROW_OVERHEAD_BYTES = 100
WORD_BYTES = build_byte_table(lambda byte: byte not in WHITESPACE.encode())
# Frequencies are rounded up to log-scale levels, this many per doubling. Level 0 is one document.
LEVELS_PER_DOUBLING = 4
# An inverted list longer than this is never collected in a single task.
SHORT_LIST = 256
# The parity bitmap size in 64-bit words, and the number of smallest hashes used for `flavour`.
PARITY_WORDS = 4
FINGERPRINT_SHINGLES = 16

RANKED_SET_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, shared array<bigint>, prefix array<bigint>,"
    " n_shared bigint, n_listed int, n_short int, typicality float, longest_list double,"
    " parity array<bigint>, flavour bigint"
)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as an exact fraction. Its checks accept scalars, arrays or columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert a decimal similarity such as 0.9 to an exact fraction."""
        if not 0.5 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0.5 and at most 1, not {similarity}"
            )
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether two sets with `overlap` shingles in common meet the threshold."""
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        return -(-size * self.above // self.below)


def build_ranked_sets(
    documents: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Return one row per `doc_id` with the `size` of its shingle set and prefix-filtering columns.

    The other columns are null if the set has too many unique shingles to match any other set:

    - `digest` identifies the set, and `shared` holds its `n_shared` shingles that occur elsewhere.
    - `prefix` holds the rarest shared shingles, in a global order. The prefixes of two similar sets
      have two shingles in common, one of them among the first `n_listed` of both.
    - The first `n_short` prefix shingles have short inverted lists. `typicality` measures how
      common the prefix is, and `longest_list` is the document frequency of the last listed shingle.
    - `parity` is a bitmap in which every shingle flips one bit. `flavour` is a fingerprint in which
      each of the smallest few hashes sets one bit.
    """
    texts_df = select_texts(documents)
    n_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = compute_task_count(texts_df.sparkSession, n_bytes // BYTES_PER_WORD)
    blocks = repartition_and_group(
        texts_df.withColumn("block", random_group("doc_id", n_blocks)),
        "block",
        n_blocks,
    )
    schema = arrow_schema(RANKED_SET_SCHEMA)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_by_range(block, width, n_blocks)

    def rank_block(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        sets = shingle_sets(block, width)
        _, inverse_idx = np.unique(
            np.concatenate(list(sets.values())), return_inverse=True
        )
        levels = unpacked(block_levels.sort_by("range")["levels"], np.uint8)[0][
            inverse_idx
        ]
        levels_by_doc = np.split(
            levels,
            lengths_to_offsets([len(shingles) for shingles in sets.values()])[1:-1],
        )
        ranked = [
            _rank_shingles(*item, doc_levels, threshold)
            for item, doc_levels in zip(sets.items(), levels_by_doc)
        ]
        return pa.Table.from_pylist(ranked, schema)

    counts_df = blocks.applyInArrow(
        count_shingles, "range int, block int, keys binary, counts binary"
    )
    counts_by_range = repartition_and_group(counts_df, "range", n_blocks)
    levels_df = counts_by_range.applyInArrow(
        _compute_frequency_levels, "range int, block int, levels binary"
    )
    return blocks.cogroup(
        repartition_and_group(levels_df, "block", n_blocks)
    ).applyInArrow(rank_block, RANKED_SET_SCHEMA)


def shingle_sets(block: pa.Table, width: int) -> dict[int, np.ndarray]:
    """Return the sorted 64-bit hashes of each document's distinct shingles."""
    shingles_by_doc = defaultdict(list)
    for batch in rebatch_by_text_bytes(block.to_batches()):
        buffer = TextBuffer(pc.ascii_lower(batch["text"]))
        words = buffer.runs(WORD_BYTES)
        hashes = buffer.hashes(words)
        words_left = words.offsets[1:][words.owners()] - np.arange(len(hashes))
        shingles = splitmix64(hashes)
        for step in range(1, width):
            shingles = splitmix64(
                shingles + np.roll(hashes, -step) * (words_left > step)
            )
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        for doc_id, start, n in zip(
            batch["doc_id"].to_pylist(), words.offsets, n_shingles
        ):
            shingles_by_doc[doc_id].append(shingles[start : start + n])
    return {
        doc_id: sorted_distinct(np.concatenate(parts))
        for doc_id, parts in shingles_by_doc.items()
    }


def _count_by_range(block: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Return a block's distinct shingles and their counts, with one row per hash range.

    Within a range, shingles are keyed by the low 32 bits of their hash. A collision inflates both
    frequencies consistently across blocks, which can add a candidate but never drops one.
    """
    shingles = np.concatenate(list(shingle_sets(block, width).values()))
    distinct, counts = np.unique(shingles, return_counts=True)
    range_ids = (((distinct >> 32) * np.uint64(n_ranges)) >> 32).astype(np.int32)
    offsets = run_offsets(range_ids)
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "keys": packed(distinct.astype(np.uint32), offsets),
            "counts": packed(counts.astype(np.uint32), offsets),
        }
    )


def _compute_frequency_levels(counts: pa.Table) -> pa.Table:
    """Sum the counts across blocks and return the frequency levels of each block's shingles."""
    keys, offsets = unpacked(counts["keys"], np.uint32)
    _, inverse_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse_idx, unpacked(counts["counts"], np.uint32)[0])
    levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)
    packed_levels = packed(levels[inverse_idx], offsets)
    return counts.select(["range", "block"]).append_column("levels", packed_levels)


def _rank_shingles(
    doc_id: int, shingles: np.ndarray, levels: np.ndarray, threshold: Threshold
) -> dict:
    size = len(shingles)
    n_shared = np.count_nonzero(levels)
    n_listed = n_shared - threshold.least_overlap(size) + 1
    if size == 0 or n_listed < 1:
        return {"doc_id": doc_id, "size": size}
    n_unshared = size - n_shared
    rarest = np.argsort(levels, kind="stable")[: n_unshared + n_listed + 1]
    prefix = rarest[n_unshared:]
    list_lengths = 2 ** (levels[prefix] / LEVELS_PER_DOUBLING)
    bits = (shingles % (64 * PARITY_WORDS)).astype(np.intp)
    return {
        "doc_id": doc_id,
        "size": size,
        "digest": blake2b(shingles, digest_size=16).digest(),
        "shared": shingles[levels > 0].view(np.int64),
        "prefix": shingles[prefix].view(np.int64),
        "n_shared": n_shared,
        "n_listed": n_listed,
        "n_short": np.count_nonzero(list_lengths <= SHORT_LIST),
        "typicality": levels[rarest].mean(),
        "longest_list": list_lengths[n_listed - 1],
        "parity": np.packbits(np.bincount(bits, minlength=64 * PARITY_WORDS) & 1).view(
            np.int64
        ),
        "flavour": np.bitwise_or.reduce(1 << bits[:FINGERPRINT_SHINGLES] % 64),
    }
