"""Packing tokenized documents into training sequences with little padding.

Each document is split into pieces of the full sequence length, plus a remainder. Documents are
randomly assigned to groups, and each group is bin-packed independently using first-fit decreasing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    packed,
    concat_ranges,
    rebatch_by_text_bytes,
)
from ratingloom.llm.corpus import select_texts
from ratingloom.llm.spread import repartition_by_group, random_group
from ratingloom.llm.tokenizing import Encoder, Vocabulary

CAPACITY = 1024
GROUP_DOCUMENTS = 8192
ID_BYTES = 4
# Bytes of text per encoding batch. Larger batches have a higher proportion of repeated words.
ENCODED_BYTES = 8 << 20
# A sequence id is the group id followed by this many bits for the sequence's index in the group.
SEQUENCE_BITS = 32

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int = 0,
    capacity: int = CAPACITY,
    group_documents: int = GROUP_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, the token `ids` as little-endian 32-bit integers, its `sequence_id`, and
    its `offset` in that sequence. Pieces in a sequence are contiguous. Larger groups need less
    padding.

    A null or empty text yields only `end_id`; a long text is split into as many pieces as needed.
    Length ties are broken by id, so the result does not depend on partitioning. Duplicate rows are
    each packed. Rows with a null id are dropped. Empty input gives empty output.
    Other columns are ignored.
    """
    texts_df = select_texts(documents)
    n_groups = max(1, -(-texts_df.count() // group_documents))
    return bin_pack_pieces(
        tokenize_and_split(texts_df, vocabulary, end_id, capacity),
        capacity,
        n_groups,
        seed,
    )


def tokenize_and_split(
    texts_df: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into full-length pieces plus a remainder."""
    schema = arrow_schema(PIECE_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in rebatch_by_text_bytes(batches, ENCODED_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            starts = capacity * concat_ranges(0, n_pieces)
            doc_tokens = np.repeat(n_tokens, n_pieces)
            lengths = np.minimum(capacity, doc_tokens - starts)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_pieces)
            pieces = packed(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                [doc_ids, starts, lengths, doc_tokens, pieces], schema
            )

    return texts_df.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def bin_pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Add `sequence_id` and `offset` using first-fit decreasing within random document groups.

    Spark sorts each group, spilling to disk if needed, and the pieces are streamed to the packer. A
    task holds one batch of pieces and about one bin per document, regardless of document length.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            rows = zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            for i, (group, length) in enumerate(rows):
                if packer is None or packer.group != group:
                    packer = _SequencePacker(group, capacity)
                assignments[:, i] = packer.put(length)
            output_batch = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield output_batch.append_column("offset", pa.array(assignments[1]))

    grouped_df = pieces.withColumn("group", random_group("doc_id", n_groups, seed))
    sort_keys = "group", F.desc("length"), "doc_id", "start"
    sorted_df = repartition_by_group(
        grouped_df, "group", n_groups
    ).sortWithinPartitions(*sort_keys)
    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    return sorted_df.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `capacity`, `n_tokens` and the piece `offsets`.

    The offsets mark where the attention mask should reset.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


class TournamentTree:
    """Binary tree with bins as leaves, where each node stores its subtree's maximum free capacity."""

    def __init__(self, n_bins: int, capacity: int):
        self.capacity = capacity
        self.first_leaf = 1 << (n_bins - 1).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def put(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in; return the bin index and the item's offset."""
        free_capacity, node = self.room, 1
        if length > free_capacity[node]:
            raise ValueError(f"no bin has room for {length} tokens")
        while node < self.first_leaf:
            node = 2 * node + (free_capacity[2 * node] < length)
        assignment = node - self.first_leaf, self.capacity - free_capacity[node]
        free_capacity[node] -= length
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return assignment

    def make_room(self, length: int) -> None:
        """Double the bin count if no bin fits `length`; the old tree becomes the left subtree."""
        if length > self.room[1]:
            new_tree = [self.capacity] * (4 * self.first_leaf)
            for level in range(self.first_leaf.bit_length()):
                new_tree[2 << level : 3 << level] = self.room[1 << level : 2 << level]
            self.room, self.first_leaf = new_tree, 2 * self.first_leaf


class _SequencePacker:
    """Packs one group's pieces, which must arrive longest first. Full-length pieces need no bin."""

    def __init__(self, group: int, capacity: int):
        self.group = group
        self.first_open = group << SEQUENCE_BITS
        self.bins = TournamentTree(1, capacity)

    def put(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence; return the sequence id and the piece's offset."""
        if length == self.bins.capacity:
            self.first_open += 1
            return self.first_open - 1, 0
        self.bins.make_room(length)
        bin_index, offset = self.bins.put(length)
        return self.first_open + bin_index, offset
