"""Executor-side helpers for contiguous text buffers and ragged numeric arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.functions.hashing import splitmix64

# Approximate bytes of text processed per slice, independent of Spark's batch size.
SLICE_BYTES = 2 << 20
CHUNK_BYTES = 8
CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(CHUNK_BYTES + 1)], np.uint64)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array segments into binary values, which Spark transfers as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `packed` column into its values and offsets."""
    segments = column.to_pylist()
    offsets = (
        lengths_to_offsets([len(segment) for segment in segments])
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(segments), dtype), offsets


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `n_bytes` of `text`, exceeding it by at most one text."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(starts // n_bytes)):
            yield batch.slice(start, end - start)


def build_byte_table(classify_byte: Callable[[bytes], int]) -> bytes:
    """Build a 256-entry lookup table for `TextBuffer.classes` from a per-byte function."""
    return bytes(classify_byte(bytes([code])) for code in range(256))


class ByteSpans(NamedTuple):
    """Byte ranges in a `TextBuffer`. The spans of text `i` start at index `offsets[i]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class TextBuffer:
    """Contiguous buffer of newline-terminated UTF-8 texts. Text `i` starts at `offsets[i]`."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        self.data = b"\n".join([*encoded, b" " * CHUNK_BYTES])

    def classes(self, table: bytes) -> np.ndarray:
        """Classify each byte using a lookup table from `build_byte_table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def runs(self, table: bytes) -> ByteSpans:
        """Return the maximal runs of bytes that `table` maps to 1. Whitespace must map to 0."""
        edges = np.flatnonzero(np.diff(self.classes(table).view(bool), prepend=False))
        starts = edges[0::2]
        return ByteSpans(
            starts, edges[1::2] - starts, np.searchsorted(starts, self.offsets)
        )

    def chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        windows = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return windows[starts] & CHUNK_MASKS[np.minimum(lengths, CHUNK_BYTES)]

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        n_chunks = -(-spans.lengths // CHUNK_BYTES)
        offsets = CHUNK_BYTES * concat_ranges(0, n_chunks)
        chunks = self.chunks(
            np.repeat(spans.starts, n_chunks) + offsets,
            np.repeat(spans.lengths, n_chunks) - offsets,
        )
        chunk_hashes = splitmix64(splitmix64(chunks) + offsets.view(np.uint64))
        return np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
        ) + spans.lengths.view(np.uint64)
