"""Vectorized text processing within a task, representing Arrow columns as flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row and then column."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseMatrix":
        rows, columns = np.nonzero(dense)
        return cls(dense.shape, rows, columns, dense[rows, columns])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 1 << 20,
    row_bytes: int = 256,
) -> Iterator[pa.RecordBatch]:
    """Split batches so memory scales with ``max_bytes`` or the longest text. ``row_bytes`` is the per-row overhead."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        for start, end in pairwise(run_offsets(np.cumsum(row_sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list of ``values`` per segment delimited by ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace runs of non-letters with a space. Nulls are treated as empty strings."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM ]+", " "
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a deterministic pseudorandom bijection on 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    chunk_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_windows(data)[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks ^ mix64(remaining.view(np.uint64))),
        lengths_to_offsets(chunk_counts)[:-1],
    )
