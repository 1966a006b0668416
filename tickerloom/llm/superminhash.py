"""Word shingling and SuperMinHash signatures (Ertl, 2017), vectorized over a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.batches import (
    hash_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    text_bytes,
)

EMPTY_SLOT = np.iinfo(np.uint64).max


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pc.ascii_lower(texts))
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_offsets(is_space)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(~is_space[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted 64-bit hashes, with per-text offsets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    produces one shingle, or none if it has no words.
    """
    word_hashes, word_offsets = _hash_words(texts)
    lengths = np.diff(word_offsets)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    starts = concat_ranges(word_offsets[:-1], counts)
    text_ends = np.repeat(word_offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        shingles = mix64(
            shingles
            + word_hashes.take(starts + step, mode="clip") * (starts + step < text_ends)
        )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct = run_offsets(shingles, text_ends)[:-1]
    return shingles[distinct], np.searchsorted(distinct, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute an ``n_slots`` signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element generates its own permutation of the slots and assigns the j-th slot the value j plus a random
    fraction; each slot keeps its minimum. An element can assign each low value only once, so slots are distributed
    more evenly across elements than in MinHash, which reduces variance. Permutations advance one rank at a time, and
    a set stops early once all its slots are filled, because later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, n_slots), EMPTY_SLOT, np.uint64)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    row_starts = np.arange(len(elements)) * n_slots
    set_ids = offsets_to_segment_ids(offsets)
    hashes = elements
    rank = 0
    while len(row_starts):
        hashes = mix64(hashes)
        swap_indices = (
            row_starts + rank + ((hashes >> 32) * (n_slots - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_starts + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        active = np.flatnonzero((signatures == EMPTY_SLOT).any(axis=1)[set_ids])
        row_starts = row_starts[active]
        set_ids = set_ids[active]
        hashes = hashes[active]
        rank = rank + 1
    return signatures


def choose_rows_per_band(size: int, threshold: float, max_miss_rate: float) -> int:
    """Return the most rows per LSH band for which the false negative rate at ``threshold`` is within ``max_miss_rate``."""
    feasible = [
        rows
        for rows in range(1, size + 1)
        if (1 - threshold**rows) ** (size // rows) <= max_miss_rate
    ]
    if not feasible:
        raise ValueError(
            f"Signatures of {size} slots are too short for the threshold {threshold}."
        )
    return feasible[-1]


def hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted by position so that different bands hash differently."""
    n_bands = signatures.shape[1] // rows_per_band
    salted = mix64(signatures ^ mix64(np.arange(signatures.shape[1], dtype=np.uint64)))
    return (
        salted[:, : n_bands * rows_per_band]
        .reshape(len(signatures), n_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
