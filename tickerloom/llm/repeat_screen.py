"""Filter out text that cannot contain a duplicate byte window, to reduce the input to suffix sorting.

Each window selects a minimizer (its anchor): the lowest-hashing substring of just over half the window length. Equal
windows have equal minimizers, so a window whose minimizer is selected nowhere else is unique. Adjacent windows usually
share one, leaving about one minimizer per twelve bytes to count. Hash collisions cause only false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tickerloom.llm import parcels
from tickerloom.llm.batches import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    binary_array,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
    text_bytes,
)
from tickerloom.runtime import choose_task_count

SLICE_BYTES = 4 << 20
CHUNK_WINDOWS = 1 << 16
TEXT_BYTES_PER_BUCKET = 12 << 20
# Periodic text selects the same minimizer in every period; occurrences within this many bytes are merged into one run.
MAX_MERGED_MINIMIZERS = 128
# Content-defined chunking: one in this many minimizers starts a segment, so copies of a passage split the same way.
ANCHORS_PER_SEGMENT = 32
MAX_PIECE_BYTES = 1 << 16


@dataclass(frozen=True)
class Extent:
    """Id range and text size statistics of a corpus, used to choose the field widths of shuffled records."""

    first_id: int
    last_id: int
    longest: int
    total: int

    @classmethod
    def of(cls, texts: DataFrame) -> "Extent":
        """Compute the statistics from a DataFrame with ``doc_id`` and ``size`` columns."""
        stats = texts.select(
            F.min("doc_id"), F.max("doc_id"), F.max("size"), F.sum("size")
        ).first()
        return cls(*[value or 0 for value in stats])

    @property
    def id_width(self) -> int:
        """The number of bytes needed to store an id as an offset from ``first_id``."""
        return parcels.byte_width(self.last_id - self.first_id)


def _select_minimizers(chunk: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each position and the position of each window's minimizer."""
    kgram_size = max(1, length * 9 // 16)
    n_kgrams = len(chunk) - kgram_size + 1
    kgrams_per_window = length - kgram_size + 1
    words = uint64_windows(chunk) & LOW_BYTE_MASKS[min(kgram_size, 8)]
    hashes = np.zeros(n_kgrams, np.uint64)
    for start in [*range(0, kgram_size - 8, 8), max(kgram_size - 8, 0)]:
        hashes += words[start : start + n_kgrams]
        hashes *= GOLDEN_GAMMA

    minima = hashes >> 32 << 32 | np.arange(n_kgrams, dtype=np.uint64)
    covered = 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, minima.astype(np.uint32)


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's runs of windows that share a minimizer, as (minimizer, row, start, window count) arrays."""
    text_bounds = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, CHUNK_WINDOWS):
        hashes, positions = _select_minimizers(
            data[base : base + CHUNK_WINDOWS + length - 1], length
        )
        is_boundary = np.concatenate([[True], positions[1:] != positions[:-1], [True]])
        is_boundary[
            text_bounds[
                slice(*np.searchsorted(text_bounds, [base, base + len(positions)]))
            ]
            - base
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        row_ids = np.searchsorted(offsets, base + boundaries[:-1], "right") - 1
        in_bounds = np.flatnonzero(
            base + boundaries[:-1] + length <= offsets[row_ids + 1]
        )
        starts = boundaries[in_bounds]
        ends = boundaries[in_bounds + 1]
        row_ids = row_ids[in_bounds]

        minimizers = mix64(hashes[positions[starts]])
        runs = run_offsets(
            minimizers, row_ids, positions[starts] // MAX_MERGED_MINIMIZERS
        )
        first, last = runs[:-1], runs[1:] - 1
        yield minimizers[first], row_ids[first], base + starts[first] - offsets[
            row_ids[first]
        ], ends[last] - starts[first]


def suspect_runs(texts: DataFrame, extent: Extent, length: int) -> DataFrame:
    """Return, per ``doc_id``, the ``runs`` of windows in ``bytes`` whose minimizer is duplicated in the corpus."""
    n_buckets = choose_task_count(
        texts.sparkSession, extent.total, TEXT_BYTES_PER_BUCKET, SLICE_BYTES
    )
    widths = (
        4,
        extent.id_width,
        parcels.byte_width(extent.longest),
        parcels.byte_width(MAX_MERGED_MINIMIZERS + length),
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", SLICE_BYTES):
            if runs := list(_iter_anchor_runs(*text_bytes(batch["bytes"]), length)):
                minimizers, row_ids, starts, counts = map(np.concatenate, zip(*runs))
                # Send each minimizer to its hash bucket once per batch. Duplicates within the batch are already
                # confirmed, so they all go to one arbitrary bucket, which prevents skew from hot minimizers.
                index = pd.Index(minimizers)
                distinct = np.flatnonzero(~index.duplicated())
                duplicates = np.flatnonzero(index.duplicated(keep=False))
                ids = batch["doc_id"].to_numpy() - extent.first_id
                batch_salt = mix64(ids[:1].view(np.uint64))
                keys = (
                    np.concatenate(
                        [minimizers[distinct], batch_salt.repeat(len(duplicates))]
                    )
                    >> 32
                )
                selected = np.concatenate([distinct, duplicates])
                fields = [
                    minimizers[selected],
                    ids[row_ids[selected]],
                    starts[selected],
                    counts[selected],
                ]
                yield pa.record_batch(
                    list(parcels.pack_by_route(fields, widths, keys % n_buckets)),
                    ["bucket", "parcel"],
                )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        fields, _ = parcels.unpack_records(bucket["parcel"], widths)
        duplicates = np.flatnonzero(pd.Index(fields[0]).duplicated(keep=False))
        minimizers, ids, starts, counts = (
            field[duplicates].view(np.int64) for field in fields
        )
        return pa.table(
            {
                "doc_id": ids + extent.first_id,
                "start": starts,
                "count": counts,
                "anchor": minimizers,
            }
        )

    packed = texts.select("doc_id", "bytes").mapInArrow(
        pack_runs, "bucket long, parcel binary"
    )
    runs = parcels.apply_per_bucket(
        packed,
        n_buckets,
        find_duplicates,
        "doc_id long, start long, count long, anchor long",
    )
    sorted_runs = sort_array(collect_list(struct("start", "count", "anchor"))).alias(
        "runs"
    )
    # A bucket holds few runs per text, so partial aggregation before the shuffle would save nothing.
    return runs.repartition("doc_id").groupBy("doc_id").agg(sorted_runs)


def _split_into_segments(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["bytes"])
    row_ids = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
    )
    starts, counts, minimizers = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    # Runs are grouped by doc_id, so when texts share an id, a run may extend past the end of this text.
    ends = np.minimum(starts + counts, np.diff(offsets)[row_ids] - length + 1)
    row_ids, starts, ends, minimizers = (
        field[ends > starts] for field in (row_ids, starts, ends, minimizers)
    )

    is_contiguous = starts == np.roll(ends, 1)
    group_ids = np.cumsum(
        (~is_contiguous & (starts != np.roll(starts, 1)))
        | (minimizers % ANCHORS_PER_SEGMENT == 0)
    )
    first_runs = run_offsets(group_ids, row_ids, starts // MAX_PIECE_BYTES)[:-1]
    row_ids, starts = row_ids[first_runs], starts[first_runs]
    sizes = np.maximum.reduceat(ends, first_runs) - starts + length - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_ids),
            "version": batch["version"].take(row_ids),
            "start": starts,
            "kin": np.minimum.reduceat(minimizers, first_runs),
            "bytes": binary_array(
                data[concat_ranges(offsets[row_ids] + starts, sizes)],
                lengths_to_offsets(sizes),
            ),
        }
    )


def cut_pieces(texts: DataFrame, candidate_runs: DataFrame, length: int) -> DataFrame:
    """Extract the segments of ``texts`` that cover the candidate runs, and therefore every duplicate window.

    ``texts`` has ``doc_id``, ``version`` and ``bytes``. Each segment has the same columns, plus its ``start`` offset
    in the text and ``kin``, a locality-sensitive key that overlapping copies tend to share.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            yield _split_into_segments(batch, length)

    schema = "doc_id long, version long, start long, kin long, bytes binary"
    return texts.join(candidate_runs, "doc_id").mapInArrow(extract_segments, schema)
