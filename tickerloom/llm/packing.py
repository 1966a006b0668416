"""Pack documents into fixed-length training sequences, splitting only those that are too long (Ding et al. 2024).

The result equals a single best-fit decreasing pass over the whole corpus rather than per shard, so it doesn't depend
on how the corpus is partitioned. Spark counts the pieces of each length and ranks them, longest first, in evenly sized
partitions. ``best_fit`` turns that histogram, which has at most ``capacity`` entries, into runs of consecutive ranks,
and each piece looks up its sequence and offset by rank.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from tickerloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tickerloom.llm.best_fit import PlacementRun, best_fit_decreasing
from tickerloom.llm.expressions import document_id, valid_utf8
from tickerloom.llm.tokenization import SLICE_BYTES, Tokenizer
from tickerloom.operators.ordering import with_position
from tickerloom.runtime import Workspace

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian uint32. A null or empty text yields one piece containing only ``eos_id``. Duplicate
    rows and null ids are processed like any other row, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=SLICE_BYTES):
            encoded = tokenizer.encode(batch["text"])
            token_counts = np.diff(encoded.offsets.to_numpy()).astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
                np.cumsum(token_counts),
                eos_id,
            )
            piece_counts = token_counts // capacity + 1
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] + 1 - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        ids.view(np.uint8),
                        lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    texts = documents.select(document_id(), valid_utf8())
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _count_by_length(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length from 1 to {capacity}; cut them with cut_pieces."
        )
    return counts


def _placement_for_rank(rank: Column, runs: list[PlacementRun]) -> Column:
    """Return a struct with the ``sequence_id`` and ``offset`` of the piece with the given rank."""
    plan = PlacementRun(
        *np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T.copy()
    )

    @arrow_udf("sequence_id long, offset long")
    def look_up_placement(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(plan.first_piece, ranks.to_numpy(), "right") - 1
        bin_idx, slot_idx = np.divmod(
            ranks.to_numpy() - plan.first_piece[run_idx], plan.per_bin[run_idx]
        )
        placements = [
            plan.first_bin[run_idx] + bin_idx,
            plan.used[run_idx] + slot_idx * plan.length[run_idx],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return look_up_placement(rank)


def pack_pieces(
    pieces: DataFrame, capacity: int, ties: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    Each ``length`` must be between 1 and ``capacity``. The ``ties`` columns break ties between pieces of equal length,
    and duplicate rows are placed separately. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns pass through. Empty input returns no rows.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        col("length").cast("long"), struct("*").alias("own")
    )
    with Workspace(pieces.sparkSession) as workspace:
        rows = workspace.materialize(rows, "pieces")
        runs = list(best_fit_decreasing(_count_by_length(rows, capacity), capacity))
        ranked = with_position(
            rows, [], [desc("length"), *[col("own")[name] for name in ties]]
        )
    return ranked.select(
        "own", _placement_for_rank(col("position") - 1, runs).alias("place")
    ).select("own.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, its ``length``, and its ordered ``pieces`` for attention masks."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )
