"""NumPy helpers for Spark tasks: conversion to and from Arrow, and distributed array sums."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from tickerloom.runtime import get_parallelism

# Maximum number of partial sums per key that a single task or driver collect receives.
FAN_IN = 32

PARTIAL_SUMS_SCHEMA = "key int, total binary"

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays, or the output of ``pack_rows``, to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        _, offsets, data = vectors.buffers()
        offsets = np.frombuffer(
            offsets,
            np.int32 if vectors.type == pa.binary() else np.int64,
            vectors.offset + 1,
        )
        packed = data.slice(int(offsets[-1]), vectors.total_values_length)
        return np.frombuffer(packed, np.float32).reshape(len(vectors), -1)
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row as float32 bytes. Spark copies binary values in bulk, but arrays element by element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (4 * matrix.shape[1])
    data = np.ascontiguousarray(matrix, np.float32).ravel()
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split batches into zero-copy slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def make_partial_sum_batch(key: int, total: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch matching ``PARTIAL_SUMS_SCHEMA``. It may share memory with ``total``."""
    data = pa.py_buffer(np.ascontiguousarray(total, np.float64).ravel())
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    packed = pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])
    return pa.record_batch({"key": pa.array([key], pa.int32()), "total": packed})


def _sum_partials(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return reduce(
        iadd,
        (
            np.frombuffer(total.as_buffer())
            for batch in batches
            for total in batch["total"]
        ),
        0,
    )


def sum_by_key(
    df: DataFrame,
    num_keys: int,
    num_shards: int,
    sum_batches: Callable[[Batches], np.ndarray],
    finalize: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Reduce the rows of each ``key`` to one flat array and apply ``finalize`` to it.

    ``df`` must have zero-based ``key`` and ``shard`` columns. ``sum_batches`` sums one shard's stream of batches,
    and the per-shard sums are combined by tree aggregation.
    """

    def reduce_level(
        df: DataFrame,
        num_shards: int,
        sum_batches: Callable,
        emit: Callable,
        schema: str,
    ) -> DataFrame:
        def reduce_tile(tile_key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            yield emit(*divmod(tile_key[0].as_py(), num_shards), sum_batches(batches))

        # Tiles (key-shard pairs) are small but compute-heavy, so partition them evenly instead of coalescing by size.
        tiled_df = df.withColumn(
            "tile", (col("key") * num_shards + col("shard")).cast("int")
        )
        partitioned_df = tiled_df.repartitionById(
            min(
                num_keys * num_shards, max(num_shards, get_parallelism(df.sparkSession))
            ),
            "tile",
        )
        return partitioned_df.groupBy("tile").applyInArrow(reduce_tile, schema)

    def emit_partial_sum(key: int, shard: int, total: np.ndarray) -> pa.RecordBatch:
        return make_partial_sum_batch(key, total).append_column(
            "shard", pa.array([shard // FAN_IN], pa.int32())
        )

    while num_shards > 1:
        df = reduce_level(
            df,
            num_shards,
            sum_batches,
            emit_partial_sum,
            f"{PARTIAL_SUMS_SCHEMA}, shard int",
        )
        num_shards, sum_batches = math.ceil(num_shards / FAN_IN), _sum_partials
    return reduce_level(
        df, 1, sum_batches, lambda key, _, total: finalize(key, total), schema
    )


def finalize_sums(
    partials_df: DataFrame,
    num_keys: int,
    num_partitions: int,
    finalize: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add up the partial sums by key and apply ``finalize`` to each total.

    ``partials_df`` must match ``PARTIAL_SUMS_SCHEMA`` and have at most one row per key in each partition.
    """
    sharded_df = partials_df.withColumn("shard", floor(spark_partition_id() / FAN_IN))
    num_shards = math.ceil(num_partitions / FAN_IN)
    return sum_by_key(
        sharded_df,
        num_keys,
        num_shards,
        _sum_partials,
        lambda key, total: make_partial_sum_batch(key, finalize(total)),
        PARTIAL_SUMS_SCHEMA,
    )


def collect_sums(
    partials_df: DataFrame,
    num_keys: int,
    num_partitions: int,
    max_partitions_per_key: int | None = None,
) -> np.ndarray:
    """Collect the totals as a matrix with one row per key present. The input is as for ``finalize_sums``.

    When there are few partial sums per key, they are added on the driver to avoid a shuffle. Pass
    ``max_partitions_per_key`` if each key occurs in only some of the partitions.
    """
    if min(num_partitions, max_partitions_per_key or num_partitions) > FAN_IN:
        partials_df = finalize_sums(
            partials_df, num_keys, num_partitions, lambda total: total
        )
    table = partials_df.toArrow()
    indices_by_key = group_indices_by_value(table["key"].to_numpy())
    return np.stack(
        [
            _sum_partials(table.slice(index, 1) for index in indices)
            for _, indices in indices_by_key
        ]
    )
