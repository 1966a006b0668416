"""Cluster near-duplicate embeddings with an exact, PCA-ordered, tiled cosine similarity join.

Rotated onto their principal axes, unit vectors have most of their norm in the leading dimensions, so each tile
accumulates dot products over those first. By Cauchy-Schwarz, the remaining dimensions add at most the product of the
two suffix norms, so a pair is pruned as soon as it can't reach the threshold. The rest are verified in double precision.

Whole tiles are pruned too: blocks are built from cells around centroids, and a vector is replicated only to the cells
that can contain a match. Identical vectors are deduplicated before comparison. No match is missed, so for vectors with
neither clusters nor a dominant direction the work remains quadratic, although task size stays bounded.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickerloom.functions.draws import uniform
from tickerloom.llm.batches import list_array, lengths_to_offsets
from tickerloom.llm.components import connected_components, union_find
from tickerloom.llm.expressions import long_array
from tickerloom.llm.sphere_cells import (
    CellBounds,
    find_nearest_centroids,
    init_centroids,
)
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Workspace, materialize, eager_shuffle_cleanup

# Approximate target number of values per block, and approximate cap on vectors per block.
BLOCK_VALUES = 1 << 21
BLOCK_VECTORS = 8192
PATCH_VECTORS = 512
INITIAL_DIMENSIONS = 16
# Size limits for the sample used to choose centroids. Centroids affect only performance, not results.
SAMPLE_VECTORS = 8192
SAMPLE_VALUES = 1 << 22
# Bounds are summed in single precision; this tolerance far exceeds their rounding error.
BOUND_TOLERANCE = 1e-3


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so its square can't overflow or underflow."""
    rows = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending second moment.

    The vectors are not centred, because that would change their dot products.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            rows = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(sums["moment"].to_numpy().reshape(length, length))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _iter_normalized_chunks(vectors: pa.Array) -> Iterator[np.ndarray]:
    return (
        _l2_normalize(_to_scaled_matrix(vectors[start : start + PATCH_VECTORS]))
        for start in range(0, len(vectors), PATCH_VECTORS)
    )


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's ``cell`` and ``closeness``, its cosine similarity to the cell's centroid."""

    @arrow_udf("cell long, closeness double")
    def assign_cell(batch: pa.Array) -> pa.Array:
        assignments = zip(
            *[
                find_nearest_centroids(chunk, centres)
                for chunk in _iter_normalized_chunks(batch)
            ]
        )
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, assignments)), ["cell", "closeness"]
        )

    return vectors.withColumn("place", assign_cell("embedding")).select(
        *vectors.columns, "place.*"
    )


def _tiles(
    placed: DataFrame, centres: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Replicate each vector to every tile (``low``, ``high``) in which it may have a match.

    Blocks follow cell order. Within a cell, vectors are assigned to blocks by hash, which splits skewed cells. Vectors
    whose length differs from the centroids' go into a separate, final cell.
    """
    sizes = np.zeros(len(centres) + 1, np.int64)
    min_cosines = np.full(len(centres) + 1, np.nan)
    for cell, size, min_cosine in (
        placed.groupBy("cell").agg(count("*"), F.min("closeness")).collect()
    ):
        sizes[cell], min_cosines[cell] = size, min_cosine
    cell_bounds = CellBounds(
        centres, min_cosines[:-1], lengths_to_offsets(sizes[:-1]), block_size, threshold
    )

    @arrow_udf("array<long>")
    def find_candidate_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                list_array(*cell_bounds.blocks(chunk))
                for chunk in _iter_normalized_chunks(batch)
            ]
        )

    def to_block_id(position: Column) -> Column:
        return floor(position / block_size)

    start, end = (
        long_array(lengths_to_offsets(sizes).tolist())[(col("cell") + step).cast("int")]
        for step in (0, 1)
    )
    placed = placed.withColumn(
        "block", to_block_id(start + pmod(xxhash64("node"), end - start))
    )
    has_centroid = col("cell") < len(centres)
    cell_blocks = sequence(to_block_id(start), to_block_id(end - 1))
    centroid_pairs = placed.filter(has_centroid).withColumn(
        "other", explode_outer(find_candidate_blocks("embedding"))
    )
    block_pairs = centroid_pairs.union(
        placed.filter(~has_centroid).withColumn("other", explode(cell_blocks))
    )
    return block_pairs.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


class SuffixBounds:
    """Upper bounds on the dot products of unit vectors, tightened in steps that each double the dimensions covered."""

    def __init__(self, rotated: np.ndarray):
        length = rotated.shape[1]
        ends = [
            0,
            *(
                INITIAL_DIMENSIONS << step
                for step in range(32)
                if INITIAL_DIMENSIONS << step < length
            ),
            length,
        ]
        self._steps = []
        previous_norm = np.zeros((len(rotated), 1))
        for start, end in pairwise(ends):
            # One matrix product adds these dimensions and the new suffix bound, and subtracts the previous bound.
            suffix_norm = np.linalg.norm(rotated[:, end:], axis=1, keepdims=True)
            operands = [
                np.hstack(
                    [rotated[:, start:end], suffix_norm, sign * previous_norm],
                    dtype=np.float32,
                )
                for sign in (1, -1)
            ]
            self._steps.append(operands)
            previous_norm = suffix_norm

    def survivors(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune a patch to the rows and columns with a pair whose dot product may reach ``threshold``."""
        bounds = 0
        for left, right in self._steps:
            bounds += left[rows] @ right[columns].T
            is_candidate = bounds >= threshold - BOUND_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if (
                2 * np.count_nonzero(row_mask) * np.count_nonzero(column_mask)
                < bounds.size
            ):
                rows = rows[row_mask]
                columns = columns[column_mask]
                bounds = bounds[np.ix_(row_mask, column_mask)]
            if not len(rows):
                break
        return rows, columns


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return each matched vector's link count and the smallest id in its connected component within the tile."""
    vectors = _to_scaled_matrix(tile["embedding"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    bounds = SuffixBounds(
        _l2_normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalize(vectors)
    )
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    link_counts = np.zeros(len(ids), np.int64)
    nodes = roots = ids[:0]
    for row_start in range(0, len(left), PATCH_VECTORS):
        for column_start in range(
            row_start if low == high else 0, len(right), PATCH_VECTORS
        ):
            patch = (
                left[row_start : row_start + PATCH_VECTORS],
                right[column_start : column_start + PATCH_VECTORS],
            )
            rows, columns = bounds.survivors(*patch, threshold)
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
            )
            is_match = (cosines >= threshold) & (
                (rows[:, None] < columns) | (low != high)
            )
            if is_match.any():
                link_counts[rows] += is_match @ copies[columns]
                link_counts[columns] += copies[rows] @ is_match
                row_idx, column_idx = np.nonzero(is_match)
                nodes, roots = union_find(
                    np.append(nodes, ids[rows[row_idx]]),
                    np.append(roots, ids[columns[column_idx]]),
                )
    matched = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": ids[matched],
            "root": roots[np.searchsorted(nodes, ids[matched])],
            "links": link_counts[matched],
        }
    )


def _linked(distinct: DataFrame, threshold: float, workspace: Workspace) -> DataFrame:
    most_common = (
        distinct.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return distinct.select(
            "node", col("node").alias("root"), col("copies").alias("links")
        )
    has_common_length = col("length") == most_common.length
    axes = principal_axes(distinct.filter(has_common_length), most_common.length)
    sample_size = min(SAMPLE_VECTORS, SAMPLE_VALUES // most_common.length + 1)
    sample_key = uniform(col("node"))
    sample = (
        distinct.filter(
            has_common_length
            & (sample_key * most_common["count"] < 2 * sample_size + 50)
        )
        .orderBy(sample_key)
        .limit(sample_size)
    )
    centres = init_centroids(
        _l2_normalize(_to_scaled_matrix(sample.toArrow()["embedding"]))
    )
    other_lengths = distinct.filter(~has_common_length).withColumns(
        {"cell": lit(len(centres)), "closeness": lit(0.0)}
    )
    placed = workspace.materialize(
        _assign_cells(distinct.filter(has_common_length), centres).union(other_lengths),
        "cells",
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, axes, threshold)

    tiles = _tiles(
        placed,
        centres,
        threshold,
        min(BLOCK_VECTORS, BLOCK_VALUES // most_common.length + 1),
    )
    links = tiles.groupBy("length", "low", "high").applyInArrow(
        compare, "node long, root long, links long"
    )
    return workspace.materialize(links, "vector-links")


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Two vectors are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts a vector's direct
    neighbours, ``component_id`` is the smallest id in its connected component, and the vector with that id is ``kept``.

    A vector that is null, empty or zero, or contains a null or non-finite value, is never linked. Neither are vectors
    of different lengths, nor a row with a null id, which is kept and has no component. Rows that share an id are all
    represented by their smallest valid vector. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = embeddings.sparkSession
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    with eager_shuffle_cleanup(spark), Workspace(spark) as workspace:
        valid_rows = rows.filter(
            col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
        )
        vectors = valid_rows.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        vectors = workspace.materialize(vectors, "vectors")
        distinct = vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        distinct = workspace.materialize(
            distinct.withColumn("length", F.size("embedding")), "distinct-vectors"
        )

        links = _linked(distinct, threshold, workspace)
        components = connected_components(links.select("node", "root"), workspace)
        matched_nodes = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        members = join_null_safe(
            vectors, distinct.join(matched_nodes, "node", "left"), ["embedding"]
        ).drop("embedding")

        component = coalesce("component", "node", "vec_id")
        result = rows.join(members, "vec_id", "left").select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "embedding-duplicates")
