"""Cluster near-duplicate texts by word shingles, using SuperMinHash, LSH banding, verification and union-find.

1. Texts with identical shingle sets are deduplicated into a single candidate.
2. Candidates whose signatures match in a band share a bucket.
3. Each candidate is assigned to the smallest id in any of its buckets (``home``). Candidates with the same home are
   split into blocks of bounded size, and each block is verified together with the home text. This resolves most
   components in linear time.
4. If a bucket still spans several components, blocks with members outside its largest component are verified against
   its other blocks.
5. Step 4 would be quadratic for a bucket with many blocks, such as one produced by templated text. Those texts are
   instead rebucketed by their rarest shingles, which loses no edges, and go through steps 3 and 4 again.

Verification compares full shingle sets within a tile of one or two blocks and returns only a spanning forest, so the
list of all pairs is never materialized and bucket sizes are not capped.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickerloom.llm.batches import (
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    split_batches,
)
from tickerloom.llm.components import EDGES_SCHEMA, connected_components, star_edges
from tickerloom.llm.expressions import document_id
from tickerloom.llm.rare_shingles import rare_shingle_buckets
from tickerloom.llm.superminhash import (
    choose_rows_per_band,
    hash_bands,
    build_shingle_sets,
    compute_signatures,
)
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Workspace, materialize, eager_shuffle_cleanup

# Approximate limits on the number of shingles and texts per block.
BLOCK_SHINGLES = 1 << 18
BLOCK_TEXTS = 512
SHINGLES_PER_PRODUCT = 2048
# Unresolved buckets with more blocks than this are rebucketed by their rarest shingles.
LARGE_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    ``miss_rate`` bounds the false negative rate of banding for pairs at the threshold; the rate is far lower above it.
    """

    threshold: float = 0.8
    width: int = 5
    signature_size: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width at least 1."
            )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows_per_band = choose_rows_per_band(
        similarity.signature_size, similarity.threshold, similarity.miss_rate
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=1 << 19):
            shingles, offsets = build_shingle_sets(batch["text"], similarity.width)
            band_hashes = hash_bands(
                compute_signatures(shingles, offsets, similarity.signature_size),
                rows_per_band,
            )
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            buckets = list_array(
                band_hashes.ravel(),
                np.arange(len(band_hashes) + 1) * band_hashes.shape[1],
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "buckets": buckets,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of the shingle sets by multiplying incidence matrices.

    Only shingles that occur in several sets are included, so the diagonal does not hold the set sizes.
    """
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = offsets_to_segment_ids(offsets)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    sizes = np.zeros((len(offsets) - 1, len(offsets) - 1))
    for start, end in pairwise(run_offsets(columns // SHINGLES_PER_PRODUCT)):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        sizes += incidence @ incidence.T
    return sizes.astype(np.int64)


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all texts that meet the Jaccard threshold within each ``tile``."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, offsets = build_shingle_sets(tile["text"], similarity.width)
        overlap = _intersection_sizes(shingles, offsets)
        sizes = np.diff(offsets)
        ids = tile["doc_id"].to_numpy()
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[:, None] + sizes - overlap) * threshold.numerator
        )
        left, right = np.nonzero(np.triu(is_similar & (overlap > 0), 1))
        return star_edges(ids[left], ids[right])

    return (
        join_null_safe(tiles, texts, ["doc_id"])
        .groupBy("tile")
        .applyInArrow(verify_tile, EDGES_SCHEMA)
    )


def _with_bucket_leader(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's smallest ``doc_id`` as ``leader``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return join_null_safe(
        members, bucket_stats.filter("size > 1").drop("size"), ["bucket"]
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Assign each candidate a ``home`` (its smallest bucket leader) and a hash-partitioned ``block`` within it."""
    load = least(F.max("n_shingles") / BLOCK_SHINGLES + 1 / BLOCK_TEXTS, lit(1.0))
    assignments = members.groupBy("doc_id").agg(
        F.min("leader").alias("home"), load.alias("load")
    )
    block_counts = assignments.groupBy("home").agg(
        ceil(F.sum(col("load").cast("decimal(9, 8)"))).alias("blocks")
    )
    block_id = xxhash64("home", pmod(xxhash64("doc_id"), col("blocks").cast("long")))
    return join_null_safe(assignments, block_counts, ["home"]).select(
        "doc_id", "home", block_id.alias("block")
    )


def _build_home_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        col("block").alias("tile"), explode(array("doc_id", "home")).alias("doc_id")
    ).distinct()


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build two-block tiles covering every pair of bucket members that differ in both ``block`` and ``component``.

    At least one member of any such pair is outside the bucket's largest component.
    """
    largest_components = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    bucket_blocks = (
        join_null_safe(members, largest_components, ["bucket"])
        .groupBy("bucket", "block")
        .agg(bool_or(col("component") != col("largest")).alias("has_stray"))
    )
    unresolved_blocks = bucket_blocks.filter("has_stray").select(
        "bucket", col("block").alias("other")
    )
    tile_id = xxhash64(least("block", "other"), greatest("block", "other"))
    tiles_by_block = (
        join_null_safe(bucket_blocks, unresolved_blocks, ["bucket"])
        .filter("block != other")
        .select(
            "bucket",
            tile_id.alias("tile"),
            explode(array("block", "other")).alias("block"),
        )
        .groupBy("bucket", "block")
        .agg(collect_set("tile").alias("tiles"))
    )
    return (
        join_null_safe(members, tiles_by_block, ["bucket", "block"])
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list("tiles"))).alias("tiles"))
        .select(explode("tiles").alias("tile"), "doc_id")
    )


def _with_component(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    joined = join_null_safe(
        df, components.withColumnRenamed("node", node), [node], "left"
    )
    return joined.withColumn("component", coalesce("component", node))


def _resolve_components(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    checkpoint = workspace.materialize

    def cluster_home_tiles(
        members: DataFrame, *known_edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Verify each block with its home text; return the components and the members with block and component."""
        blocks = checkpoint(_blocks(members), "blocks")
        edges = reduce(
            DataFrame.union,
            known_edges,
            _verified(_build_home_tiles(blocks), texts, similarity),
        )
        merged = connected_components(edges, workspace)
        return merged, checkpoint(
            members.join(_with_component(blocks, "doc_id", merged), "doc_id"), "placed"
        )

    def find_cross_block_edges(members: DataFrame) -> DataFrame:
        return checkpoint(
            _verified(_build_cross_block_tiles(members), texts, similarity),
            "further-links",
        )

    banded = candidates.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    banded = checkpoint(_with_bucket_leader(banded), "buckets")
    # Materialize the ids so that Spark knows their size and, if small, broadcasts them instead of shuffling the texts.
    candidate_ids = checkpoint(banded.select("doc_id").distinct(), "candidate-ids")
    texts = checkpoint(
        texts.join(candidate_ids, "doc_id", "left_semi"), "candidate-texts"
    )
    components, assigned = cluster_home_tiles(banded)
    needs_rebucketing = (count_distinct("block") > LARGE_BUCKET_BLOCKS) & (
        F.min("component") < F.max("component")
    )
    large_buckets = checkpoint(
        assigned.groupBy("bucket")
        .agg(needs_rebucketing.alias("is_crowd"))
        .filter("is_crowd"),
        "crowds",
    )
    if not large_buckets.isEmpty():
        large_bucket_docs = (
            join_null_safe(assigned, large_buckets, ["bucket"], "left_semi")
            .select("doc_id", "component")
            .distinct()
        )
        rebucketed = rare_shingle_buckets(
            texts.join(large_bucket_docs, "doc_id"),
            similarity.width,
            similarity.threshold,
            checkpoint,
        )
        small_bucket_edges = find_cross_block_edges(
            join_null_safe(assigned, large_buckets, ["bucket"], "left_anti")
        )
        components, assigned = cluster_home_tiles(
            checkpoint(_with_bucket_leader(rebucketed), "buckets"),
            components,
            small_bucket_edges,
        )
    extra_edges = find_cross_block_edges(assigned)
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components), workspace)
    )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Texts are not
    truncated. A text that is null or has no words matches nothing. Neither does a row with a null id, which is kept and
    has a null component. Rows that share an id are treated as one document and can match through any of their texts.
    Empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(document_id(), col("text").cast("string"))
    with eager_shuffle_cleanup(spark), Workspace(spark) as workspace:
        sketches = workspace.materialize(
            _compute_sketches(texts, similarity), "sketches"
        )
        distinct_sets = (
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "buckets")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        candidates = workspace.materialize(distinct_sets, "candidates")
        representatives = candidates.select("digest", col("doc_id").alias("root"))
        duplicates = join_null_safe(sketches, representatives, ["digest"]).filter(
            "doc_id != root"
        )
        edges = duplicates.select(col("doc_id").alias("node"), "root")
        components = connected_components(
            edges.union(_resolve_components(candidates, texts, similarity, workspace)),
            workspace,
        )

        component = col("component")
        result = _with_component(sketches, "doc_id", components).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id are kept. Only rows
    with a duplicate id are ranked, and each task prunes them before the shuffle.
    """
    id_counts = (
        find_near_duplicates(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "dropped-or-repeated"
    )
    rows = documents.select(document_id(), struct("*").alias("row"))
    unique_rows = join_null_safe(rows, flagged_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )
    if flagged_ids.filter("kept").isEmpty():
        return unique_rows
    duplicate_id_rows = join_null_safe(
        rows, flagged_ids.filter("kept"), ["doc_id"], "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return unique_rows.union(
        duplicate_id_rows.withColumn("turn", row_number)
        .filter("turn = 1")
        .select("row.*")
    )
