"""Exact prefix and positional filtering for set similarity joins (Xiao et al., 2008).

With shingles sorted by ascending document frequency, the overlap of two texts is bounded by the number of shingles
remaining in either one from their first common shingle onward. Similar texts must therefore share one of their rarest
shingles, and texts that share only boilerplate never become candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
)

from tickerloom.llm.batches import list_array, split_batches
from tickerloom.llm.superminhash import build_shingle_sets
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Materializer

# Set sizes are integers, so this absorbs floating-point error while adding almost no extra candidate pairs.
PREFIX_FILTER_TOLERANCE = 1e-3


def rare_shingle_buckets(
    texts: DataFrame, shingle_size: int, threshold: float, materializer: Materializer
) -> DataFrame:
    """Assign ``texts`` (``doc_id``, ``text``, ``component``) to candidate buckets.

    Returns rows of ``doc_id``, ``n_shingles`` and ``bucket``. Any two texts from different components with a Jaccard
    similarity of at least ``threshold`` share a bucket.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = build_shingle_sets(batch["text"], shingle_size)
            yield batch.drop_columns("text").append_column(
                "shingles", list_array(hashes.view(np.int64), offsets)
            )

    schema = "doc_id long, component long, shingles array<long>"
    sets = texts.select("doc_id", "component", "text").mapInArrow(add_shingles, schema)
    sets = materializer(
        sets.withColumns(
            {"set": monotonically_increasing_id(), "n_shingles": F.size("shingles")}
        ),
        "sets",
    )
    postings = sets.select("set", "n_shingles", explode("shingles").alias("bucket"))
    shared_shingles = postings.groupBy("bucket").count().filter("count > 1")

    # Each window partition is bounded by the length of a single text.
    n_remaining = row_number().over(
        Window.partitionBy("set").orderBy(desc("count"), "bucket")
    )
    size = col("n_shingles")
    max_match_size = col("largest_partner")
    prefixes = (
        join_null_safe(postings, shared_shingles, ["bucket"])
        .withColumn(
            "largest_partner",
            n_remaining * (1 + threshold) / threshold - size + PREFIX_FILTER_TOLERANCE,
        )
        .filter(max_match_size >= threshold * size)
        .join(sets.select("set", "doc_id", "component"), "set")
    )
    prefixes = materializer(prefixes, "prefixes")
    spans_components = (F.min("component") < F.max("component")).alias("is_open")
    bounds = prefixes.groupBy("bucket").agg(
        F.min(size).alias("least"),
        F.max(max_match_size).alias("most"),
        spans_components,
    )
    within_bounds = (max_match_size >= col("least")) & (size <= col("most"))
    candidates = join_null_safe(prefixes, bounds.filter("is_open"), ["bucket"]).filter(
        within_bounds
    )
    return candidates.select("doc_id", "n_shingles", "bucket")
