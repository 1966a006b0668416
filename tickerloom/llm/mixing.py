"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated to sources by weight. Any source that would be repeated more than ``max_epochs`` times is
clamped to that cap and its excess is redistributed, until no source exceeds its cap. Each document is then included
once per full epoch of its source. For the remaining fractional epoch, documents are sampled in a seeded random order
until the target is reached, so each source is within half a document of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
)

from tickerloom.functions.draws import DEFAULT_SEED, random_key
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import with_position
from tickerloom.runtime import broadcast_if_small, materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each source's sampling keys are split into 2 ** SEGMENT_BITS ranges, and only the one containing the cutoff is sorted.
SEGMENT_BITS = 10


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        documents.select(
            "doc_id", "source", word_count.alias("size"), _sampling_key(seed)
        ),
        "document-sizes",
    )


def _sampling_key(seed: int) -> Column:
    return random_key(seed, col("doc_id").cast("long"), col("text")).alias("draw")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
    if isinstance(weights, Mapping):
        weight_entries = arrays_zip(
            lit(list(weights)).cast("array<string>").alias("source"),
            lit(values).alias("weight"),
        )
        weights_df = sources.sparkSession.range(1).select(inline(weight_entries))
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            0.0, ["weight"]
        )
    ranked = with_position(sources, [], [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", lit(values)[(col("position") - 1) % len(values)]
    ).drop("position")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    ``level`` is the number of words per unit of weight. Clamping a source can only raise it, so a clamped source stays
    clamped. If all sources are clamped, the remaining budget is left unallocated.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, previous_num_clamped = 0.0, None
    while True:
        is_clamped = cap <= weight * level
        num_clamped, clamped_words, unclamped_weight = sources.select(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped == previous_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - (clamped_words or 0.0)) / unclamped_weight)
        previous_num_clamped = num_clamped


def _cumulative_words_before(*partition_by: str, order_by: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("size")


def _compute_sampling_cutoffs(
    document_sizes: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return, per source, the sampling key cutoff at which the cumulative word count is closest to ``quota``."""
    segmented = document_sizes.withColumn(
        "segment", shiftright("draw", 64 - SEGMENT_BITS)
    )
    segment_sizes = segmented.groupBy("source", "segment").agg(
        F.sum("size").alias("size")
    )
    cutoff_segments = (
        join_null_safe(segment_sizes, quotas, ["source"])
        .withColumn(
            "quota",
            col("quota") - _cumulative_words_before("source", order_by="segment"),
        )
        .filter("quota > 0 AND quota <= size")
        .select("source", "segment", "quota")
    )
    cutoff_segments = broadcast_if_small(materialize(cutoff_segments, "mix-borders"))
    is_sampled = _cumulative_words_before("source", order_by="draw") + col(
        "size"
    ) / 2 <= col("quota")
    return (
        join_null_safe(segmented, cutoff_segments, ["source", "segment"])
        .groupBy("source", "quota", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken_draw", when(is_sampled, col("draw")))
        .groupBy("source")
        .agg(
            coalesce(F.max("taken_draw"), try_subtract(F.min("draw"), lit(1))).alias(
                "last_draw"
            )
        )
    )


def _with_copies(
    df: DataFrame,
    document_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to a DataFrame with ``source`` and ``draw`` columns."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(_with_weights(source_sizes, weights), "sources")
    total_words = sources.select(F.sum("source_size")).first()[0] or 0
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(sources, budget * total_words, max_epochs).withColumn(
        "epochs", full_epochs
    )
    quotas = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("quota")
    )
    plan = materialize(
        join_null_safe(
            targets,
            _compute_sampling_cutoffs(document_sizes, quotas),
            ["source"],
            "left",
        ),
        "mix-plan",
    )
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return join_null_safe(df, broadcast_if_small(plan), ["source"]).withColumn(
        "copies", copies
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row of ``documents``.

    Sizes are word counts, and ``budget`` is a multiple of the total word count. ``weights`` is either a mapping from
    source to weight, where omitted sources get 0, or a list assigned round-robin to the sources in code point order.

    Null is treated as a regular source and sorts last. Null or empty text has size 0, and texts are not truncated. Rows
    with the same ID (including null) and text are all counted and get the same number of copies. Empty input returns
    no rows. The result is deterministic for a given seed and input, regardless of row order or partitioning.
    """
    document_sizes = _compute_document_sizes(documents, seed)
    planned_df = _with_copies(
        document_sizes, document_sizes, weights, budget, max_epochs
    )
    return planned_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row of ``documents`` unchanged, repeated by the number of ``copies`` that ``plan_mix`` assigns."""
    keyed_df = documents.select(struct("*").alias("row"), "source", _sampling_key(seed))
    planned_df = _with_copies(
        keyed_df, _compute_document_sizes(documents, seed), weights, budget, max_epochs
    )
    return planned_df.select(inline(array_repeat("row", col("copies").cast("int"))))
