"""The feature space of the sentiment model: title topics, summary topics and standardized handcrafted features.

Everything is fitted for several training sets (splits) at once. The ``trains`` column holds one boolean
per split, and an example contributes only to the statistics of the splits where it is true. A single fit
uses one split, and cross-validation needs the same number of passes over the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    col,
    lit,
    posexplode,
    posexplode_outer,
    stddev_pop,
    struct,
    transform,
    when,
)

from tickerloom.operators.arrays import from_matrix, to_matrix
from tickerloom.runtime import run_concurrently
from tickerloom.sentiment.features import (
    HANDCRAFTED_FEATURES,
    assemble_handcrafted_vector,
    with_handcrafted_features,
)
from tickerloom.sentiment.lexicon import TRAINING_LEXICON, Lexicon
from tickerloom.sentiment.sparse import TermCounts, Vocabulary
from tickerloom.sentiment.terms import FIELDS, fit_vocabularies, with_tokens
from tickerloom.sentiment.topics import TopicTask, fit_topics

INPUT_COLUMNS = (*[field.tokens for field in FIELDS], "hand")

# A projection with a smaller norm is noise from text unrelated to the topics, and is set to the zero vector.
MIN_PROJECTION = 1e-9


class BlockWeights(NamedTuple):
    """The weight of each feature block, which affects both distances and the classifier's regularization."""

    title: float = 1.0
    summary: float = 0.5
    hand: float = 2.0


class Scaler(NamedTuple):
    """The mean and population standard deviation of each handcrafted feature; a constant feature has scale 1."""

    mean: np.ndarray
    scale: np.ndarray

    def standardize(self, handcrafted: Column) -> Column:
        """Convert a column of handcrafted feature vectors to z-scores."""
        mean = lit(self.mean.tolist())
        scale = lit(self.scale.tolist())
        return transform(handcrafted, lambda value, i: (value - mean[i]) / scale[i])


@dataclass(frozen=True)
class FeatureSpace:
    """A vocabulary and a topic basis for each of ``FIELDS``, plus the scaler for the handcrafted features."""

    vocabularies: tuple[Vocabulary, ...]
    bases: tuple[np.ndarray, ...]
    scaler: Scaler

    def embed(
        self,
        counts: Sequence[TermCounts],
        handcrafted: np.ndarray,
        mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the unweighted feature vectors of a batch of examples, optionally filtered by ``mask``."""
        blocks = []
        for field_counts, vocabulary, basis in zip(
            counts, self.vocabularies, self.bases
        ):
            topics = np.ascontiguousarray(
                field_counts.weigh(vocabulary, mask).times(basis)
            )
            norms = np.linalg.norm(topics, axis=1, keepdims=True)
            blocks.append(topics / np.where(norms < MIN_PROJECTION, np.inf, norms))
        handcrafted = handcrafted if mask is None else handcrafted[mask]
        return np.hstack(
            [*blocks, (handcrafted - self.scaler.mean) / self.scaler.scale]
        )

    def column(self, postprocess: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Build an array column that embeds ``INPUT_COLUMNS`` and applies ``postprocess`` to the vectors."""

        @arrow_udf("array<double>")
        def embed_batch(inputs: pa.Array) -> pa.Array:
            counts = [
                field.counts(pa.RecordBatch.from_struct_array(inputs))
                for field in FIELDS
            ]
            return from_matrix(
                postprocess(self.embed(counts, to_matrix(inputs.field("hand"))))
            )

        return embed_batch(struct(*INPUT_COLUMNS))

    @property
    def block_sizes(self) -> list[int]:
        """The number of title, summary and handcrafted features."""
        return [*map(len, self.bases), len(HANDCRAFTED_FEATURES)]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        sizes = {field.name: len(basis) for field, basis in zip(FIELDS, self.bases)}
        return [
            *[
                f"{name}_topic_{i + 1}"
                for name, size in sizes.items()
                for i in range(size)
            ],
            *HANDCRAFTED_FEATURES,
        ]

    def scales(self, weights: BlockWeights) -> np.ndarray:
        """Expand the block weights to one weight per feature."""
        return np.repeat(np.array(weights, float), self.block_sizes)

    def padded(self, topic_counts: Sequence[int]) -> "FeatureSpace":
        """Return a copy with the bases zero-padded to ``topic_counts``, so its dimensions match other splits."""
        bases = (
            np.pad(basis, ((0, count - len(basis)), (0, 0)))
            for basis, count in zip(self.bases, topic_counts)
        )
        return replace(self, bases=tuple(bases))


def with_model_inputs(
    prepared_df: DataFrame, lexicon: Lexicon = TRAINING_LEXICON
) -> DataFrame:
    """Add ``INPUT_COLUMNS`` to prepared articles. These columns don't depend on any training set."""
    return with_tokens(
        with_handcrafted_features(prepared_df, lexicon).withColumn(
            "hand", assemble_handcrafted_vector()
        )
    ).drop(*HANDCRAFTED_FEATURES)


def assign_single_split(examples: DataFrame) -> DataFrame:
    """Assign all examples to a single training split."""
    return examples.withColumn("trains", array(lit(True)))


def explode_training_splits(examples: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each example, with one row per ``split`` whose training set includes it."""
    exploded_df = examples.select(
        *columns, posexplode("trains").alias("split", "is_training")
    )
    return exploded_df.filter("is_training").drop("is_training")


def fit_scalers(examples: DataFrame, splits: int = 1) -> list[Scaler]:
    """Fit one scaler per split on the handcrafted feature vectors in the ``hand`` column."""
    values_df = explode_training_splits(examples, "hand").select(
        "split", posexplode_outer("hand").alias("feature", "value")
    )
    scale = when(F.min("value") == F.max("value"), 1.0).otherwise(stddev_pop("value"))
    stats = sorted(
        values_df.groupBy("split", "feature").agg(avg("value"), scale).collect()
    )
    if len(stats) < splits * len(HANDCRAFTED_FEATURES):
        raise ValueError(
            "There are no training rows to take the features' means and scales from."
        )
    return [
        Scaler(*split_stats.T[2:])
        for split_stats in np.array(stats).reshape(
            splits, len(HANDCRAFTED_FEATURES), -1
        )
    ]


def _split_by_key(table: pa.Table, num_keys: int, sort_column: str) -> list[pa.Table]:
    """Return one table for each ``key`` in ``range(num_keys)``, sorted by ``sort_column``."""
    table = table.sort_by([("key", "ascending"), (sort_column, "ascending")])
    bounds = np.searchsorted(table["key"].to_numpy(), np.arange(num_keys + 1))
    return [
        table.take(np.arange(start, stop)) for start, stop in zip(bounds, bounds[1:])
    ]


def plan_topic_tasks(
    examples: DataFrame, split_sizes: Sequence[int], num_articles: int
) -> list[TopicTask]:
    """Fit the vocabularies and return one task per field and split. ``num_articles`` determines the topic count."""
    field_index = (
        array_position(lit([field.name for field in FIELDS]), col("field")) - 1
    )
    key = (field_index * len(split_sizes) + col("split")).alias("key")
    terms = (
        fit_vocabularies(examples, split_sizes)
        .select(key, "rank", "term", "idf")
        .toArrow()
    )
    tasks = []
    for task_index, group in enumerate(
        _split_by_key(terms, len(FIELDS) * len(split_sizes), "rank")
    ):
        field, split = divmod(task_index, len(split_sizes))
        vocabulary = Vocabulary(group["term"].combine_chunks(), group["idf"].to_numpy())
        tasks.append(
            TopicTask(
                split,
                field,
                vocabulary,
                split_sizes[split],
                FIELDS[field].topic_count(num_articles),
            )
        )
    return tasks


def fit_feature_spaces(
    examples: DataFrame, split_sizes: Sequence[int], num_articles: int
) -> list[FeatureSpace]:
    """Fit one feature space per split. Only the fitted spaces, whose size is bounded, are collected to the driver."""

    def fit_bases() -> list[tuple[Vocabulary, np.ndarray]]:
        tasks = plan_topic_tasks(examples, split_sizes, num_articles)
        groups = _split_by_key(
            fit_topics(examples, tasks).toArrow(), len(tasks), "component"
        )
        return [
            (
                task.vocabulary,
                (
                    to_matrix(group["loadings"])
                    if len(group)
                    else np.empty((0, len(task.vocabulary.idf)))
                ),
            )
            for task, group in zip(tasks, groups)
        ]

    scalers, field_models = run_concurrently(
        examples.sparkSession,
        [partial(fit_scalers, examples, len(split_sizes)), fit_bases],
    )
    return [
        FeatureSpace(*zip(*field_models[split :: len(split_sizes)]), scaler)
        for split, scaler in enumerate(scalers)
    ]
