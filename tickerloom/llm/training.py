"""Shared text classifier utilities: stratified sampling, sparse feature vectors and MLlib logistic regression."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tickerloom.functions.draws import DEFAULT_SEED, uniform
from tickerloom.functions.keys import map_literal
from tickerloom.llm.batches import (
    SparseMatrix,
    list_array,
    lengths_to_offsets,
    split_batches,
)

MAX_CLASSES = 1000


def stratified_sample(
    df: DataFrame, label: Column, rows_per_class: int
) -> tuple[DataFrame, list]:
    """Return a sample of about ``rows_per_class`` rows per class, and the sorted class labels.

    Smaller classes are kept in full. Sampling is deterministic and depends only on each row's values. The added
    ``weight`` column is the number of input rows that each sampled row represents.
    """
    class_counts = dict(df.groupBy(label).count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} classes.")
    weight = (
        map_literal(
            {
                name: max(1.0, count / rows_per_class)
                for name, count in class_counts.items()
            }
        )[label]
        if class_counts
        else lit(1.0)
    )
    is_sampled = uniform(DEFAULT_SEED, *[df[name] for name in df.columns]) * weight < 1
    return df.filter(is_sampled).withColumn("weight", weight), sorted(class_counts)


def _to_sparse_vectors(matrix: np.ndarray | SparseMatrix) -> pa.StructArray:
    matrix = SparseMatrix.of(matrix) if isinstance(matrix, np.ndarray) else matrix
    num_rows, num_features = matrix.shape
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=num_rows))
    field_arrays = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, num_features, np.int32),
        list_array(matrix.columns.astype(np.int32), offsets),
        list_array(matrix.values.astype(np.float64), offsets),
    ]
    return pa.StructArray.from_arrays(field_arrays, VectorUDT.sqlType().names)


def with_features(
    examples_df: DataFrame, featurize: Callable[[pa.Array], np.ndarray | SparseMatrix]
) -> DataFrame:
    """Replace the ``text`` column with ``features``; ``featurize`` maps an Arrow array of texts to a feature matrix."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_feature_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", _to_sparse_vectors(featurize(batch["text"]))
            )

    schema = StructType(
        [*examples_df.drop("text").schema, StructField("features", VectorUDT())]
    )
    return examples_df.mapInArrow(featurize_batches, schema)


def iter_feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough for a dense feature matrix to fit in memory."""
    return split_batches(batches, max_bytes=1 << 19, row_bytes=2048)


def fit_logistic(
    examples_df: DataFrame, label: Column, **params
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of a 0/1 ``label`` on ``features`` and return the coefficients and intercept."""
    model = LogisticRegression(family="binomial", **params).fit(
        examples_df.withColumn("label", label.cast("double"))
    )
    return model.coefficients.toArray(), model.intercept
