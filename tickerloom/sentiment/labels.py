"""Training label validation, class counts and class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    get,
    inline,
    lit,
    lower,
    min_by,
    struct,
)

from tickerloom.functions.scores import CLASSES
from tickerloom.functions.text import strip

# A class with fewer rows is too small to train on, even with augmentation.
MIN_CLASS_ROWS = 50


def normalize_label() -> Column:
    """Return the ``label`` column trimmed and lowercased."""
    return lower(strip(col("label")))


def filter_valid_labels(labelled_df: DataFrame) -> DataFrame:
    """Normalize labels and keep the rows whose label is one of ``CLASSES``."""
    return labelled_df.withColumn("label", normalize_label()).filter(
        col("label").isin(*CLASSES)
    )


def count_by_class(valid_df: DataFrame) -> dict[str, int]:
    """Return the row count of each class present, sorted by label."""
    return dict(sorted(valid_df.groupBy("label").count().collect()))


def encode_label(classes: Sequence[str]) -> Column:
    """Return the zero-based index of each row's label in ``classes``."""
    return (
        array_position(lit(list(classes)).cast("array<string>"), col("label")) - 1
    ).cast("int")


def compute_class_weights(class_counts: dict[str, int]) -> list[float]:
    """Compute balanced class weights, so all classes have the same total weight and the mean row weight is 1."""
    return [
        sum(class_counts.values()) / (len(class_counts) * count)
        for count in class_counts.values()
    ]


def with_class_weights(valid_df: DataFrame, class_counts: dict[str, int]) -> DataFrame:
    """Add ``label_index`` and balanced ``class_weight`` columns."""
    weights = lit(compute_class_weights(class_counts)).cast("array<double>")
    indexed_df = valid_df.withColumn("label_index", encode_label(list(class_counts)))
    return indexed_df.withColumn("class_weight", get(weights, "label_index"))


def summarize_class_balance(valid_df: DataFrame) -> DataFrame:
    """Return each class's row count and share. The largest share is the majority-class baseline accuracy."""
    row_count = col("row_count")
    counts_df = valid_df.groupBy("label").agg(F.count("*").alias("row_count"))
    summary_df = counts_df.agg(
        collect_list(struct("label", "row_count")).alias("classes"),
        F.sum(row_count).alias("total"),
        min_by("label", struct(-row_count, "label")).alias("majority"),
    )
    return summary_df.select(inline("classes"), "total", "majority").select(
        "label",
        "row_count",
        (row_count / col("total")).alias("share"),
        (col("label") == col("majority")).alias("is_majority"),
        (row_count < MIN_CLASS_ROWS).alias("too_small"),
    )
