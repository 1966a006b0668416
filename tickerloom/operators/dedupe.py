"""Skew-resistant deduplication and top-N per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickerloom.functions.keys import column_named

# Largest per-group limit for which Spark also applies a row_number filter before the shuffle.
MAP_SIDE_LIMIT = 1000
NUM_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Skewed groups are prefiltered before the final shuffle: by Spark's map-side limit or, when ``n`` exceeds
    ``MAP_SIDE_LIMIT``, by ranking within salted buckets first.
    """
    partition_cols = [column_named(name) for name in partition_by]
    if len(partition_cols) > 1:
        # Spark's sorter compares a prefix of the first sort key before reading the row. Leading with a hash
        # of the composite key lets that prefix decide comparisons between groups.
        partition_cols.insert(0, xxhash64(*partition_cols))

    def rank_and_filter(candidates_df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols, *salt).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > MAP_SIDE_LIMIT:
        df = rank_and_filter(
            df, pmod(xxhash64(*map(column_named, df.columns)), lit(NUM_SALT_BUCKETS))
        ).drop(rank_col)
    return rank_and_filter(df)


def deduplicate(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the entire first row of each group. Null is a valid key, and rows containing nulls are not skipped."""
    rank_col = "_rank"
    while rank_col in map(str.lower, df.columns):
        rank_col += "_"
    return top_n_per_group(df, partition_by, order_by, 1, rank_col).drop(rank_col)


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_col: str = "ingested_at"
) -> DataFrame:
    """Return the latest record for each key.

    All rows of an ingestion batch share one timestamp, so ties are common. They are broken by the remaining columns
    in order, descending with nulls last, which makes the result independent of row order, batching and replays.
    """
    tiebreakers = [
        name for name in df.columns if name != version_col and name not in keys
    ]
    return deduplicate(
        df, keys, [column_named(name).desc() for name in (version_col, *tiebreakers)]
    )
