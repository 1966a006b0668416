"""Window-style operations that scale to groups of any size, up to a whole table.

A plain window sorts each group in a single task. These operators instead range-partition the table into sorted
slices of similar size, regardless of group skew. Each slice is processed independently, and one summary row per
slice and group carries state forward to later slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tickerloom.functions.numbers import safe_add
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Materializer, materialize

Ordering = Sequence[Column | str]


def range_partition_and_sort(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    store: Materializer = materialize,
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID (``_slice``) and a row ID (``_row``).

    ``_row`` increases across the whole table and is consecutive within a slice. The input partition ID is the last
    range key, so even long runs of equal rows can be split. Range boundaries come from sampling, so the result is
    materialized to keep the IDs stable for downstream use.
    """
    sort_keys = [*partition_by, *order_by]
    sorted_df = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    return store(sorted_df.drop("_origin"), "slices")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Ordering
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_position(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    name: str = "position",
    store: Materializer = materialize,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but as a 64-bit integer."""
    sorted_df = range_partition_and_sort(rows, partition_by, order_by, store)
    slice_keys = ["_slice", *partition_by]
    preceding_count = coalesce(
        F.sum("_size").over(_preceding_rows_window(partition_by, ["_slice"])), lit(0)
    )
    offsets_df = (
        sorted_df.groupBy(*slice_keys)
        .agg(count("*").alias("_size"), F.min("_row").alias("_first"))
        .select(*slice_keys, (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    numbered_df = join_null_safe(sorted_df, offsets_df, slice_keys).withColumn(
        name, col("_row") + col("_shift")
    )
    return numbered_df.drop("_slice", "_row", "_shift")


def with_preceding_sum(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group, ignoring nulls and excluding the current row."""
    sorted_df = range_partition_and_sort(rows, partition_by, order_by)
    slice_keys = ["_slice", *partition_by]
    preceding_slices_sum = F.sum("_total").over(
        _preceding_rows_window(partition_by, ["_slice"])
    )
    carryover_df = (
        sorted_df.groupBy(*slice_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(*slice_keys, preceding_slices_sum.alias("_carried"))
    )
    local_sum = F.sum(value_col).over(_preceding_rows_window(slice_keys, ["_row"]))
    summed_df = join_null_safe(sorted_df, carryover_df, slice_keys).withColumn(
        name, safe_add(local_sum, "_carried")
    )
    return summed_df.drop("_slice", "_row", "_carried")


def with_previous_value(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    value: Column,
    name: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of each group.

    Wrap the value in a struct to get the previous row's value even when it is null (``lag``), and reverse the
    ordering to look ahead. Set ``small_groups`` only if every group is bounded in size, for example by the
    calendar; a cheaper plain window is then used.
    """
    last_non_null = last(value, ignorenulls=True)
    if small_groups:
        return rows.withColumn(
            name, last_non_null.over(_preceding_rows_window(partition_by, order_by))
        )

    sorted_df = range_partition_and_sort(rows, partition_by, order_by)
    slice_keys = ["_slice", *partition_by]
    preceding_slices_value = last("_final", ignorenulls=True).over(
        _preceding_rows_window(partition_by, ["_slice"])
    )
    carryover_df = (
        sorted_df.groupBy(*slice_keys)
        .agg(max_by(value, when(value.isNotNull(), col("_row"))).alias("_final"))
        .select(*slice_keys, preceding_slices_value.alias("_carried"))
    )
    locally_filled_df = sorted_df.withColumn(
        "_within", last_non_null.over(_preceding_rows_window(slice_keys, ["_row"]))
    )
    filled_df = join_null_safe(locally_filled_df, carryover_df, slice_keys).withColumn(
        name, coalesce("_within", "_carried")
    )
    return filled_df.drop("_slice", "_row", "_within", "_carried")


def top_n_with_row_number(
    rows: DataFrame, order_by: Ordering, n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows of a table, numbered from 1. Each task emits only its local top ``n``."""
    top_df = rows.orderBy(*order_by).limit(n)
    return top_df.withColumn(name, row_number().over(Window.orderBy(*order_by)))
