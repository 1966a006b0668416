"""The forward as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, struct

from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import with_previous_value


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    small_groups: bool = False,
) -> DataFrame:
    """Join each left row to the right row with the same keys and the earliest time at or after its own.

    Every left row appears exactly once. Null keys and times never match. All added columns come from a single
    right row; ties on time go to the row with the smallest values.

    To avoid a range join, the distinct left times are unioned and sorted with the right rows, and the matches are
    attached with an equi-join. The lookup cost of a hot key thus depends only on its distinct times.
    Set ``small_groups`` only if every key has few distinct left times and few right rows, as in daily data.
    """
    right_columns = [name for name in right.columns if name not in by]
    conflicting_columns = sorted(set(right_columns) & set(left.columns))
    if conflicting_columns:
        raise ValueError(
            f"Both sides have the columns {conflicting_columns}; rename them on one side."
        )

    candidates_df = right.filter(col(right_on).isNotNull()).select(
        *by, col(right_on).alias("_at"), struct(*right_columns).alias("_offer")
    )
    lookup_keys_df = left.select(*by, col(left_on).alias("_at")).dropna().distinct()
    if small_groups and by:
        # If the right side comes from a window over the same keys, this avoids a shuffle after the union.
        lookup_keys_df = lookup_keys_df.repartition(*by)
    timeline_df = candidates_df.unionByName(lookup_keys_df, allowMissingColumns=True)
    latest_first = [desc("_at"), desc_nulls_last("_offer")]
    matches_df = (
        with_previous_value(
            timeline_df, by, latest_first, col("_offer"), "_match", small_groups
        )
        .filter(col("_offer").isNull())
        .drop("_offer")
    )
    joined_df = join_null_safe(
        left.withColumn("_at", col(left_on)), matches_df, [*by, "_at"], "left"
    )
    return joined_df.select(*left.columns, "_match.*")
