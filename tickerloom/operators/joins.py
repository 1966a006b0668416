"""Null-safe joins, in which null keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.keys import column_named


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, keeping the left side's key columns.

    Also use this when the left side has skewed keys. AQE splits a skewed partition only if both sides come directly
    from the join's own shuffle and no downstream operator relies on that partitioning. Null-safe keys ensure both,
    since they never match the partitioning of an adjacent aggregate or window.
    """
    key_aliases = {name: f"_right_key_{index}" for index, name in enumerate(keys)}
    condition = [
        column_named(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
