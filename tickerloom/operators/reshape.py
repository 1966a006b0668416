"""Select, rename, pivot and unpivot columns. Column names are matched case-insensitively."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, when
from pyspark.sql.types import DataType, StringType

from tickerloom.functions.keys import column_named, safe_column_name
from tickerloom.operators.ordering import Ordering, top_n_with_row_number, with_position


def columns_except(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    excluded_names = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded_names]


def select_except(
    df: DataFrame, exclude: Sequence[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding ``prefix`` and ``suffix`` to their names."""
    return df.select(
        *[
            column_named(name).alias(prefix + name + suffix)
            for name in columns_except(df, exclude)
        ]
    )


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in ``columns`` (default: all string columns). Whitespace is not trimmed."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns(
        {name: nullif(column_named(name), lit("")) for name in columns}
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    value_type: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot every column not in ``keep`` or ``remove`` into rows, in a single pass. Null values are preserved."""
    value_cols = [
        column_named(name).cast(value_type).alias(name)
        for name in columns_except(df, [*keep, *remove])
    ]
    if not value_cols:
        raise ValueError("No column is left to turn into rows.")
    return df.unpivot(
        [column_named(name) for name in keep], value_cols, field_name, value_name
    )


def pivot_columns(
    column: str,
    values: Sequence[object],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    then_value: object = 1,
    else_value: object = 0,
    safe_names: bool = True,
) -> list[Column]:
    """Build one conditional aggregate per value, for use in ``groupBy(...).agg``.

    Unlike Spark's ``pivot``, several columns can be pivoted in one aggregation, and a value missing from a group
    yields the aggregate of ``else_value`` rather than null. Pass ``F.count_distinct`` to count distinct values.
    """
    names = [f"{prefix}{value}{suffix}" for value in values]
    if safe_names:
        names = [safe_column_name(name) for name in names]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"The values of {column} give the same column name twice: {names}."
        )
    return [
        aggregate(
            when(compare(col(column), value), then_value).otherwise(else_value)
        ).alias(name)
        for value, name in zip(values, names)
    ]


def value_counts(
    df: DataFrame,
    column: str,
    where: Column | str | None = None,
    limit: int | None = None,
    order_by: Ordering | None = None,
) -> DataFrame:
    """Return the distinct values of ``column`` with ``row_count`` and ``position``, ranked by frequency by default."""
    counts_df = (
        (df if where is None else df.filter(where))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    ordering = [*(order_by or [desc("row_count")]), column]
    return (
        with_position(counts_df, [], ordering)
        if limit is None
        else top_n_with_row_number(counts_df, ordering, limit)
    )
