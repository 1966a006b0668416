"""Union DataFrames with different schemas. Column names are matched case-insensitively, as in Spark."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickerloom.functions.keys import column_named

SOURCE_COLUMN = "source_relation"

# Type families, narrowest first, each paired with the type its members are widened to.
_TYPE_FAMILIES = (
    (IntegralType, LongType()),
    (NumericType, DoubleType()),
    ((DateType, TimestampType, TimestampNTZType), TimestampNTZType()),
)


def wider_type(first: DataType, second: DataType) -> DataType:
    """Return a common type for both inputs, falling back to string if they are incompatible."""
    if first == second or isinstance(second, NullType):
        return first
    if isinstance(first, NullType):
        return second
    for family, widest in _TYPE_FAMILIES:
        if isinstance(first, family) and isinstance(second, family):
            return widest
    return StringType()


def merge_schemas(
    schemas: Iterable[StructType],
    resolve_type: Callable[[DataType, DataType], DataType] = wider_type,
) -> dict[str, DataType]:
    """Merge the columns of ``schemas`` in first-seen order, resolving type conflicts with ``resolve_type``."""
    canonical_names: dict[str, str] = {}
    columns: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema):
        name = canonical_names.setdefault(field.name.lower(), field.name)
        columns[name] = (
            resolve_type(columns[name], field.dataType)
            if name in columns
            else field.dataType
        )
    return columns


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, DataType | str]
) -> DataFrame:
    """Select and cast ``df`` to exactly the given columns and types, filling missing columns with nulls."""
    if [(field.name, field.dataType) for field in df.schema] == list(columns.items()):
        return df
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        *[
            (column_named(name) if name.lower() in existing_columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in columns.items()
        ]
    )


def union_by_name(batches: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union batches by column name, widening mismatched types. ``distinct`` drops duplicate rows."""
    columns = merge_schemas(batch.schema for batch in batches)
    unioned_df = reduce(
        DataFrame.unionAll, [conform_to_schema(batch, columns) for batch in batches]
    )
    return unioned_df.distinct() if distinct else unioned_df


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, DataType | str] | None = None,
    where: Column | str | None = None,
    source_column: str | None = SOURCE_COLUMN,
) -> DataFrame:
    """Union named tables, recording each row's source table in ``source_column`` unless it is ``None``.

    Each column takes its type from ``column_types``, or else from the first table that contains it.
    ``where`` filters each table before its columns are selected.
    """
    if include and exclude:
        raise ValueError(
            "Give the columns to include or the columns to exclude, not both."
        )
    if not relations:
        raise ValueError("There are no tables to stack.")
    listed_columns = {name.lower() for name in include or exclude}
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }
    merged_schema = merge_schemas(
        (df.schema for df in relations.values()), lambda first, _: first
    )
    columns = {
        name: type_overrides.get(name.lower(), data_type)
        for name, data_type in merged_schema.items()
        if (name.lower() in listed_columns) == bool(include)
    }
    if not columns:
        raise ValueError(f"No column of {', '.join(relations)} is left to stack.")

    def prepare_relation(name: str, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(
            df if where is None else df.filter(where), columns
        )
        return (
            conformed_df.select(lit(name).alias(source_column), "*")
            if source_column
            else conformed_df
        )

    return reduce(
        DataFrame.unionAll,
        [prepare_relation(name, df) for name, df in relations.items()],
    )
