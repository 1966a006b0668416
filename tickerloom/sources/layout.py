"""Physical layout of stored tables, tuned for data skipping with Parquet statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr

# Parquet prunes by stored columns, not by expressions such as upper(ticker). A table that is filtered by an expression
# stores its value in this extra column, which is hidden from readers of the table.
SORT_KEY = "_sort_key"

# A lookup reads whole pages, plus the dictionaries and page indexes of their row groups, so both are kept small.
FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.block.size": str(32 << 20),
}


def sorted_writer(
    df: DataFrame,
    order_by: Sequence[str],
    across_files: bool = True,
    derived: Mapping[str, Column] | None = None,
) -> DataFrameWriter:
    """Return a Parquet writer for ``df``, sorted by the SQL expressions ``order_by``.

    ``across_files`` range-partitions the rows, which costs a shuffle; without it, a lookup reads a page of every file.
    ``derived`` maps column names to expressions over the other columns. They are computed only after the sort.
    """
    sort_columns = list(map(expr, order_by))
    partitioned_df = df.repartitionByRange(*sort_columns) if across_files else df
    sorted_df = partitioned_df.sortWithinPartitions(*sort_columns)
    return (
        sorted_df.withColumns(dict(derived or {}))
        .write.format("parquet")
        .options(**FINE_GRAINED_PARQUET_OPTIONS)
    )
