"""Stored tables with one row per key, maintained by batch upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StructType

from tickerloom.functions.keys import column_named
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.pruning import build_pruning_filter
from tickerloom.operators.unions import conform_to_schema, merge_schemas
from tickerloom.sources.folders import get_size_bytes
from tickerloom.sources.layout import SORT_KEY, sorted_writer
from tickerloom.sources.versions import (
    KEY,
    ROLE,
    VERSION,
    KeyFilter,
    get_snapshot_folders,
    merge_layers,
    read_snapshot,
    write_version,
)

MAX_LAYERS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read Parquet table that supports upserts but not deletes.

    An upsert writes only its batch, as a delta layer. Once there are ``MAX_LAYERS``, it also compacts the newest
    layers of similar size, so each row is rewritten only a few times regardless of the length of the history.

    The row with the greatest ``version`` takes precedence; without that column, the row from the later batch does.
    ``leading_columns`` fixes the column order, and therefore the tie-breaking order: these come first and all other
    columns follow by name, regardless of which batch added them.

    Rows are sorted by their keys, or by the SQL expressions ``order_by``. ``sort_key``, a SQL expression over the keys,
    sorts ahead of either and is stored. It should cluster the rows that a batch updates, such as those of one day.
    """

    path: str
    keys: tuple[str, ...]
    leading_columns: tuple[str, ...] = ()
    version: str | None = "ingested_at"
    order_by: tuple[str, ...] = ()
    sort_key: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has a committed version."""
        return bool(get_snapshot_folders(spark, self.path))

    def read(self, spark: SparkSession, where: KeyFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by a predicate on the keys."""
        return read_snapshot(spark, self.path, where=where)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``batch_df``. Pruning keeps most others out of the scan and shuffle."""
        spark = batch_df.sparkSession
        key_schema = (
            self.read(spark, lit(False)).select(*map(column_named, self.keys)).schema
        )
        keys_df = conform_to_schema(batch_df, merge_schemas([key_schema]))
        return join_null_safe(
            self.read(spark, build_pruning_filter(keys_df, self.keys)),
            keys_df.distinct(),
            self.keys,
            "left_semi",
        )

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``, creating the table if needed. Rows are replaced whole, not column by column.

        New columns are added and columns missing from the batch are kept. A column whose type changes is widened,
        which rewrites the table. Upserts are idempotent and, with a ``version``, independent of batch order.
        """
        spark = batch_df.sparkSession
        folders = get_snapshot_folders(spark, self.path)
        file_schema = spark.read.parquet(folders[0]).schema if folders else StructType()
        table_schema = StructType(
            [field for field in file_schema if field.name != SORT_KEY]
        )
        column_types = self._in_order(merge_schemas([table_schema, batch_df.schema]))
        needs_widening = any(
            column_types[field.name] != field.dataType for field in table_schema
        )
        if (
            len(column_types) == len(table_schema)
            and not needs_widening
            and batch_df.isEmpty()
        ):
            return

        # Either all layers have a sort key or none do, so adding or removing it forces a full rewrite.
        needs_rewrite = needs_widening or (SORT_KEY in file_schema.names) != bool(
            self.sort_key
        )
        num_to_compact = (
            len(folders) if needs_rewrite else count_layers_to_compact(spark, folders)
        )
        layers = [
            batch_df,
            *[
                spark.read.schema(table_schema).parquet(folder)
                for folder in folders[:num_to_compact]
            ],
        ]
        merged_df = merge_layers(
            [conform_to_schema(layer, column_types) for layer in layers],
            self.keys,
            self.version,
        )
        self._write(
            merged_df,
            on=next(iter(folders[num_to_compact:]), None),
            across_files=num_to_compact > 0 or not folders,
        )

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the table as one sorted layer, if it has several."""
        if len(get_snapshot_folders(spark, self.path)) > 1:
            self._write(self.read(spark))

    def _write(
        self, df: DataFrame, on: str | None = None, across_files: bool = True
    ) -> None:
        roles = {self.version: VERSION} | dict.fromkeys(self.keys, KEY)
        columns = [
            column_named(name).alias(name, metadata={ROLE: roles.get(name)})
            for name in df.columns
        ]
        sort_exprs = [*(self.order_by or [f"`{name}`" for name in self.keys])]
        if self.sort_key:
            columns.append(expr(self.sort_key).alias(SORT_KEY, metadata={ROLE: None}))
            sort_exprs.insert(0, SORT_KEY)
        write_version(
            df.sparkSession,
            sorted_writer(df.select(columns), sort_exprs, across_files),
            self.path,
            on,
        )

    def _in_order(self, column_types: dict[str, DataType]) -> dict[str, DataType]:
        if not self.leading_columns:
            return column_types
        names = [
            *self.leading_columns,
            *sorted(column_types.keys() - set(self.leading_columns), key=str.lower),
        ]
        return {name: column_types[name] for name in names if name in column_types}


def count_layers_to_compact(spark: SparkSession, folders: list[str]) -> int:
    """Return how many of these layers, newest first, the next write should compact to limit the layer count."""
    if len(folders) < MAX_LAYERS:
        return 0
    sizes = [get_size_bytes(spark, folder) for folder in folders]
    count = 1
    while count < len(sizes) and sizes[count] <= 2 * sum(sizes[:count]):
        count += 1
    return count
