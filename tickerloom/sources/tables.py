"""Loading tables from a folder by name or name pattern."""

import fnmatch
import glob
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickerloom.operators.unions import conform_to_schema, merge_schemas, union_by_name
from tickerloom.runtime import run_concurrently
from tickerloom.sources.folders import exists, list_names
from tickerloom.sources.layout import SORT_KEY
from tickerloom.sources.schemas import SCHEMAS, STATEMENT_TABLES, STATEMENTS
from tickerloom.sources.versions import (
    MissingTableError,
    get_latest_version_folder,
    read_snapshot_with_sort_key,
)

PARQUET_SUFFIX = ".parquet"


class MissingColumnError(ValueError):
    """Raised when a table lacks a column that its schema declares."""


def get_unversioned_path(folder: str, name: str) -> str:
    """Return the path of an unversioned table, stored as a single Parquet file or folder."""
    return f"{folder}/{name}{PARQUET_SUFFIX}"


def load_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Load ``NAME.parquet``, falling back to the versioned table ``NAME``. ``schema`` defaults to the stored one."""
    return load_table_with_sort_key(spark, folder, name, schema).drop(SORT_KEY)


def load_table_with_sort_key(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Like ``load_table``, but keep the sort key column, if any, so that callers can filter on it."""
    if not exists(spark, get_unversioned_path(folder, name)):
        return read_snapshot_with_sort_key(spark, f"{folder}/{name}", schema)
    if exists(spark, f"{folder}/{name}"):
        raise ValueError(
            f"{folder} holds {name} both as an export and as a stored table; import into another folder."
        )
    return spark.read.load(get_unversioned_path(folder, name), "parquet", schema)


def read_raw_table(
    spark: SparkSession, folder: str, name: str, extras: bool = False
) -> DataFrame:
    """Read a raw table's declared columns, followed by any columns added during ingestion if ``extras`` is set."""
    if name == STATEMENTS and not exists(spark, get_unversioned_path(folder, name)):
        feed_dfs = {
            feed: read_raw_table(spark, folder, table, extras)
            for feed, table in STATEMENT_TABLES.items()
        }
        df = union_by_name(
            [
                feed_df.withColumn("feed", lit(feed))
                for feed, feed_df in feed_dfs.items()
            ]
        )
    else:
        df = load_table(spark, folder, name, None if extras else SCHEMAS[name])
    return conform_to_schema(df, merge_schemas([SCHEMAS[name], df.schema]))


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the declared schema of a raw table."""
    return conform_to_schema(spark.range(0), merge_schemas([SCHEMAS[name]]))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``load_table`` would find the table."""
    return (
        exists(spark, get_unversioned_path(folder, name))
        or get_latest_version_folder(spark, f"{folder}/{name}") is not None
    )


def validate_required_columns(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Raise ``MissingColumnError`` if a table lacks a declared column, which Parquet would silently read as nulls."""

    def validate_table(name: str) -> None:
        stored_columns = {
            column.lower() for column in load_table(spark, folder, name).columns
        }
        missing = [
            column for column in SCHEMAS[name].names if column not in stored_columns
        ]
        if missing:
            raise MissingColumnError(
                f"The table {name} in {folder} lacks the columns {', '.join(missing)}."
            )

    run_concurrently(spark, [partial(validate_table, name) for name in names])


def _matches_ilike(name: str, pattern: str) -> bool:
    glob_pattern = glob.escape(pattern.lower()).replace("%", "*").replace("_", "?")
    return fnmatch.fnmatchcase(name.lower(), glob_pattern)


def load_matching_tables(
    spark: SparkSession,
    folder: str,
    pattern: str,
    exclude: str = "",
    subfolders: str | None = None,
) -> dict[str, DataFrame]:
    """Load the tables whose names match ``pattern`` but not ``exclude``, as input for ``union_relations``.

    Patterns use SQL ``ILIKE`` syntax. If the ``subfolders`` pattern is given, tables are loaded from
    the matching subfolders of ``folder`` and named ``subfolder.table``.
    """
    folders_by_prefix = {"": folder}
    if subfolders is not None:
        matching_subfolders = [
            name
            for name in list_names(spark, folder)
            if _matches_ilike(name, subfolders)
        ]
        folders_by_prefix = {
            f"{name}.": f"{folder}/{name}" for name in matching_subfolders
        }
    tables = {
        prefix + name: load_table(spark, search_folder, name)
        for prefix, search_folder in folders_by_prefix.items()
        for name in (
            entry.removesuffix(PARQUET_SUFFIX)
            for entry in list_names(spark, search_folder)
        )
        if not name.startswith((".", "_"))
        and _matches_ilike(name, pattern)
        and not _matches_ilike(name, exclude)
    }
    if not tables:
        raise MissingTableError(f"No table in {folder} matches {pattern!r}.")
    return tables
