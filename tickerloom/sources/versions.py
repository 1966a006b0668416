"""Versioned table storage, where each write creates a new numbered folder next to the previous one.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table.
Here a version becomes visible only once Spark has marked it with ``_SUCCESS``: readers see either the old
table or the new one, and a job may read the table that it replaces. Only one writer per table may run at a time.

::

    findings/v00000002/*.parquet                           a full snapshot
    bronze_daily_prices/v00000007-on-00000004/*.parquet    a delta layer to merge into version 4
    dim_stocks/v00000003-in-5f0c.../*.parquet              a full snapshot that also needs the marker _releases/5f0c...
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from tickerloom.operators.dedupe import deduplicate, keep_latest
from tickerloom.operators.pruning import build_pruning_filter
from tickerloom.sources.folders import exists, list_names
from tickerloom.sources.layout import SORT_KEY

# In a layer's schema, this column metadata entry marks the merge keys and the version column.
# Layers without keys are append-only.
ROLE = "merge_role"
KEY = "key"
VERSION = "version"

RELEASES_FOLDER = "_releases"

# Selects rows by key: either a predicate on the key columns, or a function that filters a DataFrame by them.
KeyFilter = Column | Callable[[DataFrame], DataFrame]

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d{8})(?:-on-(?P<below>\d{8}))?(?:-in-(?P<release>[0-9a-f]+))?\Z"
)


class MissingTableError(FileNotFoundError):
    """Raised when a job needs a table that has not been written."""


def _list_version_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Return all version folders keyed by version number, oldest first."""
    matches = filter(None, map(_VERSION_NAME_PATTERN.match, list_names(spark, path)))
    return {match["number"]: f"{path}/{match[0]}" for match in matches}


def write_version(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    on: str | None = None,
    release: str | None = None,
) -> str:
    """Save ``writer`` as the next version at ``path``, numbered after any uncommitted ones, and return its folder.

    If ``on`` is the folder of an earlier version, the new version is a delta layer on top of it. If a ``release``
    is named, the version stays invisible until that release is committed.
    """
    folder = (
        f"{path}/v{int(max(_list_version_folders(spark, path), default=0)) + 1:08d}"
    )
    folder += f"-on-{_VERSION_NAME_PATTERN.search(on)['number']}" if on else ""
    folder += f"-in-{release}" if release else ""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        folder
    )
    return folder


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        write_version(spark, df.write.format("parquet"), path)
    )


def _is_committed(spark: SparkSession, folder: str) -> bool:
    release = _VERSION_NAME_PATTERN.search(folder)["release"]
    is_released = not release or exists(
        spark, f"{folder}/../../{RELEASES_FOLDER}/{release}"
    )
    return is_released and exists(spark, f"{folder}/_SUCCESS")


def get_snapshot_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the latest committed version and its ancestors, newest first, without inspecting other older versions."""
    folders = _list_version_folders(spark, path)
    folder = next(
        (
            folder
            for folder in reversed(folders.values())
            if _is_committed(spark, folder)
        ),
        None,
    )
    snapshot_folders = [folder] if folder else []
    while snapshot_folders and (
        parent_version := _VERSION_NAME_PATTERN.search(snapshot_folders[-1])["below"]
    ):
        if parent_version not in folders:
            raise RuntimeError(
                f"{snapshot_folders[-1]} rests on version {parent_version}, which is gone."
            )
        snapshot_folders.append(folders[parent_version])
    return snapshot_folders


def get_latest_version_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version, or None if there isn't one."""
    return next(iter(get_snapshot_folders(spark, path)), None)


def merge_layers(
    layers: Sequence[DataFrame], keys: Sequence[str], version: str | None
) -> DataFrame:
    """Deduplicate ``layers`` (newest first) by key, keeping the greatest ``version`` or, without one, the newest layer's row."""
    if version:
        return keep_latest(reduce(DataFrame.unionAll, layers), keys, version)
    ranked_layers = [
        layer.withColumn("_age", lit(age)) for age, layer in enumerate(layers)
    ]
    return deduplicate(reduce(DataFrame.unionAll, ranked_layers), keys, ["_age"]).drop(
        "_age"
    )


def read_snapshot_with_sort_key(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    where: KeyFilter | None = None,
) -> DataFrame:
    """Read the current snapshot at ``path``, including its sort key. Columns missing from an older layer are null.

    ``where``, a filter on the keys, is pushed down to every layer before the merge. Without it, the base layer, which
    holds most rows, is pruned by the keys in the delta layers: only the pages within their ranges are read a second
    time, and only the rows that pass their Bloom filter are shuffled.
    """
    folders = get_snapshot_folders(spark, path)
    if not folders:
        raise MissingTableError(f"No finished table at {path}.")
    if len(folders) == 1 and where is None:
        return spark.read.load(folders[0], "parquet", schema)

    file_schema = spark.read.parquet(folders[0]).schema
    keys = [field.name for field in file_schema if field.metadata.get(ROLE) == KEY]
    version = next(
        (field.name for field in file_schema if field.metadata.get(ROLE) == VERSION),
        None,
    )
    fields = (
        [*schema, *[field for field in file_schema if field.name == SORT_KEY]]
        if schema
        else file_schema
    )
    reader = spark.read.schema(
        StructType([StructField(field.name, field.dataType) for field in fields])
    )

    def read_layers(*layer_folders: str) -> DataFrame:
        df = reader.parquet(*layer_folders)
        if where is None:
            return df
        return df.filter(where) if isinstance(where, Column | str) else where(df)

    if len(folders) == 1 or not keys:
        return read_layers(*folders)
    *delta_dfs, base_df = map(read_layers, folders)
    if where is not None:
        return merge_layers([*delta_dfs, base_df], keys, version)
    may_be_updated = build_pruning_filter(
        read_layers(*folders[:-1]),
        keys,
        SORT_KEY if SORT_KEY in file_schema.names else None,
    )
    merged_df = merge_layers(
        [*delta_dfs, base_df.filter(may_be_updated)], keys, version
    )
    return base_df.filter(~coalesce(may_be_updated, lit(False))).unionAll(merged_df)


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    where: KeyFilter | None = None,
) -> DataFrame:
    """Like ``read_snapshot_with_sort_key``, but drop the sort key column."""
    return read_snapshot_with_sort_key(spark, path, schema, where).drop(SORT_KEY)


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the version folders that new readers no longer need, for a retention policy to expire.

    The library never deletes them, because it cannot know whether they are still being read.
    """
    in_use = get_snapshot_folders(spark, path)
    return [
        folder
        for folder in _list_version_folders(spark, path).values()
        if in_use and folder < in_use[0] and folder not in in_use
    ]
