"""Atomic replacement of multiple tables in a folder."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.sources.folders import create_empty_file, list_names
from tickerloom.sources.layout import SORT_KEY, sorted_writer
from tickerloom.sources.versions import RELEASES_FOLDER, write_version

T = TypeVar("T")


class Release:
    """A set of new table versions that become visible only when ``commit`` creates their shared marker file.

    Each version is written once, directly to its final path. A job that fails or doesn't commit leaves all tables
    unchanged, and the next release supersedes its output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._name = uuid.uuid4().hex

    def add(
        self,
        table: str,
        df: DataFrame,
        order_by: Sequence[str],
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write the next version of ``table``, sorted by the SQL expressions ``order_by``, and read it back."""
        path = f"{self._folder}/{table}"
        version_folder = write_version(
            self._spark,
            sorted_writer(df, order_by, derived=derived),
            path,
            release=self._name,
        )
        return self._spark.read.schema(df.drop(SORT_KEY).schema).parquet(version_folder)

    def commit(self) -> None:
        """Atomically make all added tables visible to readers."""
        create_empty_file(self._spark, f"{self._folder}/{RELEASES_FOLDER}/{self._name}")


def read_consistent_snapshot(
    spark: SparkSession, folder: str, open_tables: Callable[[], T]
) -> T:
    """Call ``open_tables``, retrying if a release commits concurrently. Loaded tables stay pinned to their version."""
    while True:
        committed_releases = list_names(spark, f"{folder}/{RELEASES_FOLDER}")
        tables = open_tables()
        if list_names(spark, f"{folder}/{RELEASES_FOLDER}") == committed_releases:
            return tables
