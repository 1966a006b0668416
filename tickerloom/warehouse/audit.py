"""Audit job: SCD Type 2 history of the rows the daily merge overwrites, and point-in-time reads of the raw tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    count_if,
    get,
    lag,
    lead,
    row_number,
    size,
    sort_array,
    when,
)

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators.dedupe import keep_latest
from tickerloom.operators.unions import union_relations
from tickerloom.runtime import run_concurrently
from tickerloom.sources.feeds import FEEDS, Feed
from tickerloom.sources.releases import Release
from tickerloom.sources.replies import CLASH_SUFFIX
from tickerloom.sources.tables import load_table
from tickerloom.warehouse.ingest import KEY_COLUMNS, pulls_of

VERSION_COLUMNS = (
    "version_no",
    "valid_from",
    "valid_to",
    "pull_count",
    "changed_columns",
)
_AUDIT_COLUMNS = (*VERSION_COLUMNS, "pulled_at")


def get_history_table_name(feed: str) -> str:
    """Return the name of a feed's history table."""
    return f"{FEEDS[feed].table}_versions"


def build_feed_history(pulls: DataFrame, feed: Feed) -> DataFrame:
    """Collapse each key's consecutive pulls that match on all declared columns into one version, keeping the first.

    Each version has a 1-based ``version_no``, its ``changed_columns``, and ``valid_from`` and ``valid_to`` set to its
    own and the next version's first pull. ``pulled_at`` lists the timestamps of its ``pull_count`` pulls. Raw values
    are compared null-safely. Rows are first deduplicated by key and timestamp, so the run count bounds the window size.
    """
    renamed_pulls = pulls.withColumnsRenamed(
        {
            name: name + CLASH_SUFFIX
            for name in pulls.columns
            if name.lower() in _AUDIT_COLUMNS
        }
    )
    key_window = Window.partitionBy(*feed.keys).orderBy("ingested_at")
    has_previous = row_number().over(key_window) > 1
    tracked_columns = [
        name for name in feed.schema.names if name not in (*feed.keys, "ingested_at")
    ]
    changes = [
        when(has_previous & ~col(name).eqNullSafe(lag(name).over(key_window)), name)
        for name in tracked_columns
    ]
    pull_timestamps = sort_array(
        collect_list("ingested_at").over(Window.partitionBy(*feed.keys, "version_no"))
    )
    return (
        keep_latest(renamed_pulls, [*feed.keys, "ingested_at"])
        .withColumn("changed_columns", array(*changes))
        .withColumn("changed_columns", array_compact("changed_columns"))
        .withColumn(
            "version_no",
            (1 + count_if(size("changed_columns") > 0).over(key_window)).cast("int"),
        )
        .withColumn("pulled_at", pull_timestamps)
        .filter(col("ingested_at") == get("pulled_at", 0))
        .withColumns(
            {
                "valid_to": lead("ingested_at").over(key_window),
                "pull_count": size("pulled_at").cast("long"),
            }
        )
        .withColumn("valid_from", col("ingested_at"))
    )


def rebuild_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Atomically replace the history of all ten feeds in ``target`` and return the stored versions by feed and key.

    ``source`` must be an export containing every pull; a merged table retains only the latest pull per key.
    """
    release = Release(spark, target)

    def write_history(feed: Feed) -> DataFrame:
        versions = build_feed_history(pulls_of(spark, source, feed, extras=True), feed)
        stored = release.add(
            get_history_table_name(feed.name), versions, [*feed.keys, "version_no"]
        )
        return stored.select(*feed.keys, *VERSION_COLUMNS)

    tables = run_concurrently(
        spark, [partial(write_history, feed) for feed in FEEDS.values()]
    )
    release.commit()
    all_versions = union_relations(dict(zip(FEEDS, tables)), source_column="feed")
    return all_versions.select("feed", *KEY_COLUMNS, *VERSION_COLUMNS)


def read_feed_as_of(
    spark: SparkSession, folder: str, feed: str, as_of: datetime
) -> DataFrame:
    """Reconstruct the feed's merged table at ``as_of`` (inclusive), using only the history in ``folder``.

    Changes to undeclared columns don't create a version, so those columns hold the values of the version's first pull.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    is_valid = (col("valid_from") <= as_of_ts) & (
        col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    )
    last_pull = array_max(F.filter("pulled_at", lambda ts: ts <= as_of_ts))
    versions = load_table(spark, folder, get_history_table_name(feed))
    return (
        versions.filter(is_valid)
        .withColumn("ingested_at", last_pull)
        .drop(*_AUDIT_COLUMNS)
    )
