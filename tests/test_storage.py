"""Tests for table storage: upserts, failure recovery, table discovery and materialization."""

import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import assert_rows_equal, at, create_df
from tickerloom import runtime
from tickerloom.cli import main
from tickerloom.operators.unions import union_relations
from tickerloom.sources import keyed, versions
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.keyed import KeyedTable
from tickerloom.sources.schemas import LABELS_TABLE, PRICES, SCORES_TABLE
from tickerloom.sources.tables import (
    MissingColumnError,
    get_unversioned_path,
    read_raw_table,
    validate_required_columns,
    load_matching_tables,
)

BARS_SCHEMA = "time timestamp_ntz, close int, ingested_at int"
JANUARY = at("2026-01-05")
FEBRUARY = at("2026-02-05")


def create_bar_table(path):
    return KeyedTable(path, ("time",), ("time", "close", "ingested_at"))


def test_upsert_is_order_independent_and_idempotent(spark, folder):
    batches = [
        create_df(spark, BARS_SCHEMA, (JANUARY, 1, 1), (JANUARY, 2, 1), (None, 5, 1)),
        create_df(
            spark,
            f"{BARS_SCHEMA}, zeta string",
            (FEBRUARY, 3, 2, "z"),
            (None, None, 2, None),
        ),
        create_df(
            spark,
            f"alpha string, {BARS_SCHEMA}",
            ("a", FEBRUARY, 3, 2),
            (None, JANUARY, 9, 0),
        ),
    ]
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        table = create_bar_table(f"{folder}/{len(order)}")
        for batch_index in order:
            table.upsert(batches[batch_index])
        expected = [
            (JANUARY, 2, 1, None, None),
            (FEBRUARY, 3, 2, "a", None),
            (None, None, 2, None, None),
        ]
        assert_rows_equal(table.read(spark), expected)


@pytest.mark.parametrize("feed", ["prices", "news"])
@pytest.mark.parametrize("history", [2_000, 20_000])
def test_upsert_writes_only_batch_rows_regardless_of_table_size(
    spark, folder, feed, history
):
    def build_batch(ids_df, ingested_at):
        time_expr = "CAST(DATE '2015-01-05' + CAST(id AS int) AS timestamp_ntz) AS time"
        return ids_df.selectExpr(
            "id AS article_id",
            "'AAA' AS ticker",
            time_expr,
            f"{ingested_at} AS ingested_at",
        )

    table = FEEDS[feed].stored_in(folder)
    table.upsert(build_batch(spark.range(history), 1))
    table.upsert(build_batch(spark.range(0, history * 11 // 10, history // 100), 2))
    assert (
        spark.read.parquet(
            versions.get_latest_version_folder(spark, table.path)
        ).count()
        == 110
    )
    assert_rows_equal(
        table.read(spark).groupBy("ingested_at").count(), [(1, history - 100), (2, 110)]
    )


def test_compaction_limits_layer_count_without_rewriting_base_layer(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    table = KeyedTable(f"{folder}/table", ("id",), version=None)
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS batch"))
    for batch in range(1, 6):
        table.upsert(spark.range(6 - batch).selectExpr("id", f"{batch} AS batch"))
    table.upsert(spark.range(0))
    active_layers = [
        Path(path).name for path in versions.get_snapshot_folders(spark, table.path)
    ]
    assert active_layers == ["v00000006-on-00000001", "v00000001"]
    assert len(versions.list_superseded_versions(spark, table.path)) == 4

    expected = [(row_id, 5 - row_id) for row_id in range(5)]
    assert_rows_equal(table.read(spark).filter("batch > 0"), expected)
    assert (
        main(["compact", folder]) == 0
        and len(versions.get_snapshot_folders(spark, table.path)) == 1
    )
    table.upsert(create_df(spark, "id long, batch int", (0, -1)))
    assert_rows_equal(table.read(spark).filter("batch != 0"), [(0, -1), *expected[1:]])


def test_upsert_widens_column_type_for_all_rows(spark, folder):
    table = create_bar_table(folder)
    table.upsert(create_df(spark, BARS_SCHEMA, (JANUARY, 1, 1)))
    table.upsert(
        create_df(
            spark,
            "time timestamp_ntz, close string, ingested_at int",
            (FEBRUARY, "n/a", 1),
        )
    )
    assert_rows_equal(table.read(spark), [(JANUARY, "1", 1), (FEBRUARY, "n/a", 1)])


def test_failed_upsert_preserves_data_and_can_be_retried(spark, folder):
    table = create_bar_table(folder)
    table.upsert(create_df(spark, BARS_SCHEMA, (JANUARY, 1, 1)))
    correction_df = create_df(spark, BARS_SCHEMA, (JANUARY, 2, 2))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            correction_df.repartition(2).withColumn(
                "close", raise_error("executor lost").cast("int")
            )
        )
    # Simulate a job that crashed after moving its files into place but before writing the _SUCCESS marker.
    shutil.copytree(
        f"{folder}/v00000001",
        f"{folder}/v00000009",
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    assert_rows_equal(table.read(spark), [(JANUARY, 1, 1)])
    table.upsert(correction_df)
    assert_rows_equal(table.read(spark), [(JANUARY, 2, 2)])


@pytest.mark.parametrize("stored", [[], [(JANUARY, 1, 1), (FEBRUARY, 1, 1)]])
def test_empty_batch_adds_new_column_to_schema(spark, folder, stored):
    table = create_bar_table(folder)
    table.upsert(create_df(spark, BARS_SCHEMA, *stored))
    table.upsert(create_df(spark, f"{BARS_SCHEMA}, note string"))
    assert table.read(spark).columns[-1] == "note"
    assert_rows_equal(table.read(spark), [(*row, None) for row in stored])


def test_published_table_can_be_overwritten_from_its_own_snapshot(spark, folder):
    original_df = versions.publish_table(spark.range(3), folder)
    versions.publish_table(original_df.filter("id > 1"), folder)
    assert_rows_equal(versions.read_snapshot(spark, folder), [(2,)])
    assert original_df.count() == 3


def test_missing_table_missing_column_and_ambiguous_table_raise_descriptive_errors(
    spark, folder
):
    with pytest.raises(versions.MissingTableError, match=PRICES):
        read_raw_table(spark, folder, PRICES)
    create_df(spark, PRICES).drop("volume").write.parquet(
        get_unversioned_path(folder, PRICES)
    )
    with pytest.raises(MissingColumnError, match="volume"):
        validate_required_columns(spark, folder, [PRICES])
    FEEDS["prices"].stored_in(folder).upsert(create_df(spark, PRICES))
    with pytest.raises(ValueError, match="both as an export and as a stored table"):
        read_raw_table(spark, folder, PRICES)


def test_tables_are_found_by_pattern(spark, folder):
    for path in (
        "east/Quotes_01",
        "east/quotes_backup",
        "west/quotes_02",
        "west/trades",
    ):
        spark.range(1, numPartitions=1).write.parquet(f"{folder}/{path}.parquet")
    matched_tables = load_matching_tables(
        spark, folder, "QUOTES_%", exclude="%BACKUP", subfolders="_%st"
    )
    assert_rows_equal(
        union_relations(matched_tables), [("east.Quotes_01", 0), ("west.quotes_02", 0)]
    )
    with pytest.raises(versions.MissingTableError):
        load_matching_tables(spark, f"{folder}/east", "trades")


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(runtime.get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_stub_session("yarn", {}))


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = runtime.materialize(spark.range(3), "lasting")
    with runtime.Workspace(spark) as workspace:
        temp_df = workspace.materialize(external_df, "passing")
        workspace.release(external_df)
        temp_files = [
            Path(path.removeprefix("file://")) for path in temp_df.inputFiles()
        ]
        assert all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files) and external_df.count() == 3


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    small_df = spark.range(3)
    large_df = spark.range(30)
    assert (
        runtime.broadcast_if_small(small_df) is not small_df
        and runtime.broadcast_if_small(large_df) is large_df
    )
