"""End-to-end tests for the daily refresh and for CLI commands run against the resulting warehouse."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, at, create_df, collect_sorted_rows, run_sql
from tickerloom.cli import main
from tickerloom.plans import models
from tickerloom.plans.marts import analytics_wide
from tickerloom.plans.plain_sql import load_sql
from tickerloom.sources.folders import list_names
from tickerloom.sources.schemas import LABELS_TABLE, REPLIES_TABLE, SCORES_TABLE
from tickerloom.sources.tables import load_table, get_unversioned_path, read_raw_table
from tickerloom.sources.versions import get_latest_version_folder, read_snapshot
from tickerloom.warehouse.marts import WIDE_MART
from tickerloom.warehouse.rescoring import retrain_and_rescore


@pytest.fixture(scope="module")
def warehouse(spark, tiny_data, model_path, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    models.daily_refresh(spark, tiny_data, model_path, path)
    return path


def test_refresh_publishes_every_article_with_score(spark, tiny_data, warehouse):
    wide_df = load_table(spark, warehouse, WIDE_MART)
    scores_df = read_raw_table(spark, warehouse, SCORES_TABLE)
    expected_ids = run_sql(
        tiny_data,
        f"SELECT article_id FROM ({load_sql('daily_ingest')}) WHERE feed = 'news'",
    )
    assert_rows_equal(wide_df.select("article_id"), collect_sorted_rows(expected_ids))
    assert_rows_equal(wide_df, collect_sorted_rows(analytics_wide(spark, warehouse)))
    assert (
        wide_df.filter("article_id IS NOT NULL")
        .join(scores_df, "article_id", "left_anti")
        .isEmpty()
    )
    existing_scores_df = scores_df.filter(
        ~col("calculated_at").cast("string").eqNullSafe(str(models.REFRESH_TIME))
    )
    assert_rows_equal(
        existing_scores_df,
        collect_sorted_rows(read_raw_table(spark, tiny_data, SCORES_TABLE)),
    )


def test_refresh_is_idempotent(spark, tiny_data, model_path, warehouse, capsys):
    rows_before = [
        collect_sorted_rows(load_table(spark, warehouse, name))
        for name in (WIDE_MART, SCORES_TABLE)
    ]
    previous_version_path = get_latest_version_folder(spark, f"{warehouse}/{WIDE_MART}")
    assert (
        main(
            [
                "refresh",
                get_unversioned_path(tiny_data, REPLIES_TABLE),
                warehouse,
                model_path,
            ]
        )
        == 0
    )
    assert [
        collect_sorted_rows(load_table(spark, warehouse, name))
        for name in (WIDE_MART, SCORES_TABLE)
    ] == rows_before
    main(["superseded", warehouse])
    assert previous_version_path in capsys.readouterr().out.split()


def test_unknown_query_exits_with_usage_error(folder, capsys):
    with pytest.raises(SystemExit):
        main(["query", "dashboard.horoscope", folder])
    assert "cannot find dashboard.horoscope" in capsys.readouterr().err


def test_missing_model_returns_error_exit_code(warehouse, folder, caplog):
    assert main(["score", warehouse, folder]) == 2
    assert "train one first" in caplog.text


def test_failed_training_writes_no_tables(spark, tiny_data, folder):
    with pytest.raises(ValueError, match="two classes"):
        retrain_and_rescore(
            create_df(spark, LABELS_TABLE),
            {},
            f"{folder}/model",
            folder,
            at("2026-06-24"),
            tiny_data,
        )
    assert not list_names(spark, folder)
