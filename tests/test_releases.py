"""Tests that releases are atomic: readers see all four marts from the same release, wherever a job is interrupted."""

import pytest

from tests.support import at, create_df, collect_sorted_rows
from tickerloom.sources import releases
from tickerloom.sources.schemas import NEWS, PRICES, PROFILES, SCORES_TABLE
from tickerloom.sources.tables import table_exists, load_table, get_unversioned_path
from tickerloom.sources.versions import list_superseded_versions
from tickerloom.warehouse.marts import MART_SORT_COLUMNS, PRICES_MART, rebuild_marts
from tickerloom.warehouse.release import ColumnRule, release_marts

MARTS = list(MART_SORT_COLUMNS)
RULES = [ColumnRule(PRICES_MART, "volume", "> 0")]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Write two source datasets, each with a distinct ticker that identifies which one a mart was built from."""
    source_dirs = {
        ticker: str(tmp_path_factory.mktemp(ticker)) for ticker in ("OLD", "NEW")
    }
    for ticker, path in source_dirs.items():
        row = {
            "ticker": ticker,
            "symbol": ticker,
            "article_id": 1,
            "time": at("2026-01-05"),
            "open": 1.0,
            "volume": 1,
        }
        for name in (PRICES, NEWS, PROFILES, SCORES_TABLE):
            create_df(spark, name, row).coalesce(1).write.parquet(
                get_unversioned_path(path, name)
            )
    return source_dirs


def collect_tickers(dfs):
    return {ticker for df in dfs for (ticker,) in collect_sorted_rows(df, "ticker")}


def test_interrupted_write_or_commit_leaves_all_marts_unchanged(
    spark, sources, folder, monkeypatch
):
    rebuild_marts(spark, sources["OLD"], folder)
    original_write_version = releases.write_version
    for failing_mart in [*MARTS, None]:

        def failing_write(spark, writer, path, release):
            if path.endswith(f"/{failing_mart}"):
                raise InterruptedError
            return original_write_version(spark, writer, path, release=release)

        def failing_commit(spark, path):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(releases, "write_version", failing_write)
            patch.setattr(releases, "create_empty_file", failing_commit)
            release_marts(spark, sources["NEW"], folder, RULES)
        assert collect_tickers(load_table(spark, folder, name) for name in MARTS) == {
            "OLD"
        }

    release_marts(spark, sources["NEW"], folder, RULES)
    assert collect_tickers(load_table(spark, folder, name) for name in MARTS) == {"NEW"}
    assert len(list_superseded_versions(spark, f"{folder}/{PRICES_MART}")) == 5


def test_snapshot_read_retries_after_concurrent_commit(spark, folder):
    def prepare_release(ticker):
        release = releases.Release(spark, folder)
        for name in ("first", "second"):
            release.add(name, create_df(spark, "ticker string", (ticker,)), ["ticker"])
        return release

    def load_tables_with_concurrent_commit():
        first_df = load_table(spark, folder, "first")
        if pending_releases:
            pending_releases.pop().commit()
        return first_df, load_table(spark, folder, "second")

    old_release = prepare_release("OLD")
    assert not table_exists(spark, folder, "first")
    old_release.commit()
    pending_releases = [prepare_release("NEW")]
    assert collect_tickers(
        releases.read_consistent_snapshot(
            spark, folder, load_tables_with_concurrent_commit
        )
    ) == {"NEW"}
