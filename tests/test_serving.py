"""Tests for the mart release and serving queries, using a small warehouse with hand-computed results."""

from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tickerloom.cli import main
from tickerloom.plans import dashboard, exports, marts
from tickerloom.sources.schemas import (
    INDEX_PRICES_TABLE,
    NEWS,
    PRICES,
    PROFILES,
    SCORES_TABLE,
    STATEMENTS,
)
from tickerloom.sources.tables import load_table, get_unversioned_path, read_raw_table
from tickerloom.sources.versions import get_snapshot_folders, publish_table
from tickerloom.warehouse import reports
from tickerloom.warehouse.marts import NEWS_MART, PRICES_MART
from tickerloom.warehouse.pages import serve_pages
from tickerloom.warehouse.release import FAILURES_FOLDER, ColumnRule, release_marts

CONTEXT = """transaction_date open_price high_price low_price close_price volume
2026-01-09 1.00 NaN NaN 10.12 1000
2026-01-06 1.00 NaN NaN 12.50 200
2026-01-05 1.00 NaN NaN 10.00 100"""


def day(day_of_month):
    return date(2026, 1, day_of_month)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse where AAA has valid bars on Jan 5, 6 and 9 and an invalid one on Jan 7; BBB has only news."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    bars = [
        (9, 1.0, 10.125, 1000),
        (5, 1.0, 10.0, 100),
        (7, 0.0, 9.0, 0),
        (6, 1.0, 12.5, 200),
    ]
    tables = {
        PRICES: [
            ("AAA", at(str(day(n))), open_price, None, None, close, volume)
            for n, open_price, close, volume in bars
        ],
        INDEX_PRICES_TABLE: [(at(str(day(n))),) for n in range(5, 11)],
        NEWS: [
            (1, "AAA", "Lãi", "a", "2026-01-05 09:30", " /one "),
            (2, "AAA", "Lãi", "b", "2026-01-06", "None"),
            (3, "bbb", None, None, "soon", "/three"),
        ],
        PROFILES: [{"symbol": "AAA", "exchange": "MAIN", "charter_capital": 5}],
        SCORES_TABLE: [
            (2, "POSITIVE", "positive=70.00%; neutral=20.00%; negative=10.00%")
        ],
    }
    for name, rows in tables.items():
        create_df(spark, name, *rows).coalesce(1).write.parquet(
            get_unversioned_path(path, name)
        )
    assert main(["release", path, path, "--allowed-share", "0.34"]) == 0
    return path


def test_failed_release_stores_failing_rows_and_leaves_marts_unchanged(
    spark, warehouse
):
    rules = [
        ColumnRule(PRICES_MART, "close_price", condition)
        for condition in ("> 10", "> 11")
    ]
    rules += [
        ColumnRule(PRICES_MART, "high_price", "> 0"),
        ColumnRule(NEWS_MART, "misspelled", "> 0"),
    ]
    folders_before = get_snapshot_folders(spark, f"{warehouse}/{PRICES_MART}")
    results_df = release_marts(
        spark, warehouse, warehouse, rules, allowed_share=1 / 3
    ).drop("mart", "row_count")
    expected = [
        ("close_price", 1, True),
        ("close_price", 2, False),
        ("high_price", 0, True),
        ("misspelled", 3, False),
    ]
    assert_rows_equal(results_df, [(*row, False) for row in expected])
    failures_df = load_table(
        spark, f"{warehouse}/{FAILURES_FOLDER}", f"{PRICES_MART}.close_price"
    )
    assert collect_sorted_rows(failures_df, "transaction_date", "volume") == [
        (day(5), 100)
    ]
    assert (
        get_snapshot_folders(spark, f"{warehouse}/{PRICES_MART}")
        == folders_before
        != []
    )


def test_page_requests_are_validated_independently(spark, warehouse):
    ticker_fields = (2, "Tích cực", CONTEXT)
    null_fields = [None] * 7
    expected = [
        (
            "aaa",
            None,
            None,
            "ok",
            10.125,
            -19.0,
            1300,
            [10_000, 12_500, 10_125],
            *ticker_fields,
        ),
        ("AAA", day(6), day(8), "ok", 12.5, 0.0, 200, [12_500], *ticker_fields),
        ("AAA", day(7), day(8), "empty_range", *null_fields),
        ("AAA", day(10), None, "bad_range", *null_fields),
        ("AAA", day(5), day(10), "out_of_range", *null_fields),
        ("AAA", date(2015, 1, 4), None, "out_of_range", *null_fields),
        *[
            (ticker, None, None, "no_prices", *null_fields)
            for ticker in ("BBB", " AAA", None)
        ],
    ]
    requests_df = create_df(
        spark, "ticker string, start_date date, end_date date", *expected, *expected
    )
    pages = serve_pages(spark, warehouse, requests_df)
    assert_rows_equal(pages.summaries(), expected)
    expected_charts = [
        ("aaa", 1, 10_000.0),
        ("aaa", 2, 12_500.0),
        ("aaa", 3, 10_125.0),
        ("AAA", 1, 12_500.0),
    ]
    assert_rows_equal(
        pages.charts().select("ticker", "position", "close_dong"), expected_charts
    )
    assert (
        collect_sorted_rows(
            pages.news(read_raw_table(spark, warehouse, NEWS), ""), "ticker"
        )
        == [("AAA",)] * 4
    )


def test_serve_without_requests_falls_back_to_news_tickers_then_defaults(
    spark, warehouse, folder
):
    assert main(["serve", warehouse, f"{folder}/pages"]) == 0
    assert collect_sorted_rows(
        load_table(spark, folder, "pages"), "ticker", "status"
    ) == [("AAA", "ok"), ("BBB", "no_prices")]
    publish_table(load_table(spark, warehouse, PRICES_MART), f"{folder}/{PRICES_MART}")
    summaries_df = serve_pages(spark, folder, default_tickers=["AAA"]).summaries()
    assert collect_sorted_rows(summaries_df, "article_count", "sentiment_text") == [
        (0, "Trung lập (Mặc định)")
    ]


def test_ticker_dashboard_and_chat_price_context(spark, warehouse):
    assert_rows_equal(
        dashboard.ticker_dashboard(spark, warehouse),
        [
            (
                "AAA",
                "09/01/2026",
                "06/01/2026",
                "10,125 ₫",
                "-19.00%",
                "1,300 CP",
                "Tích cực",
                70.0,
                20.0,
                10.0,
            ),
            (
                "BBB",
                "23/06/2026",
                "23/06/2026",
                None,
                None,
                None,
                "Trung lập",
                0.0,
                100.0,
                0.0,
            ),
        ],
    )
    expected = [("AAA", 3, CONTEXT), ("BBB", 0, "Không tìm thấy dữ liệu giá.")]
    assert_rows_equal(dashboard.chat_price_context(spark, warehouse), expected)
    assert_rows_equal(
        dashboard.chat_price_context(spark, warehouse, tickers=["Bbb"]), expected[1:]
    )


def test_price_history_reads_from_mart_in_ascending_date_order(spark, warehouse):
    history_df = dashboard.price_history(spark, warehouse, ["aaa"])
    assert [bar.date for bar in history_df.collect()] == [day(5), day(6), day(9)]
    assert "Window" not in get_physical_plan(history_df)
    assert not any(
        "bronze" in path
        for path in dashboard.ticker_dashboard(spark, warehouse).inputFiles()
    )


def test_news_feed_link_join_fans_out_on_duplicate_titles(spark, warehouse):
    columns = (
        "ticker",
        "position",
        "article_id",
        "link_article_id",
        "published_text",
        "link",
    )
    assert collect_sorted_rows(
        dashboard.news_feed(spark, warehouse, "site"), *columns
    ) == [
        ("AAA", 1, 2, 2, "06/01/2026 00:00", None),
        ("AAA", 2, 2, 1, "06/01/2026 00:00", "site/one"),
        ("AAA", 3, 1, 2, "05/01/2026 09:30", None),
        ("AAA", 4, 1, 1, "05/01/2026 09:30", "site/one"),
        ("BBB", 1, 3, None, "Không rõ ngày", None),
    ]


def test_missing_trading_days_and_sentiment_return_summary(spark, warehouse):
    expected_gaps = [
        ("AAA", day(7), "rejected", day(6), 12.5),
        ("AAA", day(8), "not_pulled", day(6), 12.5),
    ]
    assert_rows_equal(marts.missing_trading_days(spark, warehouse), expected_gaps)
    assert_rows_equal(
        marts.sentiment_return_summary(spark, warehouse),
        [
            ("MAIN", day(1), "neutral", "Low", 1, 1, 1, 1, 25.0),
            ("MAIN", day(1), "positive", "High", 1, 1, 1, 0, -19.0),
            (None, None, "neutral", None, 1, 1, 0, 0, None),
        ],
    )


def test_statement_totals_and_quarter_unpivot(spark):
    max_long = 2**63 - 1
    amounts = {
        "plain": (1, None, 3, 4, 6),
        "zero": (max_long, max_long, -max_long, 0, 5),
        "huge": (max_long, 0, 0, 1, None),
    }
    statements_df = create_df(
        spark,
        STATEMENTS,
        *[
            ("AAA", "cash_flow", item, None, *values)
            for item, values in amounts.items()
        ],
    )
    totals_df = reports.compute_statement_totals(statements_df, 2025).drop(
        "feed", "ticker"
    )
    assert_rows_equal(
        totals_df,
        [("plain", 8, 2, 1.5), ("zero", max_long, 5, None), ("huge", None, -1, None)],
    )
    quarters_df = reports.unpivot_statement_quarters(
        statements_df.filter("item_id = 'plain'")
    ).drop(*reports.STATEMENT_KEYS)
    assert_rows_equal(
        quarters_df,
        [
            ("q2025_1", "1"),
            ("q2025_2", None),
            ("q2025_3", "3"),
            ("q2025_4", "4"),
            ("q2026_1", "6"),
        ],
    )


def test_column_values_returns_default_when_table_is_missing(spark, folder):
    assert_rows_equal(
        exports.column_values(spark, folder, default=["b", "a"]),
        [("b", 0, 1), ("a", 0, 2)],
    )
