"""Tests for the marts and dashboard queries, covering hand-computed results and physical plans."""

from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tickerloom.plans import dashboard as dashboard_queries
from tickerloom.plans import marts as mart_queries
from tickerloom.plans.exports import date_spine_activity
from tickerloom.sources.folders import list_names
from tickerloom.sources.schemas import NEWS, PRICES, SCORES_TABLE
from tickerloom.sources.tables import load_table
from tickerloom.sources.versions import MissingTableError
from tickerloom.warehouse import dashboard, marts
from tickerloom.warehouse.prices import with_volatility
from tickerloom.warehouse.staging import stage_news, stage_prices


def day(day_of_month):
    return date(2024, 1, day_of_month)


@pytest.fixture
def bars(spark):
    initial_load = [
        (4, 10, 10),
        (5, 10, 99),
        (8, 12, 12.5),
        (9, 12, 13),
        (10, 12, 6.25),
    ]
    corrections = [(5, 10, 12.5), (9, 0, 13)]
    rows = [
        (
            "AAA",
            at(str(day(day_of_month))),
            open_price,
            None,
            None,
            close,
            100,
            at(f"2024-02-0{run_number}"),
        )
        for run_number, batch in enumerate([initial_load, corrections], start=1)
        for day_of_month, open_price, close in batch
    ]
    return stage_prices(create_df(spark, PRICES, *rows))


def test_invalid_correction_excludes_day_from_moving_average(bars):
    volatility_df = with_volatility(marts.build_price_fact(bars))
    assert_rows_equal(
        volatility_df.select(
            "transaction_date",
            "daily_variance",
            "variance_threshold",
            "volatility_level",
        ),
        [
            (day(4), 0.0, 0.0, "Low"),
            (day(5), 25.0, 12.5, "High"),
            (day(8), 0.0, 25 / 3, "Low"),
            (day(10), 50.0, 18.75, "High"),
        ],
    )


def test_articles_join_to_next_trading_day_with_known_return(spark, bars):
    articles = [
        ("AAA", "2023-12-25 09:00"),
        ("AAA", "2024-01-05 23:00"),
        ("AAA", "2024-01-06 10:00"),
        ("AAA", "2024-01-09 10:00"),
        ("ZZZ", "2024-01-05 10:00"),
        ("AAA", "yesterday"),
    ]
    raw_news_df = create_df(
        spark,
        NEWS,
        *[
            (article_id, ticker, "", "", time)
            for article_id, (ticker, time) in enumerate(articles)
        ],
    )
    wide_df = marts.build_wide_articles(
        stage_news(raw_news_df),
        marts.build_price_fact(bars),
        create_df(spark, SCORES_TABLE, (1, "positive")),
    )
    assert_rows_equal(
        wide_df.select("article_id", *marts.MARKET_COLUMNS[1:], "sentiment_label"),
        [
            (0, day(4), 25.0, "Low", "neutral"),
            (1, day(5), 0.0, "High", "positive"),
            (2, day(8), -50.0, "Low", "neutral"),
            *[(article_id, None, None, None, "neutral") for article_id in (3, 4, 5)],
        ],
    )


def test_rebuild_fully_overwrites_all_marts(spark, tiny_data, odd_data, folder):
    marts.rebuild_marts(spark, odd_data, folder)
    marts.rebuild_marts(spark, tiny_data, folder)
    for name in (
        marts.STOCKS_MART,
        marts.PRICES_MART,
        marts.NEWS_MART,
        marts.WIDE_MART,
    ):
        assert_rows_equal(
            load_table(spark, folder, name),
            collect_sorted_rows(getattr(mart_queries, name)(spark, tiny_data)),
        )
    assert (
        spark.table("stg_daily_prices").count()
        == load_table(spark, folder, marts.PRICES_MART).count()
    )


def test_rebuild_with_missing_source_writes_nothing(spark, folder):
    with pytest.raises(MissingTableError):
        marts.rebuild_marts(spark, f"{folder}/absent", folder)
    assert not list_names(spark, folder)


def test_date_range_is_parsed_as_day_month_year(bars):
    kpis_df = dashboard.compute_price_kpis(
        marts.filter_by_tickers(
            dashboard.filter_bars_by_date(bars, "4/1/2024", " 05/01/2024"), ["aaa"]
        )
    )
    assert_rows_equal(kpis_df, [("AAA", day(5), 12.5, 25.0, 200)])


@pytest.mark.parametrize(
    ("start", "end", "complaint"),
    [
        ("2024-01-04", None, "not a date"),
        ("31/02/2024", None, "not a date"),
        ("08/01/2024", "05/01/2024", "after its end"),
        ("04/01/2015", "05/01/2024", "no prices before"),
        ("04/01/2024", "11/01/2024", "no prices after"),
        (day(11), None, "no prices after"),
    ],
)
def test_invalid_date_ranges_are_rejected(bars, start, end, complaint):
    with pytest.raises(ValueError, match=complaint):
        dashboard.filter_bars_by_date(bars, start, end)


def test_weekly_activity_totals_match_daily_totals(spark, tiny_data):
    def compute_totals(unit):
        activity_df = date_spine_activity(
            spark, tiny_data, date(2026, 1, 5), date(2026, 6, 1), unit
        )
        return (
            activity_df.groupBy()
            .sum("bar_count", "total_volume", "article_count")
            .first()
        )

    assert compute_totals("week") == compute_totals("day")


def test_wide_table_plan_avoids_cross_joins_python_udfs_and_single_partition(
    spark, tiny_data
):
    plan = get_physical_plan(mart_queries.analytics_wide(spark, tiny_data))
    for expensive_operator in ("NestedLoop", "Cartesian", "Python", "SinglePartition"):
        assert expensive_operator not in plan
    assert "row_number(), 1, Partial" in plan


def test_predicate_pushdown_and_column_pruning(spark, tiny_data):
    assert "GreaterThanOrEqual(time" in get_physical_plan(
        dashboard_queries.ticker_kpis(spark, tiny_data)
    )
    assert "history" not in get_physical_plan(mart_queries.dim_stocks(spark, tiny_data))
