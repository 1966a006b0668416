"""Queries for the dashboard and its chat page, covering the given ``tickers`` (case-insensitive) or all tickers.

If the directory contains built marts, only the requested tickers' data is read, all from the same release. Otherwise
the raw tables are staged on the fly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.scores import parse_score_percentages
from tickerloom.plans.ingest import merged_feed
from tickerloom.plans.marts import scored_news, stg_daily_prices, stg_market_news
from tickerloom.sources.provider import known_tickers
from tickerloom.sources.releases import read_consistent_snapshot
from tickerloom.sources.schemas import SCORES_TABLE
from tickerloom.sources.tables import table_exists, read_raw_table
from tickerloom.warehouse import dashboard
from tickerloom.warehouse.dashboard import DateLike
from tickerloom.warehouse.marts import (
    NEWS_MART,
    PRICES_MART,
    WIDE_MART,
    TickerFilter,
    filter_by_tickers,
    read_mart,
)

NEWS_BASE_URL = "https://news.example"

_STAGING_FALLBACKS = {
    PRICES_MART: stg_daily_prices,
    NEWS_MART: stg_market_news,
    WIDE_MART: scored_news,
}


def _read_marts(
    spark: SparkSession, data_dir: str, tickers: TickerFilter, *marts: str
) -> list[DataFrame]:
    def read_mart_or_staging(mart: str) -> DataFrame:
        if table_exists(spark, data_dir, mart):
            return read_mart(spark, data_dir, mart, tickers)
        return filter_by_tickers(_STAGING_FALLBACKS[mart](spark, data_dir), tickers)

    return read_consistent_snapshot(
        spark, data_dir, lambda: list(map(read_mart_or_staging, marts))
    )


def ticker_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    tickers: TickerFilter = None,
) -> DataFrame:
    """Return data coverage, formatted price KPIs for a day/month/year date range, and the current sentiment."""
    return dashboard.build_overview(
        *_read_marts(spark, data_dir, tickers, WIDE_MART, PRICES_MART), start, end
    )


def news_feed(
    spark: SparkSession,
    data_dir: str,
    base_url: str = NEWS_BASE_URL,
    tickers: TickerFilter = None,
) -> DataFrame:
    """Return each ticker's news, newest first, with a link to every article that shares the title."""
    return dashboard.build_news_list(
        *_read_marts(spark, data_dir, tickers, WIDE_MART),
        merged_feed(spark, data_dir, "news"),
        base_url
    )


def news_feed_own_links(
    spark: SparkSession,
    data_dir: str,
    base_url: str = NEWS_BASE_URL,
    tickers: TickerFilter = None,
) -> DataFrame:
    """Return each ticker's news, newest first, as one row per article with its own link, even if titles repeat."""
    news_df = merged_feed(spark, data_dir, "news")
    return dashboard.build_news_list(
        *_read_marts(spark, data_dir, tickers, WIDE_MART),
        news_df,
        base_url,
        link_by="article_id"
    )


def dashboard_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted tickers a user can select: those that have news."""
    return known_tickers(*_read_marts(spark, data_dir, None, NEWS_MART))


def price_history(
    spark: SparkSession, data_dir: str, tickers: TickerFilter = None
) -> DataFrame:
    """Return each ticker's full price history, as quoted."""
    return dashboard.get_bar_history(
        *_read_marts(spark, data_dir, tickers, PRICES_MART)
    )


def price_chart_series(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    tickers: TickerFilter = None,
) -> DataFrame:
    """Return each ticker's chart series within a date range, in VND."""
    return dashboard.build_chart_series(
        dashboard.filter_bars_by_date(
            *_read_marts(spark, data_dir, tickers, PRICES_MART), start, end
        )
    )


def ticker_kpis(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    tickers: TickerFilter = None,
) -> DataFrame:
    """Return each ticker's last close, last percent change and total volume within a date range."""
    return dashboard.compute_price_kpis(
        dashboard.filter_bars_by_date(
            *_read_marts(spark, data_dir, tickers, PRICES_MART), start, end
        )
    )


def data_coverage(
    spark: SparkSession, data_dir: str, tickers: TickerFilter = None
) -> DataFrame:
    """Return the latest price and news dates for each ticker."""
    return dashboard.compute_ticker_coverage(
        *_read_marts(spark, data_dir, tickers, PRICES_MART, NEWS_MART)
    )


def latest_sentiment(
    spark: SparkSession, data_dir: str, tickers: TickerFilter = None
) -> DataFrame:
    """Return each ticker's current sentiment, taken from its latest article."""
    return dashboard.get_current_sentiment(
        *_read_marts(spark, data_dir, tickers, WIDE_MART, PRICES_MART)
    )


def recent_bars(
    spark: SparkSession, data_dir: str, tickers: TickerFilter = None
) -> DataFrame:
    """Return each ticker's latest 15 bars."""
    return dashboard.get_latest_bars(
        *_read_marts(spark, data_dir, tickers, PRICES_MART)
    )


def chat_price_context(
    spark: SparkSession, data_dir: str, tickers: TickerFilter = None
) -> DataFrame:
    """Format each ticker's latest 15 bars as a text table for use in a prompt."""
    return dashboard.build_price_context(
        *_read_marts(spark, data_dir, tickers, PRICES_MART, NEWS_MART)
    )


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored score into the three percentages shown in the pie chart."""
    return read_raw_table(spark, data_dir, SCORES_TABLE).select(
        "article_id", *parse_score_percentages(col("sentiment_score"))
    )
