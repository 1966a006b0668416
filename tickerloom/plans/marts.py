"""Staging tables, marts and the analyses built on them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.ingest import merged_feed
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.schemas import (
    INDEX_PRICES_TABLE,
    NEWS,
    PRICES,
    PROFILES,
    SCORES_TABLE,
)
from tickerloom.sources.tables import read_raw_table
from tickerloom.warehouse import marts, prices, release, reports, staging


def stg_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid bar per ticker and trading day."""
    return staging.stage_prices(read_raw_table(spark, data_dir, PRICES))


def stg_market_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each article, with its ingestion timestamp."""
    return staging.stage_news(read_raw_table(spark, data_dir, NEWS))


def stg_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each symbol, with its ingestion timestamp."""
    return staging.stage_profiles(read_raw_table(spark, data_dir, PROFILES))


def dim_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock dimension: one row per symbol, with typed capital and listing date."""
    return marts.build_stock_dimension(stg_company_profiles(spark, data_dir))


def fact_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table: staged bars with a surrogate key and the absolute percent change of the close."""
    return marts.build_price_fact(stg_daily_prices(spark, data_dir))


def fact_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news fact table: one row per article, with a summary and a parsed publish time."""
    return marts.build_news_fact(stg_market_news(spark, data_dir))


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent return from each bar to the ticker's next bar."""
    closes_df = stg_daily_prices(spark, data_dir).select(
        "ticker", "transaction_date", "close_price"
    )
    return prices.compute_next_day_returns(closes_df)


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar High or Low relative to the ticker's 30-bar rolling mean of absolute percent change."""
    price_changes_df = fact_daily_prices(spark, data_dir).select(
        "ticker", "transaction_date", "daily_variance"
    )
    return prices.with_volatility(price_changes_df)


def scored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged news with sentiment scores: the wide table without its market columns."""
    return marts.with_sentiment(
        stg_market_news(spark, data_dir), read_raw_table(spark, data_dir, SCORES_TABLE)
    )


def analytics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table: each article with its trading day, next-day return, same-day volatility and sentiment."""
    scores_df = read_raw_table(spark, data_dir, SCORES_TABLE)
    return marts.build_wide_articles(
        fact_news(spark, data_dir), fact_daily_prices(spark, data_dir), scores_df
    )


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the four marts and return a per-ticker summary of their contents."""
    return marts.summarize_marts(
        marts.rebuild_marts(spark, data_dir, target or new_scratch_path(spark, "marts"))
    )


def publish_checked_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the marts, publish them only if the standard data quality checks pass, and return each check's result."""
    return release.release_marts(
        spark, data_dir, target or new_scratch_path(spark, "marts")
    )


def asof_forward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company event with the first bar on or after its start."""
    events_df = merged_feed(spark, data_dir, "events")
    return reports.join_events_to_first_bar(
        events_df, stg_daily_prices(spark, data_dir)
    )


def sentiment_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the returns after positive, neutral and negative news by exchange, month and volatility."""
    return reports.aggregate_returns_by_sentiment(
        analytics_wide(spark, data_dir), dim_stocks(spark, data_dir)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each ticker's price history that need a backfill, and whether staging caused them."""
    return prices.find_price_gaps(
        read_raw_table(spark, data_dir, PRICES),
        read_raw_table(spark, data_dir, INDEX_PRICES_TABLE),
    )
