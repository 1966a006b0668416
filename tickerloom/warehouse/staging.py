"""Staging layer: cast types and deduplicate raw tables, which may hold every ingested version, by business key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickerloom.functions.dates import parse_day_month_year, parse_iso_time
from tickerloom.operators.dedupe import keep_latest

# Shown in place of a missing summary: "No summary".
SUMMARY_PLACEHOLDER = "Không có tóm tắt"

DAILY_BAR_KEYS = ("ticker", "transaction_date")
PRICE_COLUMN_MAPPING = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}
PROFILE_COLUMNS = (
    "company_type",
    "exchange",
    "ceo_name",
    "charter_capital",
    "listing_date",
)


def prepare_bars_for_dedup(raw_prices: DataFrame) -> DataFrame:
    """Add ``transaction_date`` and select columns in tie-breaking order for deduplication on ``DAILY_BAR_KEYS``."""
    transaction_date = col("time").cast("date").alias("transaction_date")
    return raw_prices.select(
        transaction_date,
        "ticker",
        "time",
        *PRICE_COLUMN_MAPPING,
        "volume",
        "ingested_at"
    )


def is_valid_bar() -> Column:
    """Return whether a raw bar has a positive open and non-negative volume. High, low and close are not validated."""
    return (col("open") > 0) & (col("volume") >= 0)


def stage_valid_bars(latest_bars: DataFrame) -> DataFrame:
    """Filter deduplicated daily bars to valid rows and map them to the staging schema."""
    return (
        latest_bars.filter(is_valid_bar())
        .drop("time")
        .withColumnsRenamed(PRICE_COLUMN_MAPPING)
    )


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate to one bar per ticker and day, which bounds the size of downstream per-ticker windows.

    Validation runs after deduplication: if the latest version of a bar is invalid, the day is dropped rather
    than falling back to an older version.
    """
    return stage_valid_bars(
        keep_latest(prepare_bars_for_dedup(raw_prices), DAILY_BAR_KEYS)
    )


def stage_news(
    raw_news: DataFrame, placeholder: str | None = SUMMARY_PLACEHOLDER
) -> DataFrame:
    """Return the latest version of each article. An unparseable publish time becomes null and the row is kept."""
    versions = raw_news.select(
        "article_id", "ticker", "title", "head", "publish_time", "ingested_at"
    )
    return keep_latest(versions, ["article_id"]).select(
        "article_id",
        "ticker",
        "title",
        coalesce("head", lit(placeholder)).alias("summary"),
        parse_iso_time(col("publish_time")).alias("published_at"),
        "ingested_at",
    )


def stage_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each symbol, without normalizing the provider's symbols."""
    versions = raw_profiles.select("symbol", *PROFILE_COLUMNS, "ingested_at")
    return keep_latest(versions, ["symbol"]).withColumns(
        {
            "charter_capital": col("charter_capital").cast("double"),
            "listing_date": parse_day_month_year(col("listing_date")),
        }
    )
