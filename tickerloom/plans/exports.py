"""Reshaped extracts and derived columns for analysts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.functions.geo import haversine_distance
from tickerloom.functions.numbers import width_bucket
from tickerloom.functions.urls import url_host, url_parameter, url_path
from tickerloom.operators import reshape, unions
from tickerloom.plans.ingest import merged_feed
from tickerloom.plans.marts import analytics_wide, stg_daily_prices, stg_market_news
from tickerloom.sources.schemas import NEWS, PROFILES, RATIOS_TABLE, STATEMENTS
from tickerloom.sources.tables import table_exists, read_raw_table
from tickerloom.warehouse.dashboard import FIRST_PRICE_DATE
from tickerloom.warehouse.reports import aggregate_market_activity

CONTACT_COLUMNS = ("address", "phone", "fax", "email")
CALENDAR_END = date(2026, 6, 24)

# Latitude and longitude of the office, the origin for trips to company meetings.
OFFICE_COORDINATES = (10.77, 106.70)


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw profiles with contact columns dropped, a ``co_`` column prefix and empty strings as nulls."""
    profiles_df = read_raw_table(spark, data_dir, PROFILES, extras=True)
    return reshape.empty_to_null(
        reshape.select_except(profiles_df, CONTACT_COLUMNS, prefix="co_")
    )


def pivot_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's articles by sentiment label and by volatility level."""
    sentiment_counts = reshape.pivot_columns(
        "sentiment_label", ["positive", "neutral", "negative"], prefix="n_"
    )
    volatility_counts = reshape.pivot_columns(
        "volatility_level", ["High", "Low"], prefix="n_"
    )
    return (
        analytics_wide(spark, data_dir)
        .groupBy("ticker")
        .agg(*sentiment_counts, *volatility_counts)
    )


def column_values(
    spark: SparkSession, data_dir: str, default: Sequence[str] | None = None
) -> DataFrame:
    """Return the 100 most frequent raw news titles, or the ``default`` titles if the news table does not exist."""
    if default is not None and not table_exists(spark, data_dir, NEWS):
        default_rows = [
            (title, 0, position) for position, title in enumerate(default, start=1)
        ]
        return spark.createDataFrame(
            default_rows, "title string, row_count bigint, position int"
        )
    return reshape.value_counts(
        read_raw_table(spark, data_dir, NEWS), "title", "title IS NOT NULL", limit=100
    )


def date_spine_activity(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_PRICE_DATE,
    end: date = CALENDAR_END,
    unit: str = "day",
) -> DataFrame:
    """Aggregate market-wide bar, volume and news totals over a numbered, gap-free date spine."""
    return aggregate_market_activity(
        stg_daily_prices(spark, data_dir),
        stg_market_news(spark, data_dir),
        start,
        end,
        unit,
    )


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw ratios and statement lines with a non-null ``item_id``, recording each row's source table."""
    tables = {
        name: read_raw_table(spark, data_dir, name, extras=True)
        for name in (RATIOS_TABLE, STATEMENTS)
    }
    return unions.union_relations(
        tables, exclude=["item_name"], where="item_id IS NOT NULL"
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's URL into its host, path and the two tracking parameters."""
    url = col("url")
    return merged_feed(spark, data_dir, "news").select(
        "article_id",
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_parameter(url, "utm_medium").alias("utm_medium"),
        url_parameter(url, "id").alias("id_parameter"),
    )


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar's close price to one of 20 equal-width buckets between 5,000 and 105,000 VND."""
    bucket = width_bucket(col("close_price"), 5.0, 105.0, 20).alias("bucket")
    return stg_daily_prices(spark, data_dir).select(
        "ticker", "transaction_date", "close_price", bucket
    )


def venue_distance(
    spark: SparkSession, data_dir: str, origin: tuple[float, float] = OFFICE_COORDINATES
) -> DataFrame:
    """Compute the distance from ``origin`` (the office by default) to each corporate event's venue."""
    coordinates = [*map(lit, origin), col("venue_lat"), col("venue_lon")]
    distances = [
        haversine_distance(*coordinates, unit).alias(f"distance_{unit}")
        for unit in ("mi", "km")
    ]
    return merged_feed(spark, data_dir, "events").select(
        "ticker", "time", "venue_lat", "venue_lon", *distances
    )
