"""Fetch the feeds and upsert them into warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators.dedupe import deduplicate
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.drift import profile_fields
from tickerloom.sources.feeds import FEEDS, Feed
from tickerloom.sources.folders import exists
from tickerloom.sources.provider import (
    Provider,
    call_outcomes,
    known_tickers,
    plan_calls,
    recorded_provider,
)
from tickerloom.sources.replies import (
    feed_objects,
    parse_replies,
    rejected_replies,
    stamped_columns,
)
from tickerloom.sources.schemas import PRICES, QUOTES, REPLIES_TABLE
from tickerloom.sources.tables import get_unversioned_path, read_raw_table
from tickerloom.warehouse.audit import rebuild_history
from tickerloom.warehouse.ingest import (
    import_history,
    ingest_replies,
    rejects_in,
    stored_keys,
)

# Rows ingested before this cutoff form the initial load; later rows are upserted into it.
HISTORY_END = datetime(2026, 6, 1)


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers the next run must fetch: every ticker in the raw price table."""
    return known_tickers(read_raw_table(spark, data_dir, PRICES))


def fetch_feeds(
    spark: SparkSession, data_dir: str, provider: Provider | None = None
) -> DataFrame:
    """Return the outcome of every API call in a run. Without a ``provider``, replay the recorded responses."""
    provider = provider or recorded_provider(
        read_raw_table(spark, data_dir, REPLIES_TABLE)
    )
    calls = plan_calls(ticker_universe(spark, data_dir))
    return call_outcomes(calls, provider(calls))


def land_price_replies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse price responses into one typed, timestamped batch of recent bars, quarantining invalid responses."""
    feed = FEEDS["prices"]
    parsed_df = parse_replies(
        read_raw_table(spark, data_dir, REPLIES_TABLE).filter(col("feed") == feed.name)
    )
    rejects_in(warehouse or new_scratch_path(spark, "warehouse")).upsert(
        rejected_replies(parsed_df)
    )
    return feed_objects(parsed_df, feed).select(
        "reply_id", "position", *stamped_columns(feed)
    )


def unusable_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that ingestion would reject, with the reason for each. These are the calls to retry."""
    return rejected_replies(
        parse_replies(read_raw_table(spark, data_dir, REPLIES_TABLE))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per run and feed: whether each response field is new, known or absent, and its types."""
    return profile_fields(parse_replies(read_raw_table(spark, data_dir, REPLIES_TABLE)))


def daily_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load historical data into a warehouse, upsert the new responses and return every stored key."""
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    import_history(spark, data_dir, warehouse)
    ingest_replies(read_raw_table(spark, data_dir, REPLIES_TABLE), warehouse)
    return stored_keys(spark, warehouse)


def raw_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the version history of every feed's keys and return each version's validity period and changed columns."""
    return rebuild_history(
        spark, data_dir, target or new_scratch_path(spark, "history")
    )


def _load_then_merge(
    spark: SparkSession, data_dir: str, feed: Feed, warehouse: str | None
) -> DataFrame:
    raw_df = read_raw_table(spark, data_dir, feed.table)
    is_history = col("ingested_at") < timestamp_ntz_literal(HISTORY_END)
    table = feed.stored_in(warehouse or new_scratch_path(spark, "warehouse"))
    table.upsert(raw_df.filter(is_history))
    table.upsert(raw_df.filter(~is_history))
    return table.read(spark)


def upsert_prices(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the price history, then upsert later batches and corrections."""
    return _load_then_merge(spark, data_dir, FEEDS["prices"], warehouse)


def upsert_news(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the news history, then upsert new and edited articles: one row per article, even if its ticker changes."""
    return _load_then_merge(spark, data_dir, FEEDS["news"], warehouse)


def upsert_corporate_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the corporate event history, then upsert later batches."""
    return _load_then_merge(spark, data_dir, FEEDS["events"], warehouse)


def merged_feed(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Return a feed's latest record per key without writing anything. Warehouse tables are already deduplicated."""
    feed = FEEDS[feed_name]
    df = read_raw_table(spark, data_dir, feed.table)
    return (
        feed.latest(df)
        if exists(spark, get_unversioned_path(data_dir, feed.table))
        else df
    )


def deduplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's current quote: the most recently ingested version of its last trade."""
    order_columns = (
        "time",
        "ingested_at",
        "price",
        "bid_price",
        "ask_price",
        "total_volume",
        "foreign_buy_volume",
    )
    return deduplicate(
        read_raw_table(spark, data_dir, QUOTES),
        ["ticker"],
        [desc(name) for name in order_columns],
    )
