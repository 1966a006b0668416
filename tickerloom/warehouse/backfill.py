"""Backfill job: fetch only the date ranges missing from the stored price history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.runtime import Workspace, materialize
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.provider import Provider
from tickerloom.sources.replies import (
    MAX_BARS,
    feed_objects,
    new_columns,
    parse_replies,
    rejected_replies,
    stamped_columns,
)
from tickerloom.sources.schemas import INDEX_PRICES_TABLE, PRICES
from tickerloom.sources.tables import read_raw_table
from tickerloom.warehouse.ingest import rejects_in
from tickerloom.warehouse.prices import find_price_gaps
from tickerloom.warehouse.staging import stage_prices

# The price feed without the daily pull's lookback, so that bars of any age are loaded.
_BACKFILL_PRICES_FEED = replace(FEEDS["prices"], bars=False)


def with_request_windows(missing_bars: DataFrame, bars_per_call: int) -> DataFrame:
    """Split each gap, oldest first, into requests of up to ``bars_per_call`` bars and add each request's date range."""
    gap_keys = ["ticker", "previous_date"]
    gap_offset = (
        row_number().over(Window.partitionBy(*gap_keys).orderBy("missing_date")) - 1
    )
    request_window = Window.partitionBy(*gap_keys, "call")
    bounds = {
        "window_start": F.min("missing_date").over(request_window),
        "window_end": F.max("missing_date").over(request_window),
    }
    return (
        missing_bars.withColumn("call", floor(gap_offset / bars_per_call))
        .withColumns(bounds)
        .drop("call")
    )


def backfill_gaps(
    spark: SparkSession,
    warehouse: str,
    provider: Provider,
    run_time: datetime,
    bars_per_call: int = MAX_BARS,
) -> DataFrame:
    """Fetch and upsert the bars missing from ``warehouse``, and return each missing bar with a ``filled`` flag.

    Failed requests go to the rejects table with other unusable responses, and their bars stay missing. The upsert
    deletes nothing, so an interrupted job can be rerun and requests only what is still missing. New fields become new
    columns, as in the daily load.
    """
    if bars_per_call < 1:
        raise ValueError("A call must ask for at least one bar.")
    missing_bars = find_price_gaps(
        read_raw_table(spark, warehouse, PRICES),
        read_raw_table(spark, warehouse, INDEX_PRICES_TABLE),
    )
    missing_bars = materialize(
        with_request_windows(missing_bars, bars_per_call).drop(
            "previous_date", "previous_close"
        ),
        "holes",
    )
    requests = missing_bars.filter("missing_date = window_start").select(
        col("ticker").alias("symbol"),
        lit(_BACKFILL_PRICES_FEED.name).alias("feed"),
        col("window_start").alias("start"),
        col("window_end").alias("end"),
        lit(bars_per_call).alias("count"),
    )
    with Workspace(spark) as workspace:
        responses = workspace.materialize(
            provider(requests).withColumn("run_at", timestamp_ntz_literal(run_time)),
            "replies",
        )
        parsed = parse_replies(responses)
        rejects_in(warehouse).upsert(rejected_replies(parsed))
        columns = stamped_columns(
            _BACKFILL_PRICES_FEED, new_columns(parsed).get(_BACKFILL_PRICES_FEED.name)
        )
        _BACKFILL_PRICES_FEED.stored_in(warehouse).upsert(
            feed_objects(parsed, _BACKFILL_PRICES_FEED).select(columns)
        )

    bars = stage_prices(read_raw_table(spark, warehouse, PRICES)).select(
        "ticker",
        col("transaction_date").alias("missing_date"),
        lit(True).alias("filled"),
        "close_price",
        "volume",
    )
    return missing_bars.join(bars, ["ticker", "missing_date"], "left").fillna(
        {"filled": False}
    )
