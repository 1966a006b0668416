"""Time series calculations over staged price bars.

Staging deduplicates to one bar per ticker and day, so window partitions stay bounded however often a ticker was
ingested. All windows share the same partitioning and ordering, so they need only one shuffle and one sort.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    last,
    lead,
    sequence,
    struct,
    when,
)

from tickerloom.functions.numbers import percent_change
from tickerloom.operators.dedupe import keep_latest
from tickerloom.warehouse.staging import (
    DAILY_BAR_KEYS,
    prepare_bars_for_dedup,
    is_valid_bar,
)

VOLATILITY_BARS = 30


def history() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date, nulls last."""
    return Window.partitionBy("ticker").orderBy(asc_nulls_last("transaction_date"))


def with_daily_variance(bars: DataFrame) -> DataFrame:
    """Add the absolute percent change from the previous close: 0 if that close is missing, null if it is 0."""
    previous_close = col("_previous")
    abs_change = when(previous_close.isNull(), 0.0).otherwise(
        F.abs(percent_change(previous_close, col("close_price")))
    )
    return (
        bars.withColumn("_previous", lag("close_price").over(history()))
        .withColumn("daily_variance", abs_change)
        .drop("_previous")
    )


def with_volatility(prices: DataFrame, window_size: int = VOLATILITY_BARS) -> DataFrame:
    """Label a bar ``High`` if its daily variance exceeds the mean of the last ``window_size`` bars, itself included."""
    trailing_window = history().rowsBetween(1 - window_size, Window.currentRow)
    level = when(col("daily_variance") > col("variance_threshold"), "High").otherwise(
        "Low"
    )
    with_threshold = prices.withColumn(
        "variance_threshold", avg("daily_variance").over(trailing_window)
    )
    return with_threshold.withColumn("volatility_level", level)


def compute_next_day_returns(bars: DataFrame) -> DataFrame:
    """Add the percent return to the next bar, regardless of the date gap, and drop bars with no next close."""
    return_pct = percent_change(col("close_price"), col("next_day_close"))
    return (
        bars.withColumn("next_day_close", lead("close_price").over(history()))
        .filter(col("next_day_close").isNotNull())
        .withColumn("next_day_return_percentage", return_pct)
    )


def find_price_gaps(raw_prices: DataFrame, raw_index: DataFrame) -> DataFrame:
    """Return the index trading days on which a ticker has no staged bar, between its first and last staged bars.

    ``reason`` is ``rejected`` if staging filtered out the ingested rows, and ``not_pulled`` otherwise. Only the
    date ranges between ingested days are exploded, so the cost scales with the gaps, not with tickers times days.
    """
    bar_date = col("transaction_date")
    is_valid = is_valid_bar()
    valid_bar = when(
        is_valid,
        struct(bar_date.alias("previous_date"), col("close").alias("previous_close")),
    )
    unbounded_window = history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_ranges = keep_latest(
        prepare_bars_for_dedup(raw_prices).filter(bar_date.isNotNull()), DAILY_BAR_KEYS
    ).withColumns(
        {
            "previous": last(valid_bar, ignorenulls=True).over(history()),
            "last_bar": F.max(when(is_valid, bar_date)).over(unbounded_window),
            "gap_start": when(is_valid, date_add(bar_date, 1)).otherwise(bar_date),
            "gap_end": date_sub(lead(bar_date).over(history()), 1),
        }
    )
    # Safe to broadcast: there is at most one row per calendar day.
    trading_days = broadcast(
        raw_index.select(col("time").cast("date").alias("missing_date")).distinct()
    )
    reason = when(col("missing_date") == bar_date, "rejected").otherwise("not_pulled")
    return (
        gap_ranges.filter(
            "previous IS NOT NULL AND transaction_date < last_bar AND gap_start <= gap_end"
        )
        .withColumn("missing_date", explode(sequence("gap_start", "gap_end")))
        .join(trading_days, "missing_date", "left_semi")
        .select("ticker", "missing_date", reason.alias("reason"), "previous.*")
    )
