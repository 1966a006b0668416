"""Cross-ticker analytical reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc

from tickerloom.functions.numbers import safe_add, safe_divide, safe_subtract
from tickerloom.functions.scores import normalize_label
from tickerloom.operators.asof import asof_join_forward
from tickerloom.operators.calendars import date_spine, period_number
from tickerloom.operators.reshape import unpivot

STATEMENT_KEYS = ("feed", "ticker", "item_id")


def aggregate_returns_by_sentiment(wide: DataFrame, stocks: DataFrame) -> DataFrame:
    """Aggregate next-day returns by exchange, month, news sentiment and volatility level.

    Articles are pre-aggregated per ticker, which removes skew from the join with the stock dimension and
    replaces a distinct count of tickers with a plain count.
    """
    return_pct = col("next_day_return_percentage")
    per_ticker = wide.groupBy(
        "ticker",
        trunc("news_date", "month").alias("news_month"),
        normalize_label(col("sentiment_label")).alias("sentiment"),
        "volatility_level",
    ).agg(
        count("*").alias("articles"),
        count(return_pct).alias("returns"),
        count_if(return_pct > 0).alias("rises"),
        F.sum(return_pct).alias("total"),
    )
    return (
        per_ticker.join(stocks.select("ticker", "exchange"), "ticker", "left")
        .groupBy("exchange", "news_month", "sentiment", "volatility_level")
        .agg(
            F.sum("articles").alias("article_count"),
            count("ticker").alias("ticker_count"),
            F.sum("returns").alias("return_count"),
            F.sum("rises").alias("rise_count"),
            safe_divide(F.sum("total"), F.sum("returns")).alias("mean_return"),
        )
    )


def join_events_to_first_bar(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Each company event with the first staged bar on or after its start, and the days waited for it."""
    return asof_join_forward(
        events.select("ticker", "time", "event_type", "start_date"),
        bars.select("ticker", "transaction_date", "close_price", "volume"),
        by=["ticker"],
        left_on="start_date",
        right_on="transaction_date",
        small_groups=True,
    ).withColumn("days_waited", datediff("transaction_date", "start_date"))


def aggregate_market_activity(
    bars: DataFrame, articles: DataFrame, start: date, end: date, unit: str = "day"
) -> DataFrame:
    """Return the market-wide bar count, total volume and article count for every period in ``[start, end)``."""
    spine = date_spine(bars.sparkSession, start, end, unit)
    bar_timestamp = col("transaction_date").cast("timestamp_ntz")
    bar_activity = bars.select(
        bar_timestamp.alias("at"), "volume", lit(True).alias("is_bar")
    )
    article_activity = articles.select(
        "published_at", lit(0).cast("bigint"), lit(False)
    )
    totals = (
        bar_activity.unionAll(article_activity)
        .groupBy(period_number(col("at"), start, unit).alias("generated_number"))
        .agg(
            count_if("is_bar").alias("bar_count"),
            F.sum("volume").alias("total_volume"),
            count_if(~col("is_bar")).alias("article_count"),
        )
    )
    return (
        spine.join(totals, "generated_number", "left")
        .select(*spine.columns, *totals.columns[1:])
        .fillna(0)
    )


def unpivot_statement_quarters(
    line_items: DataFrame, value_type: str = "string"
) -> DataFrame:
    """Unpivot merged financial statements to one row per line item and quarter, for all quarter columns present."""
    return unpivot(
        line_items,
        keep=STATEMENT_KEYS,
        remove=["item_name", "ingested_at"],
        value_type=value_type,
    )


def compute_statement_totals(line_items: DataFrame, year: int) -> DataFrame:
    """Return each line item's total for ``year``, plus the change and ratio from its Q4 to the next year's Q1."""
    quarters = [col(f"q{year}_{quarter_number}") for quarter_number in range(1, 5)]
    next_year_q1 = col(f"q{year + 1}_1")
    # Sum in a wider type: with mixed signs, an intermediate sum can overflow bigint even when the total fits.
    total = safe_add(
        *[quarter.cast("decimal(20, 0)") for quarter in quarters]
    ).try_cast("bigint")
    return line_items.select(
        *STATEMENT_KEYS,
        total.alias(f"total_{year}"),
        safe_subtract(next_year_q1, quarters[-1]).alias("quarter_change"),
        safe_divide(next_year_q1, quarters[-1]).alias("quarter_ratio"),
    )
