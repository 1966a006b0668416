"""Dashboard serving job: builds page data from the marts for requests that each specify a ticker and date range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_element_at,
    upper,
    when,
)

from tickerloom.functions.numbers import in_dong
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.unions import conform_to_schema
from tickerloom.sources.provider import FALLBACK_TICKERS, known_tickers
from tickerloom.sources.releases import read_consistent_snapshot
from tickerloom.sources.schemas import NEWS, SCORES_TABLE
from tickerloom.sources.tables import (
    create_empty_table,
    table_exists,
    load_table_with_sort_key,
)
from tickerloom.warehouse import dashboard
from tickerloom.warehouse.marts import (
    PRICES_MART,
    WIDE_MART,
    filter_by_tickers,
    with_sentiment,
)
from tickerloom.warehouse.staging import stage_news

REQUEST_COLUMN_TYPES = {"ticker": "string", "start_date": "date", "end_date": "date"}
STATUS_OK = "ok"


@dataclass(frozen=True)
class DashboardPages:
    """Deduplicated page ``requests``, with the price ``bars`` and ``wide`` mart rows for their tickers."""

    requests: DataFrame
    bars: DataFrame
    wide: DataFrame

    def summaries(self) -> DataFrame:
        """Return one row per request with its ``status`` and, for valid requests, the page's metrics and text."""
        article_counts = self.wide.groupBy(upper("ticker").alias("ticker")).agg(
            count("*").alias("article_count")
        )
        ticker_context = (
            dashboard.build_price_context(self.bars, self.wide.limit(0))
            .join(article_counts, "ticker", "left")
            .join(dashboard.get_latest_article_sentiment(self.wide), "ticker", "left")
            .fillna({"article_count": 0, "sentiment_text": dashboard.NO_NEWS_TEXT})
        )
        closes = col("shown.close_price")
        last_close, previous_close = (
            try_element_at(closes, lit(index)) for index in (-1, -2)
        )
        summary_exprs = {
            "last_close": last_close,
            "pct_change": dashboard.last_close_change_pct(
                previous_close, last_close, size(closes)
            ),
            "total_volume": aggregate("shown.volume", lit(0).cast("long"), try_add),
            "chart_closes": transform(closes, in_dong),
            **{
                name: col(name)
                for name in ("article_count", "sentiment_text", "context")
            },
        }
        summary_cols = [
            when(col("status") == STATUS_OK, expr).alias(name)
            for name, expr in summary_exprs.items()
        ]
        return _join_ticker_data(
            self._judged(["close_price", "volume"]), ticker_context
        ).select(*REQUEST_COLUMN_TYPES, "status", *summary_cols)

    def charts(self) -> DataFrame:
        """Return the full chart series for each valid request, numbered from its oldest bar."""
        points = self._served().select(
            *REQUEST_COLUMN_TYPES, posexplode("shown").alias("place", "bar")
        )
        position = (col("place") + 1).cast("bigint").alias("position")
        return points.select(*REQUEST_COLUMN_TYPES, "place", "bar.*").select(
            *REQUEST_COLUMN_TYPES, position, *dashboard.build_chart_columns()
        )

    def news(self, raw_news: DataFrame, site: str) -> DataFrame:
        """Return the news list for each ticker with a valid request, with links from the merged raw news."""
        return dashboard.build_news_list(
            filter_by_tickers(self.wide, self._served()), raw_news, site
        )

    def _served(self) -> DataFrame:
        return self._judged().filter(col("status") == STATUS_OK)

    def _judged(self, columns: Sequence[str] = dashboard.BAR_COLUMNS[1:]) -> DataFrame:
        """Return each request with its ``status`` and ``shown``, an array of in-range bars (date plus ``columns``).

        A ticker has at most one bar per day, so its history is small enough to join to the requests as a single
        array. This avoids shuffling request-bar pairs.
        """
        bar = struct("transaction_date", col("ticker").alias("spelling"), *columns)
        dated_bars = self.bars.filter(col("transaction_date").isNotNull()).withColumn(
            "bar", bar
        )
        sorted_bars = sort_array(collect_list("bar")).alias("all")
        histories = dated_bars.groupBy(upper("ticker").alias("ticker")).agg(sorted_bars)

        latest_date = coalesce(
            try_element_at("all", lit(-1))["transaction_date"],
            lit(dashboard.FALLBACK_DATE),
        )
        start = coalesce("start_date", lit(dashboard.FIRST_NEWS_DATE))
        end = coalesce("end_date", latest_date)
        bars_in_range = F.filter(
            "all", lambda bar: bar["transaction_date"].between(start, end)
        )
        requests_with_bars = _join_ticker_data(self.requests, histories).withColumn(
            "shown", bars_in_range
        )
        return requests_with_bars.withColumn(
            "status", _request_status(start, end, latest_date)
        )


def _request_status(start: Column, end: Column, latest_date: Column) -> Column:
    return (
        when(start > end, "bad_range")
        .when(
            (start < dashboard.FIRST_PRICE_DATE) | (end > latest_date), "out_of_range"
        )
        .when(col("shown").isNull(), "no_prices")
        .when(size("shown") == 0, "empty_range")
        .otherwise(STATUS_OK)
    )


def _join_ticker_data(requests: DataFrame, ticker_data: DataFrame) -> DataFrame:
    return join_null_safe(
        requests, ticker_data.withColumnRenamed("ticker", "name"), ["name"], "left"
    )


def serve_pages(
    spark: SparkSession,
    marts_path: str,
    requests: DataFrame | None = None,
    default_tickers: Sequence[str] = FALLBACK_TICKERS,
) -> DashboardPages:
    """Build pages from ``marts_path`` for ``requests`` (case-insensitive ``ticker``, ``start_date``, ``end_date``).

    The date range defaults to the first news date through the ticker's last bar. A range that is inverted, is out of
    bounds or contains no bars is reported through its status rather than raising. If ``requests`` is omitted, every
    ticker in the wide table is served, falling back to ``default_tickers`` if that table is missing or empty.
    """
    empty_wide = with_sentiment(
        stage_news(create_empty_table(spark, NEWS)),
        create_empty_table(spark, SCORES_TABLE),
    )

    def load_marts() -> tuple[DataFrame, DataFrame]:
        articles = (
            load_table_with_sort_key(spark, marts_path, WIDE_MART)
            if table_exists(spark, marts_path, WIDE_MART)
            else empty_wide
        )
        return load_table_with_sort_key(spark, marts_path, PRICES_MART), articles

    bars, wide = read_consistent_snapshot(spark, marts_path, load_marts)
    requests = known_tickers(wide, default_tickers) if requests is None else requests
    requests = (
        conform_to_schema(requests, REQUEST_COLUMN_TYPES)
        .distinct()
        .withColumn("name", upper("ticker"))
    )
    return DashboardPages(
        requests, filter_by_tickers(bars, requests), filter_by_tickers(wide, requests)
    )
