"""Datasets for the dashboard and its chat page, computed for all tickers at once.

Tickers are matched case-insensitively because users may type them in any case. Price inputs are staged bars
or the price fact; article inputs are staged articles, the news fact or the wide table.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_sum,
    upper,
    when,
    xxhash64,
)

from tickerloom.functions.dates import format_date, format_minute
from tickerloom.functions.numbers import (
    format_change,
    format_price,
    format_volume,
    in_dong,
    percent_change,
    two_decimals,
)
from tickerloom.functions.scores import (
    DEFAULT_SCORE,
    display_label,
    parse_score_percentages,
)
from tickerloom.functions.urls import absolute_url
from tickerloom.operators.dedupe import deduplicate, top_n_per_group
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import with_position, with_preceding_sum
from tickerloom.runtime import materialize, run_concurrently, choose_task_count
from tickerloom.warehouse.staging import PRICE_COLUMN_MAPPING

# The earliest price date, the earliest news date, and the date displayed for a ticker with no dated rows.
FIRST_PRICE_DATE = date(2015, 1, 5)
FIRST_NEWS_DATE = date(2025, 10, 22)
FALLBACK_DATE = date(2026, 6, 23)

# Vietnamese display strings: "Unknown date", "Aggregated", "Neutral (Default)" and "No price data found".
UNKNOWN_DATE_TEXT = "Không rõ ngày"
NEWS_SOURCE_TEXT = "Tổng hợp"
NO_NEWS_TEXT = "Trung lập (Mặc định)"
NO_PRICES_TEXT = "Không tìm thấy dữ liệu giá."

# Sizing for the salted title join: approximate rows per side of a tile, and approximate output pairs per task.
TILE_SIDE = 256
PAIRS_PER_TASK = 2_000_000

CONTEXT_BARS = 15
BAR_COLUMNS = ("transaction_date", *PRICE_COLUMN_MAPPING.values(), "volume")

DateLike = date | str | None


def _normalize_ticker_case(df: DataFrame) -> DataFrame:
    return df.withColumns({"spelling": col("ticker"), "ticker": upper("ticker")})


def _parse_date(value: DateLike) -> date | None:
    if not isinstance(value, str):
        return value
    try:
        return datetime.strptime(value.strip(), "%d/%m/%Y").date()
    except ValueError:
        raise ValueError(
            f"{value!r} is not a date written as day/month/year."
        ) from None


def _build_date_filter(bars: DataFrame, start: DateLike, end: DateLike) -> Column:
    start_date = _parse_date(start) or FIRST_NEWS_DATE
    end_date = _parse_date(end)
    if end_date and start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}."
        )
    if start_date < FIRST_PRICE_DATE:
        raise ValueError(f"There are no prices before {FIRST_PRICE_DATE}.")
    if start or end:
        latest_date = bars.agg(F.max("transaction_date")).first()[0] or FALLBACK_DATE
        if (end_date or start_date) > latest_date:
            raise ValueError(f"There are no prices after {latest_date}.")
    bar_date = col("transaction_date")
    return (
        bar_date.between(start_date, end_date) if end_date else bar_date >= start_date
    )


def filter_bars_by_date(
    bars: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Filter bars to an inclusive range, given as dates or day/month/year strings.

    Raises ``ValueError`` if the range is unparseable, inverted or outside the price data. The default range starts
    at ``FIRST_NEWS_DATE``, is open-ended, and is validated without scanning the data.
    """
    return bars.filter(_build_date_filter(bars, start, end))


def get_bar_history(bars: DataFrame) -> DataFrame:
    """Return each ticker's bars, oldest first, with the short column names that charting tools expect."""
    short_names = {
        "transaction_date": "date",
        **{long: short for short, long in PRICE_COLUMN_MAPPING.items()},
    }
    order = ["ticker", asc_nulls_last("transaction_date"), "spelling"]
    sorted_bars = (
        _normalize_ticker_case(bars).repartition("ticker").sortWithinPartitions(*order)
    )
    return sorted_bars.select("ticker", *BAR_COLUMNS).withColumnsRenamed(short_names)


def build_chart_columns() -> list[Column]:
    """Return the column expressions for the price and candlestick charts, with prices in dong."""
    bar_date = col("transaction_date")
    prices = [
        in_dong(col(column)).alias(f"{name}_dong")
        for name, column in PRICE_COLUMN_MAPPING.items()
    ]
    return [bar_date, format_date(bar_date).alias("date_text"), *prices, col("volume")]


def build_chart_series(bars: DataFrame) -> DataFrame:
    """Return each ticker's chart points, numbered from oldest to newest."""
    position = row_number().over(
        Window.partitionBy("ticker").orderBy("transaction_date", "spelling")
    )
    return _normalize_ticker_case(bars).select(
        "ticker", position.cast("bigint").alias("position"), *build_chart_columns()
    )


def last_close_change_pct(
    previous_close: Column, last_close: Column, bar_count: Column
) -> Column:
    """Return the percent change between the last two closes, or 0 for a single bar or a previous close of 0."""
    return when((bar_count == 1) | (previous_close == 0), 0.0).otherwise(
        percent_change(previous_close, last_close)
    )


def _aggregate_price_metrics(bars: DataFrame, date_filter: Column) -> DataFrame:
    """Compute KPIs over the bars matching ``date_filter`` and the latest date over all bars, in a single pass."""
    filtered_date = col("shown_day")
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(filtered_date.desc(), desc("spelling"))
    )
    pct_change = last_close_change_pct(
        col("previous_close"), col("last_close"), col("bar_count")
    )
    return (
        _normalize_ticker_case(bars)
        .withColumn("shown_day", when(date_filter, col("transaction_date")))
        .withColumn("age", when(filtered_date.isNotNull(), recency_rank))
        .groupBy("ticker")
        .agg(
            F.max("transaction_date").alias("latest_price_date"),
            F.max(filtered_date).alias("last_date"),
            F.max(when(col("age") == 1, col("close_price"))).alias("last_close"),
            F.max(when(col("age") == 2, col("close_price"))).alias("previous_close"),
            F.count(filtered_date).alias("bar_count"),
            try_sum(when(filtered_date.isNotNull(), col("volume"))).alias(
                "total_volume"
            ),
        )
        .withColumn("pct_change", pct_change)
    )


def compute_price_kpis(bars: DataFrame) -> DataFrame:
    """Compute each ticker's last close, change from the previous close and total volume, ignoring undated bars."""
    return _aggregate_price_metrics(bars, lit(True)).select(
        "ticker", "last_date", "last_close", "pct_change", "total_volume"
    )


def compute_ticker_coverage(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each ticker's bar and article counts and its latest price and news dates."""
    prices = bars.select(
        "ticker", lit(True).alias("is_bar"), col("transaction_date").alias("day")
    )
    news = articles.select("ticker", lit(False), col("published_at").cast("date"))
    is_bar = col("is_bar")
    fallback = lit(FALLBACK_DATE)
    return (
        prices.unionAll(news)
        .groupBy(upper("ticker").alias("ticker"))
        .agg(
            count_if(is_bar).alias("bar_count"),
            count_if(~is_bar).alias("article_count"),
            coalesce(F.max(when(is_bar, col("day"))), fallback).alias(
                "latest_price_date"
            ),
            coalesce(F.max(when(~is_bar, col("day"))), fallback).alias(
                "latest_news_date"
            ),
        )
    )


def get_latest_article_sentiment(wide: DataFrame) -> DataFrame:
    """Return the sentiment of each ticker's latest article."""
    latest_articles = deduplicate(
        _normalize_ticker_case(wide),
        ["ticker"],
        [desc("published_at"), desc("article_id")],
    )
    sentiment_text = display_label(col("sentiment_label")).alias("sentiment_text")
    return latest_articles.select(
        "ticker", "article_id", "published_at", sentiment_text, "sentiment_score"
    )


def get_current_sentiment(wide: DataFrame, bars: DataFrame) -> DataFrame:
    """Return ``get_latest_article_sentiment`` with a neutral default for tickers that have prices but no news."""
    priced_tickers = bars.select(upper("ticker").alias("ticker")).distinct()
    defaults = {"sentiment_text": NO_NEWS_TEXT, "sentiment_score": DEFAULT_SCORE}
    return (
        get_latest_article_sentiment(wide)
        .join(priced_tickers, "ticker", "full")
        .fillna(defaults)
    )


def build_overview(
    wide: DataFrame, bars: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Build the dashboard header for each ticker with news. The date range applies only to the price metrics."""
    fallback = lit(FALLBACK_DATE)
    return (
        get_latest_article_sentiment(wide)
        .filter(col("ticker") != "")
        .join(
            _aggregate_price_metrics(bars, _build_date_filter(bars, start, end)),
            "ticker",
            "left",
        )
        .select(
            "ticker",
            format_date(coalesce("latest_price_date", fallback)).alias(
                "price_date_text"
            ),
            format_date(coalesce(col("published_at").cast("date"), fallback)).alias(
                "news_date_text"
            ),
            format_price(col("last_close")).alias("close_text"),
            format_change(col("pct_change")).alias("change_text"),
            format_volume(col("total_volume")).alias("volume_text"),
            "sentiment_text",
            *parse_score_percentages(col("sentiment_score")),
        )
    )


def _join_links_by_title(
    articles: DataFrame, links: DataFrame, newest_first: list[Column]
) -> DataFrame:
    """Join each article to every link with the same title, and number the rows within each ticker.

    Both sides are numbered before the join, so its output is never sorted or materialized. To handle skew, frequently
    reprinted titles are salted on both sides into a grid of tiles that is distributed across all tasks.
    """
    spark, links = articles.sparkSession, links.dropna(subset="title")

    def with_link_count(df: DataFrame, all_links: DataFrame) -> DataFrame:
        counts = all_links.groupBy("title").agg(F.count("*").alias("links"))
        return join_null_safe(df, counts, ["title"], "left").fillna({"links": 1})

    def number_articles() -> tuple[DataFrame, int]:
        articles_with_counts = materialize(with_link_count(articles, links), "counted")
        pair_count = articles_with_counts.select(F.sum("links")).first()[0] or 0
        return (
            with_preceding_sum(
                articles_with_counts, ["ticker"], newest_first, "links", "rows_before"
            ),
            pair_count,
        )

    number_links = partial(
        with_position, links, ["title"], [desc("link_article_id")], "link_number"
    )
    (numbered_articles, pair_count), numbered_links = run_concurrently(
        spark, [number_articles, number_links]
    )

    join_keys = ["title", "lane", "shard"]
    num_salts = ceil(col("links") / TILE_SIDE)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    article_hash = xxhash64("article_id")
    # Null titles never match, so salt them with the full hash to spread them across partitions.
    article_salt = when(col("title").isNull(), article_hash).otherwise(
        pmod(article_hash, num_salts)
    )
    salted_links = with_link_count(numbered_links, numbered_links).withColumn(
        "shard", col("link_number") % num_salts
    )
    num_partitions = choose_task_count(spark, pair_count, PAIRS_PER_TASK, TILE_SIDE**2)
    return (
        numbered_articles.withColumn("lane", article_salt)
        .withColumn("shard", all_salts)
        .repartition(num_partitions, *join_keys)
        .join(
            salted_links.withColumn("lane", all_salts).repartition(
                num_partitions, *join_keys
            ),
            join_keys,
            "left",
        )
        .withColumn("position", col("rows_before") + coalesce("link_number", lit(1)))
    )


def build_news_list(
    wide: DataFrame, stored_news: DataFrame, base_url: str, link_by: str = "title"
) -> DataFrame:
    """Return each ticker's articles, numbered newest first, with links from the merged raw news.

    Joining on ``title`` also matches an article's reprints and yields one row for each, so the output grows
    quadratically with a title's reprint count. Joining on ``article_id`` yields exactly one row per article.
    """
    if link_by not in ("title", "article_id"):
        raise ValueError(
            f"Links are found by title or by article_id, not by {link_by!r}."
        )
    link = absolute_url(col("url"), base_url).alias("link")
    links = stored_news.select(
        link_by, col("article_id").alias("link_article_id"), link
    )
    articles = wide.select(
        upper("ticker").alias("ticker"),
        "article_id",
        "title",
        "summary",
        "published_at",
        "sentiment_label",
        "sentiment_score",
    )
    newest_first = [desc("published_at"), desc("article_id")]
    if link_by == "title":
        linked_articles = _join_links_by_title(articles, links, newest_first)
    else:
        linked_articles = with_position(
            join_null_safe(articles, links, [link_by], "left"), ["ticker"], newest_first
        )
    return linked_articles.select(
        "ticker",
        "position",
        "article_id",
        "link_article_id",
        "title",
        "summary",
        when(col("published_at").isNull(), UNKNOWN_DATE_TEXT)
        .otherwise(format_minute(col("published_at")))
        .alias("published_text"),
        display_label(col("sentiment_label")).alias("sentiment_text"),
        "sentiment_score",
        "link",
        lit(NEWS_SOURCE_TEXT).alias("source"),
    )


def _top_bars_by_date(bars: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        _normalize_ticker_case(bars),
        ["ticker"],
        [desc("transaction_date"), desc("spelling")],
        count,
        "position",
    )


def get_latest_bars(bars: DataFrame, count: int = CONTEXT_BARS) -> DataFrame:
    """Return each ticker's latest ``count`` dated bars, regardless of age, numbered newest first."""
    return _top_bars_by_date(
        bars.filter(col("transaction_date").isNotNull()), count
    ).select("ticker", "position", *BAR_COLUMNS)


def build_price_context(
    bars: DataFrame, articles: DataFrame, count: int = CONTEXT_BARS
) -> DataFrame:
    """Format the latest dated bars of every ticker with prices or news as a text table for a chat prompt."""
    bar_date = col("transaction_date")
    prices = [
        coalesce(two_decimals(col(name)), lit("NaN"))
        for name in PRICE_COLUMN_MAPPING.values()
    ]
    line = when(
        bar_date.isNotNull(),
        concat_ws(" ", bar_date.cast("string"), *prices, col("volume").cast("string")),
    )
    lines = sort_array(collect_list(struct("position", line.alias("line"))))["line"]
    table_text = concat_ws("\n", lit(" ".join(BAR_COLUMNS)), lines)
    # Union articles as undated bars, so news-only tickers get an output row without adding lines to the text table.
    return (
        _top_bars_by_date(
            bars.unionByName(articles.select("ticker"), allowMissingColumns=True), count
        )
        .groupBy("ticker")
        .agg(
            F.count(bar_date).cast("int").alias("bar_count"),
            when(F.count(bar_date) > 0, table_text)
            .otherwise(NO_PRICES_TEXT)
            .alias("context"),
        )
    )
