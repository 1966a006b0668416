"""The four marts: the stock dimension, the price and news facts, and the wide article table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, upper

from tickerloom.functions.keys import surrogate_key
from tickerloom.functions.scores import DEFAULT_LABEL, DEFAULT_SCORE
from tickerloom.operators.asof import asof_join_forward
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.pruning import build_range_filter
from tickerloom.operators.unions import union_by_name
from tickerloom.runtime import broadcast_if_small, run_concurrently
from tickerloom.sources.layout import SORT_KEY
from tickerloom.sources.releases import Release
from tickerloom.sources.schemas import NEWS, PRICES, PROFILES, SCORES_TABLE
from tickerloom.sources.tables import (
    load_table_with_sort_key,
    read_raw_table,
    validate_required_columns,
)
from tickerloom.warehouse.prices import (
    compute_next_day_returns,
    with_daily_variance,
    with_volatility,
)
from tickerloom.warehouse.staging import (
    PROFILE_COLUMNS,
    stage_news,
    stage_prices,
    stage_profiles,
)

STOCKS_MART = "dim_stocks"
PRICES_MART = "fact_daily_prices"
NEWS_MART = "fact_news"
WIDE_MART = "analytics_wide"

ARTICLE_COLUMNS = ("article_id", "ticker", "title", "summary", "published_at")
MARKET_COLUMNS = (
    "news_date",
    "mapped_transaction_date",
    "next_day_return_percentage",
    "volatility_level",
)
SENTIMENT_COLUMNS = ("sentiment_label", "sentiment_score")
WIDE_COLUMNS = (*ARTICLE_COLUMNS, *MARKET_COLUMNS, *SENTIMENT_COLUMNS)

# Each mart is sorted by uppercased ticker, to match how it is queried, and then by these columns.
MART_SORT_COLUMNS = {
    STOCKS_MART: (),
    PRICES_MART: ("transaction_date",),
    NEWS_MART: ("published_at", "article_id"),
    WIDE_MART: ("published_at", "article_id"),
}

# Case-insensitive tickers, as a sequence or a DataFrame with a ``ticker`` column. ``None`` selects all tickers.
TickerFilter = Sequence[str] | DataFrame | None


def build_stock_dimension(profiles: DataFrame) -> DataFrame:
    """Build the stock dimension from staged profiles, with one row per listed symbol."""
    return profiles.select(col("symbol").alias("ticker"), *PROFILE_COLUMNS)


def _price_surrogate_key() -> Column:
    return surrogate_key(col("transaction_date"), col("ticker"))


def build_price_fact(bars: DataFrame) -> DataFrame:
    """Build the price fact from staged bars, adding a surrogate key and ``daily_variance``."""
    return with_daily_variance(bars.drop("ingested_at")).select(
        _price_surrogate_key().alias("price_key"), "*"
    )


def build_news_fact(articles: DataFrame) -> DataFrame:
    """Build the news fact. ``sentiment_score`` is reserved and always null; scores are stored in a separate table."""
    return articles.select(
        *ARTICLE_COLUMNS, lit(None).cast("double").alias("sentiment_score")
    )


def with_market_reaction(news: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each article to the first trading day on or after its date that has a known return.

    A ticker's last bar has no return yet, so the latest articles have null market columns until the next bar arrives.
    """
    daily_returns = compute_next_day_returns(with_volatility(prices)).select(
        "ticker",
        col("transaction_date").alias("mapped_transaction_date"),
        "next_day_return_percentage",
        "volatility_level",
    )
    dated_news = news.withColumn("news_date", col("published_at").cast("date"))
    return asof_join_forward(
        dated_news,
        daily_returns,
        ["ticker"],
        "news_date",
        "mapped_transaction_date",
        small_groups=True,
    )


def with_sentiment(news: DataFrame, scores: DataFrame) -> DataFrame:
    """Join articles to their stored sentiment label and score, defaulting each to neutral when missing.

    Reports without market metrics use this instead of the wide table to avoid reading prices.
    """
    return (
        news.select(*ARTICLE_COLUMNS)
        .join(scores.select("article_id", *SENTIMENT_COLUMNS), "article_id", "left")
        .fillna({"sentiment_label": DEFAULT_LABEL, "sentiment_score": DEFAULT_SCORE})
    )


def build_wide_articles(
    news: DataFrame, prices: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return one row per article with its trading day, next-day return, volatility and sentiment."""
    # Join scores first, while the articles are still partitioned by id from staging.
    return with_market_reaction(with_sentiment(news, scores), prices).select(
        *WIDE_COLUMNS
    )


def add_mart(
    release: Release,
    name: str,
    rows: DataFrame,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write a mart to ``release`` and return the stored table. A ticker with many rows may span several files."""
    keyed_df = rows.withColumn(SORT_KEY, upper("ticker"))
    return release.add(name, keyed_df, [SORT_KEY, *MART_SORT_COLUMNS[name]], derived)


def filter_by_tickers(rows: DataFrame, tickers: TickerFilter) -> DataFrame:
    """Filter ``rows`` to ``tickers``. For a mart that includes its sort key, the filter is pushed down to Parquet."""
    keyed_df = (
        rows if SORT_KEY in rows.columns else rows.withColumn(SORT_KEY, upper("ticker"))
    )
    if isinstance(tickers, DataFrame):
        ticker_keys = (
            tickers.select(upper("ticker").alias(SORT_KEY)).dropna().distinct()
        )
        pruned_df = keyed_df.filter(build_range_filter(ticker_keys, SORT_KEY))
        keyed_df = join_null_safe(
            pruned_df, broadcast_if_small(ticker_keys), [SORT_KEY], "left_semi"
        )
    elif tickers is not None:
        keyed_df = keyed_df.filter(
            col(SORT_KEY).isin([ticker.upper() for ticker in tickers])
        )
    return keyed_df.drop(SORT_KEY)


def read_mart(
    spark: SparkSession, folder: str, name: str, tickers: TickerFilter = None
) -> DataFrame:
    """Read a mart, pruning the scan to ``tickers``."""
    return filter_by_tickers(load_table_with_sort_key(spark, folder, name), tickers)


def build_facts(
    spark: SparkSession, source: str, release: Release
) -> dict[str, DataFrame]:
    """Add the dimension and both facts to ``release``, and register the staged data as ``stg_`` temp views."""
    profiles = stage_profiles(read_raw_table(spark, source, PROFILES))
    bars = stage_prices(read_raw_table(spark, source, PRICES))
    articles = stage_news(read_raw_table(spark, source, NEWS))
    profiles.createOrReplaceTempView("stg_company_profiles")
    bars.createOrReplaceTempView("stg_daily_prices")
    articles.createOrReplaceTempView("stg_market_news")

    marts = {
        STOCKS_MART: build_stock_dimension(profiles),
        PRICES_MART: build_price_fact(bars),
        NEWS_MART: build_news_fact(articles),
    }
    # Derive the key after the shuffle and sort: a hash doesn't compress, so it would be the largest part of each row.
    derived = {PRICES_MART: {"price_key": _price_surrogate_key()}}
    jobs = [
        partial(add_mart, release, name, rows, derived.get(name))
        for name, rows in marts.items()
    ]
    return dict(zip(marts, run_concurrently(spark, jobs)))


def build_wide_mart(
    facts: dict[str, DataFrame], scores: DataFrame, release: Release
) -> DataFrame:
    """Build the wide article table from the stored facts and add it to ``release``."""
    return add_mart(
        release,
        WIDE_MART,
        build_wide_articles(facts[NEWS_MART], facts[PRICES_MART], scores),
    )


def build_candidate_marts(
    spark: SparkSession, source: str, release: Release
) -> dict[str, DataFrame]:
    """Add all four marts to ``release`` and return the stored tables. Source schemas are validated before any write."""
    validate_required_columns(spark, source, [PROFILES, PRICES, NEWS, SCORES_TABLE])
    facts = build_facts(spark, source, release)
    return {
        **facts,
        WIDE_MART: build_wide_mart(
            facts, read_raw_table(spark, source, SCORES_TABLE), release
        ),
    }


def rebuild_marts(
    spark: SparkSession, source: str, target: str
) -> dict[str, DataFrame]:
    """Rebuild the marts in ``target`` from the raw tables in ``source``, committing all four atomically."""
    release = Release(spark, target)
    marts = build_candidate_marts(spark, source, release)
    release.commit()
    return marts


def summarize_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Return per-ticker row counts and summary statistics across the four marts, for checking a build."""
    columns_by_mart = {
        STOCKS_MART: [],
        PRICES_MART: ["transaction_date", "daily_variance"],
        NEWS_MART: [],
        WIDE_MART: ["mapped_transaction_date", "volatility_level"],
    }
    rows = union_by_name(
        [
            marts[name].select(lit(name).alias("mart"), "ticker", *columns)
            for name, columns in columns_by_mart.items()
        ]
    )
    return rows.groupBy("ticker").agg(
        count_if(col("mart") == STOCKS_MART).alias("stock_rows"),
        count_if(col("mart") == PRICES_MART).alias("price_rows"),
        count_if(col("mart") == NEWS_MART).alias("news_rows"),
        count_if(col("mart") == WIDE_MART).alias("wide_rows"),
        count("mapped_transaction_date").alias("mapped_rows"),
        count_if(col("volatility_level") == "High").alias("high_volatility_rows"),
        F.max("transaction_date").alias("last_price_date"),
        avg("daily_variance").alias("mean_daily_variance"),
    )
