"""Incremental maintenance of the wide article table from the news and price streams.

State is stored in three tables, each sorted for its lookup pattern: raw news by article id, and bars and scored
articles by quarter, ticker and date. A micro-batch therefore reads only the previous versions of its own articles and
the recent bars and articles of its own tickers, regardless of the history length. The wide table itself is
write-only.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.dedupe import deduplicate
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.pruning import build_range_filter, build_range_filter_since
from tickerloom.operators.unions import union_by_name
from tickerloom.runtime import Workspace, broadcast_if_small, run_concurrently
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.keyed import KeyedTable
from tickerloom.sources.score_table import scores_near
from tickerloom.streaming.arrivals import start_foreach_batch
from tickerloom.warehouse.marts import (
    WIDE_COLUMNS,
    WIDE_MART,
    build_price_fact,
    with_market_reaction,
    with_sentiment,
)
from tickerloom.warehouse.prices import VOLATILITY_BARS, compute_next_day_returns
from tickerloom.warehouse.staging import (
    DAILY_BAR_KEYS,
    prepare_bars_for_dedup,
    stage_news,
    stage_valid_bars,
)

# Updating a bar changes the previous bar's return, and that bar's volatility depends on earlier closes. LOOKBACK_DAYS
# usually covers LOOKBACK_BARS bars; a ticker with fewer bars in that window has its full history read.
LOOKBACK_BARS = VOLATILITY_BARS + 1
LOOKBACK_DAYS = 64


def get_streaming_wide_table(folder: str) -> KeyedTable:
    """Return the wide table that ``start_wide_table_stream`` maintains in ``folder``."""
    return KeyedTable(f"{folder}/{WIDE_MART}", ("article_id",), version=None)


def start_wide_table_stream(
    news: DataFrame,
    prices: DataFrame,
    scores: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the wide table from the news and price streams.

    ``scores`` is a static table, ideally sorted by id like the score table. ``folder`` is exclusive to this stream and
    also stores its state. Both streams feed one query, so the tables have a single writer and a single checkpoint.
    """
    combined = news.select(struct("*").alias("article")).unionByName(
        prices.select(struct("*").alias("bar")), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame) -> None:
        articles, bars = (
            batch.filter(col(column).isNotNull()).select(f"{column}.*")
            for column in batch.columns
        )
        update_wide_table(articles, bars, scores, folder)

    return start_foreach_batch(combined, process_batch, checkpoint, trigger_interval)


def update_wide_table(
    news: DataFrame, prices: DataFrame, scores: DataFrame, folder: str
) -> None:
    """Merge one batch of raw news and prices, and recompute only the wide rows it may affect.

    Rows are computed from the merged state rather than the batch, so replaying a batch is idempotent.
    """
    spark = news.sparkSession
    batch_bars = prepare_bars_for_dedup(prices)
    with Workspace(spark) as workspace:
        merges = [
            partial(_merge_news, news, scores, folder, workspace),
            partial(_get_daily_bars_table(folder).upsert, batch_bars),
        ]
        batch_articles, _ = run_concurrently(spark, merges)
        affected_ranges = workspace.materialize(
            _get_affected_ranges(batch_bars, batch_articles), "reach"
        )
        bars = _read_bars_with_lookback(
            affected_ranges, _get_daily_bars_table(folder), workspace
        )
        stale_articles = _read_articles_to_recompute(
            workspace.materialize(
                _get_recompute_cutoffs(affected_ranges, bars), "frontier"
            ),
            _get_article_table(folder),
        )
        articles = batch_articles.unionByName(
            join_null_safe(stale_articles, batch_articles, ["article_id"], "left_anti")
        )
        recomputed = with_market_reaction(
            workspace.materialize(articles, "articles"), build_price_fact(bars)
        )
        get_streaming_wide_table(folder).upsert(
            workspace.materialize(recomputed.select(*WIDE_COLUMNS), "revised")
        )


def _quarterly_sort_order(date_column: str) -> tuple[str, ...]:
    """Return a sort order that clusters recent rows and keeps each ticker's history within a few pages per year."""
    return f"trunc({date_column}, 'quarter')", "ticker", date_column


def _get_daily_bars_table(folder: str) -> KeyedTable:
    """Return the table of the latest bar per ticker and date. Invalid bars are kept so older versions can't reappear."""
    return KeyedTable(
        f"{folder}/price_days",
        DAILY_BAR_KEYS,
        order_by=_quarterly_sort_order("transaction_date"),
    )


def _get_article_table(folder: str) -> KeyedTable:
    """Return the table of scored articles by ticker and date. If an edit changes either, the old row isn't ``current``."""
    keys = ("ticker", "news_date", "article_id")
    order = (*_quarterly_sort_order("news_date"), "article_id")
    return KeyedTable(f"{folder}/article_days", keys, version=None, order_by=order)


def _merge_news(
    news: DataFrame, scores: DataFrame, folder: str, workspace: Workspace
) -> DataFrame:
    """Upsert the batch into the raw and scored article tables, and return the current version of its articles."""
    news_table = FEEDS["news"].stored_in(folder)
    existing = (
        news_table.rows_for(news)
        if news_table.exists(news.sparkSession)
        else news.limit(0)
    )
    existing = workspace.materialize(existing, "earlier")
    latest = with_sentiment(
        stage_news(union_by_name([existing, news])), scores_near(news, scores)
    )
    tombstones = stage_news(existing).select(
        "article_id", "ticker", "published_at", lit(False).alias("current")
    )
    updates = union_by_name([latest.withColumn("current", lit(True)), tombstones])
    updates = updates.withColumn("news_date", col("published_at").cast("date"))
    updates = workspace.materialize(
        deduplicate(updates, _get_article_table(folder).keys, [desc("current")]),
        "places",
    )
    # Upsert the raw news last, so a replay after a failure between the writes still finds the articles' previous keys.
    _get_article_table(folder).upsert(updates)
    news_table.upsert(news)
    return updates.filter("current")


def _get_affected_ranges(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each batch ticker's ``priced`` flag, earliest bar date (``first_priced``) and earliest date (``first``)."""
    bar_dates = bars.select(
        "ticker", col("transaction_date").alias("day"), lit(True).alias("priced")
    )
    dates = bar_dates.unionAll(
        articles.select("ticker", "news_date", lit(False)).dropna()
    ).dropna(subset="ticker")
    first_priced = F.min(when(col("priced"), col("day"))).alias("first_priced")
    return dates.groupBy("ticker").agg(
        F.max("priced").alias("priced"), first_priced, F.min("day").alias("first")
    )


def _read_bars_with_lookback(
    affected_ranges: DataFrame, table: KeyedTable, workspace: Workspace
) -> DataFrame:
    """Read each ticker's staged bars from its ``first`` date onward, plus a lookback covering ``LOOKBACK_BARS`` closes."""
    spark = affected_ranges.sparkSession
    bar_date = col("transaction_date")
    start_dates = affected_ranges.select(
        "ticker", "first", date_sub("first", LOOKBACK_DAYS).alias("start")
    )
    range_filter = build_range_filter_since(
        start_dates.withColumnRenamed("start", "transaction_date"), *DAILY_BAR_KEYS
    )
    recent_bars = stage_valid_bars(table.read(spark, range_filter)).join(
        broadcast_if_small(start_dates), "ticker"
    )
    recent_bars = workspace.materialize(
        recent_bars.filter(bar_date.isNull() | (bar_date >= col("start"))),
        "recent-bars",
    )

    lookback_counts = (
        recent_bars.filter(bar_date < col("first"))
        .groupBy("ticker")
        .agg(count("close_price").alias("closes"))
    )
    sparse_tickers = start_dates.join(
        lookback_counts.filter(col("closes") >= LOOKBACK_BARS), "ticker", "left_anti"
    )
    sparse_tickers = workspace.materialize(sparse_tickers, "short")
    ticker_filter = build_range_filter(sparse_tickers, "ticker")
    upper_bounds = broadcast_if_small(
        sparse_tickers.selectExpr("ticker AS name", "start")
    )
    is_earlier = (col("ticker") == col("name")) & (
        col("start").isNull() | (bar_date < col("start"))
    )

    # Read only the dates missing from ``recent_bars`` from each layer, so no date is merged or written twice.
    def filter_before_start(layer: DataFrame) -> DataFrame:
        return layer.filter(ticker_filter & bar_date.isNotNull()).join(
            upper_bounds, is_earlier, "left_semi"
        )

    earlier_bars = workspace.materialize(
        stage_valid_bars(table.read(spark, filter_before_start)), "earlier-bars"
    )
    return recent_bars.drop("first", "start").unionByName(earlier_bars)


def _get_recompute_cutoffs(affected_ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the earliest ``news_date`` to recompute for each ticker with bars in the batch; null means all dates.

    An article depends on its mapped bar, the preceding bars and the next bar. It is unaffected if all of those precede
    the ticker's earliest bar in the batch. Bars with a null date sort last.
    """
    priced_tickers = affected_ranges.filter("priced")
    bar_date = col("transaction_date")
    is_unchanged = bar_date.isNotNull() & ~(bar_date >= col("first_priced")).eqNullSafe(
        True
    )
    unchanged_bars = bars.join(broadcast_if_small(priced_tickers), "ticker").filter(
        is_unchanged
    )
    cutoffs = (
        compute_next_day_returns(unchanged_bars)
        .groupBy("ticker")
        .agg(date_add(F.max(bar_date), 1).alias("news_date"))
    )
    return priced_tickers.select("ticker").join(cutoffs, "ticker", "left")


def _read_articles_to_recompute(cutoffs: DataFrame, table: KeyedTable) -> DataFrame:
    """Read the current articles dated on or after their ticker's cutoff."""
    candidates = table.read(
        cutoffs.sparkSession, build_range_filter_since(cutoffs, "ticker", "news_date")
    )
    dated_articles = candidates.filter("current AND news_date IS NOT NULL")
    joined = join_null_safe(
        dated_articles, cutoffs.withColumnRenamed("news_date", "frontier"), ["ticker"]
    )
    return joined.filter("frontier IS NULL OR news_date >= frontier").drop("frontier")
