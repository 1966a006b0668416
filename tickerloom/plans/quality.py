"""Data quality checks on the raw tables, run individually or as a suite."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tickerloom.plans.ingest import merged_feed
from tickerloom.plans.marts import fact_news, stg_daily_prices
from tickerloom.quality import checks, suite
from tickerloom.runtime import cached, new_scratch_path
from tickerloom.sources.schemas import (
    LABELS_TABLE,
    NEWS,
    PRICES,
    PROFILES,
    SCORES_TABLE,
)
from tickerloom.sources.tables import read_raw_table
from tickerloom.warehouse.staging import stage_prices

CHECK_TIME = datetime(2026, 6, 24)
LISTED_EXCHANGES = ("MAIN", "SECOND", "GROWTH")
UNLISTED_EXCHANGES = ("OTC", "DELISTED", "UNKNOWN", "")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw price bars with an out-of-range close, e.g. one quoted in VND instead of thousands of VND."""
    return checks.accepted_range(
        read_raw_table(spark, data_dir, PRICES), "close", low=0.1, high=1000
    )


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw price bars whose open or close is outside the low-high range."""
    rule = "low <= open AND open <= high AND low <= close AND close <= high"
    return checks.expression_is_true(read_raw_table(spark, data_dir, PRICES), rule)


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw articles whose summary is empty or contains only spaces."""
    news_df = read_raw_table(spark, data_dir, NEWS).select(
        "article_id", "ticker", "head", "ingested_at"
    )
    return checks.not_empty_string(news_df, "head")


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange values in the raw profiles that indicate an unlisted company."""
    return checks.not_accepted_values(
        read_raw_table(spark, data_dir, PROFILES), "exchange", UNLISTED_EXCHANGES
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers whose article summaries are all null."""
    return checks.at_least_one(
        read_raw_table(spark, data_dir, NEWS), "head", ["ticker"]
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with a constant closing price."""
    return checks.not_constant(
        read_raw_table(spark, data_dir, PRICES), "close", ["ticker"]
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers for which less than 85% of the ingested articles have a non-null summary."""
    return checks.not_null_proportion(
        read_raw_table(spark, data_dir, NEWS), "head", 0.85, group_by=["ticker"]
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (ticker, time) keys in the raw prices."""
    return checks.unique_combination(
        read_raw_table(spark, data_dir, PRICES), ["ticker", "time"]
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime = CHECK_TIME
) -> DataFrame:
    """Return tickers with no price bar in the last three days."""
    return checks.recency(
        read_raw_table(spark, data_dir, PRICES), "time", now, 3, "day", ["ticker"]
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article IDs whose row counts differ between the raw news (a) and the scores (b)."""
    news_df = read_raw_table(spark, data_dir, NEWS)
    scores_df = read_raw_table(spark, data_dir, SCORES_TABLE)
    return checks.cardinality_equality(news_df, "article_id", scores_df)


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-ticker row counts of the deduplicated raw prices (a) and the staged prices (b)."""
    raw_df = read_raw_table(spark, data_dir, PRICES)
    return checks.equal_rowcount(
        raw_df.select("ticker", "time").distinct(), stage_prices(raw_df), ["ticker"]
    )


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ticker has fewer labelled articles (a) than total articles (b)."""
    return checks.fewer_rows_than(
        read_raw_table(spark, data_dir, LABELS_TABLE),
        fact_news(spark, data_dir),
        ["ticker"],
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled (a) and current (b) versions of articles that changed after labelling."""
    labelled_df = read_raw_table(spark, data_dir, LABELS_TABLE)
    current_df = fact_news(spark, data_dir).join(labelled_df, "article_id", "left_semi")
    return checks.equality(
        labelled_df, current_df, ["article_id", "ticker", "title", "summary"]
    )


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw articles whose ticker does not match a listed company."""
    return checks.relationships_where(
        read_raw_table(spark, data_dir, NEWS).select(
            "article_id", "ticker", "ingested_at"
        ),
        "ticker",
        read_raw_table(spark, data_dir, PROFILES),
        "symbol",
        child_rule=col("article_id").isNotNull(),
        parent_rule=col("exchange").isin(*LISTED_EXCHANGES),
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company events whose date range is invalid or overlaps the ticker's next event of the same type."""
    events_df = merged_feed(spark, data_dir, "events").select(
        "ticker", "time", "event_type", "start_date", "end_date"
    )
    return checks.exclusive_ranges(
        events_df, "start_date", "end_date", ["ticker", "event_type"], then_by=["time"]
    )


def check_sequential_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged price bars that are not one day after the ticker's previous bar, including weekend gaps."""
    prices_df = stg_daily_prices(spark, data_dir)
    return (
        checks.sequential_values(
            prices_df, "transaction_date", 1, "day", ["ticker"], small_groups=True
        )
        .withColumnRenamed("previous_value", "previous_date")
        .withColumn("gap_days", datediff("transaction_date", "previous_date"))
    )


def check_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the global sequence of raw article IDs."""
    violations_df = checks.sequential_values(
        read_raw_table(spark, data_dir, NEWS), "article_id"
    )
    return violations_df.withColumnRenamed("previous_value", "previous_id")


# Maps each check above to the SQL aggregate that computes its failure count.
RAW_TABLE_CHECKS = {
    check_accepted_range: suite.FAILING_ROW_COUNT,
    check_expression_is_true: suite.FAILING_ROW_COUNT,
    check_not_empty_string: suite.FAILING_ROW_COUNT,
    check_not_accepted_values: suite.FAILING_ROW_COUNT,
    check_at_least_one: suite.FAILING_ROW_COUNT,
    check_not_constant: suite.FAILING_ROW_COUNT,
    check_not_null_proportion: suite.FAILING_ROW_COUNT,
    check_unique_combination: suite.FAILING_ROW_COUNT,
    check_recency: suite.FAILING_ROW_COUNT,
    check_cardinality_equality: suite.FAILING_ROW_COUNT,
    check_equal_rowcount: suite.ROWCOUNT_DIFFERENCE,
    check_fewer_rows_than: suite.ROWCOUNT_EXCESS,
    check_equality: suite.ROW_COUNT_PLUS_IMBALANCE,
    check_relationships_where: suite.FAILING_ROW_COUNT,
    check_exclusive_ranges: suite.FAILING_ROW_COUNT,
    check_sequential_days: suite.FAILING_ROW_COUNT,
    check_sequential_ids: suite.FAILING_ROW_COUNT,
}


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = CHECK_TIME,
) -> DataFrame:
    """Run all checks, write their results under ``output_dir`` and return a pass/fail row for each."""
    check_kwargs = {check_recency: {"now": now}}
    suite_checks = [
        suite.Check(
            check_fn.__name__,
            partial(check_fn, spark, data_dir, **check_kwargs.get(check_fn, {})),
            count_expr,
        )
        for check_fn, count_expr in RAW_TABLE_CHECKS.items()
    ]
    # Cache these two tables so Spark reuses them in every check that builds the same plan.
    with cached(stg_daily_prices(spark, data_dir)), cached(fact_news(spark, data_dir)):
        return suite.run_checks(
            spark, suite_checks, output_dir or new_scratch_path(spark, "findings")
        )
