"""Tests that joins split the skewed partition when one ticker holds most rows and broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.support import get_physical_plan
from tickerloom.operators.asof import asof_join_forward
from tickerloom.quality.checks import relationships_where
from tickerloom.warehouse.dashboard import build_news_list

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def articles(spark):
    session = spark.newSession()
    for key, value in SKEW_JOIN_CONF.items():
        session.conf.set(key, value)
    ticker = when(col("id") % 10 > 0, "HOT").otherwise(
        concat(lit("T"), col("id") % 997)
    )
    return session.range(40_000, numPartitions=8).select(
        "id", ticker.alias("ticker"), lit(1).alias("day")
    )


def assert_skew_join(df):
    df.toArrow()
    assert "skew=true" in get_physical_plan(df)


def test_asof_join_splits_skewed_ticker_and_day(articles):
    bars_df = articles.select("ticker", lit(2).alias("traded")).distinct()
    assert_skew_join(
        asof_join_forward(
            articles, bars_df, ["ticker"], "day", "traded", small_groups=True
        )
    )


def test_relationships_check_splits_skewed_foreign_key(articles):
    assert_skew_join(relationships_where(articles, "ticker", articles, "ticker"))


def test_duplicate_title_pairs_are_distributed_across_partitions(articles):
    duplicate_titles_df = articles.filter("id < 3000").selectExpr(
        "id AS article_id",
        "'HOT' AS ticker",
        "CAST(NULL AS timestamp_ntz) AS published_at",
        *[
            f"'same' AS {name}"
            for name in (
                "title",
                "summary",
                "url",
                "sentiment_label",
                "sentiment_score",
            )
        ],
    )
    has_expected_position = col("position") == expr(
        "(2999 - article_id) * 3000 + 3000 - link_article_id"
    )
    partition_counts_df = (
        build_news_list(duplicate_titles_df, duplicate_titles_df, "")
        .groupBy(spark_partition_id())
        .agg(count("*"), count_if(has_expected_position))
    )
    _, row_counts, correct_counts = zip(*partition_counts_df.collect())
    assert (
        sum(row_counts) == sum(correct_counts) == 3000**2
        and max(row_counts) < 0.4 * 3000**2
    )
