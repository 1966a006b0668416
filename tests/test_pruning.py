"""Tests that scan and shuffle volumes scale with the request or batch size, not with the stored table size."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import concat_ws, expr, md5

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    measured,
    get_physical_plan,
    collect_sorted_rows,
)
from tickerloom.operators import pruning
from tickerloom.operators.unions import conform_to_schema, merge_schemas
from tickerloom.plans import dashboard
from tickerloom.runtime import Workspace
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.releases import Release
from tickerloom.sources.schemas import NEWS, PRICES, SCHEMAS, SCORES_TABLE
from tickerloom.sources.tables import load_table
from tickerloom.streaming.wide import get_streaming_wide_table, update_wide_table
from tickerloom.warehouse.chat import with_prompts
from tickerloom.warehouse.marts import (
    PRICES_MART,
    add_mart,
    filter_by_tickers,
    build_price_fact,
    build_wide_articles,
)
from tickerloom.warehouse.pages import serve_pages
from tickerloom.warehouse.staging import stage_news, stage_prices

pytestmark = pytest.mark.usefixtures("no_broadcasts")

TODAY = date(2026, 6, 23)
VALUE_GENERATORS = {
    "bigint": lambda rng: rng.choice(
        [-(2**63), 2**63 - 1, rng.randrange(-99, 99), rng.getrandbits(60)]
    ),
    "int": lambda rng: rng.randrange(-500, 500),
    "date": lambda rng: rng.choice(
        [date.max, TODAY - timedelta(rng.randrange(30_000))]
    ),
    "string": lambda rng: "x" * rng.choice([0, 40])
    + "".join(rng.choices("aZ'\\ \0é😀￿", k=rng.randrange(4))),
    "timestamp_ntz": lambda rng: at("2026-01-01") + timedelta(hours=rng.randrange(999)),
}


def conform_to_table_schema(df, table_name):
    return conform_to_schema(df, merge_schemas([SCHEMAS[table_name]]))


def bars(spark, tickers, ages, pulled="2026-06-23"):
    """Generate a price bar per ticker and day.

    ``tickers`` is the ticker count and ``ages`` a range of days before ``TODAY``. Close prices vary with the
    ingestion time, ``pulled``.
    """
    age_expr = f"CAST({ages.start} + id div {tickers} AS int)"
    df = spark.range(tickers * len(ages)).selectExpr(
        f"concat('T', id % {tickers}) AS ticker",
        f"DATE '{TODAY}' - {age_expr} AS time",
        f"50 + pmod(hash(id, '{pulled}'), 50) AS close",
        "1 AS open",
        "1 AS volume",
        f"'{pulled}' AS ingested_at",
    )
    return conform_to_table_schema(df, PRICES)


def articles(spark, tickers, ages, pulled="2026-06-23"):
    """Generate one article per row of ``bars``, with IDs that increase over time."""
    article_id_expr = (
        f"unix_date(date(time)) * {tickers}L + substr(ticker, 2) AS article_id"
    )
    df = bars(spark, tickers, ages, pulled).selectExpr(
        "*", article_id_expr, "time AS publish_time", "ingested_at AS title"
    )
    return conform_to_table_schema(df, NEWS)


def create_scores_df(ids_df):
    return conform_to_table_schema(
        ids_df.selectExpr(
            f"{ids_df.columns[0]} AS article_id", "'positive' AS sentiment_label"
        ),
        SCORES_TABLE,
    )


@pytest.mark.parametrize("kind", VALUE_GENERATORS)
@pytest.mark.parametrize("cells", [3, 1_000])
def test_pruning_filters_have_no_false_negatives_at_any_granularity(
    spark, folder, monkeypatch, kind, cells
):
    monkeypatch.setattr(pruning, "MAX_CELLS", cells)
    rng = random.Random(1)
    rows = list(
        {
            (
                VALUE_GENERATORS[kind](rng),
                rng.choice([None, TODAY - timedelta(rng.randrange(900))]),
            )
            for _ in range(999)
        }
    )
    rows = collect_sorted_rows(
        create_df(spark, f"`a.b` {kind}, day date", (None, None), (None, TODAY), *rows)
    )
    create_df(spark, f"`a.b` {kind}, day date", *rows).coalesce(1).sortWithinPartitions(
        "`a.b`"
    ).write.options(**{"parquet.page.row.count.limit": "10"}).parquet(f"{folder}/table")
    table_df = spark.read.parquet(f"{folder}/table")
    lookup_keys = [(None, TODAY), *rng.sample(rows, 80)]
    keys_df = create_df(spark, f"`a.b` {kind}, day date", *lookup_keys)

    assert set(
        collect_sorted_rows(
            table_df.filter(pruning.build_pruning_filter(keys_df, ["a.b", "day"]))
        )
    ) == set(lookup_keys)
    rows_in_range = {
        row
        for row in rows
        for value, day in lookup_keys
        if row[0] == value and (row[1] or TODAY) >= (day or date.min)
    }
    assert (
        set(
            collect_sorted_rows(
                table_df.filter(pruning.build_range_filter_since(keys_df, "a.b", "day"))
            )
        )
        >= rows_in_range
    )


def test_saturated_bloom_filter_has_no_false_negatives_and_empty_keys_match_nothing(
    spark, monkeypatch
):
    monkeypatch.setattr(pruning, "MIN_WORDS", 1)
    monkeypatch.setattr(pruning, "MAX_WORDS", 125)
    table_df = spark.range(100_000)
    for step, max_matches in ((100, 7_000), (10, 100_000), (10**6, 0)):
        keys_df = spark.range(step, 100_000, step)
        matched_rows = set(
            collect_sorted_rows(
                table_df.filter(pruning.build_pruning_filter(keys_df, ["id"]))
            )
        )
        assert (
            matched_rows >= set(collect_sorted_rows(keys_df))
            and len(matched_rows) <= max_matches
        )


def test_single_ticker_query_scans_small_fraction_of_mart(spark, folder):
    mixed_case_df = bars(spark, 500, range(400)).withColumn(
        "ticker", expr("IF(day(time) = 9, lower(ticker), ticker)")
    )
    fact_df = build_price_fact(stage_prices(mixed_case_df))
    release = Release(spark, folder)
    add_mart(release, PRICES_MART, fact_df)
    release.commit()
    assert load_table(spark, folder, PRICES_MART).dtypes == fact_df.dtypes

    history_df = dashboard.price_history(spark, folder, ["t77"])
    requests_df = create_df(spark, "ticker string", ("t77",))
    assert (
        "EqualTo(_sort_key,T77)"
        in get_physical_plan(history_df).split("PushedFilters")[1]
    )
    with measured(spark) as metrics:
        assert len(collect_sorted_rows(history_df)) == 400
    assert metrics.rows_read <= 2_048
    with measured(spark) as metrics:
        questions_df = requests_df.selectExpr(
            "1 AS question_id", "ticker", "'Why?' AS question"
        )
        assert collect_sorted_rows(
            with_prompts(spark, folder, questions_df), "bar_count"
        ) == [(15,)]
        assert collect_sorted_rows(
            serve_pages(spark, folder, requests_df).summaries(), "status"
        ) == [("ok",)]
    assert metrics.rows_read <= 3 * 2_048


@pytest.mark.parametrize("feed, pulls", [("prices", bars), ("news", articles)])
def test_merge_on_read_scans_history_once_and_shuffles_only_changed_keys(
    spark, folder, feed, pulls
):
    table = FEEDS[feed].stored_in(folder)
    table.upsert(pulls(spark, 100, range(1, 2_001)))
    table.upsert(pulls(spark, 100, range(2), "2026-06-24"))
    table.upsert(
        pulls(spark, 100, range(900, 901), "2026-06-01").filter("ticker = 'T5'")
    )
    with measured(spark) as metrics:
        table.read(spark).write.format("noop").mode("overwrite").save()
    assert metrics.rows_read < 1.03 * 200_000 and metrics.rows_shuffled < 1_000
    ingestion_counts_df = table.read(spark).groupBy("ingested_at").count()
    assert_rows_equal(
        ingestion_counts_df, [(at("2026-06-23"), 199_900), (at("2026-06-24"), 200)]
    )


def test_backfill_batch_materializes_each_bar_once(spark, folder, monkeypatch):
    news_df = articles(spark, 5, range(1, 200))
    prices_df = bars(spark, 5, range(1, 200))
    scores_df = create_scores_df(news_df.filter("article_id % 3 = 0"))
    materialized_counts = []
    original_materialize = Workspace.materialize

    def materialize_and_count(workspace, df, purpose):
        materialized_df = original_materialize(workspace, df, purpose)
        if "close_price" in materialized_df.columns:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Workspace, "materialize", materialize_and_count)
    update_wide_table(news_df, prices_df, scores_df, folder)
    assert sum(materialized_counts) == stage_prices(prices_df).count()
    expected_df = build_wide_articles(
        stage_news(news_df), build_price_fact(stage_prices(prices_df)), scores_df
    )
    assert_rows_equal(
        get_streaming_wide_table(folder).read(spark), collect_sorted_rows(expected_df)
    )


def test_filter_by_tickers_does_not_shuffle_filtered_table(spark):
    prices_df = bars(spark, 20, range(500))
    requests_df = spark.range(10).selectExpr("concat('t', id) AS ticker")
    with measured(spark) as metrics:
        assert len(filter_by_tickers(prices_df, requests_df).toArrow()) == 5_000
    assert metrics.rows_shuffled < 500


def test_derived_column_keeps_its_position_and_is_not_shuffled(spark, folder):
    digest = md5(concat_ws("-", "transaction_date", "ticker"))
    prices_df = stage_prices(bars(spark, 20, range(500))).select(
        digest.alias("digest"), "ticker", "transaction_date"
    )
    with measured(spark) as baseline_metrics:
        baseline_df = add_mart(
            Release(spark, f"{folder}/plain"), PRICES_MART, prices_df
        )
    with measured(spark) as derived_metrics:
        derived_df = add_mart(
            Release(spark, f"{folder}/derived"),
            PRICES_MART,
            prices_df,
            {"digest": digest},
        )
    assert collect_sorted_rows(
        spark.read.parquet(*derived_df.inputFiles())
    ) == collect_sorted_rows(spark.read.parquet(*baseline_df.inputFiles()))
    assert (
        derived_metrics.bytes_shuffled < baseline_metrics.bytes_shuffled - 16 * 10_000
    )
