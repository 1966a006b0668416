"""Tests for row version history and point-in-time views of the raw tables."""

from pyspark.sql.functions import lit

from tests.support import at, create_df, collect_sorted_rows
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.schemas import PRICES
from tickerloom.warehouse.audit import VERSION_COLUMNS, build_feed_history


def run(day):
    return at(f"2026-05-0{day}")


def test_change_and_revert_each_create_new_version(spark):
    ingested_values = [
        (0.0, None, 1),
        (-0.0, None, 2),
        (1.0, 5, 3),
        (2.0, 5, 3),
        (2.0, 5, 3),
        (0.0, None, 4),
        (0.0, None, 6),
    ]
    bars = [
        {"ticker": "AAA", "close": close, "volume": volume, "ingested_at": run(day)}
        for close, volume, day in ingested_values
    ]
    history_df = build_feed_history(
        create_df(spark, PRICES, *bars).withColumn("valid_to", lit("own")),
        FEEDS["prices"],
    )
    assert collect_sorted_rows(
        history_df, *VERSION_COLUMNS, "close", "valid_to_extra"
    ) == [
        (1, run(1), run(3), 2, [], 0.0, "own"),
        (2, run(3), run(4), 1, ["close", "volume"], 2.0, "own"),
        (3, run(4), None, 2, ["close", "volume"], 0.0, "own"),
    ]
