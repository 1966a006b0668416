"""Tests for the generic DataFrame operators, using brute-force reference results and skewed keys."""

import operator
import random
import time
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, lit, row_number, when

from tests.support import assert_rows_equal, at, create_df, collect_sorted_rows
from tickerloom.operators import calendars, reshape, unions
from tickerloom.operators.asof import asof_join_forward
from tickerloom.operators.dedupe import MAP_SIDE_LIMIT, keep_latest, top_n_per_group
from tickerloom.operators.ordering import with_position, with_previous_value


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 8 + ["a", "b", None]),
            rng.choice([None, *range(40)]),
        )
        for row_id in range(3000)
    ]
    return create_df(spark, "id int, key string, value int", *rows).repartition(5)


def test_keep_latest_keeps_whole_row_and_breaks_ties_by_greatest_values(spark):
    versions = [
        ("a", "old", 1),
        ("a", None, 2),
        ("b", "x", 1),
        ("b", "y", 1),
        ("b", None, 1),
        (None, "z", 1),
    ] * 2
    latest_df = keep_latest(
        create_df(spark, "key string, value string, ingested_at int", *versions),
        ["key"],
    )
    assert_rows_equal(latest_df, [("a", None, 2), ("b", "y", 1), (None, "z", 1)])


def test_top_n_per_group_is_exact_with_salting(skewed):
    n = MAP_SIDE_LIMIT + 50
    order_by = [desc("value"), "id"]
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_rows_equal(
        top_n_per_group(skewed, ["key"], order_by, n, "rank"),
        collect_sorted_rows(ranked_df.filter(col("rank") <= n)),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_range_partitioned_windows_match_native_windows(skewed, groups):
    order_by = [desc("value"), asc("id")]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    sparse_value = when(col("id") % 900 == 0, col("id"))
    previous_value = last(sparse_value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        with_position(skewed, groups, order_by),
        collect_sorted_rows(skewed.withColumn("n", row_number().over(window))),
    )
    assert_rows_equal(
        with_previous_value(skewed, groups, order_by, sparse_value, "before"),
        collect_sorted_rows(skewed.withColumn("before", previous_value)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_with_position_distributes_tied_rows_across_partitions(spark):
    numbered_df = with_position(
        spark.range(4000, numPartitions=8).select(lit(7).alias("value")), [], ["value"]
    )
    assert len(numbered_df.inputFiles()) >= 4
    assert sorted(
        position for (position,) in collect_sorted_rows(numbered_df, "position")
    ) == list(range(1, 4001))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("small_groups", [False, True])
def test_asof_join_matches_brute_force(spark, skewed, small_groups):
    right_rows = [
        ("hot", 5, "x"),
        ("hot", 5, None),
        ("hot", 30, "y"),
        ("hot", None, "z"),
        ("a", 0, "w"),
        (None, 20, "v"),
    ]

    def find_expected_match(key, value):
        key_matches = [
            (ts, note)
            for right_key, ts, note in right_rows
            if right_key == key and None not in (key, value, ts)
        ]
        candidates = [(ts, note) for ts, note in key_matches if ts >= value]
        return min(
            candidates,
            key=lambda candidate: (candidate[0], candidate[1] or ""),
            default=(None, None),
        )

    right_df = create_df(spark, "key string, at int, note string", *right_rows)
    joined_df = asof_join_forward(
        skewed, right_df, ["key"], "value", "at", small_groups
    )
    assert_rows_equal(
        joined_df,
        [(*row, *find_expected_match(*row[1:])) for row in collect_sorted_rows(skewed)],
    )


def test_asof_join_rejects_conflicting_column_names(skewed):
    with pytest.raises(ValueError, match="Both sides"):
        asof_join_forward(skewed, skewed, ["key"], "value", "value")


def test_union_by_name_aligns_columns_and_widens_types(spark):
    first_df = create_df(spark, "id int, size int, note int", (1, 2, 3), (1, 2, 3))
    second_df = create_df(
        spark, "NOTE string, size double, extra boolean", ("n", 0.5, True)
    )
    assert_rows_equal(
        unions.union_by_name([first_df, second_df], distinct=True),
        [(1, 2.0, "3", None), (None, 0.5, "n", True)],
    )


def test_union_relations_adds_source_column_and_casts_to_first_type(spark):
    tables = {
        "a": create_df(spark, "id int, v string", (1, "x"), (2, "y")),
        "b": create_df(spark, "v int, id int", (7, 3)),
    }
    assert_rows_equal(
        unions.union_relations(tables, where="id > 1", exclude=["ID"]),
        [("a", "y"), ("b", "7")],
    )
    ids_df = unions.union_relations(
        tables, include=["id"], column_types={"id": "string"}, source_column=None
    )
    assert_rows_equal(ids_df, [("1",), ("2",), ("3",)])
    with pytest.raises(ValueError, match="not both"):
        unions.union_relations(tables, include=["id"], exclude=["v"])


def test_drops_and_renames_columns_and_converts_empty_strings_to_null(spark):
    df = create_df(
        spark, "`a.b` string, Secret string, n int", ("", "s", 0), (" ", "s", 1)
    )
    result_df = reshape.empty_to_null(reshape.select_except(df, ["SECRET"], "x_", "_y"))
    assert result_df.columns == ["x_a.b_y", "x_n_y"]
    assert_rows_equal(result_df, [(None, 0), (" ", 1)])


def test_unpivot_keeps_nulls_and_casts_booleans_to_strings(spark):
    df = create_df(
        spark, "id int, flag boolean, n bigint, junk int", (1, True, None, 0)
    )
    assert_rows_equal(
        reshape.unpivot(df, keep=["id"], remove=["JUNK"]),
        [(1, "flag", "true"), (1, "n", None)],
    )


def test_pivot_returns_zero_for_missing_values(spark):
    df = create_df(
        spark,
        "ticker string, kind string, n int",
        ("A", "Buy-back", 2),
        ("A", "it's", 3),
        ("B", None, 4),
    )
    count_cols = reshape.pivot_columns("kind", ["Buy-back", "it's"], prefix="n_")
    max_cols = reshape.pivot_columns(
        "n", [2], F.max, operator.gt, "over_", then_value=col("n"), else_value=None
    )
    pivoted_df = df.groupBy("ticker").agg(*count_cols, *max_cols)
    assert pivoted_df.columns == ["ticker", "n_buy_back", "n_its", "over_2"]
    assert_rows_equal(pivoted_df, [("A", 1, 1, 3), ("B", 0, 0, 4)])
    with pytest.raises(ValueError, match="twice"):
        reshape.pivot_columns("kind", ["High", "high"])


def test_value_counts_break_ties_by_value(spark):
    df = create_df(spark, "v string", *[(value,) for value in "cbbaad"])
    assert_rows_equal(
        reshape.value_counts(df, "v", "v <> 'd'"),
        [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)],
    )
    assert_rows_equal(
        reshape.value_counts(df, "v", limit=1, order_by=[desc("v")]), [("d", 1, 1)]
    )


@pytest.mark.parametrize(
    ("start", "end", "unit", "periods"),
    [
        (
            date(2026, 1, 30),
            date(2026, 2, 1),
            "day",
            [date(2026, 1, 30), date(2026, 1, 31)],
        ),
        (
            date(2026, 1, 31),
            date(2026, 4, 1),
            "month",
            [date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31)],
        ),
        (
            date(2026, 1, 5),
            date(2026, 1, 19),
            "week",
            [date(2026, 1, 5), date(2026, 1, 12)],
        ),
        (
            at("2026-03-08 01:00"),
            at("2026-03-08 03:00"),
            "hour",
            [at("2026-03-08 01:00"), at("2026-03-08 02:00")],
        ),
    ],
)
def test_date_spine_excludes_end_and_numbers_periods(spark, start, end, unit, periods):
    spine_df = calendars.date_spine(spark, start, end, unit)
    result_df = spine_df.withColumn(
        "found",
        calendars.period_number(col(f"date_{unit}").cast("timestamp_ntz"), start, unit),
    )
    assert_rows_equal(
        result_df,
        [(period, number, number) for number, period in enumerate(periods, start=1)],
    )


def test_date_spine_and_generate_series_reject_invalid_arguments(spark):
    with pytest.raises(ValueError, match="after its start"):
        calendars.date_spine(spark, date(2026, 1, 1), date(2026, 1, 1))
    with pytest.raises(ValueError, match="unit"):
        calendars.date_spine(spark, date(2026, 1, 1), date(2026, 1, 2), "fortnight")
    with pytest.raises(ValueError, match="positive"):
        calendars.generate_series(spark, 0)
