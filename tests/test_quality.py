"""Tests that each data quality check passes valid rows and reports violations, with and without grouping."""

from datetime import date

import pytest
from pyspark.sql.functions import col, length

from tests.support import assert_rows_equal, at, create_df
from tickerloom.quality import checks, suite
from tickerloom.sources.versions import read_snapshot

NOW = at("2026-06-24 12:00")


@pytest.fixture
def values(spark):
    return create_df(
        spark, "k string, v int", ("a", 1), ("a", 3), ("b", 5), ("b", 5), (None, None)
    )


CASES = {
    "range": (lambda df: checks.accepted_range(df, "v", 1, 5), []),
    "open range": (
        lambda df: checks.accepted_range(df, "v", low=1, inclusive=False),
        [("a", 1)],
    ),
    "upper bound": (
        lambda df: checks.accepted_range(df, "v", high=length("k") + 2),
        [("b", 5), ("b", 5)],
    ),
    "true rule": (lambda df: checks.expression_is_true(df, "v % 2 = 1"), []),
    "false rule": (lambda df: checks.expression_is_true(df, col("v") > 1), [("a", 1)]),
    "allowed values": (lambda df: checks.not_accepted_values(df, "v", [2]), []),
    "forbidden values": (
        lambda df: checks.not_accepted_values(df, "v", [2, 5]),
        [(5, 2)],
    ),
    "a value": (lambda df: checks.at_least_one(df, "v"), []),
    "no rows": (lambda df: checks.at_least_one(df.limit(0), "v"), [(0,)]),
    "no value": (lambda df: checks.at_least_one(df, "v", ["k"]), [(None, 1)]),
    "varying": (lambda df: checks.not_constant(df, "v"), []),
    "constant": (lambda df: checks.not_constant(df, "v", ["k"]), [("b", 5)]),
    "filled": (lambda df: checks.not_null_proportion(df, "v", 0.8), []),
    "too filled": (
        lambda df: checks.not_null_proportion(df, "v", 0.1, 0.7),
        [(5, 0.8)],
    ),
    "unique": (lambda df: checks.unique_combination(df.distinct(), ["k", "v"]), []),
    "repeated": (lambda df: checks.unique_combination(df, ["k", "v"]), [("b", 5, 2)]),
    "same counts": (
        lambda df: checks.cardinality_equality(df, "v", df.toDF("k", "w"), "w"),
        [],
    ),
    "other counts": (
        lambda df: checks.cardinality_equality(df, "v", df.distinct()),
        [("a", 5, 2), ("b", 5, 1)],
    ),
    "row counts": (lambda df: checks.equal_rowcount(df, df.distinct()), [(5, 4, 1)]),
    "fewer rows": (lambda df: checks.fewer_rows_than(df.distinct(), df), [(4, 5, 0)]),
    "as many rows": (lambda df: checks.fewer_rows_than(df, df), [(5, 5, 1)]),
    "equal sets": (lambda df: checks.equality(df, df.distinct()), []),
    "unequal sets": (
        lambda df: checks.equality(df.dropna(), df),
        [("b_minus_a", None, None)],
    ),
    "parents": (
        lambda df: checks.relationships_where(df, "k", df, "k", "v < 5", "v = 1"),
        [],
    ),
    "orphans": (
        lambda df: checks.relationships_where(df, "v", df, "v", parent_rule="v > 1"),
        [("a", 1)],
    ),
    "sequence": (lambda df: checks.sequential_values(df.distinct(), "v", step=2), []),
    "repeat in sequence": (
        lambda df: checks.sequential_values(df, "v", 2, group_by=["k"]),
        [("b", 5, 5)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_check_returns_expected_rows(values, case):
    check, expected = CASES[case]
    assert_rows_equal(check(values), expected)


def test_not_empty_string_trims_only_ascii_spaces(spark):
    df = create_df(spark, "v string", ("",), (" ",), ("\xa0",), (None,))
    assert_rows_equal(checks.not_empty_string(df, "v"), [("",), (" ",)])
    assert_rows_equal(checks.not_empty_string(df, "v", trim=False), [("",)])


def test_recency_can_ignore_time_of_day(spark):
    df = create_df(spark, "time timestamp_ntz", (at("2026-06-23 08:00"),))
    assert_rows_equal(
        checks.recency(df, "time", NOW, 24, "hour"),
        [(at("2026-06-23 08:00"), at("2026-06-23 12:00"))],
    )
    assert_rows_equal(checks.recency(df, "time", NOW, 1, ignore_time=True), [])


def test_sequential_values_handles_variable_month_lengths(spark):
    df = create_df(
        spark, "day date", *[(date(2026, month, 1),) for month in (1, 2, 3, 5)]
    )
    assert_rows_equal(
        checks.sequential_values(df, "day", unit="month"),
        [(date(2026, 5, 1), date(2026, 3, 1))],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("gaps", "allow_empty", "failing"),
    [
        ("allowed", True, []),
        ("allowed", False, [6]),
        ("forbidden", True, [2]),
        ("required", True, [0]),
    ],
)
def test_exclusive_ranges_enforces_gap_rules(spark, gaps, allow_empty, failing):
    periods_df = create_df(spark, "since int, until int", (0, 2), (2, 4), (6, 6))
    violations_df = checks.exclusive_ranges(
        periods_df, "since", "until", gaps=gaps, allow_empty=allow_empty
    )
    assert_rows_equal(violations_df.select("since"), [(since,) for since in failing])


def test_suite_continues_after_check_error_and_replaces_stored_violations(
    spark, values, folder
):
    def run_suite(rule):
        suite_checks = [
            suite.Check("broken", lambda: checks.not_constant(values, "absent")),
            suite.Check("rule", lambda: checks.expression_is_true(values, rule)),
            suite.Check(
                "counts",
                lambda: checks.equal_rowcount(values, values, ["k"]),
                suite.ROWCOUNT_DIFFERENCE,
            ),
        ]
        return suite.run_checks(spark, suite_checks, folder)

    assert_rows_equal(
        run_suite("v < 5"),
        [("broken", None, False), ("rule", 2, False), ("counts", 0, True)],
    )
    assert_rows_equal(read_snapshot(spark, f"{folder}/rule"), [("b", 5), ("b", 5)])
    run_suite("v > 0")
    assert read_snapshot(spark, f"{folder}/rule").isEmpty()
