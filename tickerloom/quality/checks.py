"""Data quality checks. Unless documented otherwise, each returns its violations and passes if there are none.

A rule that evaluates to null is not a violation. Nulls in ``group_by`` columns are grouped like any other value.
Checks that compare two tables use a union and an aggregation instead of a join, so hot keys are partially
aggregated before the shuffle.
"""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    expr,
    greatest,
    lit,
    struct,
    try_add,
    try_divide,
    when,
)

from tickerloom.functions.dates import add_interval, timestamp_ntz_literal
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import with_previous_value

# Required comparison between the end of a range and the start of the next, per gap policy.
GAP_RULES = {"allowed": operator.le, "forbidden": operator.eq, "required": operator.lt}

Rule = Column | str


def _to_condition(rule: Rule) -> Column:
    return expr(rule) if isinstance(rule, str) else rule


def _row_count() -> Column:
    return count("*").alias("row_count")


def _compare_counts(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``count_a`` and ``count_b`` for each combination of ``columns`` found in either table."""
    union_df = df_a.select(*columns, lit(True).alias("_in_a")).unionAll(
        df_b.select(*columns, lit(False))
    )
    in_a = col("_in_a")
    return union_df.groupBy(*columns).agg(
        count_if(in_a).alias("count_a"), count_if(~in_a).alias("count_b")
    )


def expression_is_true(
    rows: DataFrame, rule: Rule, column: str | None = None
) -> DataFrame:
    """Return rows where ``rule`` (a Column or SQL string) is false. If given, ``column`` is prepended to the SQL."""
    return rows.filter(
        ~_to_condition(f"`{column.replace('`', '``')}` {rule}" if column else rule)
    )


def accepted_range(
    rows: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is out of bounds. Each bound is a literal or a Column, and one may be omitted."""
    compare = operator.lt if inclusive else operator.le
    out_of_bounds = [compare(col(column), low)] if low is not None else []
    out_of_bounds += [compare(lit(high), col(column))] if high is not None else []
    if not out_of_bounds:
        raise ValueError("Give a lower bound, an upper bound or both.")
    return rows.filter(reduce(operator.or_, out_of_bounds))


def not_empty_string(rows: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Return rows whose string is empty or, with ``trim``, contains only ASCII spaces."""
    return rows.filter((F.trim(column) if trim else col(column)) == "")


def not_accepted_values(
    rows: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """The forbidden values that occur, with their row counts."""
    return rows.filter(col(column).isin(*values)).groupBy(column).agg(_row_count())


def at_least_one(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups in which ``column`` is always null."""
    counts_df = rows.groupBy(*group_by).agg(
        _row_count(), count(column).alias("_filled")
    )
    return counts_df.filter(col("_filled") == 0).drop("_filled")


def not_constant(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value, along with that value."""
    min_max_df = rows.groupBy(*group_by).agg(
        F.min(column).alias("_least"), F.max(column).alias("_greatest")
    )
    return min_max_df.filter(col("_least") == col("_greatest")).select(
        *group_by, col("_least").alias(column)
    )


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive bounds."""
    proportion = try_divide(count(column), count("*")).alias("not_null_proportion")
    proportions_df = rows.groupBy(*group_by).agg(_row_count(), proportion)
    return proportions_df.filter(~col("not_null_proportion").between(at_least, at_most))


def unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns``, with their row counts."""
    return rows.groupBy(*columns).agg(_row_count()).filter(col("row_count") > 1)


def recency(
    rows: DataFrame,
    column: str,
    now: datetime,
    interval: int,
    unit: str = "day",
    group_by: Sequence[str] = (),
    ignore_time: bool = False,
) -> DataFrame:
    """Return groups whose latest value is more than ``interval`` units before ``now``."""
    latest = F.max(column)
    threshold = add_interval(timestamp_ntz_literal(now), -interval, unit)
    if ignore_time:
        latest = latest.cast("date")
        threshold = threshold.cast("date")
    freshness_df = (
        rows.groupBy(*group_by)
        .agg(latest.alias("most_recent"))
        .withColumn("threshold", threshold)
    )
    return freshness_df.filter(col("most_recent") < col("threshold"))


def cardinality_equality(
    df_a: DataFrame, column: str, df_b: DataFrame, b_column: str | None = None
) -> DataFrame:
    """Return values whose row counts differ between the tables, with one row per ``side`` containing the value."""
    counts_df = _compare_counts(
        df_a, df_b.select(col(b_column or column).alias(column)), [column]
    )
    return (
        counts_df.filter(col("count_a") != col("count_b"))
        .unpivot(
            column,
            [col("count_a").alias("a"), col("count_b").alias("b")],
            "side",
            "num_rows",
        )
        .filter(col("num_rows") > 0)
        .select("side", column, "num_rows")
    )


def equal_rowcount(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both tables' row counts per group. The check passes when every ``diff_count`` is 0."""
    return _compare_counts(df_a, df_b, group_by).withColumn(
        "diff_count", F.abs(col("count_a") - col("count_b"))
    )


def fewer_rows_than(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both row counts per group. ``row_count_delta`` is 0 if ``df_a`` has fewer rows, else at least 1."""
    excess = col("count_a") - col("count_b")
    delta = when(excess < 0, 0).otherwise(greatest(excess, lit(1)))
    return _compare_counts(df_a, df_b, group_by).withColumn("row_count_delta", delta)


def equality(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the symmetric difference of the tables on ``columns`` (default: all columns of ``df_a``)."""
    columns = columns or df_a.columns
    only_a = col("count_b") == 0
    only_b = col("count_a") == 0
    which_diff = when(only_a, "a_minus_b").otherwise("b_minus_a").alias("which_diff")
    return (
        _compare_counts(df_a, df_b, columns)
        .filter(only_a | only_b)
        .select(which_diff, *columns)
    )


def relationships_where(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    child_rule: Rule = "true",
    parent_rule: Rule = "true",
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent, after filtering each side by its rule."""
    keys_df = (
        parent_df.filter(parent_rule)
        .select(col(parent_column).alias(column))
        .distinct()
    )
    return join_null_safe(
        child_df.filter(child_rule).filter(col(column).isNotNull()),
        keys_df,
        [column],
        "left_anti",
    )


def exclusive_ranges(
    rows: DataFrame,
    start_column: str,
    end_column: str,
    group_by: Sequence[str] = (),
    gaps: str = "allowed",
    allow_empty: bool = False,
    then_by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return ranges that are invalid (``range_ok``) or violate the gap policy with the next range (``gap_ok``).

    Unlike in other checks, a null bound is a violation. ``then_by`` breaks ties between identical ranges.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"Gaps are {', '.join(GAP_RULES)}, not {gaps!r}.")
    descending_order = [
        desc_nulls_first(name) for name in (start_column, end_column, *then_by)
    ]
    with_next_df = with_previous_value(
        rows, group_by, descending_order, struct(start_column), "_next", small_groups
    )

    next_start = col("_next")[start_column]
    range_ok = (operator.le if allow_empty else operator.lt)(
        col(start_column), col(end_column)
    )
    gap_ok = col("_next").isNull() | GAP_RULES[gaps](col(end_column), next_start)
    flagged_df = with_next_df.withColumns(
        {
            "next_start": next_start,
            "range_ok": range_ok.eqNullSafe(True),
            "gap_ok": gap_ok.eqNullSafe(True),
        }
    )
    return flagged_df.filter(~(col("range_ok") & col("gap_ok"))).drop("_next")


def sequential_values(
    rows: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return values that differ from ``previous_value`` plus ``step``, measured in ``unit`` for dates and times."""
    value = col(column)
    previous = col("previous_value")
    if unit:
        is_sequential = value.cast("timestamp_ntz") == add_interval(
            previous, step, unit
        )
    else:
        is_sequential = value.eqNullSafe(try_add(previous, lit(step)))
    non_null_df = rows.select(*group_by, column).filter(value.isNotNull())
    lagged_df = with_previous_value(
        non_null_df, group_by, [column], value, "previous_value", small_groups
    )
    return lagged_df.filter(previous.isNotNull() & ~is_sequential)
