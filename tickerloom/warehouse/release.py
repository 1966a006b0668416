"""Write-audit-publish for the marts: a new build is published only if it passes its column-level quality rules."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerloom.quality.checks import expression_is_true
from tickerloom.quality.suite import Check, run_checks
from tickerloom.runtime import run_concurrently
from tickerloom.sources.releases import Release
from tickerloom.warehouse.marts import (
    NEWS_MART,
    PRICES_MART,
    STOCKS_MART,
    WIDE_MART,
    build_candidate_marts,
)

FAILURES_FOLDER = "rule_failures"
MAX_FAILURE_RATE = 0.02

_RULE_RESULTS_SCHEMA = "mart string, column_name string, row_count bigint, failure_count bigint, passed boolean, published boolean"


class ColumnRule(NamedTuple):
    """A data quality rule: a row of ``mart`` fails if the SQL predicate ``<column> <condition>`` is false."""

    mart: str
    column: str
    condition: str


MART_RULES = (
    ColumnRule(STOCKS_MART, "charter_capital", "> 0"),
    ColumnRule(PRICES_MART, "close_price", "> 0"),
    ColumnRule(PRICES_MART, "high_price", ">= low_price"),
    ColumnRule(NEWS_MART, "published_at", "IS NOT NULL"),
    ColumnRule(WIDE_MART, "mapped_transaction_date", ">= news_date"),
    ColumnRule(WIDE_MART, "sentiment_label", "IN ('positive', 'neutral', 'negative')"),
)


def _build_checks(
    rules: Sequence[ColumnRule], candidates: dict[str, DataFrame]
) -> list[Check]:
    """Build one check per rule, named ``MART.COLUMN``. Further rules on a column get suffixes ``.2``, ``.3``, etc."""
    checks, rule_counts = [], Counter()
    for mart, column, condition in rules:
        if mart not in candidates:
            raise ValueError(
                f"There is no mart {mart}; choose from {', '.join(candidates)}."
            )
        rule_counts[mart, column] += 1
        name = f"{mart}.{column}" + (
            f".{rule_counts[mart, column]}" if rule_counts[mart, column] > 1 else ""
        )
        checks.append(
            Check(
                name, partial(expression_is_true, candidates[mart], condition, column)
            )
        )
    return checks


def release_marts(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    rules: Sequence[ColumnRule] = MART_RULES,
    allowed_share: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Write and validate candidate marts, then publish all four to ``target_path`` or none. Returns one row per rule.

    A rule passes if its failure rate is at most ``allowed_share``. A rule that cannot be evaluated fails for all rows.
    Failing rows overwrite the previous output under ``FAILURES_FOLDER`` and are not removed from published marts.
    """
    release = Release(spark, target_path)
    candidates = build_candidate_marts(spark, source_path, release)
    check_results = run_checks(
        spark, _build_checks(rules, candidates), f"{target_path}/{FAILURES_FOLDER}"
    ).collect()
    row_counts = dict(
        zip(
            candidates,
            run_concurrently(spark, [df.count for df in candidates.values()]),
        )
    )

    rule_results = []
    for (mart, column, _), (_, failure_count, _) in zip(rules, check_results):
        passed = (
            failure_count is not None
            and failure_count
            <= Fraction(allowed_share).limit_denominator(10**12) * row_counts[mart]
        )
        rule_results.append(
            (
                mart,
                column,
                row_counts[mart],
                row_counts[mart] if failure_count is None else failure_count,
                passed,
            )
        )
    if published := all(passed for *_, passed in rule_results):
        release.commit()
    return spark.createDataFrame(
        [(*result, published) for result in rule_results], _RULE_RESULTS_SCHEMA
    )
