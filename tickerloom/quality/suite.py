"""Run a suite of data quality checks as one job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import run_concurrently
from tickerloom.sources.versions import publish_table

logger = logging.getLogger(__name__)

# SQL aggregates that compute a check's failure count from its result rows.
FAILING_ROW_COUNT = "count(*)"
ROWCOUNT_DIFFERENCE = "sum(diff_count)"
ROWCOUNT_EXCESS = "sum(row_count_delta)"
ROW_COUNT_PLUS_IMBALANCE = "count(*) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))"


@dataclass(frozen=True)
class Check:
    """A named check. ``findings`` is called lazily when the suite runs, so errors are isolated to this check."""

    name: str
    findings: Callable[[], DataFrame]
    failures: str = FAILING_ROW_COUNT


def run_checks(
    spark: SparkSession, checks: Sequence[Check], output_dir: str
) -> DataFrame:
    """Write each check's results to the table ``output_dir/NAME`` and return one pass/fail row per check.

    A check that raises is logged and reported as failed with a null failure count. The other checks still run.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Each check needs a name of its own.")

    def run_check(check: Check) -> tuple[str, int | None, bool]:
        try:
            findings_df = publish_table(check.findings(), f"{output_dir}/{check.name}")
            failure_count = findings_df.selectExpr(check.failures).first()[0] or 0
        except Exception:
            logger.exception("The check %s could not be run.", check.name)
            return check.name, None, False
        return check.name, failure_count, failure_count == 0

    results = run_concurrently(spark, [partial(run_check, check) for check in checks])
    return spark.createDataFrame(
        results, "check_name string, failure_count bigint, passed boolean"
    )
