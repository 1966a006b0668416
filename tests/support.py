"""Test helpers for building small DataFrames and comparing results, including nulls and duplicate rows."""

import json
import math
import tempfile
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def create_df(spark, schema, *rows):
    """Create a DataFrame from tuples or dicts. Dicts may omit columns; ``schema`` is a DDL string or a table name."""
    spark_schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _row_sort_key(row):
    non_float_keys = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return non_float_keys, [
        (value is None, round(value or 0, 6))
        for value in row
        if isinstance(value, float | None)
    ]


def collect_sorted_rows(table, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_row_sort_key,
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = actual if isinstance(actual, list) else collect_sorted_rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that ``result_df`` has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"got {actual.schema}, expected {expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Yield task metrics from the event log; ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` are set on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    metrics.rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    metrics.bytes_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
