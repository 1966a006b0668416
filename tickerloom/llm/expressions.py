"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)


def document_id() -> Column:
    """Cast ``doc_id`` to the 64-bit integer that tasks expect."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, so that Python can decode it."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inside a lambda, Spark would do so per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending, non-empty array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_array) + 0.5).cast("int"), lit(0)),
        lit(0),
        search_step,
    )
