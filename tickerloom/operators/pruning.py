"""Scan-time filters that prune a large table to the rows relevant to a batch or request.

Range predicates on a sorted column let Parquet skip files, row groups and pages using their statistics. A Bloom filter
then drops nearly all other irrelevant rows before the shuffle. Neither has false negatives, and both are bounded in
size: more keys only make them less selective. Follow them with an exact join or merge.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    left,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
)
from pyspark.sql.types import DateType, IntegralType, StringType

# Lookup values are summarized in at most MAX_CELLS buckets, which are merged into at most MAX_RANGES ranges.
MAX_CELLS = 50_000
MAX_RANGES = 32
# Bucket granularities from finest to coarsest: right shifts in bits for numbers, hex prefix lengths for strings.
BUCKET_BIT_SHIFTS = (0, 12, 30, 63)
PREFIX_LENGTHS = (64, 4, 0)

# The Bloom filter uses one 64-bit word per key within these limits (128 KB to 32 MB). Each key sets six bits of one
# word, for a false positive rate of about 1 in 20,000. At eight keys per word the rate is 1 in 25, and beyond
# MAX_KEYS_PER_WORD no filter is built.
MIN_WORDS, MAX_WORDS = 1 << 14, 1 << 22
BITS_PER_KEY = 6
MAX_KEYS_PER_WORD = 24

_MIN_DAY_SENTINEL = -(2**31)


class _ValueBucket(NamedTuple):
    """A range of adjacent values: integers, epoch days or hex-encoded strings. The null bucket has null bounds."""

    low: int | str | None
    high: int | str | None
    rows: int
    first_day: int


class _ColumnStats:
    """Bucketed statistics for one column. For types whose statistics Spark can't use, only the rows are counted."""

    def __init__(self, df: DataFrame, name: str, since: str | None = None):
        self._name = _quote_identifier(name)
        data_type = df.schema[name].dataType
        value = col(self._name)
        if isinstance(data_type, StringType):
            encoded, self._literal = F.hex(value), "CAST(X'{}' AS string)"
            bucket_keys = [left(encoded, lit(length)) for length in PREFIX_LENGTHS]
        elif isinstance(data_type, DateType | IntegralType):
            encoded, self._literal = (
                (unix_date(value), _date_sql("{}"))
                if data_type == DateType()
                else (value, "{}L")
            )
            bucket_keys = [
                shiftright(encoded.cast("long"), bits) for bits in BUCKET_BIT_SHIFTS
            ]
        else:
            encoded, self._literal, bucket_keys = lit(0), None, [lit(True)]

        first_day = (
            coalesce(unix_date(_quote_identifier(since)), lit(_MIN_DAY_SENTINEL))
            if since
            else lit(_MIN_DAY_SENTINEL)
        )
        aggregates = map(
            Column.alias,
            [F.min(encoded), F.max(encoded), F.count("*"), F.min(first_day)],
            _ValueBucket._fields,
        )
        summary = struct(*aggregates).alias("cell")
        bucket_dfs = (
            df.groupBy(bucket_key).agg(summary).select("cell.*").limit(MAX_CELLS + 1)
            for bucket_key in bucket_keys
        )
        bucket_table = next(
            table
            for table in (bucket_df.toArrow() for bucket_df in bucket_dfs)
            if len(table) <= MAX_CELLS
        )
        self.cells = list(map(_ValueBucket, *bucket_table.to_pydict().values()))

    def within(self, buckets: Sequence[_ValueBucket], max_ranges: int) -> str:
        """Build a SQL predicate covering ``buckets`` with at most ``max_ranges`` ranges, split at the widest gaps."""
        if self._literal is None:
            return "true"
        name = self._name
        non_null_buckets = sorted(
            bucket for bucket in buckets if bucket.low is not None
        )
        gaps = [
            _to_ordinal(upper.low) - _to_ordinal(lower.high)
            for lower, upper in pairwise(non_null_buckets)
        ]
        split_points = sorted(
            sorted(range(1, len(non_null_buckets)), key=lambda index: -gaps[index - 1])[
                : max_ranges - 1
            ]
        )
        predicates = [f"{name} IS NULL"] * (len(non_null_buckets) < len(buckets))
        for start, end in pairwise(
            [0, *split_points, len(non_null_buckets)] if non_null_buckets else []
        ):
            low, high = map(
                self._literal.format,
                (non_null_buckets[start].low, non_null_buckets[end - 1].high),
            )
            predicates.append(
                f"{name} = {low}"
                if low == high
                else f"{name} >= {low} AND {name} <= {high}"
            )
        return " OR ".join(predicates) or "false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _date_sql(epoch_day: int | str) -> str:
    return f"date_from_unix_date({epoch_day})"


def _to_ordinal(encoded: int | str) -> int:
    return int(encoded[:16].ljust(16, "0"), 16) if isinstance(encoded, str) else encoded


def build_range_filter(lookup_df: DataFrame, name: str) -> Column:
    """Build a range predicate on column ``name`` that matches all of its values in ``lookup_df``, including null."""
    stats = _ColumnStats(lookup_df, name)
    return expr(stats.within(stats.cells, MAX_RANGES))


def build_range_filter_since(lookup_df: DataFrame, name: str, date_col: str) -> Column:
    """Like ``build_range_filter``, but also use each value's ``date_col`` as an inclusive lower bound.

    Rows with a null date pass the bound, and a null date in ``lookup_df`` matches all dates. Values are grouped by
    lookback period, so one late correction doesn't widen the scan for all the others.
    """
    stats = _ColumnStats(lookup_df, name, since=date_col)
    buckets_by_lookback = defaultdict(list)
    median_first_day = median_low(
        [
            bucket.first_day
            for bucket in stats.cells
            if bucket.first_day != _MIN_DAY_SENTINEL
        ]
        or [0]
    )
    for bucket in stats.cells:
        buckets_by_lookback[
            (max(median_first_day - bucket.first_day, 0) // 32).bit_length()
        ].append(bucket)

    def build_predicate(buckets: list[_ValueBucket]) -> str:
        range_predicate = stats.within(
            buckets, max(MAX_RANGES // len(buckets_by_lookback), 1)
        )
        if (
            first_day := min(bucket.first_day for bucket in buckets)
        ) == _MIN_DAY_SENTINEL:
            return range_predicate
        return f"({_quote_identifier(date_col)} >= {_date_sql(first_day)} OR {_quote_identifier(date_col)} IS NULL) AND ({range_predicate})"

    return expr(
        " OR ".join(map(build_predicate, buckets_by_lookback.values())) or "false"
    )


def build_pruning_filter(
    lookup_df: DataFrame, keys: Sequence[str], sorted_by: str | None = None
) -> Column:
    """Build a null-safe predicate matching every row whose ``keys`` occur in ``lookup_df``, with few false positives.

    The key columns must have the same types in both tables. Both must also have the ``sorted_by`` column, which
    defaults to the first key and must be functionally dependent on the keys.
    """
    stats = _ColumnStats(lookup_df, sorted_by or keys[0])
    range_filter = expr(stats.within(stats.cells, MAX_RANGES))
    count = sum(bucket.rows for bucket in stats.cells)
    return range_filter & build_unsorted_pruning_filter(lookup_df, keys, count)


def build_unsorted_pruning_filter(
    lookup_df: DataFrame, keys: Sequence[str], count: int
) -> Column:
    """Like ``build_pruning_filter``, for a table with no useful sort order. ``lookup_df`` has about ``count`` rows."""
    if not 0 < count <= MAX_KEYS_PER_WORD * MAX_WORDS:
        return lit(True)
    return _build_bloom_filter(lookup_df, keys, min(max(count, MIN_WORDS), MAX_WORDS))


def _build_bloom_filter(
    lookup_df: DataFrame, keys: Sequence[str], num_words: int
) -> Column:
    """Build a Bloom filter predicate. The filter is a scalar subquery, so it is built in parallel and stays in the JVM."""
    hash_sql = f"xxhash64({', '.join(map(_quote_identifier, keys))})"
    word_index = expr(
        f"CAST(shiftrightunsigned({hash_sql}, {6 * BITS_PER_KEY}) % {num_words} AS int)"
    )
    bit_exprs = [
        f"shiftleft(1L, CAST(shiftright({hash_sql}, {6 * bit}) & 63 AS int))"
        for bit in range(BITS_PER_KEY)
    ]
    mask = expr(" | ".join(bit_exprs))
    word_masks_df = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("mask")
    )
    sorted_masks_df = word_masks_df.select(
        sort_array(collect_list(struct("word", "mask"))).alias("marked")
    )

    def pad_with_zero_words(entry: Column, index: Column) -> Column:
        num_zero_words = entry["word"] - coalesce(
            get("marked", index - 1)["word"] + 1, lit(0)
        )
        return concat(array_repeat(expr("0L"), num_zero_words), array(entry["mask"]))

    bit_array = sorted_masks_df.select(
        flatten(transform("marked", pad_with_zero_words))
    ).scalar()
    return get(bit_array, word_index).bitwiseAND(mask) == mask
