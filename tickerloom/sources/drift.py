"""Schema drift detection for the provider's feeds: added fields, missing fields and type changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    when,
)

from tickerloom.functions.json_values import value_kind
from tickerloom.functions.keys import map_literal
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import materialize
from tickerloom.sources.feeds import FEEDS

# Columns that ingestion adds to the provider's fields.
METADATA_COLUMNS = ("ticker", "ingested_at")

# The value kinds counted by each column of the field profile.
KINDS_BY_COUNT_COLUMN = {
    "null_count": ["null"],
    "boolean_count": ["flag"],
    "number_count": ["whole", "real"],
    "string_count": ["text"],
    "nested_count": ["nested"],
}

_BATCH_KEYS = ["run_at", "feed"]


def _deduplicate_entries(fields: Column) -> Column:
    """Return a JSON object's entries, keeping only the last occurrence of each key."""
    reversed_entries = reverse(map_entries(fields))
    deduplicated = F.filter(
        reversed_entries,
        lambda entry, i: array_position(reversed_entries["key"], entry["key"]) == i + 1,
    )
    return when(
        size(array_distinct(map_keys(fields))) < size(fields), deduplicated
    ).otherwise(reversed_entries)


def profile_fields(parsed_df: DataFrame) -> DataFrame:
    """Count values by type, per run and feed, for every field that is expected or occurs in a valid response.

    ``status`` is ``new`` for a field missing from the feed's schema, ``absent`` for a declared field that no record
    has, and otherwise ``known``. Records are pre-aggregated where they are parsed, so only counts are shuffled.
    """
    declared_fields = {
        field_name: [
            field for field in feed.schema.names if field not in METADATA_COLUMNS
        ]
        for field_name, feed in FEEDS.items()
    }
    expected_fields = map_literal(declared_fields)[col("feed")]
    field_name = col("field_name")
    # Append one null sentinel entry per record, so the same aggregation also yields the record count.
    entries_df = (
        parsed_df.filter(col("reason").isNull())
        .select(*_BATCH_KEYS, explode("objects").alias("object"))
        .select(
            *_BATCH_KEYS,
            explode(array_append(_deduplicate_entries(col("object")), None)).alias(
                "entry"
            )
        )
        .withColumn("kind", coalesce(value_kind(col("entry.value")), lit("null")))
    )
    kind_counts = [
        count_if(col("kind").isin(kinds)).alias(column)
        for column, kinds in KINDS_BY_COUNT_COLUMN.items()
    ]
    counts_df = entries_df.groupBy(
        *_BATCH_KEYS, col("entry.key").alias("field_name")
    ).agg(count("*").alias("seen"), *kind_counts)
    counts_df = materialize(counts_df, "field-counts")

    record_counts_df = counts_df.filter(field_name.isNull()).select(
        *_BATCH_KEYS, col("seen").alias("record_count")
    )
    expected_df = record_counts_df.select(
        *_BATCH_KEYS, explode(expected_fields).alias("field_name")
    )
    fields_df = (
        counts_df.filter(field_name.isNotNull())
        .join(expected_df, [*_BATCH_KEYS, "field_name"], "full")
        .fillna(0)
    )
    status = (
        when(~array_contains(expected_fields, field_name), "new")
        .when(col("seen") == 0, "absent")
        .otherwise("known")
    )
    missing_count = (col("record_count") - col("seen")).alias("missing_count")
    return join_null_safe(fields_df, record_counts_df, _BATCH_KEYS).select(
        *_BATCH_KEYS,
        field_name,
        status.alias("status"),
        "record_count",
        missing_count,
        *KINDS_BY_COUNT_COLUMN
    )
