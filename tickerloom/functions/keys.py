"""Helpers for surrogate keys, map lookups and column names."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, create_map, lit, md5

# Placeholder for nulls in a surrogate key. Previously stored keys depend on this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column, nulls_as_empty: bool = False) -> Column:
    """Return the MD5 of ``columns`` as dash-joined strings. By default, null and empty string hash differently."""
    null_placeholder = lit("" if nulls_as_empty else NULL_KEY_PLACEHOLDER)
    return md5(
        concat_ws(
            "-",
            *[coalesce(column.cast("string"), null_placeholder) for column in columns],
        )
    )


def map_literal(mapping: Mapping[object, object]) -> Column:
    """Convert a small dictionary to a map literal. Looking up a missing key returns null."""
    return create_map(*[lit(item) for pair in mapping.items() for item in pair])


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def safe_column_name(raw_name: str) -> str:
    """Sanitize a name to lowercase letters, digits and underscores so it needs no quoting."""
    tokens = [
        re.sub(r"\W", "", token, flags=re.ASCII)
        for token in re.split(r"[ -]+", raw_name.lower())
    ]
    name = "_".join(tokens)
    return f"_{name}" if name[:1].isdigit() else name
