"""Allow or block pages by host and path, without joining the pages to the rules.

Each URL gets one lookup key per rule shape (number of host labels, path length): the matching host suffix followed by
the matching path prefix. One Bloom filter cascade, built over the keys of all URLs, tests whether a key is a rule, and
a second tests whether that rule blocks. The verdict is then a column expression, so hot hosts cause no data skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    translate,
    when,
    zip_with,
)

from tickerloom.llm.bloom_cascade import build_cascade
from tickerloom.llm.expressions import long_array

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, 2)


def _build_rule_keys(rules_df: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/|\z)")
        & verdict.isin(ALLOW, BLOCK)
    )
    if invalid_rules := rules_df.filter(~coalesce(is_valid, lit(False))).take(1):
        raise ValueError(
            f"A rule needs a host, a path that starts with / or none, and a verdict: {invalid_rules[0]}"
        )
    return rules_df.select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("characters"),
        (verdict == BLOCK).alias("blocks"),
    )


def _build_url_keys(rule_keys_df: DataFrame) -> Column:
    """Build the array of lookup keys from a row's ``host`` and ``path``, longest host suffix first."""
    shapes = sorted(
        rule_keys_df.select("labels", "characters").distinct().collect(), reverse=True
    )
    return zip_with(
        long_array([shape.labels for shape in shapes]),
        long_array([shape.characters for shape in shapes]),
        lambda num_labels, path_length: concat(
            call_function("substring_index", col("host"), lit("."), -num_labels),
            left("path", path_length),
        ),
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    error_rate: float | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages_df``.

    ``pages_df`` has ``page_id`` and ``url``; ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path; a null path matches every path. The longest
    matching rule wins, with ties going to the longer host, and a rule listed with both verdicts blocks. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path and matches no rule. URLs may be of any
    length. Duplicate rows and null IDs are processed normally, and empty input produces empty output. ``error_rate``
    trades the size of the Bloom filters against their number and never changes the result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    rule_keys_df = _build_rule_keys(rules_df)
    url_keys = _build_url_keys(rule_keys_df)
    urls_df = pages_df.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    rule_cascade = build_cascade(
        rule_keys_df, urls_df.select(explode(url_keys).alias("key")), error_rate
    )
    block_cascade = build_cascade(
        rule_keys_df.filter("blocks"), rule_keys_df, error_rate
    )

    longest_match = aggregate(
        F.filter(url_keys, rule_cascade.contains),
        lit(None).cast("string"),
        lambda acc, key: when(length(acc) >= length(key), acc).otherwise(key),
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_cascade.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return urls_df.withColumn("rule", longest_match).withColumn("verdict", verdict)
