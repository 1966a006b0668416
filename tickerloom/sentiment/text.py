"""Text preprocessing for the sentiment model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from tickerloom.functions.text import is_missing, unicode_regex
from tickerloom.sentiment.lexicon import MONEY_UNITS, TICKER_PATTERN

# Matches a title with a ticker prefix. Captures the ticker and the first line of the remaining text.
PREFIXED_TITLE_PATTERN = unicode_regex(rf"^({TICKER_PATTERN}):\s*(.*)")

PREPARED_COLUMNS = (
    "title_raw_lower",
    "title_content",
    "title_clean",
    "summary_clean",
    "summary_norm",
    "full_raw",
    "full_norm",
)

# The lexicon's ``NUMBER_PATTERN``, anchored to the first digit and with backtracking disabled. Otherwise a failed
# match on a long run of digits would take cubic time.
_FULL_NUMBER_PATTERN = r"\d(?<!\d\d)(?>\d*[.,]?\d*)"


def mask_numbers(text: Column, money_units: Sequence[str] = MONEY_UNITS) -> Column:
    """Replace percentages with ``PCT``, monetary amounts with ``MONEY`` and other digits with ``NUM``."""
    patterns = {
        "PCT": rf"{_FULL_NUMBER_PATTERN}\s*%",
        "MONEY": rf"{_FULL_NUMBER_PATTERN}\s*({'|'.join(money_units)})",
        "NUM": r"\d+",
    }
    for placeholder, pattern in patterns.items():
        text = regexp_replace(text, unicode_regex(pattern), placeholder)
    return text


def with_plain_text(articles_df: DataFrame) -> DataFrame:
    """Add lowercase, non-null ``title_raw_lower``, ``title_content`` (no ticker prefix) and ``summary_clean``."""
    title = coalesce("title", lit(""))
    summary = col("summary")
    content = when(
        title.rlike(PREFIXED_TITLE_PATTERN),
        regexp_extract(title, PREFIXED_TITLE_PATTERN, 2),
    ).otherwise(title)
    return articles_df.withColumns(
        {
            "title_raw_lower": lower(title),
            "title_content": lower(content),
            "summary_clean": when(is_missing(summary), "").otherwise(lower(summary)),
        }
    )


def with_masked_text(plain_df: DataFrame) -> DataFrame:
    """Add the title and summary with numbers masked, plus their unmasked and masked concatenations."""
    masked_df = plain_df.withColumns(
        {
            "title_clean": mask_numbers(col("title_content")),
            "summary_norm": mask_numbers(col("summary_clean")),
            "full_raw": concat_ws(" ", "title_content", "summary_clean"),
        }
    )
    return masked_df.withColumn(
        "full_norm", concat_ws(" ", "title_clean", "summary_norm")
    )


def prepare_text(articles_df: DataFrame) -> DataFrame:
    """Add all ``PREPARED_COLUMNS`` to a DataFrame with ``title`` and ``summary`` columns."""
    return with_masked_text(with_plain_text(articles_df))
