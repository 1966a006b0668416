"""Sentiment labels, and scores in their stored form ``positive=7.25%; neutral=80.50%; negative=12.25%``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, lower, regexp_extract, when

from tickerloom.functions.keys import map_literal
from tickerloom.functions.numbers import two_decimals

CLASSES = ("negative", "neutral", "positive")

# Defaults for unscored articles, and the dashboard display name of each class.
DEFAULT_LABEL = "neutral"
DEFAULT_SCORE = "positive=0.0%; neutral=100.0%; negative=0.0%"
DEFAULT_PERCENTAGES = {"positive": 0.0, "neutral": 100.0, "negative": 0.0}
DISPLAY_NAMES = {"positive": "Tích cực", "neutral": "Trung lập", "negative": "Tiêu cực"}


def normalize_label(label: Column) -> Column:
    """Normalize a stored label to one of the three classes, defaulting to neutral for unknown values."""
    lowercase_label = lower(label)
    return when(lowercase_label.isin(*CLASSES), lowercase_label).otherwise(
        DEFAULT_LABEL
    )


def display_label(label: Column) -> Column:
    """Return the Vietnamese display name for a stored label."""
    return map_literal(DISPLAY_NAMES)[normalize_label(label)]


def format_score(probabilities: Mapping[str, Column]) -> Column:
    """Format class probabilities as a score string. Missing classes default to 0."""
    fields = [
        concat(
            lit(f"{name}="),
            two_decimals(probabilities.get(name, lit(0.0)) * 100),
            lit("%"),
        )
        for name in DEFAULT_PERCENTAGES
    ]
    return concat_ws("; ", *fields)


def parse_score_percentages(score: Column) -> list[Column]:
    """Parse a score string into ``positive_pct``, ``neutral_pct`` and ``negative_pct``.

    A missing field falls back to its own default. If any number is malformed, all three fields use their defaults.
    """
    matches = {
        name: regexp_extract(score, rf"{name}=([0-9.]+)%", 1)
        for name in DEFAULT_PERCENTAGES
    }
    percentages = {
        name: when(text == "", DEFAULT_PERCENTAGES[name]).otherwise(
            text.try_cast("double")
        )
        for name, text in matches.items()
    }
    is_valid = sum(percentages.values()).isNotNull()
    return [
        when(is_valid, percentage)
        .otherwise(DEFAULT_PERCENTAGES[name])
        .alias(f"{name}_pct")
        for name, percentage in percentages.items()
    ]
