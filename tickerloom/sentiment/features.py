"""The 18 handcrafted article features."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, lower, when

from tickerloom.functions.text import unicode_regex, word_count
from tickerloom.sentiment.lexicon import TICKER_PATTERN, TRAINING_LEXICON, Lexicon

HANDCRAFTED_FEATURES = (
    "pos_c",
    "neg_c",
    "neu_c",
    "pos_r",
    "neg_r",
    "neu_r",
    "net_sentiment",
    "sentiment_confidence",
    "strong_pos",
    "strong_neg",
    "strong_net",
    "is_ticker_title",
    "has_summary",
    "has_pct",
    "has_money",
    "title_content_len",
    "summary_len",
    "volatility_high",
)

# Avoids division by zero in the keyword ratios when an article has no keywords.
SMOOTHING = 1e-9

# Volatility level assumed when an article's trading day is not yet known.
DEFAULT_VOLATILITY = "Low"


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _matches_pattern(text: Column, pattern: str) -> Column:
    is_literal = pattern.replace(" ", "").isalpha()
    return text.contains(pattern) if is_literal else text.rlike(unicode_regex(pattern))


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def with_handcrafted_features(
    prepared_df: DataFrame, lexicon: Lexicon = TRAINING_LEXICON
) -> DataFrame:
    """Add the ``HANDCRAFTED_FEATURES`` columns to preprocessed articles. ``volatility_level`` is optional.

    Each keyword counts at most once and matches as a substring, even inside a longer word or another keyword.
    """
    title = col("title")
    plain_text = col("full_raw")
    masked_text = col("full_norm")
    volatility = (
        col("volatility_level")
        if "volatility_level" in prepared_df.columns
        else lit(DEFAULT_VOLATILITY)
    )
    base_features_df = prepared_df.withColumns(
        {
            "pos_c": _count_true(map(plain_text.contains, lexicon.positive)),
            "neg_c": _count_true(map(plain_text.contains, lexicon.negative)),
            "neu_c": _count_true(map(plain_text.contains, lexicon.neutral)),
            "strong_pos": _count_true(
                _matches_pattern(masked_text, pattern)
                for pattern in lexicon.strong_positive
            ),
            "strong_neg": _count_true(
                _matches_pattern(masked_text, pattern)
                for pattern in lexicon.strong_negative
            ),
            "is_ticker_title": _to_indicator(
                title.rlike(unicode_regex(rf"^{TICKER_PATTERN}:\s"))
            ),
            "has_summary": _to_indicator(col("summary_clean") != ""),
            "has_pct": _to_indicator(title.contains("%") | masked_text.contains("PCT")),
            "has_money": _to_indicator(
                _count_true(map(masked_text.contains, lexicon.money)) > 0
            ),
            "title_content_len": word_count(col("title_content")),
            "summary_len": word_count(col("summary_clean")),
            "volatility_high": _to_indicator(lower(volatility) == "high"),
        }
    )
    positive = col("pos_c")
    negative = col("neg_c")
    neutral = col("neu_c")
    total = positive + negative + neutral + SMOOTHING
    return base_features_df.withColumns(
        {
            "pos_r": positive / total,
            "neg_r": negative / total,
            "neu_r": neutral / total,
            "net_sentiment": (positive - negative) / total,
            "sentiment_confidence": (positive + negative) / total,
            "strong_net": col("strong_pos") - col("strong_neg"),
        }
    )


def assemble_handcrafted_vector() -> Column:
    """Assemble the handcrafted feature columns into an array of doubles."""
    return array(*HANDCRAFTED_FEATURES).cast("array<double>")
