"""Tests for text preprocessing, handcrafted features, data augmentation and sampling for LLM labelling."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tickerloom.plans import labels as label_queries
from tickerloom.plans import text as text_queries
from tickerloom.plans.marts import analytics_wide
from tickerloom.sentiment import labelling
from tickerloom.sentiment.features import with_handcrafted_features
from tickerloom.sentiment.lexicon import (
    NUMBER_PATTERN,
    SERVING_LEXICON,
    SYNONYMS,
    TRAINING_LEXICON,
)
from tickerloom.sentiment.text import prepare_text


def assert_within_binomial_tolerance(observed, trials, probability):
    assert abs(observed - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def prepare_titles(spark, *titles):
    return prepare_text(
        create_df(
            spark, "title string, summary string", *[(title, None) for title in titles]
        )
    )


def test_prepare_text_strips_ticker_prefixes_and_masks_numbers(spark):
    cases = {
        "ABC: Lãi Lớn\nsau": "lãi lớn",
        "AB1: Lãi": "abNUM: lãi",
        "tăng 12,5 %": "tăng PCT",
        "5 nghìn tỷ": "MONEY tỷ",
        "1.234,5 tỷ": "NUM.MONEY",
        "3.5": "NUM.NUM",
        "9" * 100_000: "NUM",
        None: "",
    }
    assert (
        dict(collect_sorted_rows(prepare_titles(spark, *cases), "title", "title_clean"))
        == cases
    )


@pytest.mark.parametrize(
    ("lexicon", "negative"), [(TRAINING_LEXICON, 2), (SERVING_LEXICON, 1)]
)
def test_handcrafted_features_for_negative_headline(spark, lexicon, negative):
    features = with_handcrafted_features(
        prepare_titles(spark, "XYZ: Sản lượng giảm 9% khi giá bán lao dốc"), lexicon
    ).first()
    assert (
        features.pos_c,
        features.neg_c,
        features.strong_neg,
        features.title_content_len,
    ) == (0, negative, 1, 9)
    assert (
        features.is_ticker_title,
        features.has_pct,
        features.has_money,
        features.has_summary,
    ) == (1, 1, 0, 0)


def test_tfidf_plans_avoid_python_udfs_and_term_shuffle(spark, tiny_data):
    ngram_plan = get_physical_plan(text_queries.ngram_counts(spark, tiny_data))
    assert ngram_plan.index("Exchange") > ngram_plan.rindex("regexp_extract_all")
    assert "Python" not in get_physical_plan(
        text_queries.tfidf_weights(spark, tiny_data)
    )


def test_synonym_swap_replaces_only_words_with_synonyms(spark, data_dir):
    rows = text_queries.synonym_swap(spark, data_dir).collect()
    for row in rows:
        word_patterns = [
            "|".join(map(re.escape, [word, *SYNONYMS.get(word, [])]))
            for word in row.original.split()
        ]
        assert re.fullmatch(
            " ".join(f"(?:{pattern})" for pattern in word_patterns), row.variant
        )
        assert row.candidate_count == sum(
            word in SYNONYMS for word in row.original.split()
        )
        assert row.swapped_count == len(row.variant.split()) - len(row.original.split())
    assert_within_binomial_tolerance(
        sum(row.swapped_count for row in rows),
        sum(row.candidate_count for row in rows),
        0.3,
    )


def test_random_deletion_preserves_word_order_and_short_texts(spark, data_dir):
    rows = text_queries.random_deletion(spark, data_dir).collect()
    for row in rows:
        remaining_words = iter(row.original.split())
        assert all(word in remaining_words for word in row.variant.split())
        assert (row.word_count, row.kept_count) == (
            len(row.original.split()),
            len(row.variant.split()),
        )
        assert (
            row.variant == row.original if row.word_count <= 3 else row.kept_count >= 3
        )
    long_rows = [row for row in rows if row.word_count >= 10]
    assert_within_binomial_tolerance(
        sum(row.word_count - row.kept_count for row in long_rows),
        sum(row.word_count for row in long_rows),
        0.15,
    )


def test_number_perturb_scales_numbers_by_reported_factors(spark, data_dir):
    rows = text_queries.number_perturb(spark, data_dir).collect()
    for row in rows:
        numbers = [
            float(number.replace(",", "."))
            for number in re.findall(NUMBER_PATTERN, row.original)
        ]
        scaled = [
            f"{number * factor:.1f}".removesuffix(".0")
            for number, factor in zip(numbers, row.factors)
        ]
        assert row.variant == "".join(
            map(str.__add__, re.split(NUMBER_PATTERN, row.original), [*scaled, ""])
        )
        assert row.number_count == len(row.factors) == len(numbers)
    factors = [factor for row in rows for factor in row.factors]
    assert 0.85 <= min(factors) and max(factors) <= 1.15
    assert_within_binomial_tolerance(
        sum(factor > 1.075 for factor in factors), len(factors), 0.25
    )


def test_title_prefix_vary_samples_all_four_forms_uniformly(spark, data_dir):
    rows = text_queries.title_prefix_vary(spark, data_dir).collect()
    for row in rows:
        match = re.match(r"([A-Z]{2,5}):\s*(.*)", row.original or "")
        assert row.has_prefix == bool(match) == (row.form > 0)
        template = [None, r"\1: \2", r"[\1] \2", r"\2 (\1)", r"\2"][row.form]
        assert row.variant == (match.expand(template) if match else row.original)
    form_counts = Counter(row.form for row in rows if row.form)
    for form in range(1, 5):
        assert_within_binomial_tolerance(form_counts[form], form_counts.total(), 0.25)


def test_labelling_sample_is_independent_of_partitioning(spark, small_data):
    wide_df = analytics_wide(spark, small_data)
    sample = collect_sorted_rows(label_queries.labelling_sample(spark, small_data))
    assert sample == collect_sorted_rows(
        labelling.sample_for_labelling(wide_df.repartition(5, col("title")))
    )
    assert sorted(row[0] for row in sample) == list(range(1, 201))
    assert len({row[1:] for row in sample} & set(collect_sorted_rows(wide_df))) == 200
