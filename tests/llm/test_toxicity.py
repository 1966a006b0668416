"""Tests for the labeling functions, label model and toxicity classifier. All abusive text here is synthetic."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tickerloom.llm.cues import cue_densities, select_discriminative_cues
from tickerloom.llm.label_model import fit_label_model
from tickerloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tickerloom.llm.voters import make_phrase_function, compute_match_densities

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_SLURS = ["zorgha", "zorghim", "zorghul", "zorghette"]


def make_corpus(doc_ids, *toxic_word_lists):
    """Yield (doc_id, text) rows, inserting two words from each of ``toxic_word_lists`` into every fifth document."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = random_words(120, doc_id)
        for toxic_words in toxic_word_lists * 2 * (doc_id % 5 == 0):
            words.insert(rng.randrange(120), rng.choice(toxic_words))
        yield doc_id, " ".join(words)


def assert_flags_every_fifth_document(spark, model, rows):
    predictions_df = score_toxicity(create_documents_df(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(
        predictions_df, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_corpus(range(600), SYNTHETIC_SLURS),
        (1000, None),
        (1001, ""),
        (1001, ""),
        (None, "zorgha"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    return fit_toxicity_model(
        documents_df,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, *labels)),
        examples_per_class=100,
    )


def test_match_and_cue_densities_are_normalized_by_text_length():
    texts = pa.array(
        ["You FOOL, fool… foolish!", None, "ok " * 799 + "fool", "tomfool"]
    )
    labeling_functions = [
        make_phrase_function("word", "fool"),
        make_phrase_function("address", "you", "fool idiot"),
    ]
    assert compute_match_densities(texts, labeling_functions).tolist() == [
        [1, 0.5],
        [0, 0],
        [0.25, 0],
        [0, 0],
    ]
    expected = [[1, 1.5, 0], [0, 0, 0], [0.25, 0.25, 199.75], [0, 0, 0]]
    densities = cue_densities(texts, ["fool ", "foo", "ok "])
    assert (
        np.column_stack([densities @ one_hot for one_hot in np.eye(3)]).tolist()
        == expected
    )


def test_cue_density_matrix_is_sparse():
    cues = [
        "".join(letters) + " "
        for letters in itertools.product("bcdfghjklmnpqrs", repeat=4)
    ]
    densities = cue_densities(pa.array(["ssss bbbb ssss", None, "no cue"] * 1000), cues)
    assert densities.shape == (3000, len(cues))
    assert densities.rows.tolist() == [
        row for row in range(0, 3000, 3) for _ in range(2)
    ]
    assert densities.columns.tolist() == [0, len(cues) - 1] * 1000
    assert densities.values.tolist() == [0.5, 1] * 1000


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    accuracies = np.array([[0.95, 0.9, 0.98, 0.93, 0.85], [0.8, 0.7, 0.6, 0.85, 0.6]])
    votes = (
        rng.random((len(true_labels), 5)) < accuracies[true_labels.astype(int)]
    ) == true_labels[:, None]
    correlated_votes = votes[:, [4, 4]] ^ (rng.random((len(true_labels), 2)) < 0.02)
    patterns, counts = np.unique(
        np.hstack([votes, correlated_votes]).astype(int), axis=0, return_counts=True
    )

    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.priors[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies[:, :5] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_learns_slang_from_few_labels_and_generalizes_to_unseen_variants(spark, model):
    assert any("zorg" in lf.pattern for lf in model.voters)
    assert_flags_every_fifth_document(
        spark,
        model,
        list(make_corpus(range(2000, 2200), ["zorghling", "Zorgho!"], SYNTHETIC_SLURS)),
    )


def test_match_densities_and_scores_match_reference_implementation(spark, model):
    rows = [
        *make_corpus(range(50), SYNTHETIC_SLURS, ["You idiot!"]),
        (50, "Zorgha " * 900 + random_text(900, 1)),
        (51, ""),
    ]
    expected_densities, expected_scores = [], []
    for doc_id, text in rows:
        words = [f"{word} " for word in re.findall("[a-z]+", text.lower())]
        scale, padded_text = 100 / math.sqrt(200 * max(len(words), 200)), "".join(
            f" {word}" for word in words
        )
        expected_densities.append(
            [
                scale * len(re.findall(lf.pattern.replace(r"\pL", r"\w"), padded_text))
                for lf in model.voters
            ]
        )
        features = [
            min(scale * sum(word.startswith(cue) for word in words), 3)
            for cue in model.cues
        ]
        expected_scores.append(
            (
                doc_id,
                1
                / (
                    1
                    + math.exp(-np.dot(features, model.coefficients) - model.intercept)
                ),
            )
        )
    assert compute_match_densities(
        pa.array([text for _, text in rows]), model.voters
    ) == pytest.approx(np.array(expected_densities))
    assert_rows_equal(
        score_toxicity(create_documents_df(spark, rows), model).drop("predicted"),
        expected_scores,
    )


def test_selects_all_discriminative_cues_from_large_vocabulary(spark):
    words = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnpqrs", repeat=3)
    ]
    examples = [
        (" ".join(words[start : start + 100]), 1.0)
        for start in range(0, len(words), 100)
    ] * 3
    cues = select_discriminative_cues(
        create_df(spark, "text string, sign double", *examples)
    )
    assert len(words) > 3_000 and {f"{word} " for word in words} <= set(cues)


def test_classifier_generalizes_beyond_seed_word_lists_without_labels(spark):
    toxic_words = ["idiot", "moron", "stupid", "worthless", "zorgha"]
    model = fit_toxicity_model(
        create_documents_df(spark, make_corpus(range(400), *[toxic_words] * 3))
    )
    assert not any("zorg" in lf.pattern for lf in model.voters)
    assert_flags_every_fifth_document(
        spark, model, list(make_corpus(range(2000, 2100), *[toxic_words] * 3))
    )
    assert_flags_every_fifth_document(
        spark, model, list(make_corpus(range(2000, 2100), *[["zorgha"]] * 3))
    )


def test_scores_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    long_text = random_text(100_000, 1)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (None, "kalo"),
        (4, long_text),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*non_toxic_rows, (5, long_text + " zorgha" * 100)])
    )
    assert (
        score_toxicity(documents_df, model).filter("score BETWEEN 0 AND 1").count() == 7
    )
    filtered_df = drop_toxic(documents_df, model)
    assert_rows_equal(filtered_df.select("doc_id", "text"), non_toxic_rows)
    assert_conflicting_columns_preserved(filtered_df)
    assert score_toxicity(documents_df.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a friendly text")]])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, rows):
    model = fit_toxicity_model(
        create_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, (2, 0))
    )
    assert_rows_equal(
        score_toxicity(create_documents_df(spark, [(1, "any text")]), model),
        [(1, 0.0, 0)],
    )
