"""Test error-correcting output codes and language identification on synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows
from tickerloom.llm import language
from tickerloom.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    ngram_features,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "ka lo vo bel dor ix".split(),
    "cc": "да не то ли мы ка".split(),
    "dd": "ou an eau ré mi bel".split(),
}


def make_multilingual_rows(seeds, num_words):
    return [
        (seed, random_text(num_words, seed, SYLLABLES[lang]), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, "kalo", None),
        (None, "kalo mi", "aa"),
    ]
    rows = make_multilingual_rows(range(40), 30) + edge_case_rows
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows, LABELLED_SCHEMA)),
        examples_per_language=25,
    )


@pytest.mark.parametrize("count", [4, 5, 6, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = build_codewords(count)
    min_distance = (
        (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)].min()
    )
    assert min_distance >= codewords.shape[1] / 4 and min_distance >= 4
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    decoded = LanguageModel(
        [], codewords, np.empty(0), np.ones(codewords.shape)
    ).decode(margins)
    assert list(decoded.argmax(axis=1)) == list(range(count))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert (
        LanguageModel([], codewords, np.empty(0), np.ones((2, 2)))
        .decode(margins)
        .argmax()
        == 1
    )
    assert (
        LanguageModel([], codewords, np.empty(0), np.array([[1.8, 0.2], [1, 1]]))
        .decode(margins)
        .argmax()
        == 0
    )


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = ["Ab", None, "é" * 40, "", "the end"]
    unbatched_features = np.vstack(
        [ngram_features(pa.array([text], pa.string())) for text in texts]
    )
    monkeypatch.setattr(language, "CHUNK_BYTES", 7)
    assert np.array_equal(ngram_features(pa.array(texts)), unbatched_features)
    assert np.allclose(np.linalg.norm(unbatched_features, axis=1), 1)


def test_identifies_held_out_texts(spark, model):
    rows = [
        (doc_id, *row[1:])
        for doc_id, row in enumerate(make_multilingual_rows(range(100, 150), 12))
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert model.languages == list(SYLLABLES)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "ambiguous"),
        [(row[0], row[2], False) for row in rows],
    )


def test_predictions_match_reference_decoding(spark, model):
    rows = [
        (seed, random_text(3, seed, sum(SYLLABLES.values(), []))) for seed in range(100)
    ]
    expected = []
    for doc_id, text in rows:
        margins = (ngram_features(pa.array([text])) @ model.coefficients)[0].tolist()
        likelihoods = [
            math.prod(
                (1 + math.exp(-bit * margin)) ** -weight
                for bit, weight, margin in zip(codeword, weights, margins)
            )
            for codeword, weights in zip(model.code, model.bit_weights)
        ]
        second_prob, top_prob = (
            likelihood / sum(likelihoods) for likelihood in sorted(likelihoods)[-2:]
        )
        expected.append(
            (
                doc_id,
                model.languages[np.argmax(likelihoods)],
                pytest.approx(top_prob, abs=1e-5),
                top_prob - second_prob < 0.5,
            )
        )
    assert (
        sorted(
            collect_sorted_rows(
                identify_languages(create_documents_df(spark, rows), model)
            )
        )
        == expected
    )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = LanguageModel(
        model.languages, model.code, 0 * model.coefficients, np.ones(model.code.shape)
    )
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(1, "kalo")]), uniform_model),
        [(1, "aa", 0.25, True)],
    )


def test_handles_edge_cases_mixed_languages_and_long_texts_without_truncation(
    spark, model
):
    aa_text, dd_text = (random_text(3000, 1, SYLLABLES[lang]) for lang in ("aa", "dd"))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (3, "12 + 3!"),
        (None, aa_text),
        (4, aa_text + f" {dd_text}" * 80),
    ]
    rows += [
        (100 + step, f"{aa_text} {dd_text[: step * 400]} {dd_text[: step * 400]}")
        for step in range(50)
    ]
    actual = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        )
    )
    by_id = {row[0]: row[1:] for row in actual}
    assert len(actual) == len(rows) and by_id[1] == by_id[2] == by_id[3] == (
        "und",
        0.0,
        True,
    )
    assert (by_id[None][0], by_id[4][0]) == ("aa", "dd")
    assert any(by_id[100 + step][2] for step in range(50)) and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([(1, "kalo", "aa")], ("aa", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(create_documents_df(spark, rows, LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(7, "any text")]), model),
        [(7, *expected)],
    )
