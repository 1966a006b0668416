"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword. For each bit, a logistic classifier on byte n-grams separates the languages
with that bit set from the rest. The predicted language is the one whose codeword minimizes the loss on the classifier
margins, with each bit weighted by its accuracy for that language (Escalera et al., 2008). Codewords differ in about
half their bits, so decoding tolerates a few misclassified bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit

from tickerloom.functions.draws import DEFAULT_SEED
from tickerloom.llm.batches import uint64_windows, normalize_texts, text_bytes
from tickerloom.llm.expressions import document_id, valid_utf8
from tickerloom.llm.training import (
    iter_feature_batches,
    fit_logistic,
    stratified_sample,
    with_features,
)
from tickerloom.runtime import Workspace

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
EXAMPLES_PER_TASK = 2000
NGRAM_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 14
CHUNK_BYTES = 1 << 20
# Multiplier for 32-bit Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized row per text: the square roots of its hashed n-grams' relative frequencies."""
    data, offsets = text_bytes(
        pc.binary_join_element_wise(
            "", normalize_texts(texts).cast(pa.string()), "", " "
        )
    )
    byte_windows = uint64_windows(data)
    counts = np.zeros((len(texts) << FEATURE_BITS) + 1, np.float32)
    for chunk_start in range(0, len(data), CHUNK_BYTES):
        ngrams = byte_windows[chunk_start : chunk_start + CHUNK_BYTES].astype(np.uint32)
        row_offsets = np.repeat(
            np.arange(len(texts)) << FEATURE_BITS,
            np.diff(np.clip(offsets - chunk_start, 0, len(ngrams))),
        )
        bins_by_length = np.empty((len(NGRAM_LENGTHS), len(ngrams)), np.int64)
        for bins, length in zip(bins_by_length, NGRAM_LENGTHS):
            np.add(
                row_offsets,
                (ngrams & 256**length - 1) * FIBONACCI_HASH_MULTIPLIER
                >> 32 - FEATURE_BITS,
                out=bins,
            )
            # N-grams that cross into the next text go to an extra last bin, which is discarded.
            boundary_positions = (
                offsets[1:, None] - np.arange(1, length)
            ).ravel() - chunk_start
            bins[
                boundary_positions[
                    (boundary_positions >= 0) & (boundary_positions < len(ngrams))
                ]
            ] = (len(counts) - 1)
        counts += np.bincount(bins_by_length.ravel(), minlength=len(counts))
    counts = counts[:-1].reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def build_codewords(count: int) -> np.ndarray:
    """Return a code matrix with one row of -1 and 1 per class.

    Uses an exhaustive code for up to five classes, otherwise the random code with the largest minimum Hamming distance.
    """
    if count <= 5:
        splits = np.arange(1, 1 << max(count - 1, 0))
        return (splits >> np.arange(count)[:, None] & 1) * 2 - 1
    balanced_columns = np.tile(
        np.arange(count)[:, None] % 2 * 2 - 1, math.ceil(10 * math.log2(count))
    )
    rng = np.random.default_rng(DEFAULT_SEED)
    candidate_codes = (rng.permuted(balanced_columns, axis=0) for _ in range(100))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(count, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    ``code`` and ``bit_weights`` have one row per language and, like ``coefficients``, one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    coefficients: np.ndarray
    bit_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of margins to language probabilities using a softmax over the negated weighted codeword losses."""
        is_set = self.code > 0
        losses = np.logaddexp(0, -margins) @ (self.bit_weights * is_set).T
        losses += np.logaddexp(0, margins) @ (self.bit_weights * ~is_set).T
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _bit_accuracies(
    sample: DataFrame, code: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    def evaluate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_feature_batches(batches):
            language_ids = batch["language"].to_numpy()
            is_correct = (
                ngram_features(batch["text"]) @ coefficients * code[language_ids] > 0
            )
            flat_indices = np.arange(code.size).reshape(code.shape)[language_ids]
            yield pa.record_batch(
                {"cell": flat_indices.ravel(), "right": is_correct.ravel()}
            )

    smoothed_accuracy = (count_if("right") + 1) / (F.count("*") + 2)
    accuracies = dict(
        sample.mapInArrow(evaluate_bits, "cell long, right boolean")
        .groupBy("cell")
        .agg(smoothed_accuracy)
        .collect()
    )
    return np.array(
        [accuracies.get(flat_index, 0.5) for flat_index in range(code.size)]
    ).reshape(code.shape)


def fit_language_model(
    documents: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Train on a stratified random sample of about ``examples_per_language`` full texts per ``lang``.

    Rows with a null ``lang`` or no letters in their text are ignored. If there is only one language, the model always
    predicts it; if there are none, it predicts ``und``.
    """
    labelled = documents.select(
        "doc_id", col("lang").cast("string"), valid_utf8()
    ).dropna(subset="lang")
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    sample, languages = stratified_sample(labelled, col("lang"), examples_per_language)
    if len(languages) < 2:
        empty_code = np.zeros((1, 0))
        return LanguageModel(
            languages or [UNDETERMINED],
            empty_code,
            np.zeros((1 << FEATURE_BITS, 0)),
            empty_code,
        )

    spark = documents.sparkSession
    code = build_codewords(len(languages))
    indexed_sample = sample.select(
        (array_position(lit(languages), col("lang")) - 1).alias("language"), "text"
    )
    with Workspace(spark) as workspace:
        sample = workspace.materialize(indexed_sample.distinct(), "language-sample")
        examples = workspace.materialize(
            with_features(sample, ngram_features), "language-examples"
        )
        examples = examples.coalesce(examples.count() // EXAMPLES_PER_TASK + 1)
        bit_labels = [
            col("language").isin(np.flatnonzero(column > 0).tolist())
            for column in code.T
        ]
        params = {"regParam": 0.1, "maxIter": 30, "tol": 1e-4, "fitIntercept": False}
        coefficients = np.column_stack(
            [fit_logistic(examples, label, **params)[0] for label in bit_labels]
        ).astype(np.float32)
        accuracies = _bit_accuracies(sample, code, coefficients)
    return LanguageModel(
        languages,
        code,
        coefficients,
        accuracies / accuracies.mean(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every row, based only on its full text.

    ``score`` is the predicted language's probability. A text is ``ambiguous`` unless that exceeds the second highest
    by at least ``min_margin``. Ties go to the first language in the model. Text that is null or has no letters is
    labelled ``und`` and ambiguous, with a score of 0. Duplicate rows and null IDs are processed like any other row,
    and empty input returns no rows.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_feature_batches(batches):
            has_letter = pc.match_substring_regex(
                batch["text"].fill_null(""), r"\pL"
            ).to_numpy(zero_copy_only=False)
            is_classifiable = has_letter & (model.languages != [UNDETERMINED])
            probabilities = (
                model.decode(ngram_features(batch["text"]) @ model.coefficients)
                * is_classifiable[:, None]
            )
            second_score, top_score = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
                :, -2:
            ].T
            predictions = labels.take(
                np.where(
                    is_classifiable, probabilities.argmax(axis=1), len(model.languages)
                )
            )
            columns = [
                batch["doc_id"],
                predictions,
                top_score,
                ~is_classifiable | (top_score - second_score < min_margin),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    texts = documents.select(document_id(), valid_utf8())
    return texts.mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, ambiguous boolean",
    )
