"""Extract and select cues: word and stem features that discriminate between classes of text.

A cue is a prefix of a word with a space appended, so ``"fool "`` is a whole word and ``"fool"`` a stem. Its feature
value is its density: occurrences per hundred words in a text of ``MIN_WORDS``. Longer texts are normalized only by the
square root of their length, so that a single informative passage isn't diluted by the rest.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.llm.batches import (
    SparseMatrix,
    offsets_to_segment_ids,
    normalize_texts,
    split_batches,
)

STEM_LENGTHS = range(3, 10)
# Lower bound on the text length used for normalization, so that no single word is strong evidence.
MIN_WORDS = 200
LENGTH_NORM_EXPONENT = 0.5
# Minimum net evidence in favour of one class, measured in texts, for a cue to be selected.
MIN_EVIDENCE_RATIO = 1.25


def split_words(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Tokenize each text into lower-cased runs of letters, and return them with its density per occurrence."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalize_texts(texts).cast(pa.string()))
    )
    lengths = np.maximum(np.diff(words.offsets.to_numpy()), MIN_WORDS, dtype=float)
    return words, 100 / MIN_WORDS * (MIN_WORDS / lengths) ** LENGTH_NORM_EXPONENT


def _extract_cues(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield every word's prefix for each stem length (null if the word is too short), then the longer whole words."""
    terminated = pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(terminated)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            None,
        )
    yield pc.if_else(pc.greater(lengths, STEM_LENGTHS[-1]), terminated, None)


def cue_densities(texts: pa.Array, cues: Sequence[str]) -> SparseMatrix:
    """Return a sparse text-by-cue matrix of densities. Its size scales with the word count, not the number of cues."""
    words, unit_density = split_words(texts)
    encoded = words.values.dictionary_encode()
    cue_array = pa.array(cues, pa.string())
    min_length = STEM_LENGTHS[0]
    is_candidate = pc.is_in(
        *[
            pc.utf8_slice_codeunits(terms, 0, min_length - 1)
            for terms in (encoded.dictionary, cue_array)
        ]
    )
    is_candidate = is_candidate.to_numpy(zero_copy_only=False)
    matches = [
        pc.index_in(prefixes, cue_array).fill_null(-1)
        for prefixes in _extract_cues(encoded.dictionary.filter(is_candidate))
    ]
    columns = np.full((len(is_candidate), len(matches)), -1)
    columns[is_candidate] = np.column_stack(matches)

    positions = np.flatnonzero((columns.max(axis=1) >= 0)[encoded.indices.to_numpy()])
    rows = offsets_to_segment_ids(words.offsets.to_numpy())[positions]
    columns = columns[encoded.indices.to_numpy()[positions]]
    cells, counts = np.unique(
        (rows[:, None] << 32 | columns)[columns >= 0], return_counts=True
    )
    return SparseMatrix(
        (len(texts), len(cues)),
        cells >> 32,
        cells & 0xFFFFFFFF,
        counts * unit_density[cells >> 32],
    )


def _compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=2 << 20):
        words, unit_density = split_words(batch["text"])
        encoded = words.values.dictionary_encode()
        word_text_ids = offsets_to_segment_ids(words.offsets.to_numpy())
        for cues in _extract_cues(encoded.dictionary):
            cues = cues.dictionary_encode(null_encoding="encode")
            codes, pairs = pd.factorize(
                word_text_ids << 32
                | cues.indices.to_numpy()[encoded.indices.to_numpy()]
            )
            text_ids = pairs >> 32
            evidence = (
                np.minimum(np.bincount(codes) * unit_density[text_ids], 1)
                * batch["sign"].to_numpy()[text_ids]
            )
            yield pa.record_batch(
                {
                    "cue": cues.dictionary,
                    "lead": np.bincount(pairs & 0xFFFFFFFF, evidence),
                }
            )


def select_discriminative_cues(examples: DataFrame) -> list[str]:
    """Return all cues that favour the examples with a positive ``sign``, strongest first.

    Each ``text`` contributes the cue's density, capped at 1 and multiplied by its sign, as evidence. The examples must
    be a bounded sample, since their vocabulary bounds the number of cues collected to the driver.
    """
    evidence = (
        examples.select("text", "sign")
        .mapInArrow(_compute_evidence, "cue string, lead double")
        .dropna()
    )
    scores = (
        evidence.groupBy("cue")
        .agg(F.round(F.sum("lead"), 6).alias("lead"))
        .where(col("lead") >= MIN_EVIDENCE_RATIO)
    )
    return (
        scores.toArrow()
        .sort_by([("lead", "descending"), ("cue", "ascending")])["cue"]
        .to_pylist()
    )
