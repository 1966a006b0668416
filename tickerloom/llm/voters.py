"""Weak-supervision labelling functions (LFs) for toxicity: predefined patterns and word lists induced from labels."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.cues import (
    MIN_EVIDENCE_RATIO,
    STEM_LENGTHS,
    cue_densities,
    split_words,
    select_discriminative_cues,
)
from tickerloom.llm.training import with_features

# Candidate match density thresholds for a labelling function, in order of preference.
CANDIDATE_THRESHOLDS = (0.5, 0.75, 0.25, 1.0, 0.1, 1.5)


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text toxic when the match density of ``pattern``, computed as for cues, reaches ``threshold``.

    The pattern uses RE2 syntax and runs on the text's lowercased words, each padded with its own space on both sides.
    """

    name: str
    pattern: str
    threshold: float = CANDIDATE_THRESHOLDS[0]


def make_phrase_function(name: str, *word_groups: str) -> LabellingFunction:
    """Build an LF that matches a phrase; each word group lists the space-separated alternatives for one position."""
    return LabellingFunction(
        name,
        "".join(
            f" (?:{'|'.join(alternatives.split())}) " for alternatives in word_groups
        ),
    )


# Common English abusive terms. Other languages and corpus-specific slang are learned from labelled texts.
INSULTS = "clowns? creeps? cretins? fools? idiots? imbeciles? jerks? losers? morons? scum scumbags? trash vermin"
DEROGATORY_ADJECTIVES = "brainless disgusting dumb filthy idiotic moronic pathetic stupid ugly useless vile worthless"
PROFANITY = r"arseholes? assholes? bastards? bitch\pL* bullshit dickheads? fuck\pL* shit shitty wankers?"

DEFAULT_LABELLING_FUNCTIONS = (
    make_phrase_function("insults", INSULTS),
    make_phrase_function("slights", DEROGATORY_ADJECTIVES),
    make_phrase_function("profanity", PROFANITY),
    make_phrase_function("name calling", "you", f"{INSULTS} {DEROGATORY_ADJECTIVES}"),
    make_phrase_function(
        "accusation", "you", "are re", f"{INSULTS} {DEROGATORY_ADJECTIVES}"
    ),
    make_phrase_function("dismissal", "shut piss sod", "up off"),
    make_phrase_function("threat", "beat hurt kill murder shoot stab", "you yourself"),
)


def compute_match_densities(
    texts: pa.Array, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a matrix of match densities with one row per text and one column per labelling function."""
    words, density_per_match = split_words(texts)
    padded_texts = pc.binary_join_element_wise("", pc.binary_join(words, "  "), "", " ")
    # Most texts match no pattern, so prefilter them with a single combined regex scan.
    has_match = pc.match_substring_regex(
        padded_texts, "|".join(lf.pattern for lf in lfs)
    )
    padded_texts = padded_texts.filter(has_match)
    row_mask = has_match.to_numpy(zero_copy_only=False)
    counts = np.zeros((len(texts), len(lfs)))
    for lf_index, lf in enumerate(lfs):
        counts[row_mask, lf_index] = pc.count_substring_regex(padded_texts, lf.pattern)
    return counts * density_per_match[:, None]


@dataclass(frozen=True)
class _Sample:
    """The features of a bounded sample in sparse COO format (``rows``, ``columns``, ``values``), with a sign per row."""

    signs: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def collected(cls, examples_df: DataFrame) -> "_Sample":
        table = examples_df.toArrow()
        indices, values = (
            pc.struct_field(table["features"], name) for name in ("indices", "values")
        )
        coo_arrays = [
            pc.list_parent_indices(indices),
            pc.list_flatten(indices),
            pc.list_flatten(values),
        ]
        return cls(*[column.to_numpy() for column in (table["sign"], *coo_arrays)])


def _greedy_set_cover(sample: _Sample, is_candidate: np.ndarray) -> Iterator[int]:
    """Greedily yield the index of the cue that best covers the uncovered toxic texts, penalizing clean-text matches."""
    evidence = np.minimum(sample.values, 1)
    signs = sample.signs[sample.rows]
    uncovered = np.ones(len(sample.signs))
    is_candidate = is_candidate.copy()
    while True:
        gains = np.bincount(
            sample.columns,
            signs * np.minimum(evidence, uncovered[sample.rows]),
            len(is_candidate),
        )
        best_index = np.argmax(gains.round(6) * is_candidate)
        if gains[best_index] < MIN_EVIDENCE_RATIO or not is_candidate[best_index]:
            return
        yield best_index
        is_candidate[best_index] = False
        is_covered = (sample.columns == best_index) & (signs > 0)
        uncovered[sample.rows[is_covered]] = np.maximum(
            uncovered[sample.rows[is_covered]] - evidence[is_covered], 0
        )


def induce_labelling_functions(labelled_df: DataFrame) -> list[LabellingFunction]:
    """Learn up to one LF per stem length and one for whole words from a bounded sample of ``text`` and ``sign``."""
    cues = select_discriminative_cues(labelled_df)
    if not cues:
        return []
    sample = _Sample.collected(
        with_features(labelled_df, lambda texts: cue_densities(texts, cues))
    )
    lengths = np.array([len(cue) for cue in cues])
    is_word = np.array([cue.endswith(" ") for cue in cues])
    lfs = []
    for length in (*STEM_LENGTHS, math.inf):
        if selected_cues := [
            cues[index]
            for index in _greedy_set_cover(
                sample, (lengths == length) | is_word & (lengths < length)
            )
        ]:
            name = (
                "learned words"
                if length == math.inf
                else f"learned stems of {length} letters"
            )
            lfs.append(LabellingFunction(name, f" (?:{'|'.join(selected_cues)})"))
    return lfs


def tune_thresholds(
    labelled_df: DataFrame, lfs: Sequence[LabellingFunction]
) -> list[LabellingFunction]:
    """Set each LF's threshold to the candidate with the lowest error on a bounded sample of ``text`` and ``sign``."""
    sample = _Sample.collected(
        with_features(labelled_df, lambda texts: compute_match_densities(texts, lfs))
    )
    signs = sample.signs[sample.rows]
    scores = [
        np.bincount(sample.columns, signs * (sample.values >= threshold), len(lfs))
        for threshold in CANDIDATE_THRESHOLDS
    ]
    best_indices = np.round(scores, 6).argmax(axis=0)
    return [
        replace(lf, threshold=CANDIDATE_THRESHOLDS[index])
        for lf, index in zip(lfs, best_indices)
    ]
