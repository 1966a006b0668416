"""Test token alignment against the tokenizer libraries and a brute-force enumeration of links."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql
from tickerloom.llm import queries
from tickerloom.llm.alignment import align_documents
from tickerloom.llm.batches import lengths_to_offsets
from tickerloom.llm.galloping import galloping_search, intersect_sorted
from tickerloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary

# Synthetic texts. SentencePiece treats U+2581 as a space, so it can't round-trip the text that contains it.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "a▁b",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "  two  spaces \n\n\tand\r\n\0 more  ",
]
TEXTS += [
    "Giá cổ phiếu tăng 5%",
    "漢字😀ﬁ Ａ",
    "it's 1234567",
    "=" * 300,
    random_text(9_000, 1),
    "same",
    "same",
]


@pytest.fixture(scope="module")
def paths():
    return [
        queries.vocabulary_path(name) for name in queries.ALIGNMENT_VOCABULARY_FILES
    ]


@pytest.fixture(scope="module")
def vocabularies(paths):
    return ByteLevelVocabulary(paths[0]), SentencePieceVocabulary(paths[1])


@pytest.fixture(scope="module")
def spans_of(paths):
    """Return a function that computes a text's (token id, start byte, end byte) spans for both tokenizers."""
    hf_tokenizer = tokenizers.Tokenizer.from_file(paths[0])
    sp_tokenizer = sentencepiece.SentencePieceProcessor(paths[1])
    hf_tokenizer.encode_special_tokens = True

    def build_spans(ids, lengths):
        return [
            (token_id, end - size, end)
            for token_id, size, end in zip(ids, lengths, itertools.accumulate(lengths))
        ]

    def piece_length(token_id):
        return (
            1
            if sp_tokenizer.is_byte(token_id)
            else len(sp_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def get_spans(text):
        if not text or "▁" in text:
            return [], []
        a = hf_tokenizer.encode(" " + text, add_special_tokens=False)
        b = sp_tokenizer.encode(text)
        return build_spans(a.ids, list(map(len, a.tokens))), build_spans(
            b, list(map(piece_length, b))
        )

    return get_spans


@pytest.fixture(scope="module")
def odd_corpus(spark, vocabularies):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "a")]
    return rows, align_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), *vocabularies
    )


def reference_groups(spans):
    boundaries = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = [([], []) for _ in boundaries]
    for side, tokens in enumerate(spans):
        group_index = 0
        for token_id, _, end in tokens:
            groups[group_index][side].append(token_id)
            group_index += end == boundaries[group_index]
    return groups


def reference_results(rows, get_spans):
    """Return each document's expected link totals, followed by its serialized alignment groups."""
    doc_groups = [reference_groups(get_spans(text)) for _, text in rows]
    doc_links = [
        [pair for group in groups for pair in itertools.product(*group)]
        for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]


def test_intersect_sorted_matches_binary_search_with_either_side_shorter():
    rng, sides = random.Random(1), ([], [])
    for start in range(0, 200_000, 2_000):
        is_empty = rng.random() < 0.1
        for lists in sides:
            inner = sorted(
                rng.sample(
                    range(start + 1, start + 2_000),
                    rng.choice([0, 1, 63, 64, 200, 1_500]),
                )
            )
            lists.append([] if is_empty else [*inner, start + 2_000])
    left, right = (
        np.array([value for values in lists for value in values]) for lists in sides
    )
    left_offsets, right_offsets = (
        lengths_to_offsets(list(map(len, lists))) for lists in sides
    )
    ranks, is_common = intersect_sorted(left, left_offsets, right, right_offsets)
    assert (ranks == np.searchsorted(right, left, "right")).all() and (
        is_common == np.isin(left, right)
    ).all()


@pytest.mark.parametrize("distance", [0, 1, 5, 100, 10**6])
def test_galloping_search_is_logarithmic_in_distance(distance):
    probed_indices = []

    class IdentityArray:
        def __getitem__(self, indices):
            probed_indices.extend(indices)
            return indices

    assert (
        galloping_search(
            IdentityArray(),
            np.array([50 + distance]),
            np.array([50]),
            np.array([10**12]),
        )
        == 50 + distance
    )
    assert len(probed_indices) <= 2 * distance.bit_length() + 1


@pytest.mark.parametrize("common_pairs", [0, 5, 10**6])
def test_link_totals_are_independent_of_common_pairs_limit(
    odd_corpus, spans_of, common_pairs
):
    rows, corpus = odd_corpus
    result_df = (
        corpus.link_totals(common_pairs)
        .join(corpus.notation().drop("doc_id"), "row")
        .drop("row")
    )
    assert_rows_equal(result_df, reference_results(rows, spans_of))


def test_groups_and_overlaps_match_token_byte_spans(odd_corpus, spans_of):
    rows, corpus = odd_corpus
    for row in corpus.tokens().collect():
        a_spans, b_spans = spans_of(dict(rows)[row.doc_id])
        grouped_ids = [
            [ids[start:end] for start, end in itertools.pairwise([0, *ends])]
            for ids, ends in (
                (row.a_ids, row.a_group_ends),
                (row.b_ids, row.b_group_ends),
            )
        ]
        assert list(zip(*grouped_ids)) == reference_groups((a_spans, b_spans))
        byte_to_token = [
            index
            for index, (_, start, end) in enumerate(b_spans)
            for _ in range(start, end)
        ]
        overlaps = [
            (byte_to_token[start], byte_to_token[end - 1] + 1)
            for _, start, end in a_spans
        ]
        assert list(zip(row.overlap_starts, row.overlap_ends)) == overlaps


def test_counts_large_group_without_enumerating_links(spark, vocabularies, spans_of):
    # The vocabularies pair these letters at offsets one byte apart, so they share no interior token boundary.
    text = "bc" * 20_000
    num_links = sum(len(a) * len(b) for a, b in reference_groups(spans_of(text)))
    totals_df = align_documents(
        create_documents_df(spark, [(1, text), (2, text)]), *vocabularies
    ).link_totals()
    assert (
        num_links > 10**8
        and collect_sorted_rows(totals_df, "n_links", "n_best", "count_sum")
        == [(num_links, num_links, 2 * num_links)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, folder, rows):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert_rows_equal(
        queries.token_alignment(spark, folder),
        [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows],
    )


def test_sample_documents_match_reference(spark, small_data, spans_of):
    reference = reference_results(
        collect_sorted_rows(run_sql(small_data, "SELECT doc_id, text FROM documents")),
        spans_of,
    )
    expected = [
        (*totals, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *totals, groups in reference
    ]
    assert_rows_equal(queries.token_alignment(spark, small_data), expected)
