"""Tests for SuperMinHash, union-find and near-duplicate clustering."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_text,
    reference_components,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tickerloom.llm import components, near_duplicates
from tickerloom.llm.batches import mix64
from tickerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickerloom.llm.superminhash import (
    choose_rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from tickerloom.runtime import Workspace


def word_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_pct):
    shingles = {doc_id: word_shingles(text) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_components(shingles, edges).items()
    ]


def test_shingling_uses_ascii_case_folding_and_whitespace():
    texts = [
        None,
        "",
        " \t\n",
        "A",
        "É é",
        "a b c d e",
        "A b c d e a B c d e",
        "a\xa0b c\vd\fe\rf g",
        "x " * 50,
    ]
    shingles, offsets = build_shingle_sets(pa.array([*texts, "a", "É É"]), 5)
    assert list(np.diff(offsets))[: len(texts)] == [
        len(word_shingles(text)) for text in texts
    ]
    assert shingles[0] == shingles[-2] and shingles[1] != shingles[-1]


def test_early_stopping_matches_full_permutation_signatures():
    size = 32
    elements = mix64(np.arange(200, dtype=np.uint64))
    offsets = np.array([0, 0, 1, 4, 40, 200])
    for signature, start, end in zip(
        compute_signatures(elements, offsets, size), offsets, offsets[1:]
    ):
        expected = [2**64 - 1] * size
        for index in range(start, end):
            slots = list(range(size))
            rng_state = elements[index : index + 1]
            for rank in range(size):
                rng_state = mix64(rng_state)
                high, low = divmod(int(rng_state[0]), 2**32)
                swap_index = rank + high * (size - rank) // 2**32
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(expected[slots[rank]], rank * 2**32 + low)
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(500 * 60, dtype=np.uint64)).reshape(500, 60)
    left, right = (
        compute_signatures(subset.ravel(), np.arange(501) * 45, 128)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_rows_per_band_is_maximized_within_false_negative_rate():
    assert [
        choose_rows_per_band(256, threshold, 1e-5) for threshold in (0.8, 0.85, 1.0)
    ] == [6, 7, 256]
    with pytest.raises(ValueError, match="too short"):
        choose_rows_per_band(4, 0.5, 1e-5)


def test_union_find_merges_chains_and_stars_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    chain = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 480)],
        (900, 901),
        (901, 900),
        (7000, 7000),
    ]
    expected = reference_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    with Workspace(spark) as workspace:
        components_df = components.connected_components(
            create_df(spark, components.EDGES_SCHEMA, *edges).repartition(8), workspace
        )
        assert dict(collect_sorted_rows(components_df)) == expected


def test_clusters_match_brute_force_when_large_buckets_span_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 6)
    base_text, chain_text = random_text(150, 1), random_text(200, 2)
    texts = [base_text] * 30 + [
        replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(80)
    ]
    texts += [
        replace_random_words(text, 1, seed)
        for seed, text in enumerate(texts[30:], 1000)
    ]
    texts += [
        chain_text := replace_random_words(chain_text, 2, seed) for seed in range(25)
    ]
    texts += [random_text(40, seed) for seed in range(10, 40)]
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts, -20))
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, rows), SimilarityConfig(0.85)),
        brute_force_near_duplicates(rows, 85),
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    tile_row_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    templated_texts = [
        f"{random_text(80, 1)} {random_text(20, seed)}" for seed in range(2, 902)
    ]
    rows = list(
        enumerate(templated_texts + [f"{text} again" for text in templated_texts[::3]])
    )
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, rows)),
        brute_force_near_duplicates(rows, 80),
    )
    assert sum(tile_row_counts) < 3 * len(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = random_text(150_000, 5)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (6, "two\nWORDS "),
        (7, "two"),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:89])),
        (12, " ".join(words[16:])),
    ]
    rows += [(20, long_text), (21, replace_random_words(long_text, 300, 6))]
    duplicate_rows = [(6, "two words"), (None, "two words")]
    expected = [
        *brute_force_near_duplicates(rows, 85),
        (6, 1, 5, False),
        (None, 1, None, True),
    ]
    assert {(11, 85, 10, False), (12, 84, 12, True)} < set(expected)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows + duplicate_rows)
    )
    assert_rows_equal(
        find_near_duplicates(documents_df, SimilarityConfig(0.85)), expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(100, 7)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 8)),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark):
    rows = [(1, f"version {i:03d}") for i in range(300)] + [
        (2, "another text"),
        (3, "another text"),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(deduplicated_df))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "version 000"), (2, "another text")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
