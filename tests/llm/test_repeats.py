"""Tests for repeated passage removal, checked against a brute-force index of all byte windows."""

import random
import re

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickerloom.llm import prefix_doubling, repeat_screen
from tickerloom.llm.repeats import find_repeats, remove_repeats


def brute_force_repeats(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_rows:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                repeat_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


@pytest.fixture
def tiny_tasks(monkeypatch, many_partitions):
    limits = {
        "SLICE_BYTES": 9000,
        "CHUNK_WINDOWS": 700,
        "TEXT_BYTES_PER_BUCKET": 5000,
        "MAX_PIECE_BYTES": 300,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(repeat_screen, name, limit)
    monkeypatch.setattr(prefix_doubling, "SHARD_BYTES", 2000)
    monkeypatch.setattr(prefix_doubling, "POSITIONS_PER_BUCKET", 300)


@pytest.mark.parametrize(
    "length, letters", [(50, "ab"), (13, "ab\0"), (3, "abcdefghijklmnopqrstuvwxyzé€")]
)
def test_spans_match_brute_force_across_shards_and_buckets(
    spark, tiny_tasks, length, letters
):
    rng = random.Random(length)
    base_text = random_text(300, 1)
    shared_passage = random_text(12, 2)
    noise = "".join(rng.choices(letters, k=3000))

    def sample_substring(text):
        start = rng.randrange(len(text))
        return text[start : start + rng.randint(length - 2, 2 * length + 5)]

    texts = [
        "".join(sample_substring(rng.choice([base_text, noise])) for _ in range(8))
        for _ in range(60)
    ]
    texts += [f"{random_text(9, seed)} {shared_passage} {seed}" for seed in range(40)]
    texts += [replace_random_words(base_text, 12, seed) for seed in range(6)] + [
        base_text
    ] * 4
    texts += [
        "a" * 2000,
        "a" * 49,
        "ab" * 900,
        "ba" * 30,
        "abc" * 500 + "x",
        "\0" * 80,
        "\0" * 60,
    ]
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    assert_rows_equal(
        find_repeats(create_documents_df(spark, rows), length),
        list(brute_force_repeats(rows, length)),
    )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = random_text(40, 3)
    intra_doc_passage = random_text(20, 4)
    long_text = random_text(120_000, 5)
    rows = [
        (1, passage),
        (2, f"<{passage[:49]}>"),
        (3, f"[{passage[:50]}]"),
        (4, passage[:30]),
        (5, passage[30:60]),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, intra_doc_passage + intra_doc_passage),
        (8, intra_doc_passage + intra_doc_passage),
        (8, intra_doc_passage + passage),
        (None, passage),
        (None, long_text),
    ]
    rows += [(9, long_text), (10, f"new start {long_text[1000:]} new end")]
    expected = list(brute_force_repeats(rows, 50))
    assert expected[1][2] == [] and expected[2][2:] == (
        [{"start": 1, "end": 51}],
        b"[]",
    )
    assert_rows_equal(
        find_repeats(with_conflicting_columns(create_documents_df(spark, rows))),
        expected,
    )


def test_removal_preserves_other_columns_and_valid_utf8(spark):
    passage = random_text(30, 6)
    rows = [
        (1, f"é{passage}é"),
        (2, f"aĩ{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    trimmed_df = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        trimmed_df.select("doc_id", "text"),
        [rows[0], (2, "ab"), (3, ""), (4, None), (5, "")],
    )
    assert_conflicting_columns_preserved(trimmed_df)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "too short")], [(1, "x" + "shared " * 7), (2, "y" + "shared " * 7)]],
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_rows_equal(remove_repeats(create_documents_df(spark, rows)), rows)
