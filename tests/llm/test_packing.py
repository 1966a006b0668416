"""Tests for sequence packing, checked against naive best-fit decreasing and the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql
from tickerloom.llm import queries
from tickerloom.llm.best_fit import best_fit_decreasing
from tickerloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        queries.vocabulary_path(queries.VOCABULARY_FILE)
    )


def reference_bin_loads(lengths, capacity):
    """Return the sorted bin loads from naive best-fit decreasing, which scans every bin for each piece."""
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_pieces(rows, tokenizer, capacity):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk := ids[start : start + capacity]),
            np.array(chunk, "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def assert_best_fit(placements, capacity):
    """Assert that the (sequence, offset, length) placements are contiguous and match the reference bin loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_bin_loads(
        [length for *_, length in placements], capacity
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 8, 15, 16, 100])
def test_placement_runs_match_naive_best_fit(capacity):
    for rng in map(random.Random, range(60)):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 20)),
            k=rng.randrange(200),
        )
        runs = list(best_fit_decreasing(Counter(lengths), capacity))
        placements = [
            (
                run.first_bin + i // run.per_bin,
                run.used + i % run.per_bin * run.length,
                run.length,
            )
            for run, end in zip(
                runs, [*[next_run.first_piece for next_run in runs[1:]], len(lengths)]
            )
            for i in range(end - run.first_piece)
        ]
        assert sorted(length for *_, length in placements) == sorted(lengths)
        assert_best_fit(placements, capacity)


def test_packing_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)}
    assert len(list(best_fit_decreasing(counts, 4096))) < 4 * 4096


def test_skewed_lengths_pack_identically_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.choice([3, rng.randint(1, 64)])) for doc_id in range(2_000)]
    packed_df = pack_pieces(
        with_conflicting_columns(create_documents_df(spark, rows, PIECES_SCHEMA)), 64
    )
    assert_best_fit(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )
    assert_conflicting_columns_preserved(packed_df.drop("sequence_id", "offset"))
    reordered_df = (
        create_documents_df(spark, rows[::-1], PIECES_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "'old' AS offset")
    )
    assert_rows_equal(
        pack_pieces(reordered_df, 64),
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "length", "sequence_id", "offset"
        ),
    )


def test_edge_case_documents_round_trip_through_packing(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "<|endoftext|> É😀"),
    ]
    rows += [(num_words, "a " * num_words) for num_words in (30, 31, 32, 63, 64)] + [
        (9, random_text(9_000, 1))
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(create_documents_df(spark, rows)),
        queries.load_tokenizer(),
        32,
        1,
    )
    packed_df = pack_pieces(pieces_df, 32)
    expected = reference_pieces(rows, library, 32)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_best_fit(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 32
    )
    unpacked = [
        (
            doc_id,
            piece,
            32 * piece,
            length,
            bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for offset, length, doc_id, piece in sequence.pieces
    ]
    assert_rows_equal(unpacked, expected)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, []), queries.load_tokenizer(), 8, 1
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_documents_df(
                spark, [(1, 0, length) for length in (None, 0, 8, 9)], PIECES_SCHEMA
            ),
            8,
        )


def test_sample_documents_are_packed_by_best_fit(spark, small_data, library):
    packed_df = queries.packed_pieces(spark, small_data)
    pieces = reference_pieces(
        collect_sorted_rows(run_sql(small_data, "SELECT doc_id, text FROM documents")),
        library,
        4096,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert_best_fit(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )
