"""Test Order MinHash fingerprints against their theoretical collision probability."""

import random
import struct
from collections import Counter
from itertools import combinations
from math import comb

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tickerloom.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)


def numbered_kmers(text):
    words = text.split()
    occurrences = Counter()
    positions = {}
    for position, kmer in enumerate(zip(words, words[1:])):
        occurrences[kmer] += 1
        positions[kmer, occurrences[kmer]] = position
    return positions


def concordance_rate(left, right):
    """Return the probability that the union's two lowest-hashed k-mers occur in both texts, in the same order."""
    left, right = numbered_kmers(left), numbered_kmers(right)
    pairs = combinations(left.keys() & right.keys(), 2)
    return sum((left[a] < left[b]) == (right[a] < right[b]) for a, b in pairs) / comb(
        len(left | right), 2
    )


def test_similarity_reflects_edits_reordering_and_repeats(spark):
    text = random_text(1500, 1)
    lines = [
        " ".join(text.split()[start : start + 100]) for start in range(0, 1500, 100)
    ]
    pairs = [
        (text, replace_random_words(text, num_edits, num_edits))
        for num_edits in (0, 15, 100, 400)
    ]
    pairs += [
        (text, " ".join(reordered))
        for reordered in (lines[::-1], random.Random(0).sample(lines, 15))
    ]
    pairs += [(text, random_text(1500, 2)), ("la " * 1500, "la " * 750)]
    fingerprint_cols = [fingerprint(col(side), size=512) for side in ("left", "right")]
    similarity_df = create_df(spark, "left string, right string", *pairs).select(
        "*", fingerprint_similarity(*fingerprint_cols)
    )
    for left, right, similarity in collect_sorted_rows(similarity_df):
        assert similarity == pytest.approx(concordance_rate(left, right), abs=0.06)


def spark_xxhash64(*parts):
    """Return Spark's xxhash64 of the given byte-encoded values, as little-endian bytes."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return struct.pack("<Q", seed)


def reference_fingerprint(text, size=64):
    words = text.encode().split()
    occurrences = Counter()
    kmers = []
    entries = []
    for position in range(max(len(words) - 1, 1)):
        kmer, _ = struct.unpack("<ii", spark_xxhash64(*words[position : position + 2]))
        occurrence_hash, _ = struct.unpack(
            "<ii",
            spark_xxhash64(
                struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
            ),
        )
        kmers.append((position, occurrence_hash))
        occurrences[kmer] += 1
    for origin in range(-(2**31), 2**31, 2**32 // size):
        min_kmers = (sorted(kmers, key=lambda kmer: (kmer[1] - origin) % 2**32) * 2)[:2]
        _, entry = struct.unpack(
            "<II",
            spark_xxhash64(*[struct.pack("<q", kmer) for _, kmer in sorted(min_kmers)]),
        )
        entries.append(f"{entry:08X}")
    return "".join(entries)


def test_fingerprints_match_reference(spark):
    rows = list(
        enumerate(
            [
                "",
                "one",
                "two words",
                "la " * 40,
                *[random_text(size, size) for size in (3, 50, 900)],
            ]
        )
    )
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(fingerprint_documents(create_documents_df(spark, rows)))
        == expected
    )


def test_fingerprints_edge_case_rows(spark):
    long_text = "again " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (4, "one"),
        (None, "two"),
        (5, long_text),
        (6, long_text),
    ]
    rows += [
        (7, "a b c"),
        (8, "a\tb  c"),
        (9, "c b a"),
        (10, "天地玄黄"),
        (11, "天 地 玄 黄"),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = collect_sorted_rows(result_df)
    by_id = dict(actual)
    assert len(actual) == len(rows) and {len(value) for value in by_id.values()} == {
        512
    }
    assert (
        by_id[1] == by_id[2] == by_id[3]
        and by_id[5] == by_id[6]
        and by_id[7] == by_id[8]
    )
    assert by_id[10] == by_id[11] and len(set(by_id.values())) == 7
    assert (
        "Python" not in get_physical_plan(result_df)
        and fingerprint_documents(create_documents_df(spark, [])).count() == 0
    )
