"""Order MinHash: fingerprints whose similarity decreases as edit distance grows (Marçais et al., 2019).

A text is split into word k-mers, each tagged with its occurrence number so that repeats count. Each fingerprint entry
takes the smallest few k-mers under one random permutation, sorts them back into text order and hashes the tuple. Two
texts match on an entry if they select the same k-mers *and* contain them in the same order.

The permutations are rotations of a single 32-bit hash, so they all share one sort. Everything is a column expression
over a single row, with no shuffle and no Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.expressions import bind_once, count_below, long_array

# Split on whitespace. Thai, Lao, kana and Chinese are written without spaces, so each character is its own token.
WORD_PATTERN = r"[^\s฀-໿぀-鿿]+|\S"
ENTRY_DIGITS = 8


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    """Pack a k-mer into one long that sorts by hash: the hash in the upper 32 bits and the position in the lower."""
    return shiftleft(hash_value, 32).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return shiftright(kmer, 32)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(0xFFFFFFFF)


def _sorted_kmers(words: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(F.size(words) - k, lit(0)))
    kmers = transform(
        starts,
        lambda start: _pack_kmer(
            xxhash64(*[get(words, start + i) for i in range(k)]), start
        ),
    )
    return sort_array(kmers)


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each of the sorted k-mers with its count of earlier occurrences, and sort again."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = _kmer_hash(get(kmers, index - 1)) == _kmer_hash(kmer)
        occurrence = when(
            is_repeat, index - count_below(kmers, kmer - _kmer_position(kmer))
        ).otherwise(0)
        return _pack_kmer(xxhash64(_kmer_hash(kmer), occurrence), _kmer_position(kmer))

    return sort_array(transform(kmers, rehash))


def _fingerprint_entries(hash_ring: Column, size: int, tuple_length: int) -> Column:
    def build_entry(start: Column) -> Column:
        selected = [
            hash_ring[(start + i) % F.size(hash_ring)] for i in range(tuple_length)
        ]
        structs = [
            struct(
                _kmer_position(kmer).alias("position"), _kmer_hash(kmer).alias("kmer")
            )
            for kmer in selected
        ]
        digest = shiftrightunsigned(
            xxhash64(sort_array(array(*structs))["kmer"]), 64 - 4 * ENTRY_DIGITS
        )
        return lpad(F.hex(digest), ENTRY_DIGITS, "0")

    origins = long_array(
        [((rotation << 32) // size << 32) - (1 << 63) for rotation in range(size)]
    )
    return array_join(
        transform(
            transform(origins, lambda origin: count_below(hash_ring, origin)),
            build_entry,
        ),
        "",
    )


def fingerprint(
    text: Column, size: int = 64, k: int = 2, tuple_length: int = 2
) -> Column:
    """Compute the fingerprint of a whole text, as ``size`` entries of eight hexadecimal digits.

    Texts with the same word sequence have the same fingerprint. Null is treated as empty, and a text with fewer than
    ``k`` words, or none, is a single k-mer. Runs in O(n log n) time for n words, however often they repeat.
    """
    if min(size, k, tuple_length) < 1:
        raise ValueError("size, k and tuple_length must be at least 1.")
    words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    hash_ring = bind_once(
        bind_once(words, lambda tokens: _sorted_kmers(tokens, k)), _rehash_by_occurrence
    )
    return bind_once(
        hash_ring, lambda kmers: _fingerprint_entries(kmers, size, tuple_length)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries in two fingerprints with the same settings, or null if either is null."""

    def match_fraction(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]), lit(ENTRY_DIGITS))
        width = lit(ENTRY_DIGITS)
        matches = transform(
            starts,
            lambda start: substr(pair[0], start, width)
            == substr(pair[1], start, width),
        )
        return aggregate(
            matches, lit(0), lambda acc, is_match: acc + is_match.cast("int")
        ) / F.size(starts)

    return bind_once(array(left.cast("binary"), right.cast("binary")), match_fraction)


def fingerprint_documents(documents: DataFrame, **settings: int) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row, including duplicates and null ids. Empty input returns no rows."""
    return documents.select(
        "doc_id", fingerprint(col("text"), **settings).alias("fingerprint")
    )
