"""Tests for speculative BPE, checked against naive BPE merging and the tokenizers library."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tickerloom.llm.batches import lengths_to_offsets
from tickerloom.llm.bpe import ALPHABET_SIZE, PIECE_SYMBOLS, MergeTable
from tickerloom.llm.tokenization import (
    Tokenizer,
    UnsupportedTokenizerError,
    decode_tokens,
    encode_documents,
)

EDGE_CASE_FRAGMENTS = [
    *"a Z é e\u0301 \u0301 ß İ ΑΣ σ 1 ２ ½ . ! ' 's 'S 'll 天 😀 \0 \x1c \u200b \ufeff <|endoftext|> <|END".split(
        " "
    ),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u2028",
        "\u3000",
        "the",
        "ing",
        "</w>",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def reference_bpe_merge(word, pairs):
    ranks = {pair: token for token, pair in enumerate(pairs, ALPHABET_SIZE)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        token, position = min(candidates)
        word = [*word[:position], token, *word[position + 2 :]]
    return word


@pytest.mark.parametrize("piece", [1, 3, PIECE_SYMBOLS])
@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_naive_bpe_for_random_vocabularies(monkeypatch, seed, piece):
    monkeypatch.setattr("tickerloom.llm.bpe.PIECE_SYMBOLS", piece)
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    pairs = []
    while len(pairs) < 30:
        if (
            pair := tuple(rng.choices(tokens[: rng.randint(2, len(tokens))], k=2))
        ) not in pairs:
            tokens.append(ALPHABET_SIZE + len(pairs))
            pairs.append(pair)
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 14)) for _ in range(400)]
    token_ids, offsets = MergeTable(pairs).encode(
        np.concatenate(words), lengths_to_offsets([len(word) for word in words])
    )
    assert [list(token_ids[start:end]) for start, end in pairwise(offsets)] == [
        reference_bpe_merge(w, pairs) for w in words
    ]


def test_only_words_failing_verification_fall_back_to_exact_merge(monkeypatch):
    merge_table = MergeTable([(1, 2), (0, 1)])
    merged_symbols = []
    original_merge = merge_table.merge
    monkeypatch.setattr(
        merge_table,
        "merge",
        lambda symbols, words: merged_symbols.extend(symbols)
        or original_merge(symbols, words),
    )
    tokens, _ = merge_table.encode(np.array([0, 1, 0, 0, 1, 2]), np.array([0, 3, 6]))
    assert list(tokens) == [
        ALPHABET_SIZE + 1,
        0,
        0,
        ALPHABET_SIZE,
    ] and merged_symbols == [0, 1, 2]


def longest_pieces(monkeypatch):
    """Spy on ``MergeTable.merge`` and return a list that records the longest piece length of each call."""
    max_lengths, original_merge = [], MergeTable.merge

    def merge_spy(merge_table, symbols, pieces):
        max_lengths.append(np.bincount(pieces, minlength=1).max())
        return original_merge(merge_table, symbols, pieces)

    monkeypatch.setattr(MergeTable, "merge", merge_spy)
    return max_lengths


def test_long_word_is_merged_in_short_pieces(both, monkeypatch):
    (tokenizer, reference), max_lengths = both, longest_pieces(monkeypatch)
    word = "".join(random.Random(0).choices(ascii_lowercase, k=200_000))
    assert tokenizer.encode(pa.array([word])).to_pylist() == [
        reference.encode(word).ids
    ]
    assert max(max_lengths) < 4000


@pytest.mark.parametrize(
    "start, unit", [("b", "a"), ("", "abc"), ("x", "ha"), ("!", "-"), ("", "天")]
)
def test_cascading_merges_in_long_word_need_few_passes(both, monkeypatch, start, unit):
    (tokenizer, reference), max_lengths = both, longest_pieces(monkeypatch)
    word = start + unit * 50_000
    assert tokenizer.encode(pa.array([word])).to_pylist() == [
        reference.encode(word).ids
    ]
    assert len(max_lengths) <= 14


def test_edge_case_texts_match_reference_token_ids(both):
    tokenizer, reference = both
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(6000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]
    assert [
        tokenizer.encode(pa.array([text], pa.string()))[0].as_py()
        for text in ("", None)
    ] == [[], []]


def test_edge_case_rows_match_reference_encoding_and_decoding(spark, both):
    tokenizer, reference = both
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Thé <|endoftext|>end"),
        (4, "Thé <|endoftext|>end"),
        (None, "😀"),
    ]
    rows += [
        (5, random_text(100_000, 1)),
        (6, "a" * 30_000),
        (7, random_text(3000, 2).replace(" ", "")),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), tokenizer
    )
    expected_ids = [reference.encode(text or "").ids for _, text in rows]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", decode_tokens(col("token_ids"), tokenizer)),
        expected,
    )
    assert not tokenizer.restores_bytes or [row[2] for row in expected] == [
        text or "" for _, text in rows
    ]
    assert encode_documents(create_documents_df(spark, []), tokenizer).count() == 0


def test_handles_invalid_utf8_and_unknown_token_ids(spark, both):
    tokenizer, reference = both
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert_rows_equal(
        encode_documents(invalid_utf8_df, tokenizer),
        [(1, reference.encode("a\ufffdb").ids)],
    )
    ids_df = create_df(spark, "ids array<int>", ([64, -1, None, 10**6, 65],), (None,))
    assert_rows_equal(
        ids_df.select(decode_tokens(col("ids"), tokenizer).alias("text")),
        [(reference.decode([64, 65]),), (None,)],
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(UnsupportedTokenizerError, match="normalizers"):
        Tokenizer(tmp_path / "other.json")
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\w+|\W\n*"
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(UnsupportedTokenizerError, match="before white space"):
        Tokenizer(tmp_path / "other.json")
