"""BPE encoding and decoding for byte-level vocabularies in the JSON format of the ``tokenizers`` library.

Both directions run in a single pass without a shuffle. The vocabulary is loaded on the driver and serialized with the
tasks. Each distinct word is encoded once per batch.
"""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    from_json,
    get,
    lit,
    make_valid_utf8,
    transform,
    unhex,
)

from tickerloom.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    split_batches,
    text_bytes,
)
from tickerloom.llm.bpe import ALPHABET_SIZE, MergeTable
from tickerloom.llm.expressions import document_id, valid_utf8

SLICE_BYTES = 4 << 20
# Word-splitting regex of the ByteLevel pre-tokenizer, applied unless the file disables use_regex.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class UnsupportedTokenizerError(ValueError):
    """The file describes a tokenizer whose results this module can't reproduce."""


def _require(condition: object, requirement: str) -> None:
    if not condition:
        raise UnsupportedTokenizerError(f"The tokenizer must have {requirement}.")


def build_byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible Latin-1 maps to itself, other bytes to code points from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # Match per-character lowercasing: str.lower() alone maps a word-final capital sigma to its final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        whitespace = regex.compile(r"\s+")
        return lambda text: (
            text
            if text.isprintable() and "  " not in text
            else whitespace.sub(" ", text)
        )
    _require(
        step["type"] in ("NFC", "NFD"),
        "no normalizers but NFC, NFD, lower case and collapsed white space",
    )
    return partial(unicodedata.normalize, step["type"])


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise UnsupportedTokenizerError(
        "The tokenizer must find its words by one pattern and encode their bytes."
    )


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each whitespace run, which is always a word boundary. Return the chunks and per-text offsets."""
    data, offsets = text_bytes(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    run_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_starts[~np.isin(data[run_starts - 2], UNICODE_SPACE_BYTES)]] = (
        is_boundary[offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_deduplicated(
    encode: Callable[[pa.Array], pa.ListArray], items: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Encode each distinct item once, then concatenate the token ids within each group delimited by ``offsets``."""
    dict_array = items.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return list_array(ids.values, ids.offsets.to_numpy()[offsets])


class Tokenizer:
    """A byte-level BPE vocabulary with its pre-tokenization rules. Truncation and padding are never applied.

    If ``special_tokens`` is false, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, special_tokens: bool = True):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"] if special_tokens else []
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require(
            "merges" in model and not any(map(model.get, unsupported_options)),
            "a plain BPE model",
        )
        with_match_flags = [
            token
            for token in added_tokens
            if token["single_word"] or token["lstrip"] or token["rstrip"]
        ]
        with_whitespace = [
            token for token in added_tokens if len(token["content"].split()) != 1
        ]
        _require(
            not with_match_flags and not with_whitespace,
            "added tokens that match as they are and hold no white space",
        )
        _require(
            not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
            "a byte-level decoder or none",
        )

        self._normalizers = [
            _build_normalizer(step)
            for step in _steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_pretokenizer_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        probe_words = self._word.findall(
            "".join(f"{char}{space}{char} " for char in "a1." for space in " \t\r\n")
        )
        _require(
            not any(regex.search(r"\S\s", word) for word in probe_words),
            "words that end before white space",
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = (
            regex.compile(r"(\L<tokens>)", tokens=self._special_ids)
            if added_tokens
            else regex.compile("(?!)")
        )
        self._marks_ends = bool(model.get("end_of_word_suffix"))
        self._merges, self._ids = self._numbered_merges(model)
        self.restores_bytes = bool(spec["decoder"])
        self.spellings = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }

    @staticmethod
    def _numbered_merges(model: dict) -> tuple[MergeTable, np.ndarray]:
        """Return the merge table over token ranks (creation order) and the vocabulary id for each rank."""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        tokens = [
            byte + suffix
            for suffix in ("", model.get("end_of_word_suffix") or "")
            for byte in build_byte_alphabet()
        ]
        tokens += [left + right for left, right in merges]
        _require(
            model["vocab"].keys() >= set(tokens), "a token for every byte and merge"
        )
        ranks = {token: rank for rank, token in reversed(list(enumerate(tokens)))}
        pairs = [
            (ranks.get(left, len(tokens)), ranks.get(right, len(tokens)))
            for left, right in merges
        ]
        is_ordered = all(
            max(pair) < rank == ranks[tokens[rank]]
            for rank, pair in enumerate(pairs, ALPHABET_SIZE)
        )
        _require(is_ordered, "merges that each make a new token from older ones")
        return MergeTable(pairs), np.array(
            [model["vocab"][token] for token in tokens], np.int32
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256 * self._marks_ends
        tokens, token_offsets = self._merges.encode(symbols, offsets)
        return list_array(self._ids[tokens], token_offsets)

    def _encode_plain(self, texts: list[str]) -> pa.ListArray:
        for normalize in self._normalizers:
            texts = map(normalize, texts)
        words = list(map(self._word.findall, texts))
        flat_words = pa.array(chain.from_iterable(words), pa.string())
        return _encode_deduplicated(
            self._encode_words, flat_words, lengths_to_offsets(list(map(len, words)))
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts that are each either a single special token or text containing no special tokens."""
        ids = self._encode_plain(parts.to_numpy(zero_copy_only=False))
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], ids.type
        )
        special_idx = (
            pc.index_in(parts, pa.array(list(self._special_ids), parts.type))
            .fill_null(-1)
            .to_numpy()
        )
        return pa.concat_arrays([ids, special_ids]).take(
            np.where(special_idx < 0, np.arange(len(ids)), len(ids) + special_idx)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        parts = [self._special.split(text or "") for text in texts.to_pylist()]
        chunks, part_offsets = _split_on_whitespace(
            pa.array(chain.from_iterable(parts), pa.string())
        )
        text_offsets = part_offsets[lengths_to_offsets(list(map(len, parts)))]
        return _encode_deduplicated(
            self._encode_parts, chunks.view(pa.string()), text_offsets
        )


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``documents``, returning ``doc_id`` and ``token_ids`` for every row.

    Texts are not truncated and no special tokens are added, but any already in the text are mapped to their ids. Null
    and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null
    id are encoded like any other. Empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": tokenizer.encode(batch["text"]),
                }
            )

    return documents.select(document_id(), valid_utf8()).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode_tokens(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode ``token_ids`` to text, including special tokens. Null input returns null; unknown and null ids are skipped.

    If the tokenizer has a byte-level decoder, the bytes are restored. Otherwise the tokens are joined with spaces.
    """
    id_to_token = tokenizer.spellings
    if tokenizer.restores_bytes:
        char_to_hex = {
            character: f"{byte:02x}"
            for byte, character in enumerate(build_byte_alphabet())
        }
        id_to_token = {
            token_id: (
                "".join(map(char_to_hex.get, token))
                if char_to_hex.keys() >= set(token)
                else token.encode().hex()
            )
            for token_id, token in id_to_token.items()
        }
    lookup = from_json(
        lit(json.dumps(list(map(id_to_token.get, range(max(id_to_token) + 1))))),
        "array<string>",
    )
    tokens = transform(token_ids, lambda token_id: get(lookup, token_id))
    if tokenizer.restores_bytes:
        return make_valid_utf8(unhex(array_join(tokens, "")).cast("string"))
    return array_join(tokens, " ")
