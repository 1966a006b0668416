"""A common interface for different tokenizer formats that exposes the byte representation of each token."""

from pathlib import Path
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tickerloom.llm.tokenization import Tokenizer, build_byte_alphabet

SENTENCEPIECE_SPACE = "▁"


class Vocabulary(Protocol):
    """A vocabulary, loaded once and serialized with the tasks. ``spellings`` holds token bytes, indexed by token ID."""

    spellings: pa.BinaryArray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text to token IDs, with a leading space. Special tokens are treated as plain text."""


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer(path, special_tokens=False)
        id_to_token = self._tokenizer.spellings
        char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs, with a leading space."""
        return self._tokenizer.encode(pc.utf8_replace_slice(texts, 0, 0, " "))


class SentencePieceVocabulary:
    """A vocabulary backed by a SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str | Path):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.spellings = pa.array(
            map(self._spelling, range(len(self._model))), pa.binary()
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(token_id)
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs, with a leading space."""
        return pa.array(
            map(self._model.encode, texts.to_pylist()),
            pa.list_(pa.int32()),
            size=len(texts),
        )
