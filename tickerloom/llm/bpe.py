"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes the tokens for each word. A token sequence is the correct encoding if and only if every
adjacent pair would remain unchanged when encoded in isolation, which is checked for all pairs at once. Only words with
an incompatible pair fall back to rank-by-rank merging. Very long words go through both steps in parallel chunks, and
the same check determines which chunks must be combined.

Token ids follow creation order: the 256 bytes, the 256 end-of-word bytes, then one per merge. The id of a merged token
therefore also serves as its merge rank.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickerloom.llm.batches import offsets_to_segment_ids, concat_ranges, run_offsets

ALPHABET_SIZE = 512
NO_TOKEN = np.iinfo(np.int32).max
PIECE_SYMBOLS = 64


class MergeTable:
    """The BPE merge rules of a vocabulary, as pairs of previously defined tokens in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        children = np.array(
            [*[(symbol, symbol) for symbol in range(ALPHABET_SIZE)], *merges], np.int64
        )
        self._left = children[:, 0].copy()
        self._right = children[:, 1].copy()
        self._pairs = pd.Index(
            self._left[ALPHABET_SIZE:] << 32 | self._right[ALPHABET_SIZE:]
        )
        self._trie_edges, self._trie_tokens = self._trie(merges)

    def _trie(self, merges: Sequence[tuple[int, int]]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens reachable by merging. Base symbols are the first nodes; each edge adds another."""
        reachable = self.compatible(
            self._left[ALPHABET_SIZE:],
            self._right[ALPHABET_SIZE:],
            np.arange(ALPHABET_SIZE, len(self._left)),
        )
        token_symbols = {symbol: (symbol,) for symbol in range(ALPHABET_SIZE)}
        nodes = {symbol: symbol for symbol in range(ALPHABET_SIZE)}
        edges = {}
        for token, (left, right) in enumerate(merges, ALPHABET_SIZE):
            if reachable[token - ALPHABET_SIZE] and left in nodes and right in nodes:
                node = nodes[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * ALPHABET_SIZE + symbol, ALPHABET_SIZE + len(edges)
                    )
                nodes[token], token_symbols[token] = (
                    node,
                    token_symbols[left] + token_symbols[right],
                )
        tokens = np.full(ALPHABET_SIZE + len(edges), NO_TOKEN)
        tokens[list(nodes.values())] = list(nodes)
        return pd.Index(list(edges), dtype=np.int64), tokens

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, NO_TOKEN, rank + ALPHABET_SIZE)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_TOKEN,
    ) -> np.ndarray:
        """Check that no merge with a rank below ``rank_limit`` crosses the boundary between each pair of tokens.

        Merges are undone in reverse order: the token with the higher id is split, and the pair then at the boundary
        must not merge before that token was created. At equal ranks the leftmost merge is applied first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._merged(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= ALPHABET_SIZE)
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            split_left = left > right
            rank_limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible

    def speculate(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize non-empty words by greedy longest match. Positions where no token starts hold ``NO_TOKEN``."""
        tokens = np.full(len(symbols), NO_TOKEN)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            tokens[starts] = nodes = symbols[starts]
            next_starts = starts + 1
            active = np.arange(len(starts))
            cursors = starts + 1
            while len(active):
                edges = self._trie_edges.get_indexer(
                    nodes * ALPHABET_SIZE + symbols.take(cursors, mode="clip")
                )
                advancing = np.flatnonzero((edges >= 0) & (cursors < ends[active]))
                active = active[advancing]
                nodes = edges[advancing] + ALPHABET_SIZE
                cursors = cursors[advancing] + 1
                matched = np.flatnonzero(self._trie_tokens[nodes] != NO_TOKEN)
                tokens[starts[active[matched]]] = self._trie_tokens[nodes[matched]]
                next_starts[active[matched]] = cursors[matched]
            starts = next_starts[next_starts < ends]
            ends = ends[next_starts < ends]
        return tokens

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Like ``speculate``, but exact: each pass applies every word's lowest-rank merge, from left to right."""
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        ranks = np.full(len(symbols), NO_TOKEN)
        stale = positions
        while len(positions):
            stale = stale[(stale >= 0) & (stale < len(positions) - 1)]
            merged = self._merged(
                tokens[positions[stale]], tokens[positions[stale + 1]]
            )
            ranks[stale] = np.where(
                word_ids[stale] == word_ids[stale + 1], merged, NO_TOKEN
            )

            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != NO_TOKEN
            selected = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaa", merge only every other one.
            selected = selected[
                concat_ranges(
                    0, np.diff(run_offsets(selected - np.arange(len(selected))))
                )
                % 2
                == 0
            ]
            tokens[positions[selected]], tokens[positions[selected + 1]] = (
                ranks[selected],
                NO_TOKEN,
            )
            ranks[selected], is_active[selected + 1] = NO_TOKEN, False

            active = np.flatnonzero(is_active)
            positions = positions[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            changed = np.searchsorted(active, selected)
            stale = np.concatenate([changed - 1, changed])
        return tokens

    def _merge_in_pieces(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Run ``merge`` in chunks to avoid one pass per rank over long words. ``positions`` start at 0 in each word.

        Chunks with incompatible tokens at a boundary are combined and merged again. The radius of boundaries removed
        around a conflict grows exponentially, so a change spanning a whole word takes a logarithmic number of retries.
        """
        is_chunk_start = positions % PIECE_SYMBOLS == 0
        tokens = self.merge(symbols, np.cumsum(is_chunk_start))
        boundaries = np.flatnonzero(is_chunk_start & (positions > 0))
        radius = 0
        while len(conflicts := self._clashes(tokens, boundaries)):
            near_conflict = np.searchsorted(
                conflicts, boundaries - radius
            ) < np.searchsorted(conflicts, boundaries + radius, "right")
            is_chunk_start[boundaries[near_conflict]] = False
            chunk_ids = np.cumsum(is_chunk_start)
            retry_indices = np.flatnonzero(
                np.isin(chunk_ids, chunk_ids[boundaries[near_conflict]])
            )
            tokens[retry_indices] = self.merge(
                symbols[retry_indices], chunk_ids[retry_indices]
            )
            boundaries = boundaries[~near_conflict]
            radius = 2 * radius + PIECE_SYMBOLS
        return tokens

    def _clashes(self, tokens: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the ``boundaries`` where the tokens on either side are incompatible."""
        is_start = tokens != NO_TOKEN
        left_tokens = tokens[is_start][np.cumsum(is_start)[boundaries] - 2]
        return boundaries[~self.compatible(left_tokens, tokens[boundaries])]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets`` in ``symbols``. Returns tokens and per-word offsets."""
        word_ids = offsets_to_segment_ids(offsets)
        positions = concat_ranges(0, np.diff(offsets))
        tokens = self.speculate(
            symbols,
            np.append(np.flatnonzero(positions % PIECE_SYMBOLS == 0), len(symbols)),
        )
        inner_boundaries = np.flatnonzero((tokens != NO_TOKEN) & (positions > 0))

        has_conflict = np.zeros(len(offsets), bool)
        has_conflict[word_ids[self._clashes(tokens, inner_boundaries)]] = True
        fallback_indices = np.flatnonzero(has_conflict[word_ids])
        tokens[fallback_indices] = self._merge_in_pieces(
            symbols[fallback_indices], positions[fallback_indices]
        )
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[starts], np.searchsorted(starts, offsets)
