"""Serialize a batch of pages into one token stream of tags and words, and find its long repeated substrings.

A substring of at least ``length`` tokens occurs on k pages only if each of its n-grams (n = ``length``) does. Suffixes
are therefore sorted only to that depth, pages are counted per suffix array interval, and adjacent n-grams are merged
back into maximal repeats. Unlike full suffix arrays, these counts can be summed across streams.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.batches import (
    GOLDEN_GAMMA,
    hash_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from tickerloom.llm.html_blocks import Block, Page
from tickerloom.llm.html_content import MIN_COVERAGE_RATIO


class Repeats(NamedTuple):
    """Maximal spans of a stream whose n-grams all occur on the same number of ``pages`` (at least two)."""

    starts: np.ndarray
    lengths: np.ndarray
    pages: np.ndarray


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions sorted by their next ``depth`` tokens, and the offsets of the intervals with equal prefixes."""
    ranks, span = tokens.astype(np.int64) + 1, 1
    while True:
        offset = min(span, depth - span)
        keys = (
            ranks << 32 | np.concatenate([ranks, np.zeros(offset, np.int64)])[offset:]
        )
        order = np.argsort(keys)
        intervals = run_offsets(keys[order])
        span += offset
        if span == depth or len(intervals) > len(tokens):
            return order, intervals
        ranks[order] = offsets_to_segment_ids(intervals) + 1


def serialize_pages(pages: Sequence[Page], length: int) -> bytes:
    """Serialize each block as a line of tags and a line of text, padding short blocks with empty tokens to one n-gram."""

    def serialize_block(block: Block) -> str:
        padding = length - max(len(block.tags), 1) - block.text.count(" ") - 1
        return f"{' ' * padding}{' '.join(block.tags)}\n{block.text}\n"

    return "".join(
        serialize_block(block) for page in pages for block in page.blocks
    ).encode()


class PageStream:
    """An n-gram index over ``serialize_pages`` output, given each page's block count, host hash and section hash."""

    def __init__(
        self,
        serialized: bytes,
        block_counts: Sequence[int],
        hosts: Sequence[int],
        sections: Sequence[int],
        length: int,
    ):
        data = np.frombuffer(serialized, np.uint8)
        self._text, self._length = serialized, length
        self._bytes = np.append(
            0, np.flatnonzero((data == ord(" ")) | (data == ord("\n"))) + 1
        )
        self._tokens = hash_ranges(data, self._bytes[:-1], self._bytes[1:])
        self._lines = np.append(
            0, np.flatnonzero(data[self._bytes[1:] - 1] == ord("\n")) + 1
        )
        self._blocks = lengths_to_offsets(block_counts)
        self._pages = self._lines[2 * self._blocks]
        self._sections = np.array(sections, np.int64).view(np.uint64)

        ngram_counts = (np.diff(self._pages) - length + 1).clip(0)
        self._starts = concat_ranges(self._pages[:-1], ngram_counts)
        self._owners = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        hashes = np.array(hosts, np.int64).view(np.uint64)[self._owners]
        for offset in range(length):
            hashes *= GOLDEN_GAMMA
            hashes ^= self._tokens[offset:][self._starts]
        self._hashes = mix64(hashes)

    def back_references(self) -> np.ndarray:
        """Return each n-gram's distance, in n-grams, to its first occurrence in the same section.

        This is a compact encoding of the suffix array intervals.
        """
        codes = (
            pa.array(self._tokens ^ self._sections[offsets_to_segment_ids(self._pages)])
            .dictionary_encode()
            .indices.to_numpy()
        )
        order, offsets = suffix_array(codes, self._length)
        interval_ids = np.empty_like(order)
        interval_ids[order] = offsets_to_segment_ids(offsets)
        interval_ids = interval_ids[self._starts]
        ngram_indices = np.arange(len(self._starts))
        first_indices = np.full(len(offsets), len(ngram_indices))
        np.minimum.at(first_indices, interval_ids, ngram_indices)
        return (ngram_indices - first_indices[interval_ids]).astype("<u4")

    def tally(
        self,
        back_references: np.ndarray,
        page_masks: np.ndarray,
        partition: int = 0,
        num_partitions: int = 1,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the pages containing each section's distinct n-grams, for one hash partition.

        Returns the n-gram hashes, their sections, and one row of page counts per row of ``page_masks``.
        """
        selected = np.flatnonzero(self._hashes % num_partitions == partition)
        occurrences = np.sort(
            (selected - back_references[selected]) << 32 | self._owners[selected]
        )
        occurrences = occurrences[run_offsets(occurrences)[:-1]]
        starts = run_offsets(occurrences >> 32)[:-1]
        counts = np.add.reduceat(
            page_masks[:, occurrences & 0xFFFFFFFF], starts, axis=1, dtype=np.int64
        )
        first_indices = occurrences[starts] >> 32
        return (
            self._hashes[first_indices],
            self._sections[self._owners[first_indices]],
            counts,
        )

    def distinct_hashes(self, back_references: np.ndarray) -> np.ndarray:
        """Return the hashes of each section's distinct n-grams, in the same order as ``tally``."""
        return self._hashes[back_references == 0]

    def repeats(self, back_references: np.ndarray, totals: np.ndarray) -> list[Repeats]:
        """Return the repeats for each row of ``totals``, the page counts of the distinct n-grams across all streams."""
        distinct_indices = (np.cumsum(back_references == 0) - 1)[
            np.arange(len(back_references)) - back_references
        ]
        results = []
        for page_counts in totals[:, distinct_indices]:
            starts = self._starts[page_counts > 1]
            page_counts = page_counts[page_counts > 1]
            offsets = run_offsets(starts - np.arange(len(starts)), page_counts)
            results.append(
                Repeats(
                    starts[offsets[:-1]],
                    np.diff(offsets) + self._length - 1,
                    page_counts[offsets[:-1]],
                )
            )
        return results

    def support(self, repeats: Repeats) -> list[list[int]]:
        """Return, per page and block, the page count of the repeats that cover the block's text (at least 1)."""
        token_support = np.ones(len(self._tokens), np.int64)
        np.maximum.at(
            token_support,
            concat_ranges(repeats.starts, repeats.lengths),
            np.repeat(repeats.pages, repeats.lengths),
        )
        sorted_support = (
            np.sort(offsets_to_segment_ids(self._lines) << 36 | token_support)
            & (1 << 36) - 1
        )
        starts = self._lines[1::2]
        ends = self._lines[2::2]
        block_support = sorted_support[
            ends - np.ceil(MIN_COVERAGE_RATIO * (ends - starts)).astype(int)
        ].tolist()
        return [block_support[start:end] for start, end in pairwise(self._blocks)]

    def quote(self, repeats: Repeats) -> tuple[np.ndarray, list[str]]:
        """Return the page index and the text (tags and words) of each repeat."""
        bounds = zip(
            self._bytes[repeats.starts], self._bytes[repeats.starts + repeats.lengths]
        )
        passages = [
            b" ".join(self._text[start:end].split()).decode() for start, end in bounds
        ]
        return np.searchsorted(self._pages, repeats.starts, "right") - 1, passages
