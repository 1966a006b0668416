"""Token alignment between two vocabularies, A and B, for cross-tokenizer distillation.

Both token sequences are split into *groups* at shared byte boundaries. Every A token is *linked* to every B token in
its group. The document frequency of each linked id pair shows which B token an A token usually maps to.

Texts are encoded and aligned in one shuffle-free pass and stored as packed integers. Downstream steps read that table
and shuffle only counts. Duplicate ids are aggregated within each group, so a long run of one character with no shared
token boundary has linear rather than quadratic cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)

from tickerloom.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_batches,
    text_bytes,
)
from tickerloom.llm.expressions import document_id, valid_utf8
from tickerloom.llm.galloping import intersect_sorted
from tickerloom.llm.tokenization import SLICE_BYTES
from tickerloom.llm.vocabularies import Vocabulary
from tickerloom.runtime import materialize

# Maximum number of frequent id pairs whose counts are shipped in the task closure. All other pairs are joined.
MAX_FREQUENT_PAIRS = 1 << 20
# Separator after an id in the notation: within a side, after a group's A side, after a group, and after the last group.
SEPARATORS = (",", "|", ";", "")

Columns = dict[str, np.ndarray | pa.Array]


def _unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class _TokenizedTexts:
    """Flattened token ``ids`` from one vocabulary for a batch of texts, with ``texts`` and ``groups`` offsets."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct id in each group."""
        keys, counts = _unique_counts(
            offsets_to_segment_ids(self.groups) << 32 | self.ids
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


class _Alignment:
    """An unpacked batch of stored rows. ``ranks`` counts the B tokens that end at or before each A token's end."""

    def __init__(self, batch: pa.RecordBatch, dtypes: dict[str, np.dtype]):
        def unpack_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = text_bytes(batch[name])
            return (
                data.view(dtypes[name]).astype(np.int64),
                offsets // dtypes[name].itemsize,
            )

        steps, _ = unpack_column("steps")
        self.ranks = np.cumsum(steps >> 1)
        self.ends_group = steps & 1
        shared_boundaries = np.flatnonzero(self.ends_group)
        self.a = _TokenizedTexts(
            *unpack_column("a_ids"), np.append(0, shared_boundaries + 1)
        )
        self.b = _TokenizedTexts(
            *unpack_column("b_ids"), np.append(0, self.ranks[shared_boundaries])
        )
        self.texts = np.searchsorted(self.a.groups, self.a.texts)

    def links(self, b_vocab_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's id pairs encoded as ``a * b_vocab_size + b``, their link counts and the text offsets."""
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.members(),
            self.b.members(),
        )
        b_group_sizes = np.bincount(b_groups)
        fanout = b_group_sizes[a_groups]
        b_indices = concat_ranges(lengths_to_offsets(b_group_sizes)[a_groups], fanout)
        pairs = np.repeat(a_ids * b_vocab_size, fanout) + b_ids[b_indices]
        link_counts = np.repeat(a_counts, fanout) * b_counts[b_indices]
        return (
            pairs,
            link_counts,
            lengths_to_offsets(fanout)[np.searchsorted(a_groups, self.texts)],
        )


class AlignedCorpus:
    """A materialized corpus alignment. Per-document results start with a unique ``row`` id and the ``doc_id``."""

    def __init__(
        self,
        alignment_df: DataFrame,
        dtypes: dict[str, np.dtype],
        vocab_sizes: tuple[int, int],
    ):
        self._stored = alignment_df
        self._types = dtypes
        self._sizes = vocab_sizes

    def tokens(self) -> DataFrame:
        """Return each document's ``a_ids`` and ``b_ids``, with the exclusive end index of each group in both.

        The A token at index ``i`` shares bytes with the B tokens in ``[overlap_starts[i], overlap_ends[i])``.
        """

        def build_columns(alignment: _Alignment) -> Columns:
            a = alignment.a
            b = alignment.b
            ranks = alignment.ranks
            group_texts = offsets_to_segment_ids(alignment.texts)
            b_text_starts = b.texts[offsets_to_segment_ids(a.texts)]
            columns = {
                "a_ids": (a.ids, a.texts),
                "b_ids": (b.ids, b.texts),
                "a_group_ends": (a.groups[1:] - a.texts[group_texts], alignment.texts),
                "b_group_ends": (b.groups[1:] - b.texts[group_texts], alignment.texts),
                "overlap_starts": (np.append(0, ranks)[:-1] - b_text_starts, a.texts),
                "overlap_ends": (
                    ranks + 1 - alignment.ends_group - b_text_starts,
                    a.texts,
                ),
            }
            return {
                name: list_array(values.astype(np.int32), offsets)
                for name, (values, offsets) in columns.items()
            }

        column_names = (
            "a_ids",
            "b_ids",
            "a_group_ends",
            "b_group_ends",
            "overlap_starts",
            "overlap_ends",
        )
        return self._by_document(
            build_columns, ", ".join(f"{name} array<int>" for name in column_names)
        )

    def notation(self) -> DataFrame:
        """Format each document's ``groups`` as a string like ``a1,a2|b1;a3|b2,b3``, using decimal ids."""
        labels = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(self._sizes))
                for sep in SEPARATORS
            ]
        )

        def build_columns(alignment: _Alignment) -> Columns:
            a, b = alignment.a, alignment.b
            codes = np.empty(len(a.ids) + len(b.ids), np.int32)
            text_offsets = a.texts + b.texts
            codes[concat_ranges(a.groups[:-1] + b.groups[:-1], np.diff(a.groups))] = (
                len(SEPARATORS) * a.ids
            )
            codes[concat_ranges(a.groups[1:] + b.groups[:-1], np.diff(b.groups))] = (
                len(SEPARATORS) * b.ids
            )
            codes[a.groups[1:] + b.groups[:-1] - 1] += 1
            codes[a.groups[1:] + b.groups[1:] - 1] += 2
            codes[np.unique(text_offsets)[1:] - 1] += 1
            data, offsets = text_bytes(labels.take(codes))
            return {
                "groups": binary_array(data, offsets[text_offsets]).view(pa.string())
            }

        return self._by_document(build_columns, "groups string")

    @cached_property
    def pair_counts(self) -> DataFrame:
        """The ``documents`` count of each linked ``a_id``/``b_id`` pair. ``is_best`` flags the maximum per ``a_id``."""
        dtypes, b_vocab_size = self._types, self._sizes[1]

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "a_ids"):
                pairs, _, text_offsets = _Alignment(batch, dtypes).links(b_vocab_size)
                pair_doc_keys, _ = _unique_counts(
                    pairs * len(batch) + offsets_to_segment_ids(text_offsets)
                )
                offsets = run_offsets(pairs := pair_doc_keys // len(batch))
                a_ids, b_ids = (
                    ids.astype(np.int32)
                    for ids in np.divmod(pairs[offsets[:-1]], b_vocab_size)
                )
                yield pa.record_batch(
                    {"a_id": a_ids, "b_id": b_ids, "documents": np.diff(offsets)}
                )

        partial_df = self._stored.select(*dtypes).mapInArrow(
            count_pairs, "a_id int, b_id int, documents long"
        )
        counts_df = partial_df.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        )
        # Each window partition is bounded by the size of vocabulary B.
        is_best = F.col("documents") == F.max("documents").over(
            Window.partitionBy("a_id")
        )
        return materialize(counts_df.withColumn("is_best", is_best), "pair-counts")

    def link_totals(self, max_frequent_pairs: int = MAX_FREQUENT_PAIRS) -> DataFrame:
        """Return per-document token counts (``n_a``, ``n_b``), ``n_groups``, ``n_links`` and two link aggregates.

        ``n_best`` counts links whose pair is flagged ``is_best``, and ``count_sum`` sums their pairs' document counts
        over all links. Up to ``max_frequent_pairs`` hot keys use a map-side lookup and the rest are joined; the limit
        does not affect the result.
        """
        b_vocab_size = self._sizes[1]
        pair_key = (F.col("a_id").cast("long") * b_vocab_size + F.col("b_id")).alias(
            "pair"
        )
        weights = {
            "n_best": F.col("is_best").cast("long"),
            "count_sum": F.col("documents"),
        }
        counts_df = self.pair_counts.select(
            pair_key, *[col.alias(name) for name, col in weights.items()]
        )
        sum_cols = list(weights)
        frequent_pairs = _filter_most_frequent(
            counts_df, "count_sum", max_frequent_pairs
        ).toArrow()
        pair_index = pd.Index(frequent_pairs["pair"].to_numpy())
        lookup = {
            name: np.append(frequent_pairs[name].to_numpy(), 0) for name in sum_cols
        }

        def build_columns(alignment: _Alignment) -> Columns:
            pairs, link_counts, offsets = alignment.links(b_vocab_size)
            indices = pair_index.get_indexer(pairs)
            rare_indices = np.flatnonzero(indices < 0)
            rare_links = pa.StructArray.from_arrays(
                [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
            )
            return {
                "n_a": np.diff(alignment.a.texts),
                "n_b": np.diff(alignment.b.texts),
                "n_groups": np.diff(alignment.texts),
                "n_links": _segment_sums(link_counts, offsets),
                **{
                    name: _segment_sums(link_counts * values[indices], offsets)
                    for name, values in lookup.items()
                },
                "rare": list_array(rare_links, np.searchsorted(rare_indices, offsets)),
            }

        size_cols = ["n_a", "n_b", "n_groups", "n_links"]
        schema = (
            "".join(f"{name} long, " for name in size_cols + sum_cols)
            + "rare array<struct<pair: long, links: long>>"
        )
        totals_df = materialize(self._by_document(build_columns, schema), "link-totals")
        rare_df = totals_df.select("row", inline("rare")).join(counts_df, "pair")
        rare_sums_df = rare_df.groupBy("row").agg(
            *[
                F.sum(F.col("links") * F.col(name)).alias(f"rare_{name}")
                for name in sum_cols
            ]
        )
        total_cols = [
            (F.col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
            for name in sum_cols
        ]
        return (
            totals_df.drop("rare")
            .join(rare_sums_df, "row", "left")
            .select("row", "doc_id", *size_cols, *total_cols)
        )

    def _by_document(
        self, build_columns: Callable[[_Alignment], Columns], schema: str
    ) -> DataFrame:
        dtypes = self._types

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "a_ids"):
                columns = build_columns(_Alignment(batch, dtypes))
                yield pa.record_batch(
                    {"row": batch["row"], "doc_id": batch["doc_id"], **columns}
                )

        return self._stored.mapInArrow(map_batches, f"row long, doc_id long, {schema}")


def _filter_most_frequent(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Filter on ``count_col`` using the lowest power-of-two threshold that keeps at most ``max_rows`` rows."""
    bucket_col = floor(log2(count_col))
    histogram = sorted(df.groupBy(bucket_col).count().collect(), reverse=True)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_rows
    ]
    return df.where(bucket_col.isin(top_buckets))


def _decode_tokens(
    ids: pa.ListArray, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the decoded bytes of each id list, the byte length of each token and the token count of each list."""
    data, offsets = text_bytes(vocabulary.spellings.take(ids.flatten()))
    token_counts = np.diff(ids.offsets.to_numpy())
    return (
        binary_array(data, offsets[lengths_to_offsets(token_counts)]),
        np.diff(offsets),
        token_counts,
    )


def _align(
    texts: pa.Array, vocabularies: tuple[Vocabulary, Vocabulary]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the A ids, the B ids and the step of each A token, each paired with its text offsets.

    A step is twice the number of B tokens that end within the A token, plus one if the last ends at the same byte.
    """
    encoded = [vocabulary.encode(texts) for vocabulary in vocabularies]
    decoded = list(map(_decode_tokens, encoded, vocabularies))
    expected = pc.utf8_replace_slice(texts, 0, 0, " ").cast(pa.binary())
    round_trips = [
        pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        for actual, _, _ in decoded
    ]
    is_valid = (
        round_trips[0] & round_trips[1] & (pc.binary_length(texts).to_numpy() > 0)
    )

    id_arrays, boundaries = [], []
    for ids, (_, token_lengths, token_counts) in zip(encoded, decoded):
        valid_mask = np.repeat(is_valid, token_counts)
        offsets = lengths_to_offsets(token_counts * is_valid)
        id_arrays.append((ids.flatten().to_numpy()[valid_mask], offsets))
        boundaries += [np.cumsum(token_lengths[valid_mask]), offsets]
    ranks, is_shared = intersect_sorted(*boundaries)
    return [*id_arrays, (np.diff(ranks, prepend=0) << 1 | is_shared, id_arrays[0][1])]


def align_documents(
    documents_df: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> AlignedCorpus:
    """Tokenize each full ``text``, prefixed with a space, using both vocabularies and align the tokens.

    A text has no tokens, groups or links if it is null or empty, or if it does not round-trip exactly through both
    vocabularies. Invalid UTF-8 is treated as U+FFFD. Each row is a separate document, even if it is a duplicate or its
    ``doc_id`` is null. Other columns are ignored, and empty input produces no rows.
    """
    vocab_sizes = (len(vocab_a.spellings), len(vocab_b.spellings))
    max_token_bytes = pc.max(pc.binary_length(vocab_a.spellings)).as_py()
    max_values = {
        "a_ids": vocab_sizes[0] - 1,
        "b_ids": vocab_sizes[1] - 1,
        "steps": 2 * max_token_bytes + 1,
    }
    dtypes = {
        name: np.min_scalar_type(value).newbyteorder("<")
        for name, value in max_values.items()
    }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=SLICE_BYTES):
            packed = {
                name: binary_array(
                    values.astype(dtype).view(np.uint8), offsets * dtype.itemsize
                )
                for (name, dtype), (values, offsets) in zip(
                    dtypes.items(),
                    _align(batch["text"].fill_null(""), (vocab_a, vocab_b)),
                )
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **packed})

    schema = "doc_id long, a_ids binary, b_ids binary, steps binary"
    aligned_df = documents_df.select(document_id(), valid_utf8()).mapInArrow(
        align_batches, schema
    )
    indexed_df = aligned_df.withColumn("row", monotonically_increasing_id())
    return AlignedCorpus(
        materialize(indexed_df, "alignment", "zstd"), dtypes, vocab_sizes
    )
