"""Distributed prefix doubling (Manber and Myers, 1993): rank all suffixes by their first ``length`` bytes.

A position's initial rank is its next seven bytes. In each pass, every position pairs its rank with the rank at a fixed
offset ahead. Spark hash-partitions the pairs into buckets and sorts each bucket, and a pair's rank within its bucket
determines the position's new rank, which covers up to twice as many bytes. A position whose pair is unique is retired
from later passes. Once ranks cover ``length`` bytes, equal ranks mean equal windows, and the last pass returns the
smallest document id containing each window.

Text pieces stay in shards of bounded size. Each shard deduplicates its pairs before the shuffle, which limits skew: a
passage shared by a third of all documents adds only one record per shard to its bucket. Replies preserve the order of
the pairs, so positions are never sent. Each pass is materialized, so losing an executor costs only part of one pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tickerloom.llm import parcels
from tickerloom.llm.batches import (
    LOW_BYTE_MASKS,
    uint64_windows,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    split_batches,
    text_bytes,
)
from tickerloom.llm.repeat_screen import Extent
from tickerloom.runtime import Workspace, choose_task_count

INITIAL_SPAN = 7
SHARD_BYTES = 1 << 20
POSITIONS_PER_BUCKET = 3 << 19
POSITION_WIDTH = 3
RETIRED = -1

# Pairs go to bucket route // 2. Even routes hold pairs that occur once in the shard, and odd routes hold pairs that
# occur more than once. The row with the shard's serialized state uses route OWN_STATE and a dedicated negative bucket.
MESSAGE_SCHEMA = "shard long, bucket long, route long, parcel binary"
OWN_STATE = -1


@dataclass(frozen=True)
class DoublingPass:
    """One doubling pass: ranks of ``rank_width`` bytes are paired at ``offset`` and sorted in ``buckets`` buckets."""

    offset: int
    rank_width: int
    buckets: int
    extent: Extent
    is_last: bool

    @property
    def widths(self) -> list[int]:
        """Byte widths of the record fields: two ranks and, in the last pass, the shard's smallest id with that pair."""
        return [self.rank_width, self.rank_width, self.extent.id_width][
            : 2 + self.is_last
        ]

    @property
    def reply_width(self) -> int:
        """Byte width of a reply: the pair's rank in its bucket (0 if unique) or, in the last pass, its smallest id."""
        return self.extent.id_width if self.is_last else POSITION_WIDTH

    def sort(self, bucket: pa.Table) -> pa.Table:
        """Sort the pairs of one bucket and replace each parcel with its replies. State rows pass through."""
        if bucket["route"][0].as_py() == OWN_STATE:
            return bucket
        records, offsets = parcels.unpack_records(bucket["parcel"], self.widths)
        pairs = pa.record_batch(records[:2], ["near", "far"])
        order = (
            pc.sort_indices(pairs, [("near", "ascending"), ("far", "ascending")])
            .to_numpy()
            .view(np.int64)
        )
        group_offsets = run_offsets(records[0][order], records[1][order])
        if self.is_last:
            group_replies = np.minimum.reduceat(records[2][order], group_offsets[:-1])
        else:
            is_repeated_in_shard = np.repeat(
                bucket["route"].to_numpy() % 2 == 1, np.diff(offsets)
            )
            is_repeated = (np.diff(group_offsets) > 1) | is_repeated_in_shard[
                order[group_offsets[:-1]]
            ]
            group_replies = np.cumsum(is_repeated) * is_repeated
        replies = np.empty(len(order), np.uint64)
        replies[order] = np.repeat(group_replies, np.diff(group_offsets))
        packed = parcels.pack_records([replies], [self.reply_width], offsets)
        return bucket.drop_columns("parcel").append_column("parcel", packed)


@dataclass(frozen=True)
class Shard:
    """A batch of pieces. ``codes`` maps each position in their distinct contents to the pair it last sent."""

    doc_ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray
    contents: np.ndarray
    content_offsets: np.ndarray
    codes: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, pieces: pa.RecordBatch, span: int) -> tuple["Shard", np.ndarray]:
        """Build a shard with one code per distinct ``span``-byte string, and return those strings as initial ranks."""
        encoded = pieces["bytes"].dictionary_encode()
        # Append a separator byte to each content so that pairs cannot cross into the next one.
        data, offsets = text_bytes(
            pc.binary_join_element_wise(
                encoded.dictionary.cast(pa.binary()), b"", b"\0"
            )
        )
        active = concat_ranges(offsets[:-1], np.diff(offsets) - span)
        codes = np.full(len(data), RETIRED, np.int32)
        codes[active], ranks = pd.factorize(
            uint64_windows(data)[active] & LOW_BYTE_MASKS[span]
        )
        location_columns = (
            pieces[name].to_numpy() for name in ("doc_id", "version", "start")
        )
        return (
            cls(
                *location_columns, encoded.indices.to_numpy(), offsets, codes, codes[:0]
            ),
            ranks,
        )

    @classmethod
    def opening(
        cls, messages: pa.Table, completed_step: DoublingPass
    ) -> tuple["Shard", np.ndarray]:
        """Deserialize the shard from ``messages`` and return it with the reply for each of its codes."""
        messages = messages.sort_by("route")
        state = pa.ipc.open_stream(messages["parcel"][0].as_buffer()).read_next_batch()
        shard = cls(*[column.values.to_numpy() for column in state.columns])
        replies = np.empty(len(shard.routes), np.uint64)
        replies[parcels.parcel_sort_order(shard.routes)] = parcels.unpack_records(
            messages["parcel"][1:], [completed_step.reply_width]
        )[0][0]
        return replace(shard, codes=np.cumsum(shard.codes, dtype=np.int32)), replies

    def _state(self) -> bytes:
        # Codes are mostly consecutive along the text, so they compress very well when delta-encoded.
        delta_encoded = replace(self, codes=np.diff(self.codes, prepend=np.int32(0)))
        arrays = {
            field.name: getattr(delta_encoded, field.name) for field in fields(self)
        }
        state = pa.record_batch(
            {
                name: list_array(array, np.array([0, len(array)]))
                for name, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, state.schema, options=options) as writer:
            writer.write(state)
        return sink.getvalue().to_pybytes()

    def reranked(
        self, bucket_ranks: np.ndarray, buckets: int
    ) -> tuple["Shard", np.ndarray]:
        """Retire positions with unique pairs, and convert the remaining per-bucket ranks to global ranks."""
        is_active = np.append(bucket_ranks > 0, False)[self.codes]
        return (
            replace(self, codes=np.where(is_active, self.codes, RETIRED)),
            bucket_ranks * buckets + self.routes // 2,
        )

    def mail(self, shard_id: int, ranks: np.ndarray, step: DoublingPass) -> pa.Table:
        """Build the messages for ``step``: the shard's distinct pairs, and its state with those pairs as new codes."""
        left = self.codes[: -step.offset]
        right = self.codes[step.offset :]
        active = np.flatnonzero((left != RETIRED) & (right != RETIRED))
        pair_codes, pairs = pd.factorize(
            left[active].astype(np.int64) * len(ranks) + right[active]
        )
        records = [ranks[side_codes] for side_codes in np.divmod(pairs, len(ranks))]
        routes = 2 * (mix64(mix64(records[0]) + records[1]) % step.buckets)

        content_ids = offsets_to_segment_ids(self.content_offsets)[active]
        if step.is_last:
            relative_ids = (self.doc_ids - step.extent.first_id).view(np.uint64)
            records.append(
                _min_by_group(
                    pair_codes, _min_by_group(self.contents, relative_ids)[content_ids]
                )
            )
        else:
            routes += (
                np.bincount(pair_codes, np.bincount(self.contents)[content_ids]) > 1
            )
        codes = np.full(len(self.codes), RETIRED, np.int32)
        codes[active] = pair_codes
        state = replace(
            self,
            codes=codes,
            routes=routes.astype(np.min_scalar_type(2 * step.buckets)),
        )._state()

        routes, packed = parcels.pack_by_route(records, step.widths, routes)
        return pa.table(
            {
                "shard": np.full(len(routes) + 1, shard_id),
                "bucket": np.append(routes // 2, -1 - shard_id),
                "route": np.append(routes, OWN_STATE),
                "parcel": pa.concat_arrays([packed, pa.array([state])]),
            }
        )

    def late_runs(self, first_ids: np.ndarray, length: int) -> pa.Table:
        """Return the byte range of each run of windows that also occur in a document with a smaller id."""
        sizes = np.diff(self.content_offsets)[self.contents]
        piece_indices = np.repeat(np.arange(len(sizes)), sizes)
        window_offsets = concat_ranges(0, sizes)
        codes = self.codes[
            self.content_offsets[self.contents][piece_indices] + window_offsets
        ]
        is_duplicate = (
            np.append(first_ids, np.iinfo(np.int64).max)[codes]
            < self.doc_ids[piece_indices]
        )
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        first = boundaries[::2]
        last = boundaries[1::2] - 1
        piece_indices = piece_indices[first]
        return pa.table(
            {
                "doc_id": self.doc_ids[piece_indices],
                "version": self.versions[piece_indices],
                "start": self.starts[piece_indices] + window_offsets[first],
                "end": self.starts[piece_indices] + window_offsets[last] + length,
            }
        )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(
        groups.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, groups, values)
    return minimums


def _plan_passes(
    span: int, length: int, buckets: int, extent: Extent
) -> Iterator[DoublingPass]:
    rank_width = span
    while span < length:
        offset = min(span, length - span)
        span += offset
        yield DoublingPass(offset, rank_width, buckets, extent, is_last=span == length)
        rank_width = parcels.byte_width(buckets * 256**POSITION_WIDTH - 1)


def _build_initial_messages(
    pieces: DataFrame, span: int, step: DoublingPass
) -> DataFrame:
    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", SHARD_BYTES, row_bytes=1):
            shard, ranks = Shard.of(batch, span)
            yield from shard.mail(batch["row"][0].as_py(), ranks, step).to_batches()

    # Co-locate pieces with the same "kin" key, as they share most pairs. The full sort keeps shards stable on retry.
    ordered = pieces.hint("rebalance", "kin").sortWithinPartitions(
        "kin", "doc_id", "version", "start", "bytes"
    )
    return ordered.withColumn("row", monotonically_increasing_id()).mapInArrow(
        build_messages, MESSAGE_SCHEMA
    )


def _build_next_messages(
    replies: DataFrame, completed_step: DoublingPass, step: DoublingPass
) -> DataFrame:
    def build_messages(messages: pa.Table) -> pa.Table:
        shard, bucket_ranks = Shard.opening(messages, completed_step)
        shard, ranks = shard.reranked(bucket_ranks, completed_step.buckets)
        return shard.mail(messages["shard"][0].as_py(), ranks, step)

    return replies.groupBy("shard").applyInArrow(build_messages, MESSAGE_SCHEMA)


def _sort_buckets(
    messages: DataFrame, step: DoublingPass, workspace: Workspace
) -> DataFrame:
    return workspace.materialize(
        parcels.apply_per_bucket(messages, step.buckets, step.sort, MESSAGE_SCHEMA),
        "ranks",
    )


def find_duplicate_windows(
    pieces: DataFrame, extent: Extent, length: int, workspace: Workspace
) -> DataFrame:
    """Find runs of ``length``-byte windows that also occur in a document with a smaller id.

    Returns ``doc_id``, ``version``, ``start`` and ``end`` for each run; runs may overlap. ``pieces`` is the output of
    ``cut_pieces``, materialized in ``workspace``, and is released by this function.
    """
    num_positions = pieces.select(F.sum(F.length("bytes"))).first()[0] or 0
    buckets = choose_task_count(
        pieces.sparkSession, num_positions, POSITIONS_PER_BUCKET, SHARD_BYTES // 4
    )
    span = min(INITIAL_SPAN, length - 1)
    current_step, *remaining_steps = _plan_passes(span, length, buckets, extent)

    replies = _sort_buckets(
        _build_initial_messages(pieces, span, current_step), current_step, workspace
    )
    workspace.release(pieces)
    for step in remaining_steps:
        previous_replies, replies, current_step = (
            replies,
            _sort_buckets(
                _build_next_messages(replies, current_step, step), step, workspace
            ),
            step,
        )
        workspace.release(previous_replies)

    def extract_duplicate_runs(messages: pa.Table) -> pa.Table:
        shard, first_ids = Shard.opening(messages, current_step)
        return shard.late_runs(first_ids.view(np.int64) + extent.first_id, length)

    return replies.groupBy("shard").applyInArrow(
        extract_duplicate_runs, "doc_id long, version long, start long, end long"
    )
