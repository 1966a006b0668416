"""Validate chat transcripts and apply the minimum-cost edits that make them usable for training.

Each conversation is encoded as a signature with one letter per turn. The distinct signatures are range-partitioned and
sorted by suffix, so that each task builds one branch of the graph in ``repair_automaton``; only the path on the
boundary between two partitions is solved in both. The edits are then joined back to the turns.

No task collects a conversation's texts: turns are sorted in evenly sized partitions and edited row by row, even if one
conversation holds a third of them. Only its signature and audit string, one letter per turn, are held in a single row.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    char,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    left,
    length,
    lit,
    regexp_count,
    reverse,
    right,
    sha2,
    shiftright,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from tickerloom.llm.batches import (
    offsets_to_segment_ids,
    concat_ranges,
    split_batches,
    text_bytes,
)
from tickerloom.llm.expressions import valid_utf8
from tickerloom.llm.repair_automaton import (
    DELETE,
    INSERT,
    KEEP,
    INVALID_SYMBOL,
    EditCosts,
    SuffixGraph,
)
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import range_partition_and_sort
from tickerloom.runtime import Workspace, materialize, eager_shuffle_cleanup

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
FAULTS = ("blank", "duplicate", "truncated")
VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
# Signatures are aggregated in two stages, from row ranges of at most 2 ** STRETCH_BITS turns.
STRETCH_BITS = 12
DIGESTS_PER_BATCH = 4096


class RepairResult(NamedTuple):
    """The two materialized outputs of a repair.

    ``report`` has one row per ``conv_id``: counts of missing turn numbers (``gaps``), of ``blank``, ``duplicate`` and
    ``truncated`` turns, and of ``illegal`` role transitions, plus the repair's ``cost`` and edit script (``audit``).
    ``turns`` has the repaired conversations: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and the one-letter
    code of the ``edit`` that produced the turn.
    """

    report: DataFrame
    turns: DataFrame


def _with_faults(turns: DataFrame) -> DataFrame:
    """Return each turn without its text, adding its role's ``initial`` and its first matching ``fault``, if any."""
    initial = left("role", lit(1))
    turn_features = turns.select(
        "conv_id",
        "_row",
        when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"),
        right(btrim("text", lit(WHITE_SPACE)), lit(1)).alias("ending"),
        unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)).alias(
            "content"
        ),
    )
    occurrences = turn_features.groupBy("conv_id", "content").agg(
        F.min("_row").alias("first"), count("*").alias("times")
    )
    fault = (
        when(col("ending") == "", "blank")
        .when(col("_row") > col("first"), "duplicate")
        .when(~col("ending").isin(*SENTENCE_TERMINATORS), "truncated")
    )
    duplicates = occurrences.filter("times > 1")
    return join_null_safe(
        turn_features, duplicates, ["conv_id", "content"], "left"
    ).withColumn("fault", fault)


def _in_order(*fields: str | Column) -> Column:
    return sort_array(collect_list(struct(*fields))).alias("parts")


def _compute_signatures(flagged_turns: DataFrame) -> DataFrame:
    """Return each conversation's ``signature``, fault counts and ``_row`` ranges (``stretches``)."""
    symbol = (
        when(col("fault").isNull(), col("initial"))
        .when(col("fault") == "truncated", translate("initial", "suao", "SUAO"))
        .otherwise(INVALID_SYMBOL)
    )
    concat_exprs = {
        name: array_join(f"parts.{name}", "") for name in ("initial", "signature")
    }
    row_ranges = flagged_turns.groupBy("conv_id", shiftright("_row", STRETCH_BITS)).agg(
        _in_order("_row", "initial", symbol.alias("signature")),
        struct(F.min("_row").alias("start"), count("*").alias("size")).alias("stretch"),
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
    )
    conversations = (
        row_ranges.withColumns(concat_exprs)
        .groupBy("conv_id")
        .agg(
            _in_order("stretch", *concat_exprs),
            *[F.sum(fault).alias(fault) for fault in FAULTS],
        )
        .withColumns(concat_exprs)
    )
    illegal_count = (
        length("initial") - 1 - regexp_count("initial", lit(VALID_TRANSITION_PATTERN))
    ).cast("long")
    row_ranges = col("parts.stretch").alias("stretches")
    return conversations.select(
        "conv_id", "signature", row_ranges, *FAULTS, illegal_count.alias("illegal")
    )


def _find_min_cost_repairs(conversations: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the minimum repair ``cost`` and its edit script (``audit``) for each distinct ``signature``."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph(costs)
        for batch in filter(len, batches):
            min_costs, audits = zip(*map(graph.repair, batch["signature"].to_pylist()))
            yield pa.record_batch(
                {"signature": batch["signature"], "cost": min_costs, "audit": audits}
            )

    signatures = (
        conversations.select("signature")
        .distinct()
        .withColumn("ending", reverse("signature"))
    )
    sorted_by_suffix = (
        signatures.repartitionByRange("ending")
        .sortWithinPartitions("ending")
        .drop("ending")
    )
    return sorted_by_suffix.mapInArrow(
        solve_partition, "signature string, cost long, audit string"
    )


def _expand_edit_scripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand edit scripts to one row per repaired turn, with its source ``_row`` (negative for inserted turns)."""
    for batch in split_batches(batches, "audit"):
        edits, offsets = text_bytes(batch["audit"])
        starts, sizes = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        source_rows = -1 - np.arange(len(edits))
        source_rows[edits != ord(INSERT)] = concat_ranges(starts, sizes)
        is_retained = edits != ord(DELETE)
        conv_indices = offsets_to_segment_ids(offsets)[is_retained]
        lengths = np.bincount(conv_indices, minlength=len(batch))
        turns = concat_ranges(0, lengths)
        columns = {
            "turn": turns,
            "later": lengths[conv_indices] - turns - 1,
            "edit": edits[is_retained].astype(np.int32),
        }
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(conv_indices),
                "_row": source_rows[is_retained],
                **columns,
            }
        )


def _apply_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    audits = repairs.select("conv_id", "stretches", "audit")
    edits = audits.mapInArrow(
        _expand_edit_scripts, "conv_id long, _row long, turn long, later long, edit int"
    )
    # Roles alternate in a repaired conversation, which always ends with an assistant turn.
    expected_role = when(col("later") % 2 == 0, "assistant").otherwise("user")
    return edits.join(turns.select("_row", "role", "text"), "_row", "left").select(
        "conv_id",
        "turn",
        when(col("edit") == ord(KEEP), col("role"))
        .otherwise(expected_role)
        .alias("role"),
        coalesce("text", lit("")).alias("text"),
        char("edit").alias("edit"),
    )


def _count_missing_turns(turns: DataFrame) -> DataFrame:
    missing_count = (
        F.max("turn").cast("decimal(20)") - F.min("turn") + 1 - count_distinct("turn")
    )
    return turns.groupBy("conv_id").agg(
        coalesce(missing_count, lit(0)).try_cast("long").alias("gaps")
    )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) at minimum edit cost.

    A repaired conversation is either empty or an optional system turn followed by user/assistant pairs; roles are
    identified by their first letter. Turns can be kept, deleted, relabelled with the expected role, or inserted with
    empty text. Blank turns and duplicates of an earlier role and text are always deleted. A turn that doesn't end a
    sentence counts as truncated and costs extra to keep. Ties go to the repair whose audit sorts first alphabetically.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated as empty, rows with
    a null ``conv_id`` form one conversation, and a repeated row counts as a duplicate. Texts are checked in full, other
    columns are ignored, and empty input returns no rows. ``gaps`` is null if it overflows 64 bits.
    """
    spark = conversations.sparkSession
    key_columns = [col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    cleaned = conversations.select(
        *key_columns, valid_utf8("role"), valid_utf8()
    ).fillna({"role": "", "text": ""})
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        turns = range_partition_and_sort(
            cleaned, ["conv_id"], ["turn", "role", "text"], workspace.materialize
        )
        signatures = workspace.materialize(
            _compute_signatures(_with_faults(turns)), "signatures"
        )
        repairs = join_null_safe(
            signatures, _find_min_cost_repairs(signatures, costs), ["signature"]
        ).drop("signature")
        repairs = materialize(
            join_null_safe(repairs, _count_missing_turns(turns), ["conv_id"]), "repairs"
        )
        report = repairs.select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")
        return RepairResult(
            report, materialize(_apply_edits(turns, repairs), "repaired-turns", "zstd")
        )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its turns as ``role:text`` lines, for comparing versions.

    Hashing is sequential, so each conversation streams through a single task, which holds one batch at a time.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, line in group:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            ids, values = zip(*chunk)
            yield pa.record_batch(
                {"conv_id": pa.array(ids, pa.int64()), "sha256": values}
            )

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = sorted_turns.select(
        "conv_id", concat_ws(":", "role", "text").cast("binary")
    )
    return lines.mapInArrow(hash_partition, "conv_id long, sha256 string")
