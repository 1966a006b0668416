"""Suffix-array deduplication: remove each long repeated substring from all but the first document containing it.

Exact duplicates are detected by SHA-256, and only the first copy is searched. ``repeat_screen`` filters out text that
cannot repeat, ``prefix_doubling`` ranks the remaining suffixes, and this module merges duplicate windows into spans
and removes them. The result is exact, with no false positives or false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.llm.expressions import bind_once, document_id
from tickerloom.llm.prefix_doubling import find_duplicate_windows
from tickerloom.llm.repeat_screen import Extent, cut_pieces, suspect_runs
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import Workspace, materialize, eager_shuffle_cleanup

MIN_REPEAT_BYTES = 50
# The version column is a hash of the text, which distinguishes different texts with the same doc_id.
KEY_COLUMNS = ["doc_id", "version"]


def _key_columns() -> list[Column]:
    return [document_id(), xxhash64(col("text").cast("string")).alias("version")]


def _find_exact_duplicate_runs(digests: DataFrame) -> DataFrame:
    """Return one full-length run for each text that exactly duplicates a document with a smaller id."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = join_null_safe(
        digests, groups.filter("copies > 1"), ["digest"]
    ).filter("doc_id > first_id")
    return duplicates.select(
        *KEY_COLUMNS, lit(0).alias("start"), col("size").alias("end")
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent runs into a sorted ``spans`` array."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("is_apart", col("start") > max_prev_end)
        .withColumn("span", count_if("is_apart").over(window))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(
            struct(
                F.min("start").cast("int").alias("start"),
                F.max("end").cast("int").alias("end"),
            ).alias("range")
        )
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list("range")).alias("spans"))
    )


def _with_repeat_spans(documents: DataFrame, min_length: int) -> DataFrame:
    """Return each document as a ``row`` struct, along with the ``spans`` to remove."""
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    spark = documents.sparkSession
    size = length("bytes").alias("size")
    texts = (
        documents.select(*_key_columns(), _bytes(col("text")).alias("bytes"))
        .dropna()
        .filter(size >= min_length)
    )
    with eager_shuffle_cleanup(spark), Workspace(spark) as workspace:
        digests = workspace.materialize(
            texts.select(*KEY_COLUMNS, size, sha2("bytes", 256).alias("digest")),
            "digests",
        )
        extent = Extent.of(digests)
        duplicates = workspace.materialize(
            _find_exact_duplicate_runs(digests), "copies"
        )
        candidate_runs = suspect_runs(
            texts.join(duplicates, KEY_COLUMNS, "left_anti"), extent, min_length
        )
        candidate_runs = workspace.materialize(candidate_runs, "suspect-runs")
        segments = workspace.materialize(
            cut_pieces(texts, candidate_runs, min_length), "suspect-pieces"
        )
        workspace.release(digests, candidate_runs)
        runs = find_duplicate_windows(segments, extent, min_length, workspace).union(
            duplicates
        )
        spans = materialize(_merged(runs), "repeated-spans")
    joined = documents.select(*_key_columns(), struct("*").alias("row")).join(
        spans, KEY_COLUMNS, "left"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _bytes(text: Column) -> Column:
    return text.cast("string").cast("binary")


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given ``direction``."""

    def skip_continuation_byte(pos: Column, _: Column) -> Column:
        return when(
            substr(data, pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos + direction
        ).otherwise(pos)

    return aggregate(sequence(lit(1), lit(3)), position, skip_continuation_byte)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that fall outside all ``spans``."""

    def extract_gaps(data: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(data, start, 1)
                end = _snap_to_char_boundary(data, end, -1)
            return substr(data, start + 1, end - start).cast("string")

        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(data)),
            slice_gap,
        )

    return array_join(bind_once(_bytes(text), extract_gaps), "").cast("binary")


def find_repeats(documents: DataFrame, min_length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Find duplicate substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for every input row.

    A UTF-8 byte is removed if it is part of a ``min_length``-byte substring that also occurs in a document with a
    smaller id. ``spans`` lists the maximal runs of such bytes as half-open ranges from ``start`` to ``end``, and
    ``kept`` holds the remaining bytes. Substrings are matched against the original input and never cross documents.

    Texts are not truncated, and null is treated as empty. Substrings repeated only within a document are retained, and
    rows with the same id are not deduplicated against each other. Rows with a null id are left unchanged and don't
    affect other rows. Empty input returns no rows.
    """
    text = col("row.text")
    return _with_repeat_spans(documents.select("doc_id", "text"), min_length).select(
        "row.doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all rows and columns.

    A character partly covered by a span is removed entirely, so texts remain valid UTF-8. Nulls are preserved, and a
    text may become empty.
    """
    text, spans = col("row.text"), col("spans")
    deduped = when(
        F.size(spans) > 0,
        _remove_spans(text, spans, whole_characters=True).cast("string"),
    ).otherwise(text)
    return (
        _with_repeat_spans(documents, min_length)
        .select(col("row").withField("text", deduped).alias("row"))
        .select("row.*")
    )
