"""Tests for the built-in corpus queries and the corpus pipeline, run on the sample tables."""

import hashlib
import html
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_repeats import brute_force_repeats
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tickerloom.llm import queries
from tickerloom.plans.plain_sql import load_sql
from tickerloom.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(small_data):
    return collect_sorted_rows(
        run_sql(small_data, "SELECT doc_id, text FROM documents")
    )


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def run_pipeline_stages(spark, df, data_dir):
    return [
        df := materialize(stage(spark, df, data_dir), name)
        for name, stage in corpus_pipeline.STAGES
    ]


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_DIR.glob("*.sql"))
)
def test_query_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_data),
        small_data,
        load_sql(name, queries.SQL_DIR),
    )


def test_page_texts_extracts_article_text(spark, small_data):
    expected = []
    for page_id, url, page_html in collect_sorted_rows(
        run_sql(small_data, "FROM pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, small_data), expected)


def test_repeat_removal_matches_brute_force(spark, small_data, texts):
    reference_rows = brute_force_repeats(texts, 50)
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in reference_rows
    ]
    assert_rows_equal(queries.repeat_removal(spark, small_data), expected)


def test_token_digests_match_reference_tokenizer(spark, small_data, texts, library):
    encoded = [(doc_id, library.encode(text).ids) for doc_id, text in texts]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(library.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded
    ]
    assert_rows_equal(queries.token_digests(spark, small_data), expected)


def test_source_mix_meets_targets(spark, small_data):
    mix_pdf = queries.source_mix(spark, small_data).toPandas()
    source_stats = mix_pdf.groupby(["source_size", "target"], as_index=False).agg(
        taken=("taken", "sum"), most=("size", "max")
    )
    assert (
        source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
        and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.most / 2
    ).all()


def test_source_mix_sizes_and_targets_match_reference_water_filling(spark, small_data):
    documents = collect_sorted_rows(
        run_sql(small_data, "SELECT doc_id, source, text FROM documents")
    )
    documents, sizes = [
        (doc_id, source, len(text.encode().split()))
        for doc_id, source, text in documents
    ], Counter()
    for _, source, size in documents:
        sizes[source] += size
    weights, targets, remaining = (
        dict(zip(sorted(sizes), itertools.cycle((5, 2, 1)))),
        {},
        1.5 * sizes.total(),
    )
    while capped_sources := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]
    targets |= {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, source, size in documents
    ]
    assert_rows_equal(queries.source_mix(spark, small_data).drop("taken"), expected)


def test_language_accuracy_on_held_out_documents(spark, small_data):
    labels = dict(
        collect_sorted_rows(run_sql(small_data, "SELECT doc_id, lang FROM documents"))
    )
    predictions = collect_sorted_rows(
        queries.language_predictions(spark, small_data).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(predictions) > len(labels) / 5
        and np.mean([labels[doc_id] == lang for doc_id, lang in predictions]) > 0.98
    )


def test_toxicity_f1_score_on_held_out_documents(spark, small_data):
    labels = dict(
        collect_sorted_rows(run_sql(small_data, "SELECT doc_id, toxic FROM labels"))
    )
    predictions = collect_sorted_rows(
        queries.toxicity_scores(spark, small_data).where("held_out"),
        "doc_id",
        "predicted",
    )
    confusion = Counter(
        (labels[doc_id], prediction)
        for doc_id, prediction in predictions
        if doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_each_pipeline_stage_transforms_its_input(spark, small_data, texts, library):
    documents_df = queries.read_documents(spark, small_data)
    *stage_dfs, tokens_df = run_pipeline_stages(spark, documents_df, small_data)
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, trimmed, mixed = (
        collect_sorted_rows(stage_df, "doc_id", "text") for stage_df in stage_dfs
    )

    assert set(deduplicated) < set(filtered) < set(texts) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    assert (
        len(trimmed) == len(deduplicated)
        and trimmed != deduplicated
        and stage_dfs[2].where("n_chars != length(text)").isEmpty()
    )
    for (_, text), (_, _, spans, retained) in zip(
        trimmed, brute_force_repeats(deduplicated, 50)
    ):
        assert 0 <= len(retained) - len(text.encode()) <= 6 * len(spans)
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) == 2
    assert_rows_equal(
        tokens_df.select("doc_id", "token_ids"),
        [(doc_id, library.encode(text).ids) for doc_id, text in mixed],
    )


def test_tokenization_stage_hashes_decoded_text(spark, folder, library):
    # Synthetic test data.
    rows = [(1, random_text(40, 1)), (2, "Giá  CỔ PHIẾU tăng 5%"), (3, ""), (4, None)]
    decoded = [
        (doc_id, library.decode(library.encode(text or "").ids, False))
        for doc_id, text in rows
    ]
    tokens_df = corpus_pipeline.tokenized(
        spark, create_documents_df(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    expected = [(doc_id, sha256(text.encode())) for doc_id, text in decoded]
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256"), expected)


def test_pipeline_handles_edge_case_rows(spark, folder, library):
    long_text = random_text(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (None, "no id"),
    ]
    create_df(spark, "doc_id long, toxic int", (None, None), (3, 0)).write.parquet(
        f"{folder}/labels.parquet"
    )
    *stage_dfs, tokens_df = run_pipeline_stages(
        spark,
        with_conflicting_columns(create_documents_df(spark, rows, DOCUMENTS_SCHEMA)),
        folder,
    )
    for stage_df in stage_dfs:
        assert_conflicting_columns_preserved(stage_df)
    expected_counts = {
        (doc_id, len(library.encode(text or "").ids))
        for doc_id, text in rows
        if doc_id != 4
    }
    assert set(collect_sorted_rows(tokens_df, "doc_id", "n_tokens")) == expected_counts


def test_pipeline_handles_empty_tables(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
