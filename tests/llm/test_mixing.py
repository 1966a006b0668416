"""Tests for water-filling budget allocation and per-source document sampling."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tickerloom.llm import mixing
from tickerloom.llm.mixing import mix_sources, plan_mix, water_fill

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "budget, targets",
    [
        (16, [10, 4, 2, 0, 0]),
        (110, [20, 60, 30, 0, 0]),
        (200, [20, 80, 100, 0, 0]),
        (10**6, [20, 80, 2000, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, targets):
    sources = [
        ("a", 10, 5.0),
        ("b", 40, 2.0),
        ("c", 1000, 1.0),
        ("d", 0, 9.0),
        ("e", 50, 0.0),
    ]
    targets_df = water_fill(
        create_df(spark, "source string, source_size long, weight double", *sources),
        budget,
        2,
    )
    assert_rows_equal(
        targets_df.select("source", "target"), list(zip("abcde", map(float, targets)))
    )


def test_mix_is_within_half_a_document_of_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "SEGMENT_BITS", 3)
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "é", None], [6, 1, 2, 1], k=1500)
    documents_df = create_documents_df(
        spark,
        [(n, "w " * rng.randint(1, 40), s) for n, s in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    plan_df = plan_mix(documents_df, (5, 2, 1), budget=1.2)
    rows = collect_sorted_rows(plan_df)
    sizes, targets = ({row[1]: row[column] for row in rows} for column in (3, 4))
    assert targets["a"] == 2 * sizes["a"] and targets[None] == 2 * sizes[None]
    assert targets["Z"] == pytest.approx(5 * targets["é"])
    assert sum(targets.values()) == pytest.approx(1.2 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row[1] == source]
        assert (
            abs(sum(size * copies for _, _, size, _, _, copies in source_rows) - target)
            <= 20
        )
        assert all(abs(row[5] - target / sizes[source]) < 1 for row in source_rows)

    assert rows == collect_sorted_rows(
        plan_mix(documents_df.repartition(7, "text"), (5, 2, 1), budget=1.2)
    )
    assert rows != collect_sorted_rows(
        plan_mix(documents_df, (5, 2, 1), budget=1.2, seed=1)
    )
    mixed_df = mix_sources(documents_df, (5, 2, 1), budget=1.2)
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        {row[:1]: row[5] for row in rows}
    )
    assert "Python" not in get_physical_plan(plan_df) + get_physical_plan(mixed_df)


def test_handles_edge_case_rows_and_weights_keyed_by_source(spark):
    rows = [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "a\xa0b\vc", None),
        (3, "a\xa0b\vc", None),
        (None, "a", None),
    ]
    rows += [(4, "word " * 200_000, "unnamed")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    weights = {None: 1, "blank": 1, "absent": 1}
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (3, 2, 2),
        (None, 1, 2),
        (4, 200_000, 0),
    ]
    assert_rows_equal(
        plan_mix(documents_df, weights).select("doc_id", "size", "copies"), expected
    )
    mixed_df = mix_sources(documents_df, weights)
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), rows[2:5] * 2)
    assert_conflicting_columns_preserved(mixed_df)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_documents_df(spark, [], DOCUMENTS_SCHEMA)
    assert plan_mix(empty_df, [1]).count() == 0
    with pytest.raises(ValueError, match="weight"):
        plan_mix(empty_df, [1, -1])
