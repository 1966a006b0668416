"""Test tiled embedding deduplication against a brute-force all-pairs comparison in NumPy."""

import math

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    reference_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickerloom.llm import embedding_duplicates
from tickerloom.llm.embedding_duplicates import (
    SuffixBounds,
    find_embedding_duplicates,
    principal_axes,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count, dim, decay):
    rng = np.random.default_rng(0)
    scales = decay ** np.arange(dim)
    centroids = rng.normal(size=(count // 6, dim))
    vectors = centroids[rng.integers(len(centroids), size=count)] + 0.33 * rng.normal(
        size=(count, dim)
    )
    return vectors * scales @ np.linalg.qr(rng.normal(size=(dim, dim))).Q


@pytest.mark.parametrize("decay", [1.0, 0.7])
def test_links_and_groups_match_brute_force_across_tiles(spark, monkeypatch, decay):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(embedding_duplicates, "PATCH_VECTORS", 16)
    vectors = make_clustered_vectors(400, 40, decay)
    dense_cluster = vectors[0] + 0.001 * np.random.default_rng(1).normal(size=(120, 40))
    vectors = np.vstack([vectors, dense_cluster, np.tile(vectors[1], (100, 1))])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = find_embedding_duplicates(
        create_documents_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [
            (node, int(adjacency[node].sum()), root, node == root)
            for node, root in roots.items()
        ],
    )


def test_clustered_vectors_are_replicated_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 100)
    row_counts = []
    original_tiles = embedding_duplicates._tiles

    def tiles_spy(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_duplicates, "_tiles", tiles_spy)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 64))[
        rng.integers(200, size=4_000)
    ] + 0.33 * rng.normal(size=(4_000, 64))
    result_df = find_embedding_duplicates(
        create_documents_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )
    link_counts = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9).sum(
        axis=1
    ) - 1
    assert_rows_equal(
        result_df.select("vec_id", "n_links"), list(enumerate(link_counts.tolist()))
    )
    assert sum(row_counts) < 1.5 * len(vectors)


def test_principal_axes_are_ordered_and_bounds_prune_only_non_matches(spark):
    vectors = make_clustered_vectors(300, 64, 0.97)
    rotated = l2_normalize(vectors) @ principal_axes(
        create_documents_df(
            spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
        ),
        64,
    )
    assert (np.diff((rotated**2).sum(axis=0)) <= 1e-9).all()
    rows, columns = SuffixBounds(rotated).survivors(
        np.arange(20), np.arange(20, 300), 0.9
    )
    similar_pairs = np.argwhere(rotated[:20] @ rotated[20:].T >= 0.9) + [0, 20]
    assert (
        len(similar_pairs)
        and set(similar_pairs[:, 0]) <= set(rows)
        and set(similar_pairs[:, 1]) <= set(columns)
    )
    assert len(columns) < 140


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors, 10))
    expected = [(node, 0, node, True) for node, _ in rows]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    expected += [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]
    rows += [(5, [1.0] + [0.0] * 5000), (6, [2.0] + [0.0] * 5000), (None, [1.0, 0.0])]
    expected += [(5, 1, 5, True), (6, 1, 5, False), (None, 0, None, True)]
    assert_rows_equal(
        find_embedding_duplicates(
            with_conflicting_columns(
                create_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
            )
        ),
        expected,
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000001])]
    result_df = find_embedding_duplicates(
        create_documents_df(spark, rows, EMBEDDINGS_SCHEMA), threshold=0.8
    )
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicates(
            create_documents_df(spark, [], EMBEDDINGS_SCHEMA)
        ).count()
        == 0
    )
