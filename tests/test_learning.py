"""Tests for nearest neighbours, oversampling, folds, classifiers and scores against brute-force NumPy results."""

import tracemalloc

import numpy as np
import pytest

from tests.support import create_df
from tickerloom.operators import arrays
from tickerloom.runtime import materialize


def create_points_df(spark, labels, vectors, label_col="label"):
    rows = [
        (int(label), point_id, vector.tolist())
        for point_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    return create_df(
        spark, f"{label_col} int, id bigint, vector array<double>", *rows
    ).repartition(3)


def intra_class_distances(labels, vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    distances[(labels[:, None] != labels[None]) | np.eye(len(labels), dtype=bool)] = (
        np.inf
    )
    return distances


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [300, 120, 40])
    return labels, rng.normal(size=(len(labels), 4)) + np.eye(3, 4)[labels] * 1.5


def test_collect_sums_tree_aggregates_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(arrays, "FAN_IN", 2)

    def compute_partial_sums(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return (
            arrays.make_partial_sum_batch(key, np.array([ids.sum() * key, 1]))
            for key in range(3)
        )

    sums = arrays.collect_sums(
        spark.range(70, numPartitions=7).mapInArrow(
            compute_partial_sums, arrays.PARTIAL_SUMS_SCHEMA
        ),
        3,
        7,
    )
    assert sums.tolist() == [[0, 7], [2415, 7], [4830, 7]]


def test_large_partial_sums_are_batched_and_summed_without_extra_copies():
    partial_sum = np.ones(1 << 20)
    arrays.make_partial_sum_batch(0, partial_sum)
    tracemalloc.start()
    try:
        total = arrays._sum_partials(
            arrays.make_partial_sum_batch(0, partial_sum) for _ in range(8)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        (total == 8).all()
        and (partial_sum == 1).all()
        and peak_bytes < 1.5 * partial_sum.nbytes
    )
