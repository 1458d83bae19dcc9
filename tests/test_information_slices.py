"""Tests for per-slice neighbour counting in the k-NN mutual information estimator."""

import tracemalloc

import numpy as np
import pytest

from callworthy.operators import information


@pytest.mark.parametrize("n_classmates", [0, 2, 6, 7, 20, 26, 27, 100])
def test_batched_interior_counts_match_unbatched_counts(monkeypatch, n_classmates):
    monkeypatch.setattr(information, "_INTERVALS_AT_ONCE", 10)
    points = np.sort(np.random.default_rng(0).normal(size=200)).astype(complex)
    class_points = points[::2][:n_classmates]
    expected = information._count_inside(
        points, information._knn_intervals(class_points, 3)[:, 3:-3]
    )
    assert (
        np.concatenate(
            list(information._interior_neighbour_counts(points, class_points, 3))
        ).tolist()
        == expected.tolist()
    )


def test_counting_full_slice_has_bounded_peak_memory():
    points = np.arange(information.VALUES_PER_SLICE, dtype=complex)
    tracemalloc.start()
    try:
        n_processed = sum(
            map(len, information._interior_neighbour_counts(points, points, 3))
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_processed == len(points) - 6 and points.nbytes + peak < 32 * 2**20
