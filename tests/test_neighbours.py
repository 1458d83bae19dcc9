"""Tests comparing nearest-neighbour search and the operators that use it with brute-force implementations."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callworthy.campaign import NUMERIC_FEATURES
from callworthy.functions.hashing import standard_normal
from callworthy.operators.balance import TEXT_FEATURES, oversample_minority
from callworthy.operators.features import is_complete
from callworthy.operators.information import neighbour_mutual_information
from callworthy.queries import inputs
from callworthy.runtime import create_local_df
from tests import brute_force, builders
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def contacts_dir(spark, tmp_path_factory):
    contacts = builders.make_random_contacts(1_200, odd_share=0.02)
    return builders.append_rows(tmp_path_factory.mktemp("contacts"), contacts=contacts)


@pytest.fixture(scope="module")
def split_distances(spark, contacts_dir):
    """Return the train split, the test split and the test-to-train Euclidean distance matrix."""
    features_pdf = inputs.load_encoded_features(spark, contacts_dir).toPandas()
    train_pdf = features_pdf[features_pdf.split == "train"]
    test_pdf = features_pdf[features_pdf.split == "test"]
    diffs = brute_force.build_design_matrix(test_pdf, train_pdf)[
        :, None
    ] - brute_force.build_design_matrix(train_pdf, train_pdf)
    return train_pdf, test_pdf, np.linalg.norm(diffs, axis=2)


def make_edge_case_points(n):
    """Generate points on a coarse grid to force distance ties; a third are duplicates and two are outliers."""
    rng = np.random.default_rng(5)
    vectors = np.column_stack(
        [rng.integers(0, 4, (n, 3)), rng.normal(size=n).round(1), np.ones(n)]
    )
    vectors[::3] = vectors[0]
    vectors[1], vectors[2] = 1e6, -1e-7
    return rng.permutation(n) - 20, vectors


def make_points_df(spark, ids, vectors):
    rows = [
        (int(key), int(key % 2), int(key % 3), vector.tolist())
        for key, vector in zip(ids, vectors, strict=True)
    ]
    return create_local_df(
        spark, rows, "id long, y int, fold int, vector array<double>"
    )


def test_oversampling_interpolates_between_nearest_minority_neighbours(
    spark, contacts_dir
):
    train_df = inputs.train_features(spark, contacts_dir).where(is_complete())
    rows = train_df.collect()
    minority = [row for row in rows if row.y == 1]
    ids = np.array([row.client_index for row in minority])
    numeric = np.array(
        [[row[name] for name in NUMERIC_FEATURES] for row in minority], float
    )
    categorical = np.array(
        [[row[name] for name in TEXT_FEATURES] for row in minority], object
    )
    mismatch_penalty = statistics.median(numeric.std(axis=0)) ** 2

    synthetic = oversample_minority(train_df).toArrow()
    assert sorted(synthetic["synthetic_no"].to_pylist()) == list(
        range(1, len(rows) - 2 * len(minority) + 1)
    )
    assert np.mean(synthetic["gap"]) == pytest.approx(0.5, abs=0.06)
    assert len(synthetic["source_index"].unique()) > 0.7 * len(minority)
    for sample in synthetic.to_pylist():
        source, neighbour = (
            np.flatnonzero(ids == sample[name])[0]
            for name in ("source_index", "neighbour_index")
        )
        distances = np.sqrt(
            ((numeric - numeric[source]) ** 2).sum(1)
            + mismatch_penalty * (categorical != categorical[source]).sum(1)
        )
        distances[source] = np.inf
        k_nearest = brute_force.find_k_nearest(distances, ids, 5)
        assert neighbour in k_nearest
        interpolated = numeric[source] + sample["gap"] * (
            numeric[neighbour] - numeric[source]
        )
        assert [sample[name] for name in NUMERIC_FEATURES] == pytest.approx(
            interpolated
        )
        for name, values in zip(TEXT_FEATURES, categorical[k_nearest].T, strict=True):
            counts = Counter(values)
            assert sample[name] == min(
                counts, key=lambda value: (-counts[value], value is not None, value)
            )
    assert_same_rows(oversample_minority(train_df.repartition(7)), synthetic)


def test_minority_class_with_five_rows_is_not_oversampled(spark):
    rows = [(key, int(key < 5), float(key), "a") for key in range(30)]
    train_df = create_local_df(
        spark, rows, "client_index long, y int, x double, t string"
    )
    assert oversample_minority(train_df, numeric=["x"], text=["t"]).isEmpty()


def test_knn_mutual_information_matches_brute_force_across_slices(spark):
    rng = np.random.default_rng(2)
    y = (rng.random(400) < 0.15).astype(int)
    columns = {
        "smooth": rng.normal(2 * y),
        "tied": rng.binomial(12, 0.1 + 0.2 * y).astype(float),
        "patchy": np.where(rng.random(400) < 0.3, np.nan, rng.exponential(1 + 3 * y)),
        "rare": np.where(y * np.cumsum(y) > 3, np.nan, 1.0),
    }
    records = [
        (
            key,
            int(y[key]),
            *(
                None if np.isnan(values[key]) else float(values[key])
                for values in columns.values()
            ),
        )
        for key in range(400)
    ]
    df = create_local_df(
        spark,
        records,
        "key long, y int, " + ", ".join(f"{name} double" for name in columns),
    )

    def digamma(n):
        return -np.euler_gamma + sum(1 / i for i in range(1, n))

    def estimate_mutual_information(feature_index, values):
        noise = np.ravel(
            df.select(standard_normal("ties:42", "key", lit(feature_index))).collect()
        )
        not_null = ~np.isnan(values)
        points = values[not_null].astype(np.longdouble) + 1e-9 * noise[not_null]
        labels = y[not_null]
        distances = np.abs(points[:, None] - points)
        radii = np.sort(np.where(labels[:, None] == labels, distances, np.inf))[:, 3]
        n_within_radius = (distances < radii[:, None]).sum(1)
        class_sizes = np.bincount(labels)[labels]
        return (
            digamma(len(points))
            + digamma(3)
            - np.mean([digamma(n) for n in (*n_within_radius, *class_sizes)]) * 2
        )

    actual = neighbour_mutual_information(
        df, list(columns), "key", values_per_slice=60
    ).collect()
    expected = {
        name: estimate_mutual_information(i, values)
        for i, (name, values) in enumerate(columns.items())
        if name != "rare"
    }
    assert {row.feature: row.mutual_information for row in actual} == pytest.approx(
        expected | {"rare": None}
    )
    assert {row.feature: row.n_rows for row in actual} == {
        n: np.sum(~np.isnan(v)) for n, v in columns.items()
    }
