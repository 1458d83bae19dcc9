"""Tests for feature engineering, lookups, encoding and splitting on inputs with known expected results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from callworthy.campaign import SEASONAL_PRIOR
from callworthy.operators.cleaning import winsorize
from callworthy.operators.encoding import OrdinalCodes
from callworthy.operators.features import add_row_features
from callworthy.operators.lookups import Lookups
from callworthy.operators.profiling import preview_rows
from callworthy.operators.splitting import stratified_split
from callworthy.queries.preparation import assign_client_index
from callworthy.runtime import create_local_df
from tests import builders
from tests.comparison import assert_same_rows

FEATURE_CASES = [
    (
        {"pdays": -1},
        {
            "was_previously_contacted": 0,
            "days_since_contact": 0,
            "contact_recency_score": 0.0,
        },
    ),
    (
        {"pdays": None},
        {
            "was_previously_contacted": 1,
            "days_since_contact": None,
            "contact_recency_score": None,
        },
    ),
    ({"pdays": 9, "poutcome": "success"}, {"contact_recency_score": 0.1}),
    (
        {"pdays": 9, "poutcome": None},
        {"contact_recency_score": 0.05, "contact_channel_trust": "telephone"},
    ),
    ({"pdays": 2**31 - 1}, {"contact_recency_score": 2.0**-32}),
    ({"campaign": 1, "previous": 3}, {"campaign_intensity": 0.25}),
    ({"campaign": 2, "previous": -2}, {"campaign_intensity": 2.0}),
    ({"campaign": 2**31 - 1, "previous": 2**31 - 1}, {"campaign_intensity": 0.5}),
    (
        {"age": 29, "month": "mar"},
        {"age_life_stage": "young_adult", "is_high_season": 1},
    ),
    (
        {"age": 30, "month": "MAR"},
        {"age_life_stage": "family_formation", "is_high_season": 0},
    ),
    ({"age": 60, "month": None}, {"age_life_stage": "retired", "is_high_season": 0}),
    (
        {"age": None, "contact": None, "poutcome": None},
        {"age_life_stage": None, "contact_channel_trust": ""},
    ),
]


def test_row_features_handle_edge_cases(spark):
    records = [
        builders.make_contact(contact_id, **overrides)
        for contact_id, (overrides, _) in enumerate(FEATURE_CASES)
    ]
    actual = sorted(
        add_row_features(builders.table(spark, "contacts", records)).collect()
    )
    for row, (_, expected) in zip(actual, FEATURE_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("percentiles", "expected"),
    [((1, 99), [1.04, 2, 3, 4, 96.16, None]), ((0, 95), [1, 2, 3, 4, 80.8, None])],
)
def test_winsorize_interpolates_bounds_and_preserves_nulls(
    spark, percentiles, expected
):
    df = create_local_df(spark, enumerate([1, 2, 3, 4, 100, None]), "key int, x int")
    assert [
        row.x for row in winsorize(df, "x", *percentiles).orderBy("key").collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize("joined", [False, True], ids=["as literals", "joined"])
def test_unseen_categories_default_to_zero_frequency_and_unweighted_mean_rate(
    spark, request, joined
):
    if joined:
        request.getfixturevalue("as_if_large")
    features = [SEASONAL_PRIOR, "month_freq"]
    train_df = create_local_df(
        spark,
        [('"${x}\\', 1), ("", 0), ("", 0), ("", 0), (None, 1)],
        "month string, y int",
    )
    df = create_local_df(
        spark, [('"${x}\\',), ("",), ("jun",), (None,)], "month string"
    )
    actual = {
        row.month: row[1:]
        for row in Lookups.fit(train_df, features).apply(df, features).collect()
    }
    assert actual == {
        '"${x}\\': (1.0, 0.25),
        "": (0.0, 0.75),
        "jun": (0.5, 0.0),
        None: (0.5, 0.0),
    }


def test_ordinal_encoding_uses_code_point_order_and_round_trips(spark):
    categories = ["", "B", "a", "\uffee", "😀"]
    df = create_local_df(
        spark, enumerate([*categories, "unseen", None]), "key int, text string"
    )
    encoder = OrdinalCodes.fit(df.where(col("key") < len(categories)), ["text"])
    encoded_df = encoder.encode(df, ["text"])
    assert [row.text_code for row in encoded_df.orderBy("key").collect()] == [
        0,
        1,
        2,
        3,
        4,
        -1,
        -1,
    ]
    assert [
        row.text
        for row in encoder.decode(encoded_df, ["text"]).orderBy("key").collect()
    ] == [*categories, None, None]


@pytest.mark.usefixtures("as_if_large")
def test_stratified_split_is_independent_of_partitioning_and_id_order(spark):
    df = spark.range(3_000).withColumn("y", expr("int(id % 9 = 0)"))
    split_df = stratified_split(df, "id")
    assert_same_rows(split_df, stratified_split(df.repartition(5), "id"))
    assert [
        row[1] for row in split_df.groupBy("split").avg("id").collect()
    ] == pytest.approx([1_500] * 3, abs=120)


@pytest.mark.parametrize(
    ("n_negative", "n_positive"), [(0, 1), (2, 3), (7, 14), (27, 100)]
)
def test_stratified_split_sizes_are_within_one_row_of_target(
    spark, n_negative, n_positive
):
    df = spark.range(n_negative + n_positive).withColumn(
        "y", (col("id") < n_positive).cast("int")
    )
    sizes = Counter((row.y, row.split) for row in stratified_split(df, "id").collect())
    for y, n in enumerate((n_negative, n_positive)):
        actual = [sizes[y, split] for split in ("train", "val", "test")]
        assert sum(actual) == n and actual == pytest.approx(
            [0.7 * n, 0.15 * n, 0.15 * n], abs=1
        )


def test_client_indexes_are_stable_when_contact_ids_change(spark, tmp_path):
    contacts = builders.make_random_contacts(300, odd_share=0)
    renumbered = [
        row | {"contact_id": -row["contact_id"]} for row in reversed(contacts)
    ]
    before = dict(
        assign_client_index(
            spark, builders.append_rows(tmp_path / "before", contacts=contacts)
        ).collect()
    )
    after = dict(
        assign_client_index(
            spark, builders.append_rows(tmp_path / "after", contacts=renumbered)
        ).collect()
    )
    assert (
        before == {-key: index for key, index in after.items()}
        and len(set(before.values())) == 300
    )


@pytest.mark.parametrize("n_keys", [0, 3, 500])
def test_preview_deduplicates_rows(spark, n_keys):
    df = spark.range(4 * n_keys).selectExpr("id DIV 4 AS key")
    assert [row.key for row in preview_rows(df, "key").collect()] == list(
        range(min(n_keys, 5))
    )
