"""Tests for metrics, thresholds, drift and model promotion replay, on cases small enough to verify by hand."""

import random

import numpy as np
import pytest

from callworthy.campaign import MONITORED_FEATURES
from callworthy.operators import association, evaluation, profiling, thresholds
from callworthy.queries import preparation, production, sql
from callworthy.runtime import create_local_df
from tests import brute_force
from tests.comparison import connect_duckdb

LABELLED_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.6),
    (0, 0.4),
    (0, 0.3),
    (1, 0.3),
    (0, 0.1),
]


@pytest.fixture
def eight_scores(spark):
    return create_local_df(spark, LABELLED_SCORES, "y int, probability double")


def test_metrics_give_ties_half_credit_and_do_not_interpolate(eight_scores):
    (metrics,) = evaluation.classification_metrics(eight_scores, []).collect()
    assert metrics == pytest.approx(
        (8, 3, 1, 1, 3, 0.75, 0.75, 0.75, 0.75, 0.75, 0.747024), abs=1e-6
    )


def test_min_recall_lowers_the_threshold_or_falls_back_when_infeasible(eight_scores):
    tuned_df = thresholds.select_f1_thresholds(
        thresholds.sweep_thresholds(eight_scores, []), [], recall_floors=(0, 100, 110)
    )
    actual = sorted(
        tuned_df.select("min_recall_pct", "threshold", "f1_score").collect()
    )
    np.testing.assert_allclose(
        actual, [(0, 0.41, 0.75), (100, 0.11, 8 / 11), (110, 0.5, -1)]
    )


def test_strategy_comparison_uses_the_given_costs_and_threshold(eight_scores):
    sweep_df = thresholds.sweep_thresholds(
        eight_scores, [], cost_per_call=1, revenue_per_conversion=10
    )
    actual = sorted(
        thresholds.compare_threshold_strategies(
            sweep_df, [], f1_threshold=0.853
        ).collect()
    )
    np.testing.assert_allclose(
        [row[1:] for row in actual], [(0.85, 1, 1, 10, 1, 9), (0.11, 7, 4, 40, 7, 33)]
    )


def test_sweep_accepts_custom_thresholds_and_keeps_those_above_the_max_score(
    eight_scores,
):
    sweep_df = thresholds.sweep_thresholds(
        eight_scores, [], thresholds=[0.95, 0.3, 0.8]
    )
    actual = sorted(sweep_df.select("threshold", "calls_made", "conversions").collect())
    assert actual == [(0.3, 7, 4), (0.8, 3, 2), (0.95, 0, 0)]


def test_approximate_metrics_stay_within_tolerance_for_tied_or_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(3_000) < 0.2).astype(int)
    smooth = 1 / (1 + np.exp(-rng.normal(labels)))
    model_scores = {
        "smooth": smooth,
        "tied": (smooth > 0.6) * 1.0,
        "crowded": 0.5 + smooth * 1e-9,
        "tiny": smooth * 1e-30,
    }
    rows = [
        (name, int(y), float(p))
        for name, scores in model_scores.items()
        for y, p in zip(labels, scores, strict=True)
    ]
    scores_df = create_local_df(
        spark, [*rows, ("one class", 1, 0.5)], "model string, y int, probability double"
    )

    actual = {
        row.model: row
        for row in evaluation.approximate_ranking_metrics(
            scores_df, ["model"]
        ).collect()
    }
    assert (
        actual.pop("one class")[1:] == (1, 1, None, None)
        and actual.keys() == model_scores.keys()
    )
    for name, scores in model_scores.items():
        assert actual[name].roc_auc == pytest.approx(
            brute_force.roc_auc(labels, scores), abs=0.001
        )
        assert actual[name].pr_auc == pytest.approx(
            brute_force.compute_average_precision(labels, scores), abs=0.005
        )


def assert_near_quantile(values, estimate, level):
    assert np.sum(values < estimate) <= (level + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (level - 0.001) * len(values) - 1


def test_approximate_drift_psi_is_exact_for_the_reported_deciles(spark, data_dir):
    monitored_pdf = (
        connect_duckdb(data_dir).sql(sql.build_statement("monitored_values")).df()
    )
    report = production.approx_drift_report(spark, data_dir).collect()
    assert sorted(row.column_name for row in report) == sorted(MONITORED_FEATURES)
    for row in report:
        feature_pdf = monitored_pdf[monitored_pdf.column_name == row.column_name]
        samples = [
            feature_pdf.value[feature_pdf.is_baseline],
            feature_pdf.value[~feature_pdf.is_baseline],
        ]
        assert [row.n_baseline, row.n_current] == [len(sample) for sample in samples]
        for level, decile in zip(np.arange(1, 10) / 10, row.deciles, strict=True):
            assert_near_quantile(samples[0], decile, level)
        bin_edges = [-np.inf, *np.unique(row.deciles), np.inf]
        baseline, current = (
            np.maximum(np.histogram(sample, bin_edges)[0] / len(sample), 1e-6)
            for sample in samples
        )
        assert row.psi == pytest.approx(
            np.sum((current - baseline) * np.log(current / baseline))
        )


def test_approximate_clipping_preserves_all_contacts_and_uses_near_exact_bounds(
    spark, data_dir
):
    raw_pdf = connect_duckdb(data_dir).table("contacts").df()
    clipped_pdf = preparation.approx_clip_outliers(spark, data_dir).toPandas()
    low, high, cap = clipped_pdf.iloc[0][
        ["balance_low", "balance_high", "campaign_high"]
    ]
    for values, bound, level in (
        (raw_pdf.balance, low, 0.01),
        (raw_pdf.balance, high, 0.99),
        (raw_pdf.campaign, cap, 0.95),
    ):
        assert_near_quantile(values.dropna(), bound, level)
    assert sorted(clipped_pdf.contact_id) == sorted(raw_pdf.contact_id.unique())
    np.testing.assert_array_equal(
        clipped_pdf.balance, clipped_pdf.raw_balance.clip(low, high)
    )
    np.testing.assert_array_equal(
        clipped_pdf.campaign, clipped_pdf.raw_campaign.clip(upper=cap)
    )


def test_cramers_v_applies_yates_correction_and_is_null_for_constant_columns(spark):
    contingency = {("a", 0): 30, ("a", 1): 10, ("b", 0): 10, ("b", 1): 30}
    records = [
        (category, "same", None, y)
        for (category, y), n in contingency.items()
        for _ in range(n)
    ]
    df = create_local_df(
        spark, records, "varied string, constant string, absent double, y int"
    )
    actual = {
        row.feature: row[1:]
        for row in association.cramers_v(df, ["varied", "constant", "absent"]).collect()
    }
    assert actual["varied"] == pytest.approx((80, 1, 18.05, 0.475))
    assert (actual["constant"], actual["absent"]) == (
        (80, 0, 0.0, None),
        (0, 0, 0.0, None),
    )
    assert association.binned_mutual_information(df, ["absent"]).collect() == [
        ("absent", 0, 0, 0.0)
    ]


def test_profiling_handles_constant_and_all_null_columns(spark):
    df = create_local_df(
        spark,
        [(0.1, None, x) for x in (1, 2, 7)],
        "constant double, absent int, varied int",
    )
    quartiles = profiling.compute_quartiles(df, ["constant", "absent"])
    assert profiling.histograms(df, quartiles).collect() == [
        ("constant", 0, 1, 0.1, 0.1, 3)
    ]
    assert profiling.estimate_kernel_density(df, list(quartiles)).isEmpty()
    assert profiling.summarise_numeric_columns(df, quartiles).collect()[1] == (
        "absent",
        0,
        *[None] * 7,
    )
    assert profiling.compute_box_statistics(df, quartiles).collect()[1] == (
        "absent",
        0,
        *[None] * 7,
        0,
    )
    correlations = profiling.compute_correlation_matrix(df, df.columns).collect()
    assert len(correlations) == 9
    assert [row for row in correlations if row.correlation is not None] == [
        ("varied", "varied", 3, 1.0)
    ]
