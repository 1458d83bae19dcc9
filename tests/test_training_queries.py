"""Tests for each training query with full-size models: minimum quality on sample data, invariants on synthetic data."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from callworthy.campaign import KEY, PROBABILITY
from callworthy.queries import evaluation, preparation, training
from callworthy.sources.tables import read_table, table_path
from callworthy.sources.warehouse import Warehouse
from tests import brute_force, builders
from tests.comparison import assert_same_rows

CONTACTS = builders.make_random_contacts(1_500)
# Prospects with negative IDs are copies of existing contacts.
PROSPECTS = [
    contact | {"prospect_id": -contact["contact_id"]} for contact in CONTACTS[:300]
]
PROSPECTS += builders.make_random_prospects(200)

# Maximum allowed ROC-AUC drop from the logistic baseline, measured on a few thousand test rows.
MODEL_TOLERANCES = {
    "random_forest": 0.08,
    "boosted_trees": 0.08,
    "neural_network": 0.08,
    "stacked_ensemble": 0.06,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = [builders.make_landing_file(1, builders.make_export_csv(CONTACTS))]
    tables = {
        "contacts": CONTACTS,
        "landing_files": files,
        "model_runs": [],
        "prospects": PROSPECTS,
    }
    return builders.append_rows(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="module")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def published(warehouse, monkeypatch):
    """Redirect query output to the test warehouse and return that warehouse."""
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    return warehouse


@pytest.mark.parametrize(
    "name", ["logistic", "network", "forest", "boosted_trees", "stacked_ensemble"]
)
def test_model_exceeds_minimum_holdout_roc_auc(spark, folder, name):
    scores_pdf = getattr(training, f"train_{name}")(spark, folder).toPandas()
    assert (
        scores_pdf[PROBABILITY].between(0, 1).all()
        and brute_force.roc_auc(scores_pdf.y, scores_pdf[PROBABILITY]) > 0.8
    )


def test_model_review_matches_evaluation_queries_on_holdout_scores(
    spark, sample_dir, published, tmp_path
):
    review_df = training.review_trained_model(spark, sample_dir)
    holdout_df = review_df.selectExpr(
        f"{KEY} AS contact_id",
        "model_name",
        f"{PROBABILITY} AS probability",
        "y",
        "localtimestamp() AS scored_at",
    )
    holdout_df.write.parquet(table_path(holdout_dir := str(tmp_path), "holdout_scores"))
    read_table(spark, sample_dir, "contacts").write.parquet(
        table_path(holdout_dir, "contacts")
    )
    pdf = review_df.toPandas()
    (best_model,) = pdf.model_name[pdf.is_best].unique()
    assert (
        pdf.model_name.nunique() == 5
        and pdf.pr_auc[pdf.is_best].min() == pdf.pr_auc.max()
    )
    assert (pdf.predicted_label == (pdf[PROBABILITY] >= pdf.f1_threshold)).all()
    assert (pdf.roi_net_value >= pdf.f1_net_value).all()

    strategies_df = evaluation.f1_vs_roi(spark, holdout_dir)
    for row in strategies_df.collect():
        columns = [
            f"{row.strategy.removesuffix('-optimal').lower()}_{name}"
            for name in ("threshold", "net_value")
        ]
        assert (
            pdf.loc[pdf.model_name == row.model_name, columns]
            == [row.threshold, row.net_value]
        ).all(axis=None)
    flags_df = evaluation.disparity_flags(spark, holdout_dir).where(
        "audited_column = 'age_life_stage'"
    )
    flagged_pdf = pdf[pdf.stage_flagged]
    assert set(zip(flagged_pdf.model_name, flagged_pdf.age_life_stage)) == set(
        flags_df.select("model_name", "subgroup").collect()
    )

    expected = {
        "threshold_comparison": strategies_df,
        "flagged_life_stages": flags_df,
        "subgroup_metrics": evaluation.subgroup_metrics(spark, holdout_dir),
        "calibration": evaluation.calibration_curve(spark, holdout_dir),
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            published.read(name), expected_df.where(col("model_name") == best_model)
        )
    confusion_matrix = pd.crosstab(pdf.y[pdf.is_best], pdf.predicted_label[pdf.is_best])
    assert (
        list(published.read("confusion_counts").first()[2:])
        == confusion_matrix.to_numpy().ravel().tolist()
    )
    assert (
        published.read("leaderboard").where("model_rank = 1").first().model_name
        == best_model
    )


def test_shap_values_cover_every_feature_and_sum_to_the_model_output(
    spark, sample_dir, published
):
    pdf = training.explain_trained_model(spark, sample_dir).toPandas()
    slots = {
        row.slot
        for row in preparation.design_matrix(spark, sample_dir)
        .select("slot")
        .distinct()
        .collect()
    }
    assert (
        set(pdf.slot) == slots
        and len(pdf) == len(slots) * pdf[KEY].nunique()
        and pdf.base_value.nunique() == 1
    )
    output = pdf.base_value[0] + pdf.groupby(KEY).shapley_value.sum()
    probability = pdf.groupby(KEY)[PROBABILITY].first()
    is_forest = pdf.model_name[0] == "random_forest"
    np.testing.assert_allclose(
        output if is_forest else 1 / (1 + np.exp(-output)), probability
    )

    mean_abs_shap = pdf.shapley_value.abs().groupby(pdf.importance_rank).mean()
    assert (
        mean_abs_shap.index.tolist() == list(range(1, len(slots) + 1))
        and mean_abs_shap.round(9).is_monotonic_decreasing
    )
    importance_pdf = (
        published.read("slot_importance").toPandas().sort_values("importance_rank")
    )
    np.testing.assert_allclose(importance_pdf.mean_abs_value, mean_abs_shap)
    last_steps = [
        published.read(f"{name}_waterfall").orderBy(desc("step_no")).first()
        for name in ("first", "borderline")
    ]
    assert last_steps[0][KEY] == pdf[KEY].min()
    assert [step.running_margin for step in last_steps] == pytest.approx(
        [output[step[KEY]] for step in last_steps]
    )


def test_serving_bundle_scores_matching_prospects_and_contacts_identically(
    spark, folder
):
    contacts_pdf = (
        training.train_serving_bundle(spark, folder).toPandas().set_index("contact_id")
    )
    prospects_pdf = (
        training.score_with_bundle(spark, folder).toPandas().set_index("prospect_id")
    )
    assert len(contacts_pdf) == 1_500 and len(prospects_pdf) == len(PROSPECTS)
    assert (
        len(
            pd.concat([contacts_pdf, prospects_pdf])[
                ["model_name", "decision_threshold"]
            ].drop_duplicates()
        )
        == 1
    )

    input_pdf = pd.DataFrame(PROSPECTS).set_index("prospect_id")
    numeric_pdf = input_pdf[["age", "balance", "day"]].join(
        prospects_pdf[["contact_recency_score", "campaign_intensity"]]
    )
    assert (
        prospects_pdf[PROBABILITY].isna().to_dict()
        == numeric_pdf.isna().any(axis=1).to_dict()
    )
    is_inlier = input_pdf.balance.between(*input_pdf.balance.quantile([0.2, 0.8])) & (
        input_pdf.campaign < 3
    )
    unclipped_pdf = input_pdf[(input_pdf.index < 0) & is_inlier]
    assert len(unclipped_pdf) > 20
    np.testing.assert_array_equal(
        prospects_pdf[PROBABILITY][unclipped_pdf.index],
        contacts_pdf[PROBABILITY][-unclipped_pdf.index],
    )


def test_nightly_refresh_trains_all_six_models_on_the_second_attempt(spark, folder):
    tasks = training.nightly_refresh(spark, folder).collect()
    assert [task.attempt for task in tasks] == [1, 1, 1, 2, 2]
    assert [task.rows_out for task in tasks] == [len(CONTACTS), 1_500, 1_500, 6, 8]


@pytest.fixture(scope="module")
def best_logistic(spark, sample_dir):
    return (
        training.tune_logistic(spark, sample_dir).agg(F.max("mean_roc_auc")).first()[0]
    )


def assert_valid_trials(result_df, n_trials):
    trials_pdf = result_df.drop("candidate_no").toPandas()
    assert (
        len(trials_pdf)
        == len(trials_pdf.drop(columns=["mean_roc_auc", "is_best"]).drop_duplicates())
        == n_trials
    )
    assert trials_pdf.index[trials_pdf.is_best].tolist() == [
        trials_pdf.mean_roc_auc.idxmax()
    ]
    return trials_pdf


@pytest.mark.parametrize(
    ("query", "n_trials"), [(training.tune_logistic, 4), (training.tune_knn, 20)]
)
def test_grid_search_exceeds_minimum_roc_auc_on_synthetic_data(
    spark, folder, query, n_trials
):
    assert assert_valid_trials(query(spark, folder), n_trials).mean_roc_auc.max() > 0.8
