"""Model evaluation from logged scores and runs: metrics, thresholds, campaign value, fairness and promotion."""

from pyspark.sql import DataFrame, SparkSession

from callworthy.operators import evaluation, fairness, promotion, thresholds
from callworthy.plans import reports
from callworthy.plans.reports import BY_MODEL
from callworthy.queries.inputs import load_holdout_scores
from callworthy.sources.tables import read_table
from callworthy.sources.warehouse import Warehouse

# Minimum recall in percent: unconstrained, and for a campaign that must reach 90% of subscribers.
RECALL_FLOORS = (0, 90)


def model_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the best model, its F1-optimal and most profitable thresholds, and life stages with low recall."""
    scores = read_table(spark, data_dir, "holdout_scores")
    contacts = read_table(spark, data_dir, "contacts")
    return reports.review_models(Warehouse.temporary(spark), scores, contacts)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and six classification metrics."""
    return evaluation.classification_metrics(
        load_holdout_scores(spark, data_dir), BY_MODEL
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC and average precision with bounded error, without sorting the scores."""
    return evaluation.approximate_ranking_metrics(
        load_holdout_scores(spark, data_dir), BY_MODEL
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return evaluation.roc_pr_curve(load_holdout_scores(spark, data_dir), BY_MODEL)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed subscription rates across ten bins."""
    return evaluation.calibration_curve(load_holdout_scores(spark, data_dir), BY_MODEL)


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's F1-optimal threshold, with and without a minimum recall constraint."""
    return thresholds.select_f1_thresholds(
        _sweep_holdout_thresholds(spark, data_dir), BY_MODEL, RECALL_FLOORS
    )


def net_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign net value at 99 thresholds for each model."""
    return _sweep_holdout_thresholds(spark, data_dir).select(
        *BY_MODEL, "grid_no", "threshold", *thresholds.VALUE_COLUMNS
    )


def f1_vs_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign value at each model's F1-optimal and most profitable thresholds."""
    return thresholds.compare_threshold_strategies(
        _sweep_holdout_thresholds(spark, data_dir), BY_MODEL
    )


def roi_threshold_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most profitable threshold for each model and branch."""
    branches = (
        read_table(spark, data_dir, "contacts")
        .select("contact_id", "branch_id")
        .dropna()
    )
    scores = load_holdout_scores(spark, data_dir).join(
        branches.dropDuplicates(["contact_id"]), "contact_id"
    )
    group_cols = [*BY_MODEL, "branch_id"]
    best = thresholds.select_best_threshold(
        thresholds.sweep_thresholds(scores, group_cols), group_cols, "net_value"
    )
    return best.select(
        *group_cols, "n_rows", "threshold", "calls_made", "conversions", "net_value"
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's six metrics by life stage, job and month, alongside its overall metrics."""
    return reports.audit_subgroups(
        load_holdout_scores(spark, data_dir), read_table(spark, data_dir, "contacts")
    )


def disparity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subgroups whose recall is more than ten percentage points below the model's overall recall."""
    return fairness.disparity_flags(subgroup_metrics(spark, data_dir), BY_MODEL)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each training session's runs by average precision."""
    return promotion.leaderboard(read_table(spark, data_dir, "model_runs"))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each training session's best run against its registry's current champion."""
    return promotion.gate(read_table(spark, data_dir, "model_runs"))


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the champion history as if the promotion gate had always been enforced."""
    return promotion.replay_gate(read_table(spark, data_dir, "model_runs"))


def _sweep_holdout_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.sweep_thresholds(load_holdout_scores(spark, data_dir), BY_MODEL)
