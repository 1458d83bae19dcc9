"""Reporting jobs that write a set of related tables and return a summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from callworthy.campaign import MONITORED_FEATURES, RAW_TYPES
from callworthy.functions.features import encode_label_lenient
from callworthy.functions.measures import round_for_ranking
from callworthy.operators import association, fairness, profiling, thresholds
from callworthy.operators.evaluation import (
    calibration_curve,
    classification_metrics,
    filter_valid_scores,
)
from callworthy.operators.features import FEATURE_COLUMNS
from callworthy.operators.ordering import add_row_numbers
from callworthy.operators.splitting import filter_split
from callworthy.runtime import checkpoint, run_concurrently
from callworthy.sources.tables import require_columns
from callworthy.sources.warehouse import Warehouse

# Raw columns included in each profile.
SUMMARY_COLUMNS = (
    "age",
    "balance",
    "day",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "y",
)
DISTRIBUTION_COLUMNS = ("age", "balance", "campaign", "pdays", "previous")
CORRELATION_COLUMNS = (*DISTRIBUTION_COLUMNS, "day")
CATEGORY_COUNT_COLUMNS = ("job", "education", "month", "contact", "y")
POSITIVE_RATE_COLUMNS = ("job", "education", "month")
OUTCOME_COMPARISON_COLUMNS = ("balance", "age")
OUTLIER_COLUMNS = ("balance", "campaign")

# Features ranked by their association with the label.
NUMERIC_SIGNAL_FEATURES = (*MONITORED_FEATURES, "is_high_season")
CATEGORICAL_SIGNAL_FEATURES = (
    "poutcome",
    "job",
    "contact",
    "age_life_stage",
    "contact_channel_trust",
)

BY_MODEL = ["model_name"]


class LeakageError(ValueError):
    """Raised when a feature that must be derived only from the training split is inconsistent with that split."""


def explore_contacts(warehouse: Warehouse, contacts: DataFrame) -> DataFrame:
    """Write all profiles of the raw contacts and return an overview of size, label and data quality statistics."""
    require_columns(contacts, RAW_TYPES, "The raw contacts table")
    df = contacts.withColumn("y", encode_label_lenient())
    quartiles = profiling.compute_quartiles(df, SUMMARY_COLUMNS)
    profiles = {
        "overview": lambda: profiling.summarise_table(
            contacts, list(RAW_TYPES), encode_label_lenient()
        ),
        "box_stats_by_outcome": lambda: profiling.compute_box_statistics_by_label(
            df, OUTCOME_COMPARISON_COLUMNS
        ),
        "kernel_density": lambda: profiling.estimate_kernel_density(
            df, DISTRIBUTION_COLUMNS
        ),
        "column_quality": lambda: profiling.profile_column_quality(
            contacts, list(RAW_TYPES)
        ),
        "numeric_summary": lambda: profiling.summarise_numeric_columns(df, quartiles),
        "numeric_histograms": lambda: profiling.histograms(
            df, {col: quartiles[col] for col in DISTRIBUTION_COLUMNS}
        ),
        "category_counts": lambda: profiling.count_categories(
            df, CATEGORY_COUNT_COLUMNS
        ),
        "rate_by_category": lambda: profiling.compute_positive_rate_by_category(
            df, POSITIVE_RATE_COLUMNS
        ),
        "rate_by_calendar_month": lambda: profiling.compute_positive_rate_by_month(df),
        "correlation_matrix": lambda: profiling.compute_correlation_matrix(
            df, CORRELATION_COLUMNS
        ),
        "iqr_outliers": lambda: profiling.count_outliers(
            df, {col: quartiles[col] for col in OUTLIER_COLUMNS}
        ),
    }

    def write_profile(name: str) -> DataFrame:
        return warehouse.overwrite(name, profiles[name]())

    overview, *_ = run_concurrently(
        warehouse.spark, [partial(write_profile, name) for name in profiles]
    )
    return overview


def report_feature_signal(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Check the seasonal prior for data leakage, then rank features by their association with the label."""
    audit = warehouse.overwrite(
        "seasonal_prior_audit", association.seasonal_prior_audit(features)
    )
    max_deviation = greatest(
        *(
            F.abs(F.col(prior) - F.col("train_rate"))
            for prior in ("min_prior", "max_prior")
        )
    )
    if mismatch := audit.where(round_for_ranking(max_deviation) > 0).first():
        raise LeakageError(
            f"The seasonal prior of {mismatch.month!r} is not its rate among the training rows."
        )

    rows_per_split = dict(features.groupBy("split").count().collect())
    warehouse.report(
        "feature_signal", rows_per_split=rows_per_split, new_columns=FEATURE_COLUMNS
    )
    ranking = association.rank_features(
        filter_split(features, "train"),
        NUMERIC_SIGNAL_FEATURES,
        CATEGORICAL_SIGNAL_FEATURES,
    )
    return warehouse.overwrite("feature_ranking", ranking)


def audit_subgroups(scores: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute each model's metrics by life stage, job and month at its F1-optimal threshold."""
    with_threshold = thresholds.with_tuned_threshold(scores, BY_MODEL)
    return fairness.subgroup_metrics(
        fairness.with_audited_columns(with_threshold, contacts), BY_MODEL
    )


def review_models(
    warehouse: Warehouse, holdout_scores: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Evaluate the model with the highest average precision and return a one-row summary.

    Writes the leaderboard and that model's threshold comparison, subgroup metrics and calibration curve.
    """
    scores = filter_valid_scores(holdout_scores)
    order_by = [round_for_ranking("pr_auc").desc_nulls_last(), "model_name"]
    ranked = add_row_numbers(
        checkpoint(classification_metrics(scores, BY_MODEL)), [], order_by, "model_rank"
    )
    leaderboard = warehouse.overwrite("leaderboard", ranked)
    best_model = leaderboard.where("model_rank = 1").select(
        "model_name", "roc_auc", "pr_auc"
    )
    best_model_scores = scores.where(
        F.col("model_name").isin([row.model_name for row in best_model.collect()])
    )

    sweep = checkpoint(thresholds.sweep_thresholds(best_model_scores, BY_MODEL))
    tables = warehouse.overwrite_all(
        {
            "threshold_comparison": thresholds.compare_threshold_strategies(
                sweep, BY_MODEL
            ),
            "subgroup_metrics": audit_subgroups(best_model_scores, contacts),
            "calibration": calibration_curve(best_model_scores, BY_MODEL),
        }
    )
    f1_optimal = thresholds.select_best_threshold(
        sweep, BY_MODEL, "f1_score"
    ).selectExpr(
        "model_name",
        "threshold AS f1_threshold",
        "f1_score",
        "n_rows - n_positive - calls_made + conversions AS true_negatives",
        "calls_made - conversions AS false_positives",
        "n_positive - conversions AS false_negatives",
        "conversions AS true_positives",
        "net_value AS f1_net_value",
    )
    roi_optimal = (
        tables["threshold_comparison"]
        .where("strategy = 'ROI-optimal'")
        .selectExpr(
            "model_name", "threshold AS roi_threshold", "net_value AS roi_net_value"
        )
    )
    life_stage_metrics = tables["subgroup_metrics"].where(
        "audited_column = 'age_life_stage'"
    )
    flagged = sorted(
        row.subgroup
        for row in fairness.disparity_flags(life_stage_metrics, BY_MODEL).collect()
    )
    summary = best_model.join(f1_optimal, BY_MODEL).join(roi_optimal, BY_MODEL)
    return summary.withColumn("flagged_life_stages", lit(",".join(flagged)))
