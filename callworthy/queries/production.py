"""Production queries for the stored models: scoring, call lists and drift checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callworthy.campaign import CALL_THRESHOLD, PROBABILITY
from callworthy.models.stored import Champion, load_challenger, stored_lookups
from callworthy.operators import drift
from callworthy.operators.quantiles import DEFAULT_RANK_ERROR
from callworthy.plans import scoring
from callworthy.plans.monitoring import check_drift
from callworthy.queries.inputs import build_gold_warehouse
from callworthy.runtime import checkpoint, create_local_df
from callworthy.sources.tables import read_table


def batch_score_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scored-leads table with the champion's score and prediction for every gold row."""
    champion = Champion.load(spark, data_dir)
    return scoring.score_leads(build_gold_warehouse(spark, data_dir), champion)


def score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current prospects with the champion and include the challenger's score for comparison."""
    models = Champion.load(spark, data_dir), load_challenger(spark, data_dir)
    scored = scoring.score_with_challenger(
        read_table(spark, data_dir, "prospects"), "prospect_id", *models
    )
    prediction = scoring.predicted_label(CALL_THRESHOLD)
    return scored.select(
        "prospect_id", PROBABILITY, prediction, scoring.CHALLENGER_PROBABILITY
    )


def branch_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top 50 prospects among those the champion predicts as positive."""
    return scoring.build_call_lists(
        read_table(spark, data_dir, "prospects"), Champion.load(spark, data_dir)
    )


def challenger_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both stored models on the labelled history and report whether the challenger can be promoted."""
    models = Champion.load(spark, data_dir), load_challenger(spark, data_dir)
    return scoring.evaluate_challenger(read_table(spark, data_dir, "contacts"), *models)


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and flag drift of the gold table's validation split against its training split."""
    return check_drift(build_gold_warehouse(spark, data_dir))


def drift_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline contacts and current prospects in each baseline decile bucket."""
    baseline, current = _load_baseline_and_current(spark, data_dir)
    counts = drift.Buckets.fit(baseline).count(baseline, current)
    return counts.where(col("n_buckets") > 1).drop("n_buckets")


def prospect_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the monitored features by drift between historical contacts and current prospects."""
    baseline, current = _load_baseline_and_current(spark, data_dir)
    report = drift.drift_report(drift.Buckets.fit(baseline), baseline, current)
    return report.where(col("n_baseline") > 0).select(
        "column_name", "n_buckets", "psi", "status", "drift_rank"
    )


def approx_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of current prospects against approximate baseline deciles computed in a single scan."""
    baseline, current = _load_baseline_and_current(spark, data_dir)
    buckets = drift.Buckets.fit(baseline, rank_error=DEFAULT_RANK_ERROR)
    deciles = create_local_df(
        spark, buckets.quantiles.items(), "column_name string, deciles array<double>"
    )
    report = drift.drift_report(buckets, baseline, current).join(deciles, "column_name")
    return report.select(
        "column_name", "n_baseline", "n_current", "deciles", "psi", "status"
    )


def drift_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of each branch's prospects against that branch's historical contacts."""
    lookups = stored_lookups(spark, data_dir)
    baseline = drift.contact_baseline(
        read_table(spark, data_dir, "contacts"), lookups, keep=["branch_id"]
    )
    current = drift.monitored_features(
        read_table(spark, data_dir, "prospects"), lookups, keep=["branch_id"]
    )
    report = drift.drift_by_group(baseline, current, "branch_id")
    return report.select(
        "branch_id",
        "column_name",
        "n_baseline",
        "n_current",
        "n_buckets",
        "psi",
        "status",
    )


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lookups = stored_lookups(spark, data_dir)
    baseline = checkpoint(
        drift.contact_baseline(read_table(spark, data_dir, "contacts"), lookups)
    )
    return baseline, drift.monitored_features(
        read_table(spark, data_dir, "prospects"), lookups
    )
