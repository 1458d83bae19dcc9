"""Binary classification metrics and evaluation curves.

Every function takes labelled scores (rows with a 0/1 ``y`` and a ``probability``) and evaluates each group
in ``group_cols`` (usually the model name) separately. Scores at or above the threshold are predicted positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from callworthy.campaign import DEFAULT_THRESHOLD
from callworthy.functions.literals import sql_bucket
from callworthy.functions.measures import (
    CONFUSION_COUNTS,
    QUALITY_METRICS,
    confusion_counts,
    precision_recall_f1,
)
from callworthy.operators.joins import join_by_size
from callworthy.operators.ordering import add_running_totals
from callworthy.runtime import checkpoint

# Histogram resolution for the approximate metrics. Log-odds are clipped to the limit, so a group has at most
# 2 * 40 * 1024 + 1 bins.
BINS_PER_LOG_ODDS = 1024
LOG_ODDS_LIMIT = 40.0


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a probability in [0, 1]. NaN is dropped because Spark orders it above 1."""
    return scores.where(col("y").isin(0, 1) & col("probability").between(0.0, 1.0))


def classification_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and the six quality metrics. A threshold column must be in ``group_cols``.

    ``roc_auc`` gives ties half credit and ``pr_auc`` is average precision, without interpolation. Both are
    exact, and null for single-class groups.
    """
    predicted_positive = col("probability") >= threshold
    totals = (
        _cumulative_class_counts(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            *confusion_counts(predicted_positive, col("positives"), col("negatives")),
            *_auc_aggregates(),
        )
    )
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    rates = precision_recall_f1(tp, tp + fp, tp + fn)
    metrics = totals.withColumns({"accuracy": (tp + tn) / col("n_rows"), **rates})
    return metrics.select(*group_cols, "n_rows", *CONFUSION_COUNTS, *QUALITY_METRICS)


def ranking_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and the exact ``roc_auc`` and ``pr_auc`` per group."""
    return (
        _cumulative_class_counts(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*_auc_aggregates())
    )


def approximate_ranking_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    roc_tol: float = 0.001,
    pr_tol: float = 0.005,
) -> DataFrame:
    """Approximate ``ranking_metrics`` within the given absolute tolerances, using a bounded single-pass histogram.

    Scores in a bin are treated as ties, so the error is bounded by the best-case and worst-case orderings
    within each bin. Groups whose error bound exceeds a tolerance fall back to the exact computation.
    """
    probability = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    log_odds = coalesce(
        log(probability) - log1p(-probability), (2 * probability - 1) * LOG_ODDS_LIMIT
    )
    clipped = least(greatest(log_odds, lit(-LOG_ODDS_LIMIT)), lit(LOG_ODDS_LIMIT))
    bins = scores.groupBy(
        *group_cols, floor(clipped * BINS_PER_LOG_ODDS).alias("bin")
    ).agg(
        *_class_counts(),
        (F.min(probability) < F.max(probability)).cast("double").alias("is_mixed"),
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    curve = bins.withColumns(
        {
            "true_positives": F.sum(positives).over(window),
            "false_positives": F.sum(negatives).over(window),
        }
    )

    tp = col("true_positives")
    fp = col("false_positives")
    best_precision = try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    mixed_positives = col("is_mixed") * positives
    roc_error_bound = try_divide(
        F.sum(mixed_positives * negatives), 2.0 * F.sum(positives) * F.sum(negatives)
    )
    pr_error_bound = try_divide(
        F.sum(mixed_positives * (best_precision - worst_precision)), F.sum(positives)
    )
    exceeds_tolerance = coalesce(
        (roc_error_bound > roc_tol) | (pr_error_bound > pr_tol), lit(False)
    )
    estimates = checkpoint(
        curve.groupBy(*group_cols).agg(
            *_auc_aggregates(), exceeds_tolerance.alias("too_coarse")
        )
    )

    valid_estimates = estimates.where(~col("too_coarse")).drop("too_coarse")
    fallback_groups = estimates.where("too_coarse").select(*group_cols)
    if fallback_groups.isEmpty():
        return valid_estimates
    return valid_estimates.unionByName(
        ranking_metrics(join_by_size(scores, fallback_groups, group_cols), group_cols)
    )


def roc_pr_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points using each distinct score as a threshold, numbered highest first."""
    tp = col("true_positives")
    fp = col("false_positives")
    return _cumulative_class_counts(scores, group_cols).select(
        *group_cols,
        "point_no",
        col("probability").alias("threshold"),
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, "true_positives_total").alias("recall"),
        try_divide(fp, "false_positives_total").alias("false_positive_rate"),
    )


def calibration_curve(
    scores: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width, right-closed bins, omitting empty bins."""
    edges = [k * (1 / n_bins) for k in range(1, n_bins)]
    bin_no = expr(sql_bucket("probability", edges, right_closed=True))
    return scores.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg("y").alias("positive_share"),
    )


def _class_counts() -> list[Column]:
    return [F.sum("y").alias("positives"), F.sum(1 - col("y")).alias("negatives")]


def _cumulative_class_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct score, and their running totals in descending score order."""
    score_counts = scores.groupBy(*group_cols, "probability").agg(*_class_counts())
    increments = {
        "point_no": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    return add_running_totals(
        score_counts, group_cols, [desc("probability")], increments
    )


def _auc_aggregates() -> list[Column]:
    """Build aggregate expressions for a group's row count, positive count, ROC AUC and PR AUC."""
    positives = col("positives")
    negatives = col("negatives")
    tp = col("true_positives")
    fp = col("false_positives")
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * (tp / (tp + fp)))
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return [
        (n_positive + n_negative).alias("n_rows"),
        n_positive.alias("n_positive"),
        when(has_both_classes, concordant_pairs / n_positive / n_negative).alias(
            "roc_auc"
        ),
        when(has_both_classes, precision_sum / n_positive).alias("pr_auc"),
    ]
