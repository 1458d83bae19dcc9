"""Column expressions for probabilities, classification metrics, campaign value and population stability."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log, try_divide, when

from callworthy.campaign import GATE_TOLERANCE

CONFUSION_COUNTS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
)
QUALITY_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc")

# Population stability index (PSI) thresholds for moderate and major drift, both inclusive.
MODERATE_SHIFT = 0.1
MAJOR_SHIFT = 0.25
SHARE_FLOOR = 1e-6

# Computed doubles are compared at this precision, so that summation order cannot affect tie-breaking.
TIE_DECIMALS = 9


def round_for_ranking(value: Column | str) -> Column:
    """Round off floating-point noise before ranking or detecting ties."""
    return F.round(value, TIE_DECIMALS)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def digamma(count: Column) -> Column:
    """Approximate the digamma function to about 1e-11, returning null at 0.

    The recurrence relation shifts the argument up by eight, where the asymptotic series reaches that precision.
    """
    shifted = count + 8.0
    inverse_square = 1 / (shifted * shifted)
    tail = inverse_square * (
        1 / 12
        - inverse_square * (1 / 120 - inverse_square * (1 / 252 - inverse_square / 240))
    )
    shift_correction = sum(try_divide(lit(1), count + step) for step in range(8))
    return log(shifted) - 0.5 / shifted - tail - shift_correction


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision_recall_f1(
    true_positives: Column, predicted_positives: Column, positives: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the counts of true, predicted and actual positives."""
    return {
        "precision": ratio_or_zero(true_positives, predicted_positives),
        "recall": ratio_or_zero(true_positives, positives),
        "f1_score": ratio_or_zero(2 * true_positives, predicted_positives + positives),
    }


def confusion_counts(
    prediction: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return the four confusion matrix aggregates from a boolean prediction and per-row label counts."""
    cells = (
        (~prediction, negatives),
        (prediction, negatives),
        (~prediction, positives),
        (prediction, positives),
    )
    return [
        F.sum(when(condition, count).otherwise(0)).alias(name)
        for name, (condition, count) in zip(CONFUSION_COUNTS, cells, strict=True)
    ]


def passes_gate(
    candidate_score: Column, champion_score: Column, tolerance: float = GATE_TOLERANCE
) -> Column:
    """Check that the candidate scores at most ``tolerance`` below the champion. Null scores fail."""
    return coalesce(candidate_score >= champion_score - tolerance, lit(False))


def psi_term(baseline_share: Column, current_share: Column) -> Column:
    """Return one bucket's contribution to the PSI. Shares are floored to keep it finite for empty buckets."""
    baseline = greatest(baseline_share, lit(SHARE_FLOOR))
    current = greatest(current_share, lit(SHARE_FLOOR))
    return (current - baseline) * log(current / baseline)


def drift_status(psi: Column) -> Column:
    return (
        when(psi < MODERATE_SHIFT, "stable")
        .when(psi < MAJOR_SHIFT, "moderate_shift")
        .when(psi.isNotNull(), "major_shift")
    )
