"""Decision threshold tuning by F1 score or campaign net value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from callworthy.campaign import COST_PER_CALL, DEFAULT_THRESHOLD, REVENUE_PER_CONVERSION
from callworthy.functions.literals import collection_literal, sql_bucket
from callworthy.functions.measures import precision_recall_f1
from callworthy.operators.joins import join_by_size
from callworthy.operators.ordering import get_first_per_group, get_top_n_per_group

# Default threshold grid: 0.01, 0.02, ... 0.99.
THRESHOLDS = tuple(step * 0.01 + 0.01 for step in range(99))

VALUE_COLUMNS = ("calls_made", "conversions", "revenue", "cost", "net_value")

BORDERLINE_BAND = 0.05
N_EXAMPLES = 5


def sweep_thresholds(
    scores: DataFrame,
    group_cols: Sequence[str],
    cost_per_call: float = COST_PER_CALL,
    revenue_per_conversion: float = REVENUE_PER_CONVERSION,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute counts, classification metrics and campaign value at every threshold in one scan of labelled scores.

    Each row is bucketed by the highest threshold it meets, so each group is pre-aggregated to one count
    per threshold before the shuffle. Cumulative sums in descending threshold order then give the totals.
    """
    thresholds = sorted(set(thresholds))
    threshold_index = expr(sql_bucket("probability", thresholds)) - 1
    counts = scores.groupBy(*group_cols, threshold_index.alias("grid_no")).agg(
        struct(count("*").alias("n"), F.sum("y").alias("n_positive")).alias("counts")
    )
    per_group = counts.groupBy(*group_cols).agg(
        F.sum("counts.n").alias("n_rows"),
        F.sum("counts.n_positive").alias("n_positive"),
        map_from_entries(collect_list(struct("grid_no", "counts"))).alias("counts"),
    )
    dense_counts = transform(
        sequence(lit(0), lit(len(thresholds) - 1)), lambda i: col("counts")[i]
    )
    grid = per_group.select(
        *group_cols,
        "n_rows",
        "n_positive",
        posexplode(dense_counts).alias("grid_no", "here"),
    )

    descending_window = Window.partitionBy(*group_cols).orderBy(desc("grid_no"))
    totals = grid.withColumns(
        {
            "threshold": collection_literal(thresholds, "array<double>")[
                col("grid_no")
            ],
            "calls_made": zeroifnull(F.sum("here.n").over(descending_window)),
            "conversions": zeroifnull(F.sum("here.n_positive").over(descending_window)),
        }
    )
    calls = col("calls_made")
    conversions = col("conversions")
    revenue = conversions * float(revenue_per_conversion)
    cost = calls * float(cost_per_call)
    metrics = precision_recall_f1(conversions, calls, col("n_positive"))
    return totals.drop("here").withColumns(
        {"revenue": revenue, "cost": cost, "net_value": revenue - cost, **metrics}
    )


def select_best_threshold(
    sweep: DataFrame, group_cols: Sequence[str], metric: str
) -> DataFrame:
    """Select the sweep row that maximises ``metric`` in each group, breaking ties by lowest threshold."""
    return get_first_per_group(sweep, group_cols, [desc(metric), "grid_no"])


def select_f1_thresholds(
    sweep: DataFrame, group_cols: Sequence[str], recall_floors: Sequence[int] = (0,)
) -> DataFrame:
    """Select the F1-optimal threshold for each minimum recall percentage in ``recall_floors``.

    If no threshold meets a minimum, fall back to the default threshold with an F1 of -1.
    """
    candidates = sweep.withColumn("min_recall_pct", explode(lit(list(recall_floors))))
    meets_min_recall = col("recall") >= col("min_recall_pct") / 100
    constrained = candidates.select(
        *group_cols,
        "min_recall_pct",
        "grid_no",
        when(meets_min_recall, col("threshold"))
        .otherwise(DEFAULT_THRESHOLD)
        .alias("threshold"),
        when(meets_min_recall, col("f1_score")).otherwise(-1.0).alias("f1_score"),
        when(meets_min_recall, col("precision")).alias("precision"),
        when(meets_min_recall, col("recall")).alias("recall"),
    )
    return select_best_threshold(
        constrained, [*group_cols, "min_recall_pct"], "f1_score"
    ).drop("grid_no")


def compare_threshold_strategies(
    sweep: DataFrame, group_cols: Sequence[str], f1_threshold: float | None = None
) -> DataFrame:
    """Compare campaign value at the F1-optimal and the most profitable thresholds.

    If a pre-tuned ``f1_threshold`` is given, it is evaluated at the nearest threshold in the sweep.
    """
    f1_objective = (
        col("f1_score")
        if f1_threshold is None
        else -F.abs(col("threshold") - f1_threshold)
    )
    objectives = create_map(
        lit("F1-optimal"), f1_objective, lit("ROI-optimal"), col("net_value")
    )
    strategies = sweep.select("*", explode(objectives).alias("strategy", "merit"))
    best = select_best_threshold(strategies, [*group_cols, "strategy"], "merit")
    return best.select(*group_cols, "strategy", "threshold", *VALUE_COLUMNS)


def with_tuned_threshold(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's F1-optimal ``threshold`` to the labelled scores."""
    tuned = select_best_threshold(
        sweep_thresholds(scores, group_cols), group_cols, "f1_score"
    ).select(*group_cols, "threshold")
    return join_by_size(scores, tuned, group_cols)


def find_borderline_scores(
    scores: DataFrame,
    group_cols: Sequence[str],
    key: str,
    margin: float = BORDERLINE_BAND,
    n: int = N_EXAMPLES,
) -> DataFrame:
    """Return scores within ``margin`` of ``threshold``, flagging each group's ``n`` smallest keys as examples."""
    borderline = scores.where(_distance_to_threshold() <= margin)
    examples = get_top_n_per_group(
        borderline.select(*group_cols, key), group_cols, [key], n, "_rank"
    )
    max_example_keys = examples.groupBy(*group_cols).agg(
        F.max(key).alias("_last_example")
    )
    joined = join_by_size(borderline, max_example_keys, group_cols)
    return joined.withColumn("is_example", col(key) <= col("_last_example")).drop(
        "_last_example"
    )


def find_nearest_to_threshold(
    scores: DataFrame, group_cols: Sequence[str], key: str, n: int = N_EXAMPLES
) -> DataFrame:
    """Return each group's ``n`` scores closest to ``threshold``, ranked in ``closeness_rank``."""
    return get_top_n_per_group(
        scores, group_cols, [_distance_to_threshold(), key], n, "closeness_rank"
    )


def _distance_to_threshold() -> Column:
    return F.abs(col("probability") - col("threshold"))
