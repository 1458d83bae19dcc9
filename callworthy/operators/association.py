"""Count-based measures of association between features and the binary label ``y``."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    log,
    row_number,
    sqrt,
    when,
)

from callworthy.campaign import SEASONAL_PRIOR
from callworthy.functions.literals import sql_bucket
from callworthy.functions.measures import round_for_ranking
from callworthy.operators.ordering import get_top_n_per_group
from callworthy.operators.quantiles import compute_quantile_cut_points
from callworthy.operators.reshape import unpivot_categorical, unpivot_numeric
from callworthy.runtime import checkpoint, run_concurrently, create_local_df

# A feature with more distinct values than this is binned by deciles.
MAX_DISCRETE_VALUES = 20


def label_crosstab(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return observed and expected counts per feature, category and label, including empty cells."""
    return _contingency_cells(rows, features).select(
        "feature", "category", "y", "observed", "expected"
    )


def cramers_v(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute chi-squared, with Yates' correction at one degree of freedom, and Cramer's V for each feature."""
    dof = (col("n_categories") - 1) * (col("n_labels") - 1)
    residual = F.abs(col("observed") - col("expected"))
    residual = (
        when(dof == 1, greatest(residual - 0.5, lit(0.0)))
        .when(dof > 1, residual)
        .otherwise(0.0)
    )
    chi2_df = (
        _contingency_cells(rows, features)
        .groupBy("feature", "n_rows", dof.alias("dof"))
        .agg(F.sum(residual * residual / col("expected")).alias("chi2"))
    )
    # With a binary label the contingency table's smaller dimension is 2, so V needs no further normalisation.
    strength = when(col("dof") > 0, sqrt(col("chi2") / col("n_rows")))
    return _fill_missing_features(chi2_df, features).withColumn("cramers_v", strength)


def binned_mutual_information(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate each numeric feature's mutual information with the label, in nats, from bin counts."""
    continuous = _find_continuous_features(rows, features)
    deciles = compute_quantile_cut_points(rows, continuous, 10) if continuous else {}
    bins = {
        name: expr(sql_bucket(name, sorted(set(edges))))
        for name, edges in deciles.items()
    }
    counts_df = (
        unpivot_numeric(rows.withColumns(bins), features, keep=["y"])
        .groupBy(col("column_name").alias("feature"), "value", "y")
        .agg(count("*").alias("n"))
        .repartition("feature")
    )

    def total(*partition_cols: str) -> Column:
        return F.sum("n").over(Window.partitionBy("feature", *partition_cols))

    p_xy = col("n") / total()
    terms_df = counts_df.withColumn(
        "term", p_xy * log(p_xy / (total("value") / total() * (total("y") / total())))
    )
    estimates_df = terms_df.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        count_distinct("value").cast("int").alias("n_bins"),
        F.sum("term").alias("mutual_information"),
    )
    return _fill_missing_features(estimates_df, features)


def rank_features(
    rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Rank numeric features by mutual information and categorical features by Cramer's V."""

    def score(measure: str, estimator: Callable, features: Sequence[str]) -> DataFrame:
        measure_col = lit(measure).alias("measure")
        return estimator(rows, features).select(
            "feature", measure_col, "n_rows", col(measure).alias("strength")
        )

    measures = [
        ("mutual_information", binned_mutual_information, numeric),
        ("cramers_v", cramers_v, categorical),
    ]
    scores_df = DataFrame.unionByName(
        *run_concurrently(rows.sparkSession, [partial(score, *job) for job in measures])
    )
    rank_window = Window.partitionBy("measure").orderBy(
        round_for_ranking("strength").desc_nulls_last(), "feature"
    )
    return scores_df.withColumn("strength_rank", row_number().over(rank_window))


def seasonal_prior_audit(features: DataFrame) -> DataFrame:
    """Compare each month's stored prior with its observed positive rate on training and held-out rows."""
    is_train = col("split") == "train"
    train_label = when(is_train, col("y"))
    held_out_label = when(~is_train, col("y"))
    return (
        features.where(col("month").isNotNull())
        .groupBy("month")
        .agg(
            count(train_label).alias("n_train"),
            avg(train_label).alias("train_rate"),
            F.min(SEASONAL_PRIOR).alias("min_prior"),
            F.max(SEASONAL_PRIOR).alias("max_prior"),
            count(held_out_label).alias("n_held_out"),
            avg(held_out_label).alias("held_out_rate"),
        )
    )


def _contingency_cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    category_counts_df = checkpoint(
        unpivot_categorical(rows, features, keep=["y"])
        .groupBy(col("column_name").alias("feature"), "category")
        .agg(count("*").alias("n"), F.sum("y").alias("n_positive"))
    )
    feature_totals_df = category_counts_df.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_positive").alias("all_positive"),
        count("*").alias("n_categories"),
    )
    label_counts = expr(
        "stack(2, 0, n - n_positive, n_rows - all_positive, 1, n_positive, all_positive)"
        " AS (y, observed, label_total)"
    )
    return (
        category_counts_df.join(broadcast(feature_totals_df), "feature")
        .select("*", label_counts)
        .where(col("label_total") > 0)
        .withColumn(
            "n_labels", when(col("label_total") == col("n_rows"), 1).otherwise(2)
        )
        .withColumn(
            "expected", col("n").cast("double") * col("label_total") / col("n_rows")
        )
    )


def _find_continuous_features(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features with too many distinct values to use one bin per value."""
    distinct_df = unpivot_numeric(rows, features).distinct()
    ranked_df = get_top_n_per_group(
        distinct_df, ["column_name"], ["value"], MAX_DISCRETE_VALUES + 1, "place"
    )
    return sorted(
        row.column_name
        for row in ranked_df.where(col("place") > MAX_DISCRETE_VALUES).collect()
    )


def _fill_missing_features(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a zero-filled row for each feature that has no values."""
    feature_names_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna(0)
