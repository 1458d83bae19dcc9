"""Data profiling: statistics for exploratory data analysis charts, computed over all rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    split,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from callworthy.campaign import MONTHS
from callworthy.operators.ordering import add_row_numbers, add_running_totals
from callworthy.operators.quantiles import compute_quantile_cut_points
from callworthy.operators.reshape import unpivot_categorical, unpivot_numeric
from callworthy.runtime import create_local_df

PLACEHOLDER = "unknown"

# Outliers lie more than this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

DENSITY_POINTS = 200
DENSITY_FLOOR = 1e-12
# Smaller kernel terms are lost to floating-point rounding for any density at or above DENSITY_FLOOR.
_NEGLIGIBLE_DENSITY = DENSITY_FLOOR * 1e-17

Quartiles = Mapping[str, Sequence[float]]


def compute_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Compute the three quartiles of each column. Several profiles reuse the result to avoid repeated scans."""
    return compute_quantile_cut_points(df, columns, 4)


def summarise_table(df: DataFrame, columns: Sequence[str], label: Column) -> DataFrame:
    """Return a one-row summary of table size, positive rate, duplicate rows, and null and placeholder cells."""
    record_counts = df.groupBy(*columns).agg(count("*").alias("copies"))
    string_cols = [
        name for name, dtype in df.select(*columns).dtypes if dtype == "string"
    ]

    def weighted_sum(value: Column) -> Column:
        return zeroifnull(F.sum(value * col("copies")))

    def count_cells(conditions: Iterable[Column]) -> Column:
        return weighted_sum(
            sum((condition.cast("int") for condition in conditions), lit(0))
        )

    n_rows = weighted_sum(lit(1))
    return record_counts.agg(
        n_rows.alias("n_rows"),
        lit(len(columns)).alias("n_columns"),
        weighted_sum(label).alias("n_positive"),
        try_divide(weighted_sum(label), n_rows).alias("positive_rate"),
        (n_rows - count("*")).alias("duplicate_rows"),
        count_cells(col(name).isNull() for name in columns).alias("missing_cells"),
        count_cells(col(name).eqNullSafe(PLACEHOLDER) for name in string_cols).alias(
            "unknown_cells"
        ),
    )


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return one row for each of the ``n`` smallest keys, assuming rows with the same key are exact duplicates."""
    # The minima of n hash buckets are n distinct keys, so any larger key can be filtered out early.
    bucket_minima = (
        df.groupBy(pmod(xxhash64(key), lit(16 * n)))
        .agg(F.min(key).alias(key))
        .collect()
    )
    if len(bucket_minima) >= n:
        df = df.where(col(key) <= sorted(row[key] for row in bucket_minima)[n - 1])
    return df.distinct().orderBy(key).limit(n)


def profile_column_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's data type, null count and count of the ``unknown`` placeholder."""
    reports = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            (count("*") - count(name)).alias("null_count"),
            count_if(
                col(name) == PLACEHOLDER if dtype == "string" else lit(False)
            ).alias("unknown_count"),
        )
        for name, dtype in df.select(*columns).dtypes
    ]
    return df.agg(array(*reports).alias("reports")).select(inline("reports"))


def find_duplicate_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the minimum key, row count and distinct key count for each group of duplicate records."""
    groups = df.groupBy(*columns).agg(
        F.min(key).alias(f"first_{key}"),
        count("*").alias("n_rows"),
        count_distinct(key).alias("n_ids"),
    )
    return groups.where(col("n_rows") > 1).drop(*columns)


def summarise_numeric_columns(df: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column in ``quartiles``."""

    def summarise_column(name: str) -> Column:
        value = col(name).cast("double")
        q1, median, q3 = (
            lit(quartile).cast("double") for quartile in quartiles[name] or [None] * 3
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(summarise_column, quartiles)).alias("summaries")).select(
        inline("summaries")
    )


def compute_box_statistics(df: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Return the box plot quartiles, fences, whiskers and outlier count of each column in ``quartiles``."""

    def build_box_stats(name: str) -> Column:
        value = col(name).cast("double")
        q1, median, q3 = (
            lit(quartile).cast("double") for quartile in quartiles[name] or [None] * 3
        )
        lower = q1 - IQR_MULTIPLIER * (q3 - q1)
        upper = q3 + IQR_MULTIPLIER * (q3 - q1)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
            least(F.min(when(value >= lower, value)), q1).alias("lower_whisker"),
            greatest(F.max(when(value <= upper, value)), q3).alias("upper_whisker"),
            count_if((value < lower) | (value > upper)).alias("n_outliers"),
        )

    return df.agg(array(*map(build_box_stats, quartiles)).alias("boxes")).select(
        inline("boxes")
    )


def compute_box_statistics_by_label(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``compute_box_statistics`` to each class of the 0/1 label ``y``, omitting classes with no values."""
    per_class = df.select(
        *(
            when(col("y") == y, col(name)).alias(f"{y}:{name}")
            for name in columns
            for y in (0, 1)
        )
    )
    stats = compute_box_statistics(
        per_class, compute_quartiles(per_class, per_class.columns)
    ).where(col("n") > 0)
    label_and_name = split("column_name", ":", 2)
    stat_cols = (
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )
    return stats.select(
        label_and_name[1].alias("column_name"),
        label_and_name[0].cast("int").alias("y"),
        *stat_cols,
    )


def count_outliers(df: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Compute the IQR fences of each column in ``quartiles`` and count the values strictly outside them."""
    return compute_box_statistics(df, quartiles).drop(
        "median", "lower_whisker", "upper_whisker"
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category's count, share and rank within its column."""
    counts = (
        unpivot_categorical(df, columns)
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    increments = {"count_rank": lit(1), "seen": col("n_rows")}
    ranked_df = add_running_totals(
        counts, ["column_name"], [desc("n_rows"), "category"], increments
    )
    share = (col("n_rows") / col("seen_total")).alias("share")
    return ranked_df.select("column_name", "category", "n_rows", share, "count_rank")


def compute_positive_rate_by_category(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each category's positive rate (mean of the 0/1 label ``y``) and its rank within its column."""
    rates = (
        unpivot_categorical(df, columns, keep=["y"])
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"), F.sum("y").alias("n_positive"))
        .withColumn("rate", col("n_positive") / col("n_rows"))
    )
    return add_row_numbers(
        rates, ["column_name"], [desc("rate"), "category"], "rate_rank"
    )


def compute_positive_rate_by_month(df: DataFrame) -> DataFrame:
    """Compute the mean of the 0/1 label ``y`` for each calendar month, including months with no rows."""
    calendar = create_local_df(
        df.sparkSession, [(month, None) for month in MONTHS], "month string, y int"
    )
    padded_df = (
        df.where(col("month").isin(*MONTHS)).select("month", "y").unionByName(calendar)
    )
    month_no = array_position(lit(list(MONTHS)), col("month")).cast("int")
    rates = padded_df.groupBy("month").agg(
        count("y").alias("n_rows"), avg("y").alias("rate")
    )
    return rates.select(month_no.alias("month_no"), "*")


def histograms(df: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Compute an equal-width histogram for each column in ``quartiles``, omitting empty bins."""
    bin_specs = [
        (
            name,
            low,
            high - low,
            _choose_bin_count(n, high - low, quartiles[name][2] - quartiles[name][0]),
        )
        for name, n, low, high, _ in _collect_column_stats(df, quartiles)
    ]
    specs_df = create_local_df(
        df.sparkSession,
        bin_specs,
        "column_name string, low double, span double, n_bins long",
    )
    low = col("low")
    span = col("span")
    n_bins = col("n_bins")
    bin_no = least(floor(try_divide((col("value") - low) * n_bins, span)), n_bins - 1)
    counts = (
        unpivot_numeric(df, quartiles)
        .join(broadcast(specs_df), "column_name")
        .groupBy(*specs_df.columns, bin_no.alias("bin_no"))
        .agg(count("*").alias("n_rows"))
    )
    return counts.select(
        "column_name",
        "bin_no",
        "n_bins",
        (low + col("bin_no") * span / n_bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * span / n_bins).alias("upper_edge"),
        "n_rows",
    )


def estimate_kernel_density(
    df: DataFrame, columns: Sequence[str], n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid over each column's range.

    Duplicate values are pre-aggregated, and each contributes only to grid points within the kernel's cutoff radius.
    """
    grid_specs = []
    for name, n, low, high, std_dev in _collect_column_stats(df, columns):
        if high > low:
            bandwidth = std_dev * n**-0.2
            cutoff_radius = bandwidth * math.sqrt(
                2 * max(1.0, -math.log(_NEGLIGIBLE_DENSITY * bandwidth))
            )
            grid_specs.append(
                (name, n, low, (high - low) / (n_points - 1), bandwidth, cutoff_radius)
            )
    schema = "column_name string, n long, low double, step double, bandwidth double, reach double"
    specs_df = create_local_df(df.sparkSession, grid_specs, schema)

    value = col("value")
    bandwidth = col("bandwidth")
    x = col("low") + col("point_no") * col("step")
    first_idx = greatest(
        floor((value - col("reach") - col("low")) / col("step")), lit(0)
    )
    last_idx = least(
        ceil((value + col("reach") - col("low")) / col("step")), lit(n_points - 1)
    )
    z = (x - value) / bandwidth
    kernel_sums = (
        unpivot_numeric(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
        .join(broadcast(specs_df), "column_name")
        .withColumn(
            "point_no", explode(sequence(first_idx.cast("int"), last_idx.cast("int")))
        )
        .groupBy("column_name", "point_no")
        .agg(F.sum(col("copies") * exp(-0.5 * z * z)).alias("mass"))
    )
    grid_points = specs_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    density = col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return grid_points.join(kernel_sums, ["column_name", "point_no"], "left").select(
        "column_name",
        "point_no",
        x.alias("x"),
        "bandwidth",
        when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{i}, double(`{a}`), double(`{b}`)" for i, (a, b) in enumerate(pairs)
    )
    # corr() raises on a constant column in ANSI mode, so derive it from the covariance and variances.
    coefficient = try_divide(covar_pop("a", "b"), sqrt(var_pop("a") * var_pop("b")))
    correlations = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair_no")
        .agg(count("*").alias("n"), coefficient.alias("correlation"))
    )
    ordered_pairs = {
        (i, *pair) for i, (a, b) in enumerate(pairs) for pair in ((a, b), (b, a))
    }
    matrix = create_local_df(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair_no int, column_a string, column_b string",
    )
    return matrix.join(correlations, "pair_no", "left").drop("pair_no").fillna(0, ["n"])


def _collect_column_stats(
    df: DataFrame, columns: Iterable[str]
) -> list[tuple[str, int, float, float, float | None]]:
    """Collect the name, count, min, max and sample standard deviation of each column that has values."""
    agg_exprs = (count("*"), F.min("value"), F.max("value"), stddev_samp("value"))
    return unpivot_numeric(df, columns).groupBy("column_name").agg(*agg_exprs).collect()


def _choose_bin_count(n: int, span: float, interquartile_range: float) -> int:
    """Return the larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule."""
    if span == 0:
        return 1
    freedman_diaconis_bins = (
        span * math.cbrt(n) / (2 * interquartile_range) if interquartile_range else 0
    )
    return math.ceil(max(math.log2(n) + 1, freedman_diaconis_bins))
