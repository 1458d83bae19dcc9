"""Exploratory data analysis: profiles of the raw contacts and feature-label association."""

from pyspark.sql import DataFrame, SparkSession

from callworthy.campaign import CONTACT_TYPES, KEY, RAW_TYPES
from callworthy.operators import association, profiling
from callworthy.operators.features import describe_splits
from callworthy.operators.information import neighbour_mutual_information
from callworthy.plans import reports
from callworthy.queries import inputs
from callworthy.sources.tables import read_table
from callworthy.sources.warehouse import Warehouse


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles of the raw contacts and return the overview statistics."""
    return reports.explore_contacts(
        Warehouse.temporary(spark), read_table(spark, data_dir, "contacts")
    )


def preview_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw contacts by ID."""
    return profiling.preview_rows(
        read_table(spark, data_dir, "contacts").select(*CONTACT_TYPES), "contact_id"
    )


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's data type, null count and count of "unknown" placeholders."""
    return profiling.profile_column_quality(
        read_table(spark, data_dir, "contacts"), list(RAW_TYPES)
    )


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate records. A single ID indicates redelivery; multiple IDs indicate duplicate entry."""
    return profiling.find_duplicate_groups(
        read_table(spark, data_dir, "contacts"), "contact_id", list(RAW_TYPES)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion, min, max and exact quartiles of every numeric raw column."""
    df = inputs.load_labelled_contacts(spark, data_dir)
    return profiling.summarise_numeric_columns(
        df, profiling.compute_quartiles(df, reports.SUMMARY_COLUMNS)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of job, education, month, channel and label."""
    return profiling.count_categories(
        inputs.load_labelled_contacts(spark, data_dir), reports.CATEGORY_COUNT_COLUMNS
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of five numeric columns, choosing the number of bins from the data."""
    df = read_table(spark, data_dir, "contacts")
    return profiling.histograms(
        df, profiling.compute_quartiles(df, reports.DISTRIBUTION_COLUMNS)
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for five numeric columns, without sampling."""
    return profiling.estimate_kernel_density(
        read_table(spark, data_dir, "contacts"), reports.DISTRIBUTION_COLUMNS
    )


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs, education levels and months by subscription rate."""
    return profiling.compute_positive_rate_by_category(
        inputs.load_labelled_contacts(spark, data_dir), reports.POSITIVE_RATE_COLUMNS
    )


def rate_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate for each calendar month, January to December."""
    return profiling.compute_positive_rate_by_month(
        inputs.load_labelled_contacts(spark, data_dir)
    )


def box_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) for balance and age by subscription outcome."""
    df = inputs.load_labelled_contacts(spark, data_dir)
    return profiling.compute_box_statistics_by_label(
        df, reports.OUTCOME_COMPARISON_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of six numeric columns."""
    return profiling.compute_correlation_matrix(
        read_table(spark, data_dir, "contacts"), reports.CORRELATION_COLUMNS
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in balance and number of calls using interquartile range (IQR) fences."""
    df = read_table(spark, data_dir, "contacts")
    return profiling.count_outliers(
        df, profiling.compute_quartiles(df, reports.OUTLIER_COLUMNS)
    )


def feature_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data leakage, then rank fourteen features by their association with the label."""
    return reports.report_feature_signal(
        Warehouse.temporary(spark), inputs.features(spark, data_dir)
    )


def split_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's row count, subscription rate and number of rows too incomplete for training."""
    return describe_splits(inputs.features(spark, data_dir))


def seasonal_prior_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates across months and between training and holdout data."""
    return association.seasonal_prior_audit(inputs.features(spark, data_dir))


def mutual_information_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information with the label for nine numeric features, using binned counts."""
    return association.binned_mutual_information(
        inputs.train_features(spark, data_dir), reports.NUMERIC_SIGNAL_FEATURES
    )


def mutual_information_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information with the label for nine numeric features, using k-nearest neighbours (k=3)."""
    return neighbour_mutual_information(
        inputs.train_features(spark, data_dir), reports.NUMERIC_SIGNAL_FEATURES, KEY
    )


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate five categorical features against the label, with expected counts under independence."""
    return association.label_crosstab(
        inputs.train_features(spark, data_dir), reports.CATEGORICAL_SIGNAL_FEATURES
    )


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramér's V between each of five categorical features and the label."""
    return association.cramers_v(
        inputs.train_features(spark, data_dir), reports.CATEGORICAL_SIGNAL_FEATURES
    )
