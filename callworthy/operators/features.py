"""Feature engineering shared by training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, expr

from callworthy.campaign import (
    FREQUENCY_SOURCES,
    KEY,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    SEASONAL_PRIOR,
)
from callworthy.functions.features import contact_history, derived_features
from callworthy.operators.cleaning import CLEAN_COLUMNS
from callworthy.operators.lookups import Lookups
from callworthy.operators.splitting import hash_split, filter_split

FEATURE_COLUMNS = (
    "contact_recency_score",
    "campaign_intensity",
    "age_life_stage",
    SEASONAL_PRIOR,
    "is_high_season",
    "contact_channel_trust",
)


def add_key_and_split(cleaned_df: DataFrame) -> DataFrame:
    """Rename ``contact_id`` to the gold table key, ``client_index``, and assign splits by its hash."""
    return hash_split(cleaned_df.withColumnRenamed("contact_id", KEY), KEY)


def add_features(
    cleaned_df: DataFrame, key: str = KEY, lookups: Lookups | None = None
) -> DataFrame:
    """Add the six engineered features to cleaned rows that have a ``split`` column.

    The seasonal prior comes from ``lookups`` if provided; otherwise it is fitted on the train split only.
    """
    lookups = lookups or Lookups.fit(
        filter_split(cleaned_df, "train"), [SEASONAL_PRIOR]
    )
    features_df = lookups.apply(
        cleaned_df.withColumns(derived_features()), [SEASONAL_PRIOR]
    )
    return features_df.select(key, "split", *CLEAN_COLUMNS, *FEATURE_COLUMNS)


def is_complete() -> Column:
    """Build a predicate for rows with no null numeric features. Nothing is imputed, so training uses only these."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in NUMERIC_FEATURES if name != SEASONAL_PRIOR
        )
    )


def describe_splits(features_df: DataFrame) -> DataFrame:
    """Compute the row count, positive rate and incomplete row count for each split."""
    return features_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        avg("y").alias("positive_rate"),
        count_if(~is_complete()).alias("n_incomplete"),
    )


def model_inputs(features_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Frequency-encode the complete rows and select the key, split, label and 22 model input columns."""
    encoded_df = lookups.apply(features_df.where(is_complete()), FREQUENCY_SOURCES)
    return encoded_df.select(KEY, "split", "y", *MODEL_INPUTS)


def add_row_features(raw_df: DataFrame) -> DataFrame:
    """Add all features that do not require a lookup to raw records."""
    return raw_df.withColumns(contact_history()).withColumns(derived_features())


def prepare_records(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the model inputs to raw batch or streaming records, without fitting, validation or clipping."""
    return lookups.apply(add_row_features(raw_df))
