"""Input loaders and setup helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from callworthy.functions.features import encode_label_lenient
from callworthy.operators.cleaning import clean_contacts
from callworthy.operators.evaluation import filter_valid_scores
from callworthy.operators.features import add_features, add_key_and_split, model_inputs
from callworthy.operators.lookups import Lookups
from callworthy.operators.splitting import filter_split
from callworthy.plans.layers import build_gold, build_silver
from callworthy.runtime import materialise
from callworthy.sources.landing import land_files
from callworthy.sources.tables import read_table
from callworthy.sources.warehouse import Warehouse


def load_labelled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw contacts, including duplicates, with ``y`` encoded as 0 or 1."""
    return read_table(spark, data_dir, "contacts").withColumn(
        "y", encode_label_lenient()
    )


def load_split_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned contacts with their key and split, materialised for reuse."""
    return materialise(
        add_key_and_split(clean_contacts(read_table(spark, data_dir, "contacts")))
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold features without publishing the gold table."""
    return add_features(load_split_contacts(spark, data_dir))


def load_features_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookups]:
    """Return the gold features and all four lookups, fitted in a single scan of the training split."""
    cleaned = load_split_contacts(spark, data_dir)
    lookups = Lookups.fit(filter_split(cleaned, "train"))
    return add_features(cleaned, lookups=lookups), lookups


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_split(features(spark, data_dir), "train")


def load_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 22 model inputs for the complete rows of all splits."""
    return model_inputs(*load_features_and_lookups(spark, data_dir))


def build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and build its silver and gold tables."""
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, read_table(spark, data_dir, "contacts"))
    build_gold(warehouse)
    return warehouse


def prepare_landing_dir(warehouse: Warehouse, data_dir: str) -> str:
    """Write the source exports to the warehouse's landing directory and return its path."""
    landing_dir = warehouse.path("landing")
    land_files(read_table(warehouse.spark, data_dir, "landing_files"), landing_dir)
    return landing_dir


def load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
