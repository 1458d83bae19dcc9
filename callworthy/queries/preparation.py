"""Data preparation queries: ingestion, cleaning, feature engineering, splitting and encoding."""

from pyspark.sql import DataFrame, SparkSession

from callworthy.campaign import (
    CATEGORY_FEATURES,
    CONTACT_TYPES,
    KEY,
    MODEL_INPUTS,
    NUMERIC_SLOTS,
)
from callworthy.models.stored import stored_lookups
from callworthy.operators import balance, cleaning, encoding, features, keys, splitting
from callworthy.operators.lookups import Lookups
from callworthy.operators.quantiles import DEFAULT_RANK_ERROR
from callworthy.plans import layers
from callworthy.plans.export import export_splits
from callworthy.plans.scoring import validate_and_store_requests
from callworthy.queries import inputs
from callworthy.runtime import checkpoint, create_scratch_dir
from callworthy.sources.landing import check_headers, parse_exports, read_lines
from callworthy.sources.tables import read_table, table_path
from callworthy.sources.warehouse import Warehouse


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's missing required columns and its number of extra columns."""
    return check_headers(read_table(spark, data_dir, "landing_files"))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the parseable lines of all accepted files into the typed bronze table."""
    warehouse = Warehouse.temporary(spark)
    bronze = layers.build_bronze(
        warehouse, inputs.prepare_landing_dir(warehouse, data_dir)
    )
    return bronze.select("file_id", *CONTACT_TYPES)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines of accepted files, each with its location and rejection reason."""
    lines = read_lines(
        spark, inputs.prepare_landing_dir(Warehouse.temporary(spark), data_dir)
    )
    return parse_exports(lines).quarantined_lines.drop("path")


def clean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: drop the target-leaking column, fix contact history, clip outliers and deduplicate."""
    return layers.build_silver(
        Warehouse.temporary(spark), read_table(spark, data_dir, "contacts")
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table: every cleaned row with its key, its split and six derived features."""
    warehouse = Warehouse.temporary(spark)
    layers.build_silver(warehouse, read_table(spark, data_dir, "contacts"))
    return layers.build_gold(warehouse)


def export_stratified_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train, validation and test sets, stratified by label."""
    return export_splits(Warehouse.temporary(spark), table_path(data_dir, "contacts"))


def encode_target_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each contact's label as 1 or 0, or as null and flagged invalid if it is not exactly yes or no."""
    return layers.screen_labels(
        Warehouse.temporary(spark), read_table(spark, data_dir, "contacts")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and report which fields fail and why."""
    return validate_and_store_requests(
        Warehouse.temporary(spark), read_table(spark, data_dir, "score_requests")
    )


def approx_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip balances and call counts at approximate quantiles computed in a single scan."""
    contacts = read_table(spark, data_dir, "contacts")
    return cleaning.clip_amounts(
        contacts, cleaning.ClipBounds.fit(contacts, DEFAULT_RANK_ERROR)
    )


def assign_client_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned record a unique surrogate key that depends only on the table's content."""
    cleaned = cleaning.clean_contacts(read_table(spark, data_dir, "contacts"))
    keyed = keys.assign_surrogate_key(cleaned, cleaning.CLEAN_COLUMNS, KEY).select(
        "contact_id", KEY
    )
    return keys.require_primary_key(checkpoint(keyed), KEY)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five stratified cross-validation folds."""
    return splitting.assign_stratified_folds(
        _load_complete_train_rows(spark, data_dir).select(KEY, "y"), KEY
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to each training row to compensate for class imbalance."""
    return balance.add_class_weights(
        _load_complete_train_rows(spark, data_dir).select(KEY, "y")
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic minority-class rows needed to balance the training set."""
    return balance.oversample_minority(_load_complete_train_rows(spark, data_dir))


def fit_serving_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit month rates and category frequencies on the training split, save them for serving and reload them."""
    path = f"{create_scratch_dir(spark)}/lookups"
    Lookups.fit(
        splitting.filter_split(inputs.load_split_contacts(spark, data_dir), "train")
    ).save(path)
    return Lookups.load(spark, path).table


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 model inputs for rows with no missing numeric values, and report the count of dropped rows."""
    gold, lookups = inputs.load_features_and_lookups(spark, data_dir)
    Warehouse.temporary(spark).report(
        "model_inputs", n_incomplete_rows=gold.where(~features.is_complete()).count()
    )
    return features.model_inputs(gold, lookups)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix of standardised and one-hot encoded inputs, with slot names and indices."""
    df = inputs.load_encoded_features(spark, data_dir)
    return encoding.sparse_design_matrix(
        df, splitting.filter_split(df, "train"), KEY, NUMERIC_SLOTS, CATEGORY_FEATURES
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each categorical feature by its index in the sorted training values."""
    df = inputs.features(spark, data_dir).where(features.is_complete())
    codes = encoding.OrdinalCodes.fit(
        splitting.filter_split(df, "train"), CATEGORY_FEATURES
    )
    Warehouse.temporary(spark).overwrite("code_lists", codes.table)
    return codes.encode(df.select(KEY, *CATEGORY_FEATURES), CATEGORY_FEATURES)


def prepare_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model inputs for every prospect using the stored lookups."""
    prepared = features.prepare_records(
        read_table(spark, data_dir, "prospects"), stored_lookups(spark, data_dir)
    )
    return prepared.select("prospect_id", *MODEL_INPUTS)


def _load_complete_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.train_features(spark, data_dir).where(features.is_complete())
