"""Export cleaned data and stratified train/validation/test sets as directories for use outside the medallion layers."""

from pyspark.sql import DataFrame

from callworthy import __version__
from callworthy.campaign import SEED
from callworthy.operators.cleaning import CLEAN_COLUMNS, clean_contacts
from callworthy.operators.features import FEATURE_COLUMNS, add_features
from callworthy.operators.splitting import TRAIN_PERCENT, VAL_PERCENT, stratified_split
from callworthy.sources.flat_file import read_call_history
from callworthy.sources.tables import compute_fingerprint
from callworthy.sources.warehouse import Warehouse

CLEANED_TABLE = "cleaned"
FEATURE_SETS_TABLE = "feature_sets"


def export_splits(
    warehouse: Warehouse,
    contacts_path: str,
    train: int = TRAIN_PERCENT,
    val: int = VAL_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Write the cleaned contacts, then their features partitioned by split, and return all three splits.

    ``contacts_path`` is read as Parquet, or as a semicolon-delimited call history if it ends in ``.csv``.
    A stage is skipped if it has already completed with the same input files, settings and library version.
    """
    spark = warehouse.spark
    fingerprint = f"{__version__}/{compute_fingerprint(spark, contacts_path)}"
    if not warehouse.receipt(CLEANED_TABLE, fingerprint):
        is_csv = contacts_path.endswith(".csv")
        contacts = (
            read_call_history(spark, contacts_path)
            if is_csv
            else spark.read.parquet(contacts_path)
        )
        warehouse.overwrite(CLEANED_TABLE, clean_contacts(contacts))
        warehouse.sign_off(CLEANED_TABLE, fingerprint)

    fingerprint = f"{__version__}/{compute_fingerprint(spark, warehouse.path(CLEANED_TABLE))}/{train}/{val}/{seed}"
    if not warehouse.receipt(FEATURE_SETS_TABLE, fingerprint):
        split_contacts = stratified_split(
            warehouse.read(CLEANED_TABLE), "contact_id", train, val, seed
        )
        warehouse.overwrite(
            FEATURE_SETS_TABLE,
            add_features(split_contacts, "contact_id"),
            partition_by=["split"],
        )
        warehouse.sign_off(FEATURE_SETS_TABLE, fingerprint)
    return warehouse.read(FEATURE_SETS_TABLE).select(
        "contact_id", "split", *CLEAN_COLUMNS, *FEATURE_COLUMNS
    )
