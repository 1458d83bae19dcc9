"""Input table schemas, with batch and streaming readers for the data directory."""

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader

from callworthy.campaign import CONTACT_TYPES, REQUEST_TYPES
from callworthy.runtime import default_settings

METRICS_TYPE = "struct<accuracy:double,precision:double,recall:double,f1_score:double,roc_auc:double,pr_auc:double>"

TABLE_SCHEMAS = {
    "contacts": CONTACT_TYPES,
    "landing_files": {
        "file_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "prospects": {
        "prospect_id": "bigint",
        "branch_id": "bigint",
        "listed_at": "timestamp_ntz",
        **REQUEST_TYPES,
    },
    "score_requests": {
        "request_id": "bigint",
        "prospect_id": "bigint",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "holdout_scores": {
        "contact_id": "bigint",
        "model_name": "string",
        "probability": "double",
        "y": "int",
        "scored_at": "timestamp_ntz",
    },
    "model_runs": {
        "run_id": "bigint",
        "training_id": "bigint",
        "registry_name": "string",
        "model_name": "string",
        "started_at": "timestamp_ntz",
        "use_smote": "boolean",
        "needs_scaling": "boolean",
        "metrics": METRICS_TYPE,
        "run_alias": "string",
    },
    "stored_lookups": {
        "lookup_name": "string",
        "category": "string",
        "lookup_value": "double",
    },
    "champion_trees": {
        "tree_id": "bigint",
        "node_no": "bigint",
        "is_leaf": "boolean",
        "slot": "string",
        "split_at": "double",
        "missing_left": "boolean",
        "left_node": "bigint",
        "right_node": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
    },
    "challenger_weights": {
        "slot": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
}

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing every missing column. Extra columns are allowed."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name and check that it has the required columns."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core instead of one per file, unless already configured."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_CONF: spark.sparkContext.defaultParallelism}
    )


def lower_file_open_cost(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let a task read up to about 2,000 small files instead of 32, unless the open cost is already set."""
    return default_settings(spark, {_FILE_OPEN_COST_CONF: 64 * 2**10})


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader limited to ``files_per_batch`` files per micro-batch."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new files as they arrive."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_SCHEMAS[name])
    )
    # A streaming source path cannot be a single file, but a glob matches either a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a digest of the paths, sizes and modification times of the data files under ``path``."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, hex_digest = listing.agg(
        count("*"), F.hex(coalesce(digest, lit(0)))
    ).first()
    return f"{n_files}-{hex_digest}"
