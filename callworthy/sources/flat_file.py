"""Reader for call history stored as semicolon-delimited files with a common header and no IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from callworthy.campaign import RAW_TYPES, external_name
from callworthy.operators.joins import join_by_size
from callworthy.operators.keys import assign_surrogate_key
from callworthy.sources.tables import require_columns


def read_call_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the 17 raw columns by name and assign a surrogate ``contact_id`` that depends only on content.

    Duplicate records share an ID, as redelivered records do. A missing column, a mismatched header or
    an unparseable number raises an error; use the landing directory for untrusted exports.
    """
    raw = spark.read.csv(
        path, sep=";", header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    require_columns(raw, map(external_name, RAW_TYPES), path)
    typed = raw.select(
        *(
            col(external_name(name)).cast(dtype).alias(name)
            for name, dtype in RAW_TYPES.items()
        )
    )
    record = struct(*RAW_TYPES).alias("record")
    ids = assign_surrogate_key(typed.distinct(), list(RAW_TYPES), "contact_id").select(
        record, "contact_id"
    )
    return join_by_size(typed.select(record), ids, ["record"]).select(
        "contact_id", "record.*"
    )
