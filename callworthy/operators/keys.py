"""Generate surrogate keys and validate primary keys before a table is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from callworthy.operators.ordering import add_row_numbers


class InvalidKeyError(ValueError):
    """Raised when a primary key is null or duplicated."""


def require_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InvalidKeyError`` with an example of a null or duplicate key."""
    key_counts = df.groupBy(col(key).alias("value")).agg(count("*").alias("n"))
    violation = key_counts.where("value IS NULL OR n > 1").first()
    if violation is not None:
        raise InvalidKeyError(
            f"{key} is no primary key: the value {violation.value} is in {violation.n} rows."
        )
    return df


def assign_surrogate_key(
    df: DataFrame, content_cols: Sequence[str], key: str
) -> DataFrame:
    """Assign sequential surrogate keys in an order determined only by ``content_cols``.

    A hash alone would collide at a few billion rows. It is used only as the leading sort key, which keeps
    comparisons cheap and range partitions balanced; the content columns break ties on hash collisions.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*content_cols))
    return add_row_numbers(hashed_df, [], ["_hash", *content_cols], key).drop("_hash")
