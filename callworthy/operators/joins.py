"""Size-aware joins: broadcast the side table if its measured size allows, otherwise use a salted join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from callworthy.runtime import checkpoint

TINY_ROWS = 1_000
TINY_ROW_BYTES = 16 * 2**10
BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 2_000_000
MAX_SALTED_KEYS = 1_000_000
STREAM_SALTS = 16

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return a conservatively high estimate of each row's in-memory size in bytes."""
    length_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return expr(" + ".join([f"{_BYTES_PER_FIELD * len(rows.columns)}L", *length_exprs]))


def collect_if_tiny(rows: DataFrame) -> list[Row] | None:
    """Collect all rows if the table is small enough to inline as literals, else return None. The fetch is bounded."""
    size_limited_df = rows.select(
        when(estimate_row_bytes(rows) <= TINY_ROW_BYTES, struct("*"))
    )
    collected = [row[0] for row in size_limited_df.take(TINY_ROWS + 1)]
    return collected if len(collected) <= TINY_ROWS and None not in collected else None


@dataclass(frozen=True)
class SideTable:
    """A table with few rows per join key, together with its estimated size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame) -> Self:
        """Checkpoint the table and estimate its size."""
        rows = checkpoint(rows)
        return cls(rows, rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0)

    def part(self, condition: Column, *columns: Column | str) -> Self:
        """Filter and project the table, keeping the original size estimate as an upper bound."""
        return replace(self, rows=self.rows.where(condition).select(*columns))

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table (``inner`` or ``left``), handling skewed join keys."""
        if self.n_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.rows), list(on), how)
        if rows.isStreaming:
            # Hot keys cannot be detected in advance for a stream, so salt every key.
            salted_df = rows.withColumn("_salt", spark_partition_id() % STREAM_SALTS)
            replicated_df = self.rows.withColumn(
                "_salt", explode(lit(list(range(STREAM_SALTS))))
            )
            return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
        return salted_join(rows, self.rows, on, how)


def join_by_size(
    rows: DataFrame, side: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``side``, choosing a broadcast or salted join based on the size of ``side``."""
    return SideTable.measure(side).attach(rows, on, how)


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle join the tables, salting each hot key in ``rows`` in proportion to its row count.

    Only side rows with hot keys are replicated. Both tables must use the same join key types.
    """
    key_hash = xxhash64(*on).alias("_key")
    hot_keys = checkpoint(
        rows.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_salt).cast("int").alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    # Salting by partition ID also distributes exact duplicates, which a row hash would not.
    salted_df = add_salt(rows, spark_partition_id() % n_salts)
    replicated_df = add_salt(side, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
