"""Uniformly shuffle rows into exactly sized shards using a hypergeometric communication matrix (Gustedt 2008).

Under a uniform permutation, the row counts sent from each input partition to each shard follow a multivariate
hypergeometric distribution, so those counts are sampled first. Each partition then permutes its rows locally and
splits them into ranges of the sampled sizes, and each shard permutes the rows it receives. Rows cross the network once.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callworthy.functions.barrier import optimization_barrier
from callworthy.functions.literals import collection_literal
from callworthy.runtime import materialise

# Maximum size of the communication matrix and the part offset table. Input partitions are coalesced to fit.
MAX_CELLS = 2**20
ROWS_PER_PART = 256

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def shuffle_into_shards(
    rows: DataFrame,
    n_shards: int,
    seed: int = 0,
    is_stored: bool = False,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (contiguous within a shard) columns. Shard sizes differ by at most one row.

    The input is scanned more than once and must be partitioned identically each time, so it is first materialised to
    shared storage. Set ``is_stored`` to skip the copy for a table read directly from files. The result is deterministic
    for the same files, split settings and seed. Each shard is permuted in parts of about ``rows_per_part`` rows with
    consecutive slots, so no task holds an entire shard.

    Assignment depends only on row position, so nulls, long texts and duplicate rows need no special handling.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if not 0 < n_shards <= MAX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_CELLS:,}.")
    rows = rows.drop("shard", "slot")
    max_partitions = MAX_CELLS // n_shards
    source = (rows if is_stored else materialise(rows)).select(struct("*").alias("row"))
    if max(counts := _rows_per_partition(source), default=0) >= max_partitions:
        source = source.coalesce(max_partitions)
        counts = _rows_per_partition(source)
    n_rows = sum(counts.values())
    matrix = sample_communication_matrix(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)],
        [len(range(shard, n_rows, n_shards)) for shard in range(n_shards)],
        np.random.default_rng(seed),
    )

    def hash_position(salt: str) -> Column:
        return xxhash64(lit(f"{seed}:{salt}"), "position")

    n_parts = min(max(1, math.ceil(n_rows / n_shards / rows_per_part)), max_partitions)

    def with_shard_and_part(df: DataFrame) -> DataFrame:
        indexed = df.withColumn("position", monotonically_increasing_id())
        part = pmod(hash_position("part"), lit(n_parts))
        return indexed.withColumn(
            "shard", optimization_barrier(_assign_shard("position", matrix))
        ).withColumn("part", part)

    # Shard and part depend only on position, so part sizes are computed without reading or sorting any data column.
    preceding_parts = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_slot = zeroifnull(F.sum("count").over(preceding_parts)).alias("first_slot")
    part_offsets = (
        with_shard_and_part(source)
        .groupBy("shard", "part")
        .count()
        .select("shard", "part", first_slot)
    )

    permuted = source.withColumn(
        "position", monotonically_increasing_id()
    ).sortWithinPartitions(hash_position("send"))
    rank_in_part = row_number().over(
        Window.partitionBy("shard", "part").orderBy(
            hash_position("receive"), "position"
        )
    )
    sharded = with_shard_and_part(permuted).join(
        broadcast(part_offsets), ["shard", "part"], "left"
    )
    return sharded.select(
        "row.*", "shard", (col("first_slot") + rank_in_part - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, without another shuffle. Each file is sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform permutation."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacity = list(shard_sizes)
    for partition, n_remaining in enumerate(partition_sizes):
        later_capacity = sum(capacity)
        for shard in range(len(capacity)):
            later_capacity -= capacity[shard]
            matrix[partition, shard] = n = sample_hypergeometric(
                capacity[shard], later_capacity, n_remaining, rng
            )
            capacity[shard] -= n
            n_remaining -= n
    return matrix


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``n_draws`` by inverse CDF. NumPy's sampler is limited to a billion items."""
    mean = n_draws * n_good / max(n_good + n_bad, 1)
    # Probabilities further than this from the mean are negligible in double precision.
    tail_cutoff = 10 * math.sqrt(mean) + 30
    lower = max(0, n_draws - n_bad, int(mean - tail_cutoff))
    upper = min(n_good, n_draws, int(mean + tail_cutoff))
    k = np.arange(lower, upper, dtype=np.float64)
    log_ratios = np.log((n_good - k) * (n_draws - k)) - np.log(
        (k + 1) * (n_bad - n_draws + k + 1)
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _rows_per_partition(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy(spark_partition_id().alias("partition")).count().collect())


def _assign_shard(position_col: str, matrix: np.ndarray) -> Column:
    """Map a row position to its shard by binary search over its partition's cumulative counts in the matrix."""
    n_shards = matrix.shape[1]
    range_ends = collection_literal(
        matrix.cumsum(axis=1).ravel().tolist(), "array<long>"
    )
    matrix_offset = shiftright(position_col, _ROW_INDEX_BITS).cast("int") * n_shards
    row_index = col(position_col).bitwiseAND(2**_ROW_INDEX_BITS - 1)

    def advance_search(shard: Column, step: Column) -> Column:
        candidate = least(shard + step, lit(n_shards))
        return when(
            row_index < get(range_ends, matrix_offset + candidate - 1), shard
        ).otherwise(candidate)

    def validate_shard(shard: Column) -> Column:
        return when(shard < n_shards, shard).otherwise(
            raise_error("The input changed between two readings.")
        )

    steps = array(*(lit(2**bit) for bit in reversed(range(n_shards.bit_length()))))
    return aggregate(steps, lit(0), advance_search, validate_shard)
