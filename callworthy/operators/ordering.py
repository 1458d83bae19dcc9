"""Skew-resistant ranking and running totals.

A standard window sorts each group in a single task. Here the rows are range-partitioned by the sort order
instead, so a group that holds a third of the table is spread over a third of the tasks.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from callworthy.functions.matrices import from_matrix, to_matrix
from callworthy.operators.joins import join_by_size
from callworthy.runtime import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``rank_col``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    return get_top_n_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_total``.

    The running total includes the current row, so an amount of 1 yields row numbers. ``order`` must be
    unique within each group. Amounts must be non-null, non-negative integers.

    The rows are shuffled once. Cumulative sums are computed per sorted partition, then offset to per-group sums.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    amount_array = array(*(amount.cast("long") for amount in amounts.values()))
    segment_key = struct(spark_partition_id().alias(SLICE_COLUMN), *group_cols)
    keyed_df = checkpoint(
        sorted_df.withColumns(
            {"_sums": _cumsum_within_partition(amount_array), "_piece": segment_key}
        )
    )

    window = Window.partitionBy(*(F.col("_piece")[col] for col in group_cols)).orderBy(
        f"_piece.{SLICE_COLUMN}"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs, offset_exprs, totals = [], [], {}
    for i, (name, amount) in enumerate(amounts.items()):
        local_cumsum = F.col("_sums")[i]
        sum_col = f"n_{i}"
        preceding_sum_col = f"before_{i}"
        agg_exprs += [
            F.sum(amount).alias(sum_col),
            F.min(local_cumsum - amount).alias(preceding_sum_col),
        ]
        offset = F.sum(sum_col).over(window) - F.col(sum_col) - F.col(preceding_sum_col)
        offset_exprs += [
            offset.alias(name),
            F.sum(sum_col).over(unbounded_window).alias(f"{name}_total"),
        ]
        totals |= {
            name: local_cumsum + F.col("_shifts")[name],
            f"{name}_total": F.col("_shifts")[f"{name}_total"],
        }
    offsets_df = (
        keyed_df.groupBy("_piece")
        .agg(*agg_exprs)
        .select("_piece", struct(*offset_exprs).alias("_shifts"))
    )
    return (
        join_by_size(keyed_df, offsets_df, ["_piece"])
        .withColumns(totals)
        .drop("_sums", "_piece", "_shifts")
    )


def _cumsum_within_partition(counts: Column) -> Column:
    """Compute element-wise cumulative sums per partition in existing row order. A window would add a shuffle."""

    @arrow_udf("array<long>")
    def cumsum_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            sums = running_total + to_matrix(batch).cumsum(axis=0)
            running_total = sums[-1]
            yield from_matrix(sums)

    return cumsum_udf.asNondeterministic()(counts)


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group. ``order`` should be unique within each group.

    The rows are shuffled once. Sequential IDs are assigned per sorted partition, then offset to per-group row numbers.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    segment_key = struct(spark_partition_id().alias(SLICE_COLUMN), *group_cols)
    keyed_df = checkpoint(
        sorted_df.withColumns(
            {output_col: monotonically_increasing_id(), "_piece": segment_key}
        )
    )
    stats_df = keyed_df.groupBy("_piece").agg(
        count("*").alias("n"), F.min(output_col).alias("first")
    )
    window = Window.partitionBy(*(F.col("_piece")[col] for col in group_cols)).orderBy(
        f"_piece.{SLICE_COLUMN}"
    )
    offsets_df = stats_df.select(
        "_piece",
        (F.sum("n").over(window) - F.col("n") - F.col("first") + 1).alias("_shift"),
    )
    numbered_df = join_by_size(keyed_df, offsets_df, ["_piece"]).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return numbered_df.drop("_piece", "_shift")
