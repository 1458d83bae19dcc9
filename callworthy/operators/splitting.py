"""Deterministic splits, folds and samples, based on row keys and independent of row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from callworthy.campaign import N_FOLDS, SEED
from callworthy.functions.hashing import hash_percent, shuffle_key, uniform
from callworthy.operators.ordering import add_row_numbers, get_top_n
from callworthy.operators.quantiles import compute_order_statistics

# Percentage of rows in the train and validation splits; the remainder is the test split.
TRAIN_PERCENT = 70
VAL_PERCENT = 15


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("split") == split)


def hash_split(
    df: DataFrame, key: str, train_pct: int = TRAIN_PERCENT, val_pct: int = VAL_PERCENT
) -> DataFrame:
    """Add ``split`` from a hash of the key. Requires no shuffle, and assignments are stable as the table grows."""
    return df.withColumn(
        "split",
        _assign_split(hash_percent(key, "split"), train_pct, train_pct + val_pct),
    )


def stratified_split(
    df: DataFrame,
    key: str,
    train_pct: int = TRAIN_PERCENT,
    val_pct: int = VAL_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, stratified by the 0/1 label. Per class, each split is within one row of its target size.

    Each key is hashed to a uniform random value. Only the values at the split boundaries are computed, so
    no input rows are shuffled.
    """
    random_value = uniform(f"stratified:{seed}", key)
    by_class = df.select(
        *(when(col("y") == y, random_value).alias(str(y)) for y in (0, 1))
    )

    def get_cut_ranks(n: int) -> list[int]:
        return [
            (n * percent + 50) // 100 for percent in (train_pct, train_pct + val_pct)
        ]

    stats = compute_order_statistics(
        by_class, by_class.columns, lambda _, n: [r for r in get_cut_ranks(n) if r < n]
    )
    split = lit(None).cast("string")
    for y, (n, value_by_rank) in stats.items():
        boundaries = (value_by_rank.get(r, 1.0) for r in get_cut_ranks(n))
        split = when(
            col("y") == int(y), _assign_split(random_value, *boundaries)
        ).otherwise(split)
    return df.withColumn("split", split)


def assign_stratified_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold`` by ordering each class pseudorandomly and assigning its rows round-robin."""
    numbered = add_row_numbers(
        df.withColumn("_lot", shuffle_key(key, "fold")), ["y"], ["_lot", key], "_place"
    )
    return numbered.select(
        *df.columns, ((col("_place") - 1) % n_folds).cast("int").alias("fold")
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows (or all rows if there are fewer), numbered in ``sample_no``."""
    return get_top_n(df, [shuffle_key(key, str(seed)), key], n, "sample_no")


def _assign_split(random_value: Column, val_start: float, test_start: float) -> Column:
    return (
        when(random_value < val_start, "train")
        .when(random_value < test_start, "val")
        .otherwise("test")
    )
