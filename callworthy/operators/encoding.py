"""Standardisation, ordinal encoding and one-hot encoding, all fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat_ws, lit

from callworthy.functions.literals import sql_double
from callworthy.operators.joins import SideTable, join_by_size
from callworthy.operators.ordering import add_row_numbers
from callworthy.operators.reshape import unpivot_categorical

UNSEEN_CODE = -1


@dataclass(frozen=True)
class Scaling:
    """Each column's training mean and population standard deviation (1 for a constant column)."""

    centers: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        means_sql = f"array({', '.join(f'avg({name})' for name in columns)})"
        stddevs_sql = f"array({', '.join(f'stddev_pop({name})' for name in columns)})"
        means, stddevs = train_df.selectExpr(means_sql, stddevs_sql).first()
        return cls(
            {name: mean or 0.0 for name, mean in zip(columns, means, strict=True)},
            {
                name: stddev or 1.0
                for name, stddev in zip(columns, stddevs, strict=True)
            },
        )

    def sql(self, column: str) -> str:
        """Return a SQL expression that standardises the column."""
        return f"({column} - {sql_double(self.centers[column])}) / {sql_double(self.spreads[column])}"

    def apply(self, matrix: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Standardise a matrix with the given columns, leaving unfitted columns unchanged."""
        means = [self.centers.get(name, 0.0) for name in columns]
        return (matrix - means) / [self.spreads.get(name, 1.0) for name in columns]


def distinct_categories(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_categorical(train_df, columns).distinct()


class OrdinalCodes:
    """A lookup table ``(column_name, category, code)`` of each category's index among its column's sorted values."""

    def __init__(self, table: DataFrame):
        self._side = SideTable.measure(table)
        self.table = self._side.rows

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        ranked_df = add_row_numbers(
            distinct_categories(train_df, columns),
            ["column_name"],
            ["category"],
            "code",
        )
        return cls(ranked_df.withColumn("code", (col("code") - 1).cast("int")))

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each column with ``<column>_code``. Null or unseen categories map to -1."""
        for column in columns:
            df = self._codes_of(column).attach(df, [column], "left").drop(column)
        return df.fillna(UNSEEN_CODE, [f"{column}_code" for column in columns])

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each ``<column>_code`` with its original category. Code -1 maps to null."""
        for column in columns:
            df = (
                self._codes_of(column)
                .attach(df, [f"{column}_code"], "left")
                .drop(f"{column}_code")
            )
        return df

    def _codes_of(self, column: str) -> SideTable:
        return self._side.part(
            col("column_name") == column,
            col("category").alias(column),
            col("code").alias(f"{column}_code"),
        )


def sparse_design_matrix(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Encode rows in the sparse format ``(key, slot_no, slot, slot_value)``, for any number of categories.

    Standardised numeric slots come first. Each categorical column then has one slot per training
    category, in sorted order, and only the active slot produces an output row.
    """
    scaling = Scaling.fit(train_df, numeric)
    stack_args = ", ".join(
        f"{i}, '{name}', {scaling.sql(name)}" for i, name in enumerate(numeric)
    )
    numeric_df = df.selectExpr(
        key, f"stack({len(numeric)}, {stack_args}) AS (slot_no, slot, slot_value)"
    )

    column_no = array_position(lit(list(categorical)), col("column_name"))
    categories_df = distinct_categories(train_df, categorical).withColumn(
        "column_no", column_no
    )
    slots_df = add_row_numbers(
        categories_df, [], ["column_no", "category"], "place"
    ).select(
        "column_name",
        "category",
        (col("place") + len(numeric) - 1).cast("int").alias("slot_no"),
        concat_ws("=", "column_name", "category").alias("slot"),
    )
    one_hot_df = join_by_size(
        unpivot_categorical(df, categorical, keep=[key]),
        slots_df,
        ["column_name", "category"],
    )
    return numeric_df.unionByName(
        one_hot_df.select(key, "slot_no", "slot", lit(1.0).alias("slot_value"))
    )
