"""Unpivot from wide to long format, so many columns can be aggregated in a single scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def unpivot_numeric(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(*keep, column_name, value)``, dropping null values."""
    return _unpivot(df, columns, keep, "value", "double")


def unpivot_categorical(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to ``(*keep, column_name, category)``, dropping null values."""
    return _unpivot(df, columns, keep, "category", "string")


def _unpivot(
    df: DataFrame,
    columns: Iterable[str],
    keep: Sequence[str],
    value_col: str,
    data_type: str,
) -> DataFrame:
    pairs = [f"'{name}', CAST(`{name}` AS {data_type})" for name in columns]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, {value_col})"
    )
    return df.select(*keep, expr(stack_expr)).where(col(value_col).isNotNull())
