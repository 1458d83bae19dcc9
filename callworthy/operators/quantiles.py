"""Distributed quantiles for columns too large to sort in a single task.

Spark's ``percentile`` collects every distinct value of a column in one task. ``compute_exact_quantiles``
instead finds the target ranks by iterative histogram refinement, and ``compute_grouped_quantiles`` uses
cumulative counts. Both interpolate linearly: for ``n`` sorted values, quantile ``k / parts`` is at
zero-based position ``k * (n - 1) / parts``. Values must be finite or null.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    signum,
    sort_array,
)

from callworthy.functions.literals import sql_double
from callworthy.operators.ordering import add_running_totals

# These bound the histogram size regardless of row count: all finite doubles span fewer than 1,420 units
# on the first scan's signed log scale, and later scans split each target bin into equal-width bins.
BINS_PER_LOG_UNIT = 256
BINS_PER_REFINEMENT = 4096

DEFAULT_RANK_ERROR = 0.001


class _Bracket(NamedTuple):
    """An interval ``[low, high]`` of ``size`` values, with the target value at zero-based rank ``offset``."""

    low: float
    high: float
    size: int
    offset: int

    @property
    def value(self) -> float | None:
        if self.offset == 0 or self.low == self.high:
            return self.low
        return self.high if self.offset == self.size - 1 else None

    @classmethod
    def locate(cls, histogram: pd.DataFrame, rank: int) -> Self:
        cumulative_counts = histogram["size"].to_numpy().cumsum()
        bin_index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        size = int(histogram["size"].iat[bin_index])
        low = float(histogram["low"].iat[bin_index])
        high = float(histogram["high"].iat[bin_index])
        return cls(low, high, size, rank - (int(cumulative_counts[bin_index]) - size))

    def narrow(self, histogram: pd.DataFrame) -> Self:
        return self.locate(
            histogram[histogram["low"].between(self.low, self.high)], self.offset
        )


def compute_order_statistics(
    df: DataFrame,
    columns: Iterable[str],
    get_ranks: Callable[[str, int], Iterable[int]],
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return each column's non-null count ``n`` and its values at the zero-based ranks ``get_ranks(column, n)``.

    Columns with no non-null values are omitted. Each scan reads only the given columns and shuffles only
    histogram bins. Two scans usually suffice; each extra scan handles thousands of times more distinct values.
    """
    histograms = _collect_histograms(
        df, {column: _log_bin_sql(column) for column in columns}
    )
    order_stats = {
        column: (int(histogram["size"].sum()), {})
        for column, histogram in histograms.items()
    }
    brackets = {
        (column, rank): _Bracket.locate(histograms[column], rank)
        for column, (n, _) in order_stats.items()
        for rank in get_ranks(column, n)
    }
    for (column, rank), value in _refine_brackets(df, brackets).items():
        order_stats[column][1][rank] = value
    return order_stats


def compute_exact_quantiles(
    df: DataFrame, levels: Mapping[str, Sequence[int]], parts: int
) -> dict[str, list[float]]:
    """Return each column's quantiles ``k / parts`` for its ``k`` in ``levels``, or ``[]`` if it has no values."""

    def get_positions(column: str, n: int) -> list[tuple[int, int]]:
        return [divmod(k * (n - 1), parts) for k in levels[column]]

    def get_bounding_ranks(column: str, n: int) -> list[int]:
        return [
            rank
            for index, remainder in get_positions(column, n)
            for rank in (index, index + bool(remainder))
        ]

    quantiles: dict[str, list[float]] = {column: [] for column in levels}
    for column, (n, values) in compute_order_statistics(
        df, levels, get_bounding_ranks
    ).items():
        for index, remainder in get_positions(column, n):
            lower = values[index]
            upper = values[index + bool(remainder)]
            quantiles[column].append(lower + (upper - lower) * remainder / parts)
    return quantiles


def compute_quantile_cut_points(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Return the interior cut points of ``parts`` equal-frequency bins, e.g. 4 for quartiles or 10 for deciles."""
    return compute_exact_quantiles(df, dict.fromkeys(columns, range(1, parts)), parts)


def compute_approx_quantiles(
    df: DataFrame,
    levels: Mapping[str, Sequence[int]],
    parts: int,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> dict[str, list[float]]:
    """Approximate ``compute_exact_quantiles`` in a single scan.

    Each result is an observed value within ``rank_error * n`` ranks of the exact quantile.
    """
    # Merging per-task sketches can increase the error, so use twice the requested accuracy.
    accuracy = int(2 / rank_error)
    sketches = [
        percentile_approx(
            F.col(column).cast("double"), [k / parts for k in column_levels], accuracy
        )
        for column, column_levels in levels.items()
    ]
    return {
        column: quantiles or []
        for column, quantiles in zip(levels, df.agg(*sketches).first(), strict=True)
    }


def compute_grouped_quantiles(
    counts: DataFrame, group_cols: Sequence[str], parts: int
) -> DataFrame:
    """Compute each group's interior quantile cut points from value counts.

    Takes ``(*group_cols, value, n)`` and returns ``(*group_cols, quantiles)``. Scales to any number of
    groups of any size; nothing is collected to the driver.
    """
    cumulative = add_running_totals(counts, group_cols, ["value"], {"seen": F.col("n")})
    first_rank = F.col("seen") - F.col("n")
    last_rank = F.col("seen") - 1
    levels = explode(sequence(lit(1), lit(parts - 1))).alias("k")
    bounding_values = (
        cumulative.select("*", levels)
        .withColumn("index", F.expr(f"k * (seen_total - 1) DIV {parts}"))
        .withColumn("remainder", F.expr(f"k * (seen_total - 1) % {parts}"))
        .where(
            (last_rank >= F.col("index"))
            & (first_rank <= F.col("index") + signum("remainder"))
        )
    )
    lower, upper = F.min("value"), F.max("value")
    return (
        bounding_values.groupBy(*group_cols, "k", "remainder")
        .agg((lower + (upper - lower) * F.col("remainder") / parts).alias("quantile"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("quantile")).alias("quantiles"))
    )


def _refine_brackets(
    df: DataFrame, brackets: dict[tuple[str, int], _Bracket]
) -> dict[tuple[str, int], float]:
    """Narrow all brackets until each resolves to an exact value, using one shared scan per iteration."""
    while unresolved := {
        key: bracket for key, bracket in brackets.items() if bracket.value is None
    }:
        ranges: dict[str, set[tuple[float, float]]] = {}
        for (column, _), bracket in unresolved.items():
            ranges.setdefault(column, set()).add((bracket.low, bracket.high))
        refined = _collect_histograms(
            df,
            {
                col: _linear_bin_sql(col, sorted(bounds))
                for col, bounds in ranges.items()
            },
        )
        brackets = brackets | {
            key: bracket.narrow(refined[key[0]]) for key, bracket in unresolved.items()
        }
    return {key: bracket.value for key, bracket in brackets.items()}


def _log_bin_sql(column: str) -> str:
    value = f"double(`{column}`)"
    return f"floor(signum({value}) * log1p(abs({value})) * {BINS_PER_LOG_UNIT})"


def _linear_bin_sql(column: str, ranges: Sequence[tuple[float, float]]) -> str:
    """Build SQL that assigns consecutive bin indices across disjoint, ascending ranges, and null outside them."""
    cases = [
        f"WHEN `{column}` >= {sql_double(low)} AND `{column}` <= {sql_double(high)} THEN "
        f"floor((`{column}` - {sql_double(low)}) / {sql_double(high - low)} * {BINS_PER_REFINEMENT})"
        f" + {range_index * (BINS_PER_REFINEMENT + 1)}"
        for range_index, (low, high) in enumerate(ranges)
    ]
    return f"CASE {' '.join(cases)} END"


def _collect_histograms(
    df: DataFrame, bin_exprs: Mapping[str, str]
) -> dict[str, pd.DataFrame]:
    """Collect the count, minimum and maximum of each column's non-empty bins, in ascending bin order."""
    stack_args = ", ".join(
        f"{i}, {expr}, double(`{name}`)"
        for i, (name, expr) in enumerate(bin_exprs.items())
    )
    bin_stats = (
        df.selectExpr(
            f"stack({len(bin_exprs)}, {stack_args}) AS (column_no, cell, value)"
        )
        .where("cell IS NOT NULL")
        .groupBy("column_no", "cell")
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .to_pandas()
    )
    columns = list(bin_exprs)
    return {
        columns[index]: histogram.sort_values("cell")
        for index, histogram in bin_stats.groupby("column_no")
    }
