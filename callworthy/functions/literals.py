"""Literals and SQL expressions built from strings, which is far faster than the Column API for large expressions."""

import json
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of any size. Spark constant-folds the JSON parsing during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def array_of_doubles(elements: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS array<double>)")


def sql_double(value: float) -> str:
    """Format a SQL double literal that round-trips exactly; a bare ``0.1`` would be parsed as a decimal."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_string(text: str) -> str:
    """Format a SQL string literal, hex-encoding unsafe text to bypass escaping and variable substitution."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def sql_bucket(column: str, edges: Sequence[float], right_closed: bool = False) -> str:
    """Build SQL that finds a zero-based bucket index by binary search over ascending edges, preserving nulls.

    A value equal to an edge goes to the upper bucket, or to the lower one if ``right_closed`` is set.
    """

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_below = (
            f"`{column}` {'<=' if right_closed else '<'} {sql_double(edges[mid])}"
        )
        return (
            f"IF({is_below}, {build_search(low, mid)}, {build_search(mid + 1, high)})"
        )

    return f"IF(`{column}` IS NULL, NULL, {build_search(0, len(edges))})"


def sql_sum(terms: Sequence[str]) -> str:
    """Build SQL that sums double expressions pairwise to keep the expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({sql_sum(terms[:mid])} + {sql_sum(terms[mid:])})"
