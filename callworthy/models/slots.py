"""Conversion of feature slots from Spark columns to NumPy arrays within a task.

A slot is a numeric column or a one-hot indicator ``column=category``. A row sets at most one indicator per column,
so the source column is transferred instead of its indicators, keeping row size independent of cardinality.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import struct

from callworthy.functions.features import slot_sql
from callworthy.functions.literals import array_of_doubles
from callworthy.functions.matrices import to_contiguous, to_vector

NO_INDICATOR = -1
_CELLS_PER_BATCH = 2**21


class EncodedRecords(NamedTuple):
    """Each row's numeric slot values and the index of its active indicator for each categorical column."""

    numbers: np.ndarray
    codes: np.ndarray


class FeatureSlots:
    """An ordered list of slot names. Indicators are indexed from 0 in list order."""

    def __init__(self, names: Sequence[str]):
        self.names = list(names)
        self.numeric = [name for name in names if "=" not in name]
        self.indicators = [name for name in names if "=" in name]
        self._codes: dict[str, dict[str, int]] = {}
        for code, name in enumerate(self.indicators):
            column, _, category = name.partition("=")
            self._codes.setdefault(column, {})[category] = code

    @property
    def columns(self) -> list[str]:
        """The categorical column names."""
        return list(self._codes)

    def values(self) -> Column:
        """Return a struct column of the model inputs required by ``read`` and ``matrices``."""
        return struct(
            array_of_doubles(map(slot_sql, self.numeric)).alias("_numbers"),
            *self.columns
        )

    def read(self, values: pa.StructArray | pa.ChunkedArray) -> EncodedRecords:
        """Encode an Arrow batch. Numeric nulls become NaN; null or unknown categories set no indicator."""
        numeric, *columns = to_contiguous(values).flatten()
        codes = np.empty((len(values), len(columns)), np.int32)
        for i, (column, category_codes) in enumerate(
            zip(columns, self._codes.values(), strict=True)
        ):
            indices = pc.index_in(
                column, pa.array(category_codes, column.type)
            ).fill_null(len(category_codes))
            codes[:, i] = np.array([*category_codes.values(), NO_INDICATOR])[
                to_vector(indices)
            ]
        return EncodedRecords(
            to_vector(numeric.flatten()).reshape(len(values), len(self.numeric)), codes
        )

    def matrices(self, records: EncodedRecords) -> Iterator[np.ndarray]:
        """Yield dense matrices with one column per slot, batching rows to limit memory use."""
        slot_indices = np.argsort(["=" in name for name in self.names], kind="stable")
        # An extra slot receives the NO_INDICATOR codes and is dropped from the result.
        numeric_indices, indicator_indices = np.split(
            np.append(slot_indices, len(slot_indices)), [len(self.numeric)]
        )
        batch_size = max(1, _CELLS_PER_BATCH // (len(self.names) + 1))
        for start in range(0, len(records.numbers), batch_size):
            numeric, codes = (array[start : start + batch_size] for array in records)
            by_slot = np.zeros((len(slot_indices) + 1, len(numeric)), numeric.dtype)
            by_slot[numeric_indices] = numeric.T
            by_slot.ravel()[
                indicator_indices[codes.T] * len(numeric) + np.arange(len(numeric))
            ] = 1
            yield by_slot[:-1].T


def with_indicators(
    numeric: np.ndarray, codes: np.ndarray, n_indicators: int
) -> np.ndarray:
    """Return the numeric matrix with one-hot indicator columns appended."""
    matrix = np.zeros(
        (len(numeric), numeric.shape[1] + n_indicators + 1), numeric.dtype
    )
    matrix[:, : numeric.shape[1]] = numeric
    matrix[:, numeric.shape[1] :][np.arange(len(numeric))[:, None], codes] = 1
    return matrix[:, :-1]
