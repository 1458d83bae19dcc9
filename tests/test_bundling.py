"""Tests for coalescing Arrow record batches."""

import numpy as np
import pyarrow as pa

from callworthy.functions.matrices import coalesce_batches


def test_coalesce_batches_preserves_rows_and_order():
    tables = list(coalesce_batches(pa.table({"no": range(25)}).to_batches(4), 10))
    assert list(map(len, tables)) == [12, 12, 1]
    assert pa.concat_tables(tables)["no"].to_pylist() == list(range(25))
