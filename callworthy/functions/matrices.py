"""Conversions between Arrow columns and NumPy matrices, for kernels that run on executors."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_vector(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, one row per array. Null elements become NaN."""
    return to_vector(to_contiguous(column).flatten()).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel())
    )


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive arrays of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of doubles as one binary value, which Spark copies far faster than an array."""
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, data]
    ).cast(pa.binary())


def unpack(packed: ArrowColumn) -> np.ndarray:
    """Deserialise a non-empty column produced by ``pack`` into a matrix."""
    width = len(packed[0].as_py())
    rows = to_contiguous(packed).cast(pa.binary(width))
    values = np.frombuffer(
        rows.buffers()[1], np.float64, len(rows) * width // 8, rows.offset * width
    )
    return values.reshape(len(rows), -1)


def pack_sparse(matrix: np.ndarray) -> pa.Array:
    """Serialise rows of mostly 0s and 1s as the width, two flag bits per element, and then the remaining values."""
    matrix = np.ascontiguousarray(matrix, np.float64)
    is_one = matrix == 1
    is_other = (matrix != 0) & ~is_one
    flags = np.packbits(np.hstack([is_one, is_other]), axis=1)
    flags = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 8)]).view(np.uint64)
    words = np.column_stack(
        [
            np.full(len(matrix), matrix.shape[1], np.uint64),
            flags,
            matrix.view(np.uint64),
        ]
    )
    is_stored = np.hstack([np.ones((len(matrix), 1 + flags.shape[1]), bool), is_other])
    buffers = map(
        pa.py_buffer,
        (np.append(0, 8 * is_stored.sum(axis=1).cumsum()), words[is_stored]),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, *buffers]).cast(
        pa.binary()
    )


def unpack_sparse(packed: ArrowColumn) -> np.ndarray:
    """Deserialise a non-empty column produced by ``pack_sparse`` into a matrix."""
    rows = to_contiguous(packed).cast(pa.large_binary())
    offsets = np.frombuffer(rows.buffers()[1], np.int64, len(rows) + 1, 8 * rows.offset)
    starts = (offsets - offsets[0]) // 8
    words = np.frombuffer(rows.buffers()[2], np.uint64, starts[-1], offsets[0])
    width = int(words[0])
    header_idx = starts[:-1, None] + np.arange(1 + math.ceil(width / 32))
    flags = np.unpackbits(
        words.take(header_idx[:, 1:]).view(np.uint8), axis=1, count=2 * width
    )
    is_one, is_other = np.hsplit(flags.view(bool), 2)
    matrix = is_one.astype(np.float64)
    matrix[is_other] = np.delete(words, header_idx).view(np.float64)
    return matrix


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered_rows := n_buffered_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
