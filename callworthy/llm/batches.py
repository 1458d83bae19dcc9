"""Vectorised helpers for Arrow batches on executors: byte access, word tokenisation and 64-bit hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callworthy.functions.matrices import concat_ranges, run_starts, to_vector

# Kernels allocate several arrays of eight bytes per text byte; this slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18
_BYTES_PER_ROW = 64

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in _BYTES]) | (_BYTES >= 0x80)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        sums = np.zeros(self.n_rows, weights.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        return sums


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            to_vector(pc.binary_length(batch["text"])) + _BYTES_PER_ROW, dtype=np.int64
        )
        for start, stop in pairwise(
            [*run_starts(end_offsets // target_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key spans two tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_key_start := run_starts(to_vector(batch[key])).max(initial=0):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Ragged:
    """Return the 64-bit word hashes of each text. A word is a maximal run of bytes marked in ``is_word_byte``."""
    data, offsets = Ragged.from_binary(texts)
    in_word = is_word_byte.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts

    blocks = sliding_uint64_view(data)

    def hash_block(start: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[start] & _LOW_BYTES[np.minimum(n_left, 8)])
            + n_left.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_block(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra_blocks)
    offset = 8 * concat_ranges(1, n_extra_blocks)
    hashes[long_idx] += Ragged.of_lengths(word_idx, n_extra_blocks).sums(
        hash_block(starts[word_idx] + offset, lengths[word_idx] - offset)
    )
    return Ragged(hashes, np.searchsorted(starts, offsets))


def window_hashes(words: Ragged, ngram_size: int) -> Ragged:
    """Hash the word n-grams of each text. A non-empty text with fewer than ``ngram_size`` words yields one hash."""
    n_words = words.lengths
    n_windows = np.maximum(n_words - ngram_size + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    doc_lengths = np.repeat(n_words, n_windows)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * _GOLDEN_RATIO + words.values.take(
            starts + offset, mode="clip"
        ) * (offset < doc_lengths)
    return Ragged.of_lengths(splitmix64(hashes), n_windows)
