"""Pack tokenised documents into training sequences using bounded-space best fit (Csirik and Johnson 2001).

Pieces are hash-partitioned into packing groups (the ``lane`` column) of a fixed expected size, and each group streams
through its own packer. This balances the load for any input and makes the result independent of input partitioning
and task retries.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from callworthy.functions.matrices import concat_ranges, run_starts, to_vector
from callworthy.llm.batches import Ragged, text_slices
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.execution import eager
from callworthy.llm.tokens import CachingEncoder

CAPACITY = 1_024
END_ID = 2
OPEN_BINS = 1_024
DOCUMENTS_PER_PACKING_GROUP = 8_192

_SLICE_BYTES = 2**20
_MAX_TASKS = 200_000
_SEQUENCES_PER_PACKING_GROUP = 2**32
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


class BestFitPacker:
    """Online best-fit bin packer with at most ``max_open`` open bins.

    Bit ``f`` of the ``_has_free`` bitset is set if an open bin has exactly ``f`` free slots.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.n_bins = self.n_open = self._has_free = 0
        self._bins_by_free: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new one if none fits. Return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}."
            )
        if self._has_free >> length:
            bin_id, free = self._take_tightest(length)
        else:
            bin_id, free = self.n_bins, self.capacity
            self.n_bins += 1
        if remaining := free - length:
            if self.n_open == self.max_open:
                self._take_tightest(0)
            self._bins_by_free.setdefault(remaining, []).append(bin_id)
            self._has_free |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Remove the fullest open bin that has room for ``length``, and return its id and free space."""
        fit_mask = self._has_free >> length
        free = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_free[free]
        if len(bins) == 1:
            self._has_free ^= 1 << free
        self.n_open -= 1
        return bins.pop(), free


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, capacity, end_id),
        docs.count(),
        capacity,
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece can be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian uint32). The tokenizer file is read on the driver and
    broadcast to the executors.

    A null or empty text yields one piece containing ``end_id``. Invalid UTF-8 is replaced with U+FFFD. Every row is
    treated as a document, even if its id is null or duplicated. Empty input returns an empty result.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, _SLICE_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            tokens = encoder.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            n_ids = tokens.lengths + 1
            n_pieces = -(-n_ids // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            end = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": Ragged.of_lengths(
                        ids.astype("<u4", copy=False), length
                    ).to_binary(),
                }
            )

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


@eager
def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = CAPACITY,
    open_bins: int = OPEN_BINS,
    documents_per_lane: int = DOCUMENTS_PER_PACKING_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence; pieces are contiguous from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. ``n_documents`` only sizes the packing groups.
    Each group is processed in rounds (the ``wave`` column) about as large as the open bins can hold. Each round is
    sorted by descending length, so that short pieces fill the gaps before those bins close. Ties are broken by id
    and piece.
    """
    n_groups = max(1, math.ceil(n_documents / documents_per_lane))
    n_rounds = max(1, math.ceil(n_documents / n_groups / (2 * open_bins)))
    pieces = pieces.drop("sequence_id", "offset")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            group_ids = to_vector(batch["lane"])
            lengths = batch["length"].to_pylist()
            placements = []
            for start, stop in pairwise([*run_starts(group_ids), len(batch)]):
                if group_ids[start] != current_group:
                    current_group = group_ids[start]
                    packer = BestFitPacker(capacity, open_bins)
                placements += map(packer.place, lengths[start:stop])
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = group_ids * _SEQUENCES_PER_PACKING_GROUP + bin_ids
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    bucket = pmod(xxhash64("doc_id", "piece"), lit(n_groups * n_rounds))
    sorted_pieces = (
        pieces.select(
            struct("*").alias("row"),
            "length",
            (bucket % n_groups).alias("lane"),
            bucket.alias("wave"),
        )
        .repartitionById(min(n_groups, _MAX_TASKS), col("lane").cast("int"))
        .sortWithinPartitions("lane", "wave", desc("length"), "row.doc_id", "row.piece")
    )
    schema = (
        StructType([sorted_pieces.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sorted_pieces.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
