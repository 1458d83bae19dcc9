"""Byte-level prediction by partial matching (PPM) with static counts (Cleary and Witten 1984; Howard 1993).

A byte is predicted from its longest context. If it never occurred there in training, the model escapes to the next
shorter context and excludes the symbols seen in the longer one; below the empty context all remaining symbols are
equally likely. Escapes follow method D: each distinct symbol contributes half a count to the escape.

With static counts a byte's code length depends only on its n-gram: the byte and its full context, packed into one
integer with the oldest byte least significant. Each distinct n-gram is therefore scored once, and a text's code length
is the sum over its n-grams. The top of the context trie has at most 256 x 256 entries per model and is broadcast. The
subtree of each two-byte context is partitioned across several tasks by the preceding byte, and that context's own
counts are replicated to each of them. Memory per task is bounded by the alphabet size, not the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright

from callworthy.functions.matrices import from_matrix, to_vector
from callworthy.llm.batches import Ragged, sliding_uint64_view, rebatch_by_key
from callworthy.llm.terms import TermWeights, count_terms
from callworthy.runtime import materialise

N_SYMBOLS = 256
# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text symbol.
BOUNDARY = b"\xff"
NOT_TRAINED = -1
ORDERS = range(2, 7)
BRANCHES_PER_SUBTREE = 8


def fit_code_lengths(docs: DataFrame, n_models: int, order: int) -> TermWeights:
    """Compute the code length in bits of every n-gram in the corpus under each of ``n_models`` models.

    ``docs`` must have ``text`` and ``group``: the index of the model to train on that text, or ``NOT_TRAINED``.
    """
    if order not in ORDERS:
        raise ValueError(f"The order must be from {ORDERS[0]} to {ORDERS[-1]}.")
    extract_terms = partial(grams_of, order=order)
    counts = materialise(count_terms(docs, extract_terms))

    def aggregate_to_depth(depth: int) -> DataFrame:
        gram = shiftright("term", 8 * (order - depth)).alias("term")
        return counts.groupBy(gram, "group").agg(F.sum("n").alias("n"))

    top_counts = docs.sparkSession.sparkContext.broadcast(
        _pivot_counts_by_model(aggregate_to_depth(1).toArrow(), n_models)
    )

    def score_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branches in rebatch_by_key(batches, "branch"):
            grams, gram_counts = _pivot_counts_by_model(
                branches.filter(pc.field("is_own")), n_models
            )
            if not len(grams):
                continue
            by_depth = {
                1: top_counts.value,
                2: _pivot_counts_by_model(
                    branches.filter(~pc.field("is_own")), n_models
                ),
                order: (grams, gram_counts),
            }
            precomputed = {
                depth: _TrieLevel(depth, terms, matrix[:, :-1])
                for depth, (terms, matrix) in by_depth.items()
            }
            levels: list[_TrieLevel] = []
            for depth in range(order, -1, -1):
                levels.append(precomputed.get(depth) or levels[-1].shorter())
            bits = from_matrix(_code_lengths(levels))
            yield pa.record_batch(
                {"term": grams, "occurrences": gram_counts.sum(axis=1), "weights": bits}
            )

    def assign_branches(
        level: DataFrame, depth: int, branch_idx: Column, is_own: bool
    ) -> DataFrame:
        subtree = shiftright("term", 8 * (depth - 2)).bitwiseAND(0xFFFF)
        indexed = level.withColumn("branch", branch_idx).withColumn(
            "is_own", lit(is_own)
        )
        return indexed.withColumn(
            "branch", subtree * BRANCHES_PER_SUBTREE + col("branch")
        )

    preceding_byte = (
        shiftright("term", 8 * (order - 3)).bitwiseAND(0xFF) if order > 2 else lit(0)
    )
    branch_counts = assign_branches(
        counts, order, preceding_byte % BRANCHES_PER_SUBTREE, is_own=True
    )
    replicated = assign_branches(
        aggregate_to_depth(2),
        2,
        explode(lit(list(range(BRANCHES_PER_SUBTREE)))),
        is_own=False,
    )
    by_branch = (
        branch_counts.unionByName(replicated)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    code_lengths = by_branch.mapInArrow(
        score_branches, "term long, occurrences long, weights array<double>"
    )
    return TermWeights(extract_terms, materialise(code_lengths), n_models)


def grams_of(texts: pa.Array, order: int) -> Ragged:
    """Return each text's packed n-grams: one per byte, plus one for the end-of-text symbol."""
    padded = Ragged.from_binary(
        pc.binary_join_element_wise(
            BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    is_complete = np.ones(len(padded.values), bool)
    is_complete[padded.offsets[1:, None] - np.arange(1, order + 1)] = False
    grams = sliding_uint64_view(padded.values) & np.uint64(N_SYMBOLS ** (order + 1) - 1)
    return Ragged.of_lengths(grams[is_complete], padded.lengths - order)


@dataclass(frozen=True)
class _TrieLevel:
    """One level of the trie: sorted n-grams with ``depth`` bytes of context, and their counts in each model."""

    depth: int
    grams: np.ndarray
    counts: np.ndarray

    def shorter(self) -> Self:
        grams, group_idx = np.unique(self.grams >> 8, return_inverse=True)
        return type(self)(
            self.depth - 1, grams, _sum_rows_by_group(group_idx, self.counts)
        )

    def find(self, deeper: Self) -> np.ndarray:
        """Return the indices in this level of a deeper level's n-grams, after dropping their oldest bytes."""
        return np.searchsorted(
            self.grams, deeper.grams >> 8 * (deeper.depth - self.depth)
        )

    def offered(self, counts: np.ndarray) -> np.ndarray:
        """For each n-gram, return the sum of ``counts`` over the symbols seen in its context, and their number."""
        context = np.unique(
            self.grams & (N_SYMBOLS**self.depth - 1), return_inverse=True
        )[1]
        is_seen = self.counts > 0
        return np.stack(
            [
                _sum_rows_by_group(context, counts * is_seen)[context],
                _sum_rows_by_group(context, is_seen)[context],
            ]
        )


def _code_lengths(levels: list[_TrieLevel]) -> np.ndarray:
    """Return code lengths in bits per n-gram of ``levels[0]`` and per model, escaping down to the empty context."""
    deepest = levels[0]
    bits = np.zeros(deepest.counts.shape)
    is_escaping = np.ones(deepest.counts.shape, bool)
    for deeper, level in zip([None, *levels], levels):
        gram_idx = level.find(deepest)
        count = level.counts[gram_idx]
        context_stats = level.offered(level.counts)[:, gram_idx]
        if deeper is not None:
            context_stats -= deeper.offered(level.counts[level.find(deeper)])[
                :, deeper.find(deepest)
            ]
        total, n_symbols = context_stats
        is_coded = is_escaping & (total > 0)
        bits[is_coded] -= np.log2(
            np.where(count > 0, count - 0.5, n_symbols / 2)[is_coded] / total[is_coded]
        )
        is_escaping &= count == 0
    n_unseen = N_SYMBOLS - np.count_nonzero(levels[-1].counts, axis=0)
    return bits + is_escaping * np.log2(np.maximum(n_unseen, 1))


def _pivot_counts_by_model(
    counts: pa.Table, n_models: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts: one column per model, plus a last one for non-training texts."""
    grams, gram_idx = np.unique(to_vector(counts["term"]), return_inverse=True)
    matrix = np.zeros((len(grams), n_models + 1), np.int64)
    matrix[gram_idx, to_vector(counts["group"])] = to_vector(counts["n"])
    return grams, matrix


def _sum_rows_by_group(group_idx: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_idx, column) for column in matrix.T], axis=1)
