"""A BM25 inverted index with block-max WAND search (Ding and Suel 2011) for all entries above a score threshold.

Blocks are aligned to ranges of entry IDs, so all cursors of a query share the same block boundaries. This allows a
whole batch of queries to advance together using vectorised array operations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from callworthy.functions.matrices import concat_ranges, run_starts
from callworthy.llm.batches import Ragged

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
ENTRIES_PER_BLOCK = 64

_ROUNDING_TOLERANCE = 1e-9
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class BM25Index:
    """Posting lists split into blocks. Impacts are BM25 weights normalised by the entry's score against itself.

    A query containing every term of an entry therefore scores 1. A cursor is an index into the per-block arrays, which
    are sorted by block and then term. A cursor one past the end marks an exhausted posting list.
    """

    vocabulary: pd.Index
    entry: np.ndarray
    impact: np.ndarray
    block: np.ndarray
    term: np.ndarray
    first_posting: np.ndarray
    n_postings: np.ndarray
    block_max: np.ndarray
    list_max: np.ndarray
    next_cursor: np.ndarray
    first_cursor: np.ndarray
    skip_keys: np.ndarray
    skip_cursors: np.ndarray

    @classmethod
    def build(cls, entries: Ragged) -> Self:
        """Build an index from one or more entries, each a non-empty row of word hashes."""
        unique_hashes, term_ids = np.unique(entries.values, return_inverse=True)
        postings, term_freq = np.unique(
            term_ids << 32 | entries.owners, return_counts=True
        )
        term = postings >> 32
        entry = postings & _LOW_32_BITS_MASK
        doc_freq = np.bincount(term)
        idf = np.log1p((entries.n_rows - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * entries.lengths / entries.lengths.mean())
        weight = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm[entry])
        impact = weight / np.bincount(entry, weight)[entry]

        keys, starts, sizes = np.unique(
            term << 32 | entry // ENTRIES_PER_BLOCK,
            return_index=True,
            return_counts=True,
        )
        order = np.argsort(keys & _LOW_32_BITS_MASK, kind="stable")
        cursors = np.append(np.argsort(order), len(order))
        list_starts = run_starts(keys >> 32)
        next_cursors = cursors[1:].copy()
        next_cursors[list_starts - 1] = len(order)
        return cls(
            vocabulary=pd.Index(unique_hashes),
            entry=entry,
            impact=impact,
            block=np.append(keys[order] & _LOW_32_BITS_MASK, -1),
            term=np.append(keys[order] >> 32, -1),
            first_posting=starts[order],
            n_postings=sizes[order],
            block_max=np.maximum.reduceat(impact, starts)[order],
            list_max=np.maximum.reduceat(impact, run_starts(term))[keys[order] >> 32],
            next_cursor=next_cursors[order],
            first_cursor=cursors[list_starts],
            skip_keys=keys,
            skip_cursors=cursors,
        )

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return all (query, entry, score) hits scoring at least ``threshold``, which must be positive.

        Queries are given as parallel arrays of query IDs and vocabulary indices. Duplicate pairs count once.
        """
        threshold -= _ROUNDING_TOLERANCE
        hits = [(query[:0], query[:0], np.zeros(0))]
        state = np.sort(query << 32 | self.first_cursor[term])
        state = state[run_starts(state)]
        while len(state):
            query, cursor, pivot = self._pivots(
                state >> 32, state & _LOW_32_BITS_MASK, threshold
            )
            before_pivot = np.flatnonzero(self.block[cursor] < pivot)
            cursor[before_pivot] = self._skip(cursor[before_pivot], pivot[before_pivot])

            at_pivot = np.flatnonzero(self.block[cursor] == pivot)
            aligned_query = query[at_pivot]
            aligned_cursor = cursor[at_pivot]
            is_candidate = (
                np.bincount(aligned_query, self.block_max[aligned_cursor]) >= threshold
            )[aligned_query]
            hits.append(
                self._score_blocks(
                    aligned_query[is_candidate], aligned_cursor[is_candidate], threshold
                )
            )
            cursor[at_pivot] = self.next_cursor[aligned_cursor]
            state = np.sort((query << 32 | cursor)[cursor < len(self.next_cursor)])
        return tuple(map(np.concatenate, zip(*hits, strict=True)))

    def _pivots(
        self, query: np.ndarray, cursor: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return (query, cursor, pivot block) for the queries that can still reach ``threshold``.

        The pivot is the first block in which the query's score upper bound reaches the threshold.
        """
        starts = run_starts(query)
        n_cursors = np.diff(starts, append=len(query))
        upper_bound = np.concatenate([[0], np.cumsum(self.list_max[cursor])])
        pivot = np.searchsorted(upper_bound, upper_bound[starts] + threshold) - 1
        is_active = pivot < starts + n_cursors
        mask = np.repeat(is_active, n_cursors)
        return (
            query[mask],
            cursor[mask],
            np.repeat(self.block[cursor[pivot[is_active]]], n_cursors[is_active]),
        )

    def _skip(self, cursor: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first block of its posting list at or after ``block``."""
        term = self.term[cursor]
        advanced = self.skip_cursors[
            np.searchsorted(self.skip_keys, term << 32 | block)
        ]
        return np.where(self.term[advanced] == term, advanced, len(self.next_cursor))

    def _score_blocks(
        self, query: np.ndarray, cursor: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Compute exact scores in each query's pivot block and return the hits that reach ``threshold``."""
        starts = run_starts(query)
        sizes = self.n_postings[cursor]
        score_offset = ENTRIES_PER_BLOCK * np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(query))
        )
        posting = concat_ranges(self.first_posting[cursor], sizes)
        score_idx = (
            np.repeat(score_offset - ENTRIES_PER_BLOCK * self.block[cursor], sizes)
            + self.entry[posting]
        )
        scores = np.bincount(score_idx, self.impact[posting])
        hits = np.flatnonzero(scores >= threshold)
        start = starts[hits // ENTRIES_PER_BLOCK]
        return (
            query[start],
            ENTRIES_PER_BLOCK * self.block[cursor[start]] + hits % ENTRIES_PER_BLOCK,
            scores[hits],
        )
