"""Gradient-boosted trees with log loss, Newton steps and histogram-based splits (Chen and Guestrin 2016)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np

from callworthy.campaign import SEED
from callworthy.functions.measures import sigmoid
from callworthy.models.base import TrainingSet
from callworthy.models.gradients import (
    DistributedGradients,
    Gradients,
    LogLoss,
    local_gradients,
)
from callworthy.models.growing import (
    MAX_ROWS,
    BinnedRows,
    Job,
    grow_trees,
    shared_sample,
)
from callworthy.models.trees import TreeLevel, TreeEnsemble, TreeModel

# Up to this many rows, the overhead of one Spark job per tree level outweighs the gain from parallelism.
BROADCAST_ROWS = MAX_ROWS

# Gains and weights below this are treated as rounding error.
_EPSILON = 1e-6


class BoostedModel(TreeModel):
    """A tree ensemble whose leaf values are log-odds."""

    probability = staticmethod(sigmoid)


@dataclass(frozen=True)
class BoostingLearner:
    """Fits boosted trees on at most ``max_rows`` labelled rows, upweighting positives to balance the classes.

    The initial margin is 0, the optimal constant for balanced classes. Each tree subsamples rows and features, and
    each leaf value is a Newton step regularised by ``l2_penalty`` and scaled by the learning rate. A node's weight is
    the sum of its rows' Hessians. Each numeric feature has up to ``max_bins`` quantile bins.

    With ``max_rows=None``, all labelled rows are used and only the bin edges come from a sample of ``MAX_ROWS``.
    Training is then distributed above ``BROADCAST_ROWS`` rows, which changes the execution plan but not the trees.
    """

    name: ClassVar[str] = "boosted_trees"
    needs_scaling: ClassVar[bool] = False
    probability = staticmethod(BoostedModel.probability)

    n_rounds: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    slot_share: float = 0.8
    min_child_weight: float = 1
    l2_penalty: float = 1.0
    max_bins: int | None = 256
    max_rows: int | None = MAX_ROWS
    seed: int = SEED

    def fit(self, train: TrainingSet) -> BoostedModel:
        if not self.is_distributed(train):
            return BoostedModel(grow_trees(train, self))
        sample = BinnedRows(**shared_sample(train, [self]).value)
        with DistributedGradients.over(
            train, sample, LogLoss(*train.counts, self.row_share)
        ) as gradients:
            return BoostedModel(_Booster(self, sample, gradients).grow())

    def is_distributed(self, train: TrainingSet) -> bool:
        """Return whether training on this data is distributed, with one Spark job per tree level."""
        return self.max_rows is None and sum(train.counts) > BROADCAST_ROWS

    @staticmethod
    def jobs(candidates: Sequence[Self]) -> list[Job]:
        """Return one training job per candidate."""
        return [
            partial(_fit_local_booster, i, learner)
            for i, learner in enumerate(candidates)
        ]

    @staticmethod
    def families(candidates: Sequence[Self]) -> list[list[int]]:
        indices = sorted(
            range(len(candidates)),
            key=lambda i: -candidates[i].n_rounds * candidates[i].max_depth,
        )
        return [[i] for i in indices]


def _fit_local_booster(
    number: int, learner: BoostingLearner, rows: BinnedRows
) -> dict[int, TreeEnsemble]:
    loss = LogLoss(
        *np.maximum(np.bincount(rows.labels, minlength=2), 1), learner.row_share
    )
    return {number: _Booster(learner, rows, local_gradients(rows, loss)).grow()}


class _Booster:
    """Chooses splits and leaf values from histograms. Uses ``rows`` only for bin metadata."""

    def __init__(
        self, learner: BoostingLearner, rows: BinnedRows, gradients: Gradients
    ):
        self.learner = learner
        self.rows = rows
        self.gradients = gradients
        self.random = np.random.default_rng(learner.seed)
        self.bin_before_slot = rows.first_bin_of_slot[rows.slot_of_bin] - 1

    def grow(self) -> TreeEnsemble:
        levels = [
            level
            for tree_index in range(self.learner.n_rounds)
            for level in self._add_tree(tree_index)
        ]
        return TreeEnsemble.from_levels(self.rows.slots, levels)

    def _add_tree(self, tree_index: int) -> list[TreeLevel]:
        learner = self.learner
        rows = self.rows
        gradients = self.gradients
        gradients.start_tree(
            self.random.integers(2**64, dtype=np.uint64) | np.uint64(1)
        )
        feature_mask = self.random.permutation(len(rows.slots)) < max(
            1, int(learner.slot_share * len(rows.slots))
        )
        candidate_bins = 1 + np.flatnonzero(feature_mask[rows.slot_of_bin[1:]])

        levels = []
        histograms = gradients.histograms(np.zeros(1, np.intp))
        # Each row falls in one bin per input column, so divide by the number of columns.
        totals = (histograms.sum(axis=1).view(float) / len(rows.bins)).view(complex)
        for depth in range(learner.max_depth):
            split_bin, prefix_sums = self._best_splits(
                histograms, totals, candidate_bins
            )
            if not (is_split := split_bin > 0).any():
                break
            levels.append(self._level(tree_index, totals, split_bin))
            gradients.descend(split_bin)
            left_totals = np.where(
                levels[-1].slot < rows.n_numeric, prefix_sums, totals - prefix_sums
            )[is_split]
            totals = np.column_stack(
                [left_totals, totals[is_split] - left_totals]
            ).ravel()
            if depth + 1 < learner.max_depth:
                histograms = self._child_histograms(histograms[is_split], totals)
        levels.append(self._level(tree_index, totals, np.zeros(len(totals), np.intp)))
        gradients.finish_tree(np.concatenate([level.value for level in levels]))
        return levels

    def _level(
        self, tree_index: int, totals: np.ndarray, split_bin: np.ndarray
    ) -> TreeLevel:
        hessian = np.maximum(totals.imag + self.learner.l2_penalty, _EPSILON)
        step = -self.learner.learning_rate * totals.real / hessian
        split = (
            split_bin > 0,
            self.rows.slot_of_bin[split_bin],
            self.rows.threshold(split_bin, split_bin + 1),
        )
        return TreeLevel.of(np.full(len(totals), tree_index), *split, step, totals.imag)

    def _child_histograms(self, parents: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Build each lower-weight child's histogram and derive its sibling's by subtracting it from the parent's."""
        smaller_children = 2 * np.arange(len(parents)) + (
            totals.imag[1::2] < totals.imag[::2]
        )
        histograms = np.repeat(parents, 2, axis=0)
        histograms[smaller_children] = smaller_histograms = self.gradients.histograms(
            smaller_children
        )
        histograms[smaller_children ^ 1] -= smaller_histograms
        return histograms

    def _best_splits(
        self, histograms: np.ndarray, totals: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the best split among ``bins`` for each node.

        Returns the split bin (0 for no split) and the feature's gradient and Hessian sums up to and including that bin.
        """

        def structure_score(sums: np.ndarray) -> np.ndarray:
            return sums.real**2 / (sums.imag + max(self.learner.l2_penalty, _EPSILON))

        cumulative = histograms.cumsum(axis=1)
        prefix_sums = cumulative.take(bins, axis=1) - cumulative.take(
            self.bin_before_slot[bins], axis=1
        )
        remaining_sums = totals[:, None] - prefix_sums
        is_valid = (
            np.minimum(prefix_sums.imag, remaining_sums.imag)
            >= max(self.learner.min_child_weight, _EPSILON) - 1e-9
        )
        scores = (
            structure_score(prefix_sums) + structure_score(remaining_sums)
        ) * is_valid
        best = np.arange(len(totals)), scores.argmax(axis=1)
        return (
            np.where(
                scores[best] > structure_score(totals) + _EPSILON, bins[best[1]], 0
            ),
            prefix_sums[best],
        )
