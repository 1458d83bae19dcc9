"""Tests for block caching when concurrent learners share the same synthetic contact data."""

import numpy as np

from callworthy.models import passes


def test_blocks_are_cached_once_until_last_learner_finishes(spark, small_training_set):
    class RowCountLearner:
        is_finished = False

        def pass_over(self, block):
            return np.array([len(block.labels)])

        def advance(self, sums):
            self.n_rows, self.is_finished = sums[0], True

    class ReentrantLearner(RowCountLearner):
        def __reduce__(self):
            return RowCountLearner, ()

        def advance(self, sums):
            passes.run_passes(blocks, [inner])
            self.still_cached = get_cached_rdd_ids() - cached_before
            super().advance(sums)

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    blocks = small_training_set.blocks
    inner = RowCountLearner()
    outer = ReentrantLearner()
    cached_before = get_cached_rdd_ids()
    passes.run_passes(blocks, [outer])
    assert inner.n_rows == outer.n_rows == sum(small_training_set.counts)
    assert len(outer.still_cached) == 1 and get_cached_rdd_ids() <= cached_before
