"""What boosting's chain of short jobs costs, and the room that other learners leave it, on made-up contacts."""

from unittest.mock import Mock

import pytest
from callworthy.models import boosting
from callworthy.models.boosting import BoostingLearner

BOOSTING_LEARNER = BoostingLearner(n_rounds=3, max_depth=3, max_rows=None)


def test_the_loss_is_pickled_per_fit_and_not_per_job(small_training_set, monkeypatch):
    pickled = Mock(side_effect=lambda: (float, (0.8,)))

    class CountedShare(float):
        def __reduce__(self):
            return pickled()

    monkeypatch.setattr(boosting, "BROADCAST_ROWS", 0)
    BoostingLearner(
        n_rounds=3, max_depth=3, row_share=CountedShare(0.8), max_rows=None
    ).fit(small_training_set)
    assert pickled.call_count == 2
