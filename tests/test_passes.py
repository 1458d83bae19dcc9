"""Tests for per-task memory use during a pass over the packed blocks."""

import gc

import numpy as np
from pyspark import SparkContext

from callworthy.campaign import KEY
from callworthy.models import passes
from callworthy.models.slots import FeatureSlots
from callworthy.operators.encoding import Scaling


def test_pass_processes_every_row_and_unpacks_one_block_at_a_time(spark, monkeypatch):
    class BlockStatsCollector:
        is_finished = False

        def pass_over(self, block):
            n_live_blocks = sum(type(obj) is passes.Block for obj in gc.get_objects())
            return np.array([1, n_live_blocks, len(block.labels), block.numbers.sum()])

        def advance(self, sums):
            self.sums, self.is_finished = sums.tolist(), True

    monkeypatch.setattr(passes, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    df = spark.range(300).selectExpr(
        f"id AS {KEY}", "int(id % 2) AS y", "0 AS fold", "double(id) AS x"
    )
    passes.run_passes(
        passes.pack_blocks(df, 300, FeatureSlots(["x"]), Scaling({}, {})),
        [collector := BlockStatsCollector()],
    )
    assert collector.sums == [6, 6, 300, sum(range(300))]
