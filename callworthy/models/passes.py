"""Iterative model fitting as a series of Spark jobs that compute partial sums per block and aggregate them.

Rows are assigned to blocks by key, so a fit is independent of input partitioning and cluster size.
Each pass depends only on the checkpointed blocks and the parameters sent with it, so failed tasks are safe to
retry. Any number of fits, such as all candidates and folds of a hyperparameter search, can share the same passes.
"""

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import starmap
from threading import Lock
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from callworthy.campaign import KEY
from callworthy.functions.hashing import uniform
from callworthy.functions.matrices import to_vector
from callworthy.models.slots import FeatureSlots
from callworthy.operators.encoding import Scaling
from callworthy.runtime import checkpoint, run_concurrently

T = TypeVar("T")

ROWS_PER_BLOCK = 8_192
MAX_BLOCKS_PER_TASK = 64
# Approximate limit on the partial sums that one task, or the final collect, aggregates per fit.
FAN_IN = 32


@dataclass(frozen=True, eq=False)
class Block:
    """Training rows sorted by indicator code. ``luck`` holds a deterministic random value in [0, 1) per row."""

    labels: np.ndarray
    folds: np.ndarray
    luck: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray
    _made: dict = field(default_factory=dict, init=False, repr=False)

    def once(self, name: Hashable, compute: Callable[[], T]) -> T:
        """Cache a value derived from this block so that all fits in a pass can reuse it."""
        if name not in self._made:
            self._made[name] = compute()
        return self._made[name]


class IterativeFit(Protocol):
    is_finished: bool

    def pass_over(self, block: Block) -> np.ndarray:
        """Compute one block's partial sums on an executor. The vector's length depends only on the model."""

    def advance(self, sums: np.ndarray) -> None:
        """Update the parameters from the sums over all blocks."""


def pack_blocks(
    rows: DataFrame, n_rows: int, slots: FeatureSlots, scaling: Scaling
) -> DataFrame:
    """Hash rows with a key, ``y`` and ``fold`` into blocks, each serialised as one row for ``run_passes``."""
    n_blocks = math.ceil(n_rows / ROWS_PER_BLOCK)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # A pass waits for its last task, so choose a task count that uses all cores in the final wave too.
    n_waves = math.ceil(n_blocks / (n_cores * MAX_BLOCKS_PER_TASK))
    n_tasks = min(n_blocks, n_cores * n_waves)

    def pack_block(group: pa.Table) -> pa.Table:
        numeric, codes = slots.read(group["slots"])
        order = np.lexsort((to_vector(group[KEY]), *codes.T))
        matrix = np.column_stack(
            [
                group["y"],
                group["fold"],
                group["luck"],
                scaling.apply(numeric, slots.numeric),
            ]
        )
        packed = {
            "figures": matrix[order].astype(np.float32).tobytes(),
            "codes": codes[order].tobytes(),
        }
        return pa.Table.from_pylist([{"n_rows": len(group)} | packed])

    block = pmod(xxhash64(KEY), lit(n_blocks)).cast("int").alias("block")
    keyed_df = rows.select(
        block,
        KEY,
        "y",
        "fold",
        uniform("luck", KEY).alias("luck"),
        slots.values().alias("slots"),
    )
    schema = "n_rows long, figures binary, codes binary"
    return checkpoint(
        keyed_df.repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )


def run_passes(blocks: DataFrame, fits: Sequence[IterativeFit]) -> None:
    """Iterate until all fits are finished, caching the blocks for the duration."""
    spark = blocks.sparkSession

    def run_fit_group(packed: RDD, fit_group: Sequence[IterativeFit]) -> None:
        while active_fits := [fit for fit in fit_group if not fit.is_finished]:
            totals = tree_reduce_sums(
                packed.mapPartitions(partial(_compute_partial_sums, active_fits))
            )
            for fit, sums in zip(active_fits, totals, strict=True):
                fit.advance(sums)

    with _cache.holding(blocks) as packed:
        # All fits share one pass, unless there are so few blocks that this would leave cores idle.
        n_groups = min(
            len(fits),
            max(1, spark.sparkContext.defaultParallelism // packed.getNumPartitions()),
        )
        run_concurrently(
            spark,
            [
                partial(run_fit_group, packed, fits[i::n_groups])
                for i in range(n_groups)
            ],
        )


class _BlockCache:
    """Caches blocks as RDDs to avoid query planning and row conversion on every pass."""

    def __init__(self):
        self._lock = Lock()
        self._copies = {}
        self._n_readers = Counter()

    def __reduce__(self) -> tuple:
        # Pickling a learner for a task also captures its globals. The cache must be empty on the executor.
        return type(self), ()

    @contextmanager
    def holding(self, blocks: DataFrame) -> Iterator[RDD]:
        """Yield a cached RDD shared by concurrent learners, and unpersist it when the last one exits."""
        with self._lock:
            if blocks not in self._copies:
                self._copies[blocks] = blocks.rdd.map(tuple).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
            self._n_readers[blocks] += 1
        try:
            yield self._copies[blocks]
        finally:
            with self._lock:
                self._n_readers -= Counter([blocks])
                if blocks not in self._n_readers:
                    self._copies.pop(blocks).unpersist()


_cache = _BlockCache()


def _compute_partial_sums(
    fits: Sequence[IterativeFit], packed: Iterator[tuple]
) -> Iterator[np.ndarray]:
    """Yield one array for the partition, containing a vector of partial sums for each fit."""
    totals = np.zeros(len(fits), object)
    for block in starmap(_unpack_block, packed):
        for i, fit in enumerate(fits):
            totals[i] += np.asarray(fit.pass_over(block), float)
    yield totals


def tree_reduce_sums(partial_sums: RDD) -> np.ndarray:
    """Sum an RDD with one array per partition, using ``treeReduce`` when there are many partitions."""
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), FAN_IN))
    return (
        partial_sums.treeReduce(np.add, depth)
        if depth > 1
        else sum(partial_sums.collect())
    )


def _unpack_block(n_rows: int, figures: bytes, codes: bytes) -> Block:
    matrix = np.frombuffer(figures, np.float32).reshape(n_rows, -1)
    indicators = np.frombuffer(codes, np.int32)
    return Block(
        *matrix[:, :3].T,
        matrix[:, 3:],
        indicators.reshape(n_rows, len(indicators) // n_rows),
    )
