"""Shared interfaces, feature layout and training data for all learners and models."""

from collections.abc import Callable, Hashable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from threading import Lock
from typing import ClassVar, Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callworthy.campaign import (
    CATEGORY_FEATURES,
    KEY,
    MODEL_INPUTS,
    N_FOLDS,
    NUMERIC_SLOTS,
    PROBABILITY,
)
from callworthy.models.passes import pack_blocks
from callworthy.models.slots import FeatureSlots
from callworthy.operators.balance import ClassCounts
from callworthy.operators.encoding import Scaling
from callworthy.operators.lookups import Lookups
from callworthy.operators.reshape import unpivot_categorical
from callworthy.operators.splitting import assign_stratified_folds
from callworthy.runtime import checkpoint

T = TypeVar("T")


class OneClassError(ValueError):
    """Raised when the training data does not contain both subscribers and non-subscribers."""


@dataclass(frozen=True)
class DesignSpec:
    """A model's feature layout: the numeric inputs, then a one-hot indicator for each category seen in training.

    The layout grows with the model's parameter count, but row size does not, because rows store their indicators as
    indices. ``n_rows`` holds the number of training rows in which each indicator is set.
    """

    scaling: Scaling
    indicators: list[str]
    n_rows: list[int]

    @classmethod
    def fit(cls, train: DataFrame) -> Self:
        counts = (
            unpivot_categorical(train, CATEGORY_FEATURES)
            .groupBy("column_name", "category")
            .count()
            .collect()
        )
        counts.sort(
            key=lambda row: (CATEGORY_FEATURES.index(row.column_name), row.category)
        )
        indicators = [f"{row.column_name}={row.category}" for row in counts]
        return cls(
            Scaling.fit(train, NUMERIC_SLOTS),
            indicators,
            [row["count"] for row in counts],
        )

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(**data | {"scaling": Scaling(**data["scaling"])})

    def to_dict(self) -> dict:
        return asdict(self)

    @cached_property
    def slots(self) -> FeatureSlots:
        return FeatureSlots([*NUMERIC_SLOTS, *self.indicators])


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with no missing model inputs, split into cross-validation folds.

    Folds, blocks and samples depend only on the row keys, so seeded learners are reproducible regardless of input
    partitioning or executor loss.

    ``has_short_jobs`` indicates that a learner is training on this data with a long sequence of short Spark jobs. Each
    job queues behind all previously submitted tasks, so other learners should not occupy every core with long tasks.
    """

    rows: DataFrame
    design: DesignSpec
    fold_counts: dict[int, ClassCounts]
    has_short_jobs: bool = False
    _made: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, train: DataFrame, n_folds: int = N_FOLDS) -> Self:
        """Assign folds and checkpoint the rows. Without stacking or tuning, one fold is enough and avoids a sort."""
        counts = ClassCounts.of(train)
        _require_both_classes(counts)
        rows = train.select(KEY, "y", *MODEL_INPUTS)
        rows = checkpoint(
            assign_stratified_folds(rows, KEY, n_folds)
            if n_folds > 1
            else rows.withColumn("fold", lit(0))
        )
        fold_counts = {
            fold: ClassCounts(*(len(range(fold, size, n_folds)) for size in counts))
            for fold in range(n_folds)
        }
        return cls(rows, DesignSpec.fit(rows), fold_counts)

    def once(self, cache_key: Hashable, factory: Callable[[], T]) -> T:
        """Return the cached value for ``cache_key``, computing it only once even if learners call concurrently."""
        lock, cached = self._made.setdefault(cache_key, (Lock(), []))
        with lock:
            if not cached:
                cached.append(factory())
        return cached[0]

    @property
    def blocks(self) -> DataFrame:
        """The rows packed into blocks for ``run_passes``, with standardised numeric features."""
        design = self.design
        return self.once(
            "blocks",
            lambda: pack_blocks(
                self.rows, sum(self.counts), design.slots, design.scaling
            ),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def folds(self) -> list[int]:
        return list(self.fold_counts)

    @property
    def counts(self) -> ClassCounts:
        return ClassCounts(*map(sum, zip(*self.fold_counts.values(), strict=True)))

    def without(self, fold: int | None) -> Self:
        """Return the training set excluding ``fold``, with the same design. ``None`` keeps all folds."""
        if fold is None:
            return self
        remaining_counts = {
            fold_id: counts
            for fold_id, counts in self.fold_counts.items()
            if fold_id != fold
        }
        remaining = replace(
            self,
            rows=self.rows.where(col("fold") != fold),
            fold_counts=remaining_counts,
        )
        _require_both_classes(remaining.counts)
        return remaining

    def held_out(self, fold: int) -> DataFrame:
        return self.rows.where(col("fold") == fold)


class Model(Protocol):
    def score(
        self, inputs: DataFrame, key: str, output: str = PROBABILITY
    ) -> DataFrame:
        """Add the subscription probability to rows that have the model inputs and a unique bigint key."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""


class Learner(Protocol):
    """A dataclass of hyperparameters that can fit a model."""

    name: ClassVar[str]
    needs_scaling: ClassVar[bool]

    def fit(self, train: TrainingSet) -> Model: ...


class RecordScorer(Protocol):
    """Serving interface implemented by the saved champion model and by trained serving bundles."""

    lookups: Lookups

    def score_inputs(self, inputs: DataFrame, key: str) -> DataFrame:
        """Add ``subscription_probability`` to rows with the model inputs and a unique key."""

    def score_records(self, records: DataFrame, key: str) -> DataFrame:
        """Add ``subscription_probability`` to raw records with the 15 request fields and a unique key."""


def _require_both_classes(counts: ClassCounts) -> None:
    if not all(counts):
        raise OneClassError(
            f"Cannot learn from {counts.negatives} negative and {counts.positives} positive rows."
        )
