"""Production models stored as plain tables: a boosted champion and a linear challenger."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from callworthy.campaign import LOOKUP_SOURCES
from callworthy.models.boosting import BoostedModel
from callworthy.models.linear import LinearModel
from callworthy.models.trees import TreeEnsemble
from callworthy.operators.features import prepare_records
from callworthy.operators.lookups import Lookups
from callworthy.sources.tables import read_table


@dataclass(frozen=True)
class Champion:
    """The serving model and its feature lookups. Scores every record, including those with missing values."""

    model: BoostedModel
    lookups: Lookups

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        trees = TreeEnsemble.from_table(read_table(spark, data_dir, "champion_trees"))
        return cls(BoostedModel(trees.compiled()), stored_lookups(spark, data_dir))

    def prepare(self, records: DataFrame) -> DataFrame:
        return prepare_records(records, self.lookups)

    def score_records(self, records: DataFrame, key: str) -> DataFrame:
        return self.score_inputs(self.prepare(records), key)

    def score_inputs(self, inputs: DataFrame, key: str) -> DataFrame:
        return self.model.score(inputs, key)


def load_challenger(spark: SparkSession, data_dir: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, data_dir, "challenger_weights"))


def stored_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Load the lookups that the stored models were fitted with. All four are required."""
    lookups = Lookups(read_table(spark, data_dir, "stored_lookups"))
    if missing := [name for name in LOOKUP_SOURCES if name not in lookups.names]:
        raise ValueError(f"The stored lookups lack {', '.join(missing)}.")
    return lookups
