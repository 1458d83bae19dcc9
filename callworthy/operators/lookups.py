"""Categorical encodings: target encoding (conversion rate) for month; frequency encoding for job, education, month."""

from collections.abc import Iterable
from statistics import fmean
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_element_at, when

from callworthy.campaign import LOOKUP_SOURCES, SEASONAL_PRIOR
from callworthy.functions.literals import collection_literal
from callworthy.operators.joins import SideTable, collect_if_tiny
from callworthy.operators.reshape import unpivot_categorical
from callworthy.runtime import checkpoint


class Lookups:
    """A lookup table ``(lookup_name, category, lookup_value)`` that encodes categories as model inputs.

    A small table is inlined as map literals. Free-text categories can make it grow with the data, in which
    case it is joined. Null or unseen categories get frequency 0 and the unweighted mean of the monthly rates.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        entries = collect_if_tiny(table)
        if entries is None:
            self._maps = None
            self._side = SideTable.measure(table)
            known_lookups = table.where(col("lookup_name").isin(*LOOKUP_SOURCES))
            means = dict(
                known_lookups.groupBy("lookup_name").avg("lookup_value").collect()
            )
        else:
            self._maps = {}
            # Map literals are scanned linearly, so put the most frequent categories first.
            for entry in sorted(entries, key=lambda entry: -entry.lookup_value):
                self._maps.setdefault(entry.lookup_name, {})[
                    entry.category
                ] = entry.lookup_value
            means = {
                name: fmean(mapping.values()) for name, mapping in self._maps.items()
            }
        self.names = frozenset(means)
        self._mean_prior = means.get(SEASONAL_PRIOR)

    @classmethod
    def fit(
        cls, train_df: DataFrame, names: Iterable[str] = tuple(LOOKUP_SOURCES)
    ) -> Self:
        """Fit the named lookups on the training data in a single scan."""
        source_cols = {name: col(LOOKUP_SOURCES[name]) for name in names}
        counts = checkpoint(
            unpivot_categorical(
                train_df.withColumns(source_cols), source_cols, keep=["y"]
            )
            .groupBy(col("column_name").alias("lookup_name"), "category")
            .agg(count("*").alias("n"), avg("y").alias("rate"))
        )
        value = col("rate")
        if source_cols.keys() != {SEASONAL_PRIOR}:
            totals = collection_literal(
                dict(counts.groupBy("lookup_name").sum("n").collect()),
                "map<string, bigint>",
            )
            frequency = col("n") / totals[col("lookup_name")]
            value = when(col("lookup_name") == SEASONAL_PRIOR, value).otherwise(
                frequency
            )
        return cls(
            counts.select("lookup_name", "category", value.alias("lookup_value"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def apply(
        self, df: DataFrame, names: Iterable[str] = tuple(LOOKUP_SOURCES)
    ) -> DataFrame:
        """Add one encoded column per named lookup."""
        encoded_cols = {}
        for name in names:
            source = LOOKUP_SOURCES[name]
            if self._maps is None:
                columns = col("category").alias(source), col("lookup_value").alias(name)
                df = self._side.part(col("lookup_name") == name, *columns).attach(
                    df, [source], "left"
                )
                value = col(name)
            else:
                value = try_element_at(
                    collection_literal(self._maps.get(name, {}), "map<string, double>"),
                    source,
                )
            encoded_cols[name] = coalesce(
                value, lit(self._mean_prior if name == SEASONAL_PRIOR else 0.0)
            )
        return df.withColumns(encoded_cols)
