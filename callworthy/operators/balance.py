"""Class weighting and minority oversampling to handle class imbalance, as subscribers are rare."""

import statistics
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    explode,
    floor,
    sort_array,
    struct,
    when,
)

from callworthy.campaign import (
    CATEGORY_FEATURES,
    FREQUENCY_SOURCES,
    NUMERIC_FEATURES,
    SEED,
)
from callworthy.functions.hashing import uniform
from callworthy.operators.distances import Metric
from callworthy.operators.joins import join_by_size
from callworthy.operators.neighbours import nearest_neighbours
from callworthy.operators.ordering import add_row_numbers
from callworthy.runtime import checkpoint, create_local_df

TEXT_FEATURES = (*FREQUENCY_SOURCES.values(), *CATEGORY_FEATURES)
N_NEIGHBOURS = 5

_SYNTHETIC_ROWS_PER_TASK = 5_000_000


class ClassCounts(NamedTuple):
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(*df.selectExpr("count_if(y = 0)", "count_if(y = 1)").first())

    def balance(self) -> list[float]:
        """Return the negative and positive class weights that give each class a total of half the row count."""
        return [sum(self) / (2 * max(class_count, 1)) for class_count in self]

    def balanced_weight(self) -> Column:
        negative_weight, positive_weight = self.balance()
        return when(col("y") == 1, positive_weight).otherwise(negative_weight)

    def boosting_weight(self) -> Column:
        """Return a weight column that keeps negatives at 1 and scales positives to the same total weight."""
        return when(col("y") == 1, self.negatives / max(self.positives, 1)).otherwise(
            1.0
        )


def add_class_weights(df: DataFrame) -> DataFrame:
    """Add the ``balanced_weight`` and ``boosting_weight`` columns."""
    counts = ClassCounts.of(df)
    return df.withColumns(
        {
            "balanced_weight": counts.balanced_weight(),
            "boosting_weight": counts.boosting_weight(),
        }
    )


def oversample_minority(
    train_df: DataFrame,
    key: str = "client_index",
    numeric: Sequence[str] = NUMERIC_FEATURES,
    text: Sequence[str] = TEXT_FEATURES,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes (SMOTE-NC, Chawla et al. 2002).

    Each row is randomly interpolated between a sampled minority row and one of its ``k`` nearest minority
    neighbours; categorical features take the mode of those neighbours. The result is empty unless the minority
    class has more than ``k`` rows. Numeric features must not be null.
    """
    spark = train_df.sparkSession
    counts = ClassCounts.of(train_df)
    label = int(counts.positives < counts.negatives)
    n_minority = min(counts)
    n_synthetic = max(counts) - min(counts)
    if n_minority <= k or not n_synthetic:
        feature_fields = [f"{name} double" for name in numeric] + [
            f"{name} string" for name in text
        ]
        base_schema = "synthetic_no bigint, y int, source_index bigint, neighbour_index bigint, gap double"
        return create_local_df(spark, [], ", ".join([base_schema, *feature_fields]))

    record = struct(
        col(key).alias("id"),
        *(col(name).cast("double").alias(name) for name in numeric),
        *text,
    )
    minority_df = train_df.where(col("y") == label).select(
        col(key).alias("id"), "y", record.alias("record")
    )
    minority_df = checkpoint(add_row_numbers(minority_df, [], ["id"], "place"))
    sources_df = minority_df.join(
        _find_nearest_neighbours(minority_df, numeric, text, k), "id"
    ).selectExpr(
        "place",
        "y",
        "record",
        "around",
        *(f"{_array_mode_sql(f'around.{name}')} AS {name}" for name in text),
    )

    def sample_uniform(salt: str) -> Column:
        return uniform(f"oversample:{seed}:{salt}", "synthetic_no")

    n_tasks = max(
        spark.sparkContext.defaultParallelism, n_synthetic // _SYNTHETIC_ROWS_PER_TASK
    )
    synthetic_df = (
        spark.range(1, n_synthetic + 1, numPartitions=n_tasks)
        .toDF("synthetic_no")
        .withColumns(
            {
                "place": floor(sample_uniform("source") * n_minority) + 1,
                "gap": sample_uniform("gap"),
            }
        )
        .join(sources_df, "place")
        .withColumn("partner", col("around")[floor(sample_uniform("neighbour") * k)])
    )
    return synthetic_df.selectExpr(
        "synthetic_no",
        "y",
        "record.id AS source_index",
        "partner.id AS neighbour_index",
        "gap",
        *(
            f"record.{name} + gap * (partner.{name} - record.{name}) AS {name}"
            for name in numeric
        ),
        *text,
    )


def _find_nearest_neighbours(
    minority_df: DataFrame, numeric: Sequence[str], text: Sequence[str], k: int
) -> DataFrame:
    """Return ``(id, around)``: the records of each row's ``k`` nearest minority neighbours, excluding itself.

    A categorical mismatch is penalised like a numeric difference of one median standard deviation.
    """
    stddevs = minority_df.selectExpr(
        *(f"stddev_pop(record.{name})" for name in numeric)
    ).first()
    metric = Metric(
        power=2, n_codes=len(text), mismatch_cost=statistics.median(stddevs) ** 2
    )
    codes = (uniform("category", f"record.{name}") for name in text)
    points_df = minority_df.select(
        "id",
        "y",
        array(*(f"record.{name}" for name in numeric), *codes).alias("vector"),
    )

    ids = F.slice(array_remove("neighbours.id", col("id")), 1, k)
    pairs_df = nearest_neighbours(points_df, points_df, k + 1, metric).select(
        "id", explode(ids).alias("neighbour")
    )
    records_df = minority_df.select(col("id").alias("neighbour"), "record")
    joined_df = join_by_size(checkpoint(pairs_df), records_df, ["neighbour"])
    return joined_df.groupBy("id").agg(
        sort_array(collect_list("record")).alias("around")
    )


def _array_mode_sql(array_expr: str) -> str:
    """Return SQL for the mode of an array. Ties resolve to the smallest value, with nulls first."""
    sort_key = f"struct(-size(filter({array_expr}, other -> other <=> one)) AS rarity, one AS value)"
    return (
        f"array_min(transform(array_distinct({array_expr}), one -> {sort_key})).value"
    )
