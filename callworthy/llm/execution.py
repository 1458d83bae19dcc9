"""Eager execution for operators that make multiple passes over a corpus."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame

from callworthy.runtime import default_settings, create_scratch_dir, scratch_scope

P = ParamSpec("P")
Operator = Callable[Concatenate[DataFrame, P], DataFrame]

# Each Arrow batch has several copies, off-heap and in Python, so the default size uses too much memory for text.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}


def eager(operator: Operator[P]) -> Operator[P]:
    """Run an operator eagerly in small Arrow batches, write its result to shared storage and release intermediates."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = docs.sparkSession
        path = f"{create_scratch_dir(spark)}/rows"
        with default_settings(spark, _SMALL_BATCH_CONF), scratch_scope(spark):
            result = operator(docs, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
