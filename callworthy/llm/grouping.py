"""Join group aggregates back to rows for skewed data, where a window function would send a hot key to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col


def with_group_aggregates(
    df: DataFrame, key: str, having: Column, *aggregates: Column
) -> DataFrame:
    """Keep rows whose group satisfies the ``having`` condition and add the group's ``aggregates`` as columns."""
    groups = (
        df.groupBy(col(key).alias("_group"))
        .agg(having.alias("_holds"), *aggregates)
        .where("_holds")
    )
    return df.join(groups, skew_join_condition(key, "_group")).drop("_group", "_holds")


def skew_join_condition(key: str, aggregated_key: str) -> Column:
    """Build an equi-join condition on integer keys that lets adaptive query execution (AQE) split skewed partitions.

    AQE only handles skew when both sides come directly from a shuffle, and an aggregate joined on its grouping key is
    not reshuffled. Comparing bitwise complements is equivalent, but forces that one small extra shuffle.
    """
    return bitwise_not(key) == bitwise_not(aggregated_key)
