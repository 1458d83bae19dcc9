"""Tests for the core operators that must stay correct under data skew: quantiles, running totals, joins and keys."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from callworthy.operators.joins import collect_if_tiny, join_by_size, salted_join
from callworthy.operators.keys import (
    InvalidKeyError,
    assign_surrogate_key,
    require_primary_key,
)
from callworthy.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    get_top_n_per_group,
)
from callworthy.operators.quantiles import (
    compute_approx_quantiles,
    compute_quantile_cut_points,
    compute_grouped_quantiles,
)
from callworthy.runtime import (
    IntermediateStore,
    TableTooLargeError,
    collect_bounded,
    default_settings,
    create_local_df,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from tests.comparison import assert_same_rows, get_physical_plan


def make_single_column_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0, None]), max_size=40
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    non_null = [value for value in values if value is not None]
    expected = np.quantile(non_null, [0.25, 0.5, 0.75]).tolist() if non_null else []
    assert compute_quantile_cut_points(make_single_column_df(spark, values), ["x"], 4)[
        "x"
    ] == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_exact_quantiles_handle_values_clustered_at_multiple_scales(spark):
    values = [
        1 + step * 10.0**-scale for scale in range(3, 15) for step in range(50)
    ] + [1e200]
    deciles = compute_quantile_cut_points(
        make_single_column_df(spark, values), ["x"], 10
    )["x"]
    assert deciles == sorted(values)[60:-1:60]


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(100_000, numPartitions=8).select(
        (col("id") * 7919 % 100_000).alias("x")
    )
    actual = compute_approx_quantiles(df, {"x": [1, 50, 99]}, 100)["x"]
    assert actual == pytest.approx([1_000, 50_000, 99_000], abs=101)


@pytest.mark.usefixtures("as_if_large")
def test_grouped_quantiles_handle_skewed_and_single_row_groups(spark):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.randint(0, 300)) for _ in range(900)],
        "one": [5.0],
        None: [1.0, 2.0],
    }
    df = create_local_df(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        "g string, value double",
    )
    counts_df = df.groupBy("g", "value").agg(count("*").alias("n"))
    actual = dict(compute_grouped_quantiles(counts_df, ["g"], 10).collect())
    assert actual == {
        g: pytest.approx(np.quantile(values, np.arange(1, 10) / 10))
        for g, values in groups.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions(spark):
    sizes = {None: 150, "a": 2, "hot": 700, "z": 1}
    df = create_local_df(
        spark,
        [(g, i, i % 7) for g, n in sizes.items() for i in range(n)],
        "g string, i int, v int",
    )
    actual = add_running_totals(
        df.repartition(5), ["g"], [desc("i")], {"sum": col("v")}
    ).collect()
    for group, n in sizes.items():
        expected = list(accumulate(i % 7 for i in reversed(range(n))))
        group_rows = sorted(
            (row for row in actual if row.g == group), key=lambda row: -row.i
        )
        assert [row["sum"] for row in group_rows] == expected
        assert {row.sum_total for row in group_rows} == {expected[-1]}


@pytest.mark.parametrize("n_rows", [0, 500])
def test_running_totals_span_batches_and_partitions_without_extra_shuffle(
    spark, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 40) AS team", "id % 7 AS n"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(
        spark, no_coalesce_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}
    ):
        totals_df = add_running_totals(df, ["team"], [desc("id")], {"seen": col("n")})
    assert "hashpartitioning" not in get_physical_plan(totals_df)
    window_exprs = [
        "sum(n) OVER (PARTITION BY team ORDER BY id DESC) AS seen",
        "sum(n) OVER (PARTITION BY team) AS seen_total",
    ]
    assert_same_rows(totals_df, df.selectExpr("*", *window_exprs))


def test_intermediate_store_cleans_up_a_step_only_after_the_next_succeeds(spark):
    def run_step() -> Path:
        with store.step():
            return Path(create_scratch_dir(spark).removeprefix("file:"))

    with scratch_scope(spark):
        store = IntermediateStore(spark)
        first_dir = run_step()
        with pytest.raises(OSError), store.step():
            raise OSError("executor lost")
        assert first_dir.exists()
        second_dir = run_step()
        assert second_dir.exists() and not first_dir.exists()
    assert not second_dir.exists()


def test_row_numbers_span_partitions_without_extra_shuffle(spark):
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, NULL, id % 40) AS team")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, ["team"], [desc("id")], "place")
    assert "hashpartitioning" not in get_physical_plan(numbered_df)
    row_number_expr = (
        "bigint(row_number() OVER (PARTITION BY team ORDER BY id DESC)) AS place"
    )
    assert_same_rows(numbered_df, df.selectExpr("*", row_number_expr))


def test_top_n_per_group_limits_rows_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("g", col("id") % 2)
    top_df = get_top_n_per_group(df, ["g"], [desc("id")], 2, "rank")
    assert sorted(row.id for row in top_df.collect()) == [96, 97, 98, 99]
    assert "Partial" in get_physical_plan(top_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_the_hot_key(spark, how):
    join_key = expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 50 END")
    df = spark.range(2_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS looked_up")
    joined_df = salted_join(df, lookup_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 7
            }
        )
        > 2
    )


def test_lookup_table_is_broadcast_only_when_small(spark, request):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x"))
    assert "BroadcastHashJoin [id" in get_physical_plan(
        join_by_size(df, lookup_df, ["id"])
    )
    request.getfixturevalue("as_if_large")
    assert "BroadcastHashJoin [id" not in get_physical_plan(
        join_by_size(df, lookup_df, ["id"])
    )


def test_collect_if_tiny_enforces_row_count_and_size_limits(spark):
    assert len(collect_if_tiny(spark.range(10))) == 10
    assert collect_if_tiny(spark.range(5_000)) is None
    assert (
        collect_if_tiny(spark.range(1).selectExpr("repeat('x', 100000) AS text"))
        is None
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TableTooLargeError, match="The model has more than 3 rows"):
        collect_bounded(spark.range(4), 3, "The model")


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert get_shared_dir(spark) in create_scratch_dir(spark)


@pytest.mark.usefixtures("as_if_large")
def test_surrogate_keys_depend_only_on_row_content(spark):
    # Spark's hash skips nulls, so the first two records collide and must be distinguished by their column values.
    records = [
        ("a", None),
        (None, "a"),
        (None, None),
        ("", ""),
        ("A", None),
        *((str(i), "x") for i in range(50)),
    ]

    def assign_keys(ordered_records, n_partitions):
        df = create_local_df(spark, ordered_records, "p string, q string").repartition(
            n_partitions
        )
        return {
            (row.p, row.q): row.key
            for row in assign_surrogate_key(df, ["p", "q"], "key").collect()
        }

    baseline_keys = assign_keys(records, 2)
    assert baseline_keys == assign_keys(records[::-1], 7)
    assert len(set(baseline_keys.values())) == len(records)


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_null_and_duplicate_primary_keys_are_rejected(spark, keys):
    with pytest.raises(InvalidKeyError):
        require_primary_key(
            create_local_df(spark, [(key,) for key in keys], "key long"), "key"
        )
