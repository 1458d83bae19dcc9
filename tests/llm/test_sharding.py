import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callworthy.llm import queries, sharding, statements
from callworthy.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import make_documents_df, make_edge_case_texts, run_reference_sql


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, n_shards) for i in range(len(rows))
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = Counter(sample_hypergeometric(7, 5, 8, rng) for _ in range(10_000))
    expected_pmf = {
        n: math.comb(7, n) * math.comb(5, 8 - n) / math.comb(12, 8) for n in range(3, 8)
    }
    assert {n: count / 10_000 for n, count in observed.items()} == pytest.approx(
        expected_pmf, abs=0.015
    )
    large_samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng) for _ in range(400)
    ]
    assert np.mean(large_samples) == pytest.approx(250_000, abs=100) and np.std(
        large_samples
    ) == pytest.approx(433, rel=0.15)


def test_communication_matrix_has_exact_row_and_column_sums():
    matrix = sample_communication_matrix(
        [0, 5_000, 1, 999], [2_000, 0, 3_999, 1], np.random.default_rng(1)
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        [0, 5_000, 1, 999],
        [2_000, 0, 3_999, 1],
    )


def test_shuffle_is_uniform_balanced_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_CELLS", 40)
    skewed_df = spark.range(0, 7_000, 1, 1).union(spark.range(7_000, 20_003, 1, 11))
    sharded_df = shuffle_into_shards(
        skewed_df, 5, seed=3, is_stored=True, rows_per_part=300
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 5)
    assert sorted(row.id for row in rows) == list(range(20_003))

    # Shard and slot must be independent of input position: chi-squared test with 171 degrees of freedom.
    cells = Counter(
        (row.id * 10 // 20_003, row.shard, row.slot * 4 // 4_001) for row in rows
    )
    assert (
        len(cells) == 200
        and 110 < sum((n - 100) ** 2 / 100 for n in cells.values()) < 240
    )
    assert_same_rows(
        sharded_df,
        shuffle_into_shards(skewed_df, 5, seed=3, is_stored=True, rows_per_part=300),
    )
    assert (
        len(
            set(rows)
            & set(shuffle_into_shards(skewed_df, 5, seed=4, is_stored=True).collect())
        )
        < 20
    )


def test_shuffle_and_write_preserve_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_texts() + 30 * [(1, "copy")])
    sharded_df = shuffle_into_shards(
        docs_df.withColumn("shard", lit("old")).repartition(4), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 4)
    assert_same_rows(written_df.select(docs_df.columns), docs_df)
    assert_balanced_and_contiguous(
        shuffle_into_shards(docs_df.limit(2), 24).collect(), 24
    )
    assert shuffle_into_shards(make_documents_df(spark, []), 3).collect() == []


def test_shard_query_scans_text_once_without_python_udfs(spark, data_dir):
    sharded_df = queries.shuffled_shards(spark, data_dir)
    plan = get_physical_plan(sharded_df)
    assert plan.count("text:string") == 1 and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 24)
    expected = run_reference_sql(data_dir, statements.STORED_SIZES)
    assert_same_rows(sharded_df.select(expected.column_names), expected)
