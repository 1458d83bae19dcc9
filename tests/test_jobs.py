"""Tests for batch job outputs and rerun behaviour."""

import math
from dataclasses import dataclass
from typing import ClassVar

import pytest
from callworthy.operators.features import is_complete
from callworthy.plans import export, reports
from callworthy.sources.tables import (
    MissingColumnsError,
    compute_fingerprint,
    table_path,
)
from callworthy.sources.warehouse import Warehouse
from tests import builders
from tests.comparison import assert_same_rows

CONTACTS = builders.make_random_contacts(900)


@dataclass(frozen=True)
class FailingLearner:
    name: ClassVar[str] = "broken"
    needs_scaling: ClassVar[bool] = False

    def fit(self, train):
        raise RuntimeError("out of order")


@pytest.mark.parametrize("job", [reports.explore_contacts])
def test_error_lists_missing_columns(warehouse, job):
    with pytest.raises(MissingColumnsError, match="age, pdays"):
        job(
            warehouse,
            builders.table(warehouse.spark, "contacts", []).drop("age", "pdays"),
        )


def test_overwrite_registers_table_in_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE campaign LOCATION '{tmp_path / 'database'}'")
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), database="campaign", file_format="orc"
    )
    warehouse.overwrite("numbers", spark.range(3))
    warehouse.overwrite("numbers", spark.range(5).toDF("n"), primary_key="n")
    assert spark.sql("SELECT max(n) FROM campaign.numbers").first()[0] == 4
    assert warehouse.primary_key("numbers") == "n"
    warehouse.overwrite(
        "numbers",
        spark.range(4).selectExpr("id", "IF(id = 0, 'a', 'b') AS side"),
        ["side"],
    )
    assert (
        spark.sql("SELECT count(*) FROM campaign.numbers WHERE side = 'b'").first()[0]
        == 3
    )


@pytest.mark.parametrize("partition_by", [(), ("side",)])
def test_failed_overwrite_preserves_existing_table(warehouse, partition_by):
    df = warehouse.spark.range(0, 6, 1, 3).selectExpr(
        "id", "IF(id < 2, 'a', 'b') AS side"
    )
    warehouse.overwrite("numbers", df, partition_by)
    with pytest.raises(Exception, match="disk full"):
        warehouse.overwrite(
            "numbers",
            df.where("IF(id = 5, raise_error('disk full'), id > 0)"),
            partition_by,
        )
    assert_same_rows(warehouse.read("numbers"), df)
    assert (
        warehouse.overwrite(
            "numbers", warehouse.read("numbers").where("id > 3"), partition_by
        ).count()
        == 2
    )


def test_overwrite_archives_table_from_previous_run(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(1))
    rerun_warehouse = Warehouse(spark, warehouse.root)
    for n_rows in (2, 3):
        rerun_warehouse.overwrite("numbers", spark.range(n_rows))
    assert [
        spark.read.parquet(path).count() for path in rerun_warehouse.retired("numbers")
    ] == [1]
    assert rerun_warehouse.read("numbers").count() == 3


def test_exported_splits_are_stratified_and_stages_rerun_only_when_needed(
    warehouse, tmp_path
):
    path = table_path(builders.append_rows(tmp_path, contacts=CONTACTS), "contacts")

    def get_output_fingerprints():
        return [
            compute_fingerprint(warehouse.spark, warehouse.path(name))
            for name in (export.CLEANED_TABLE, export.FEATURE_SETS_TABLE)
        ]

    rows = export.export_splits(warehouse, path).toPandas()
    assert sorted(rows.contact_id) == sorted(
        row.contact_id for row in warehouse.read(export.CLEANED_TABLE).collect()
    )
    for _, class_rows in rows.groupby("y"):
        expected_sizes = {
            "train": 0.7 * len(class_rows),
            "val": 0.15 * len(class_rows),
            "test": 0.15 * len(class_rows),
        }
        assert class_rows.split.value_counts().to_dict() == pytest.approx(
            expected_sizes, abs=1
        )
    rates = rows[rows.split == "train"].groupby("month").y.mean()
    assert rows.seasonal_conversion_prior.tolist() == pytest.approx(
        rows.month.map(rates).fillna(rates.mean()).tolist()
    )

    initial_fingerprints = get_output_fingerprints()
    export.export_splits(warehouse, path)
    assert get_output_fingerprints() == initial_fingerprints
    export.export_splits(warehouse, path, train=80, val=10)
    assert (
        get_output_fingerprints()[0] == initial_fingerprints[0]
        and get_output_fingerprints()[1] != initial_fingerprints[1]
    )
    builders.append_rows(tmp_path, contacts=[builders.make_contact(-1, age=111)])
    assert export.export_splits(warehouse, path).count() == len(rows) + 1
