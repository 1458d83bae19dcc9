"""Tests for query execution: scan pushdown, JVM-only plans and task retries."""

import re

import pytest
from pyspark import TaskContext

from callworthy.campaign import KEY
from callworthy.operators.cleaning import clean_contacts
from callworthy.operators.features import add_features, add_key_and_split
from callworthy.operators.splitting import filter_split, assign_stratified_folds
from callworthy.queries import evaluation, explanations, production
from tests import builders
from tests.comparison import assert_same_rows, get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(evaluation.calibration_curve(spark, data_dir))
    assert "ReadSchema: struct<model_name:string,probability:double,y:int>" in plan
    assert re.search(r"PushedFilters: \[[^\n]*In\(y", plan)


def test_scoring_has_no_shuffles_joins_or_python_udfs(spark, data_dir):
    assert not re.search(
        "Exchange|Join|Python|Arrow",
        get_physical_plan(production.score_prospects(spark, data_dir)),
    )


def test_sampling_uses_top_k_instead_of_global_sort(spark, data_dir):
    plan = get_physical_plan(explanations.sample_prospects(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 2
            ):
                raise OSError("executor lost")

    def build_folds(df):
        return assign_stratified_folds(
            add_features(add_key_and_split(clean_contacts(df))), KEY
        )

    contacts_df = builders.table(spark, "contacts", builders.make_random_contacts(400))
    assert_same_rows(
        build_folds(contacts_df.mapInArrow(fail_first_attempt, contacts_df.schema)),
        build_folds(contacts_df),
    )
