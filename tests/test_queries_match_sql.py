"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from callworthy.plans import reports
from callworthy.queries import catalogue, sql
from callworthy.sources.tables import read_table
from tests import builders
from tests.comparison import assert_same_rows, connect_duckdb

QUERIES = catalogue.discover_queries()
PROFILES = (
    "box_stats_by_outcome category_counts column_quality correlation_matrix iqr_outliers kernel_density "
    "numeric_histograms numeric_summary rate_by_calendar_month rate_by_category"
).split()
REVIEW_TABLES = {
    "threshold_comparison": "f1_vs_roi",
    "subgroup_metrics": "subgroup_metrics",
    "calibration": "calibration_curve",
}


def assert_matches_sql(spark, query_name, input_dir):
    assert_same_rows(
        QUERIES[query_name](spark, input_dir),
        connect_duckdb(input_dir).sql(sql.build_statement(query_name)).to_arrow_table(),
    )


@pytest.fixture(scope="module")
def odd_dir(spark, data_dir, tmp_path_factory):
    contacts = builders.make_random_contacts(500, odd_share=0.06)
    hot_key_duplicates = [contacts[0]] * (len(contacts) // 2)
    scores = [
        {
            "contact_id": key,
            "model_name": model,
            "probability": score,
            "y": y,
            "scored_at": builders.START_TIME,
        }
        for key in range(1, 900, 2)
        for model, score, y in [
            ("on the grid", key * 7 % 101 / 100, int(key % 7 < 2)),
            ("one class", key % 10 / 10, 0),
            (
                "mostly broken",
                [float("nan"), None, 1.5, -0.0, 0.32][key % 5],
                [0, 1, None][key % 3],
            ),
        ]
    ]
    return builders.append_rows(
        tmp_path_factory.mktemp("odd"),
        contacts=contacts + hot_key_duplicates,
        prospects=builders.make_random_prospects(200),
        holdout_scores=scores,
        score_requests=[],
        **builders.stored_models(data_dir),
    )


def test_exploration_report_writes_every_profile(spark, data_dir, warehouse):
    reports.explore_contacts(warehouse, read_table(spark, data_dir, "contacts"))
    for name in PROFILES:
        assert_same_rows(
            warehouse.read(name),
            connect_duckdb(data_dir).sql(sql.build_statement(name)).to_arrow_table(),
        )
