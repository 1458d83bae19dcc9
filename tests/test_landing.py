"""Tests for landing file ingestion. The malformed files and lines are synthetic test data."""

import pytest

from callworthy.campaign import RAW_TYPES
from callworthy.queries import sql
from callworthy.queries.preparation import quarantined_lines
from callworthy.sources.flat_file import read_call_history
from callworthy.sources.tables import MissingColumnsError
from tests.builders import make_contact, make_landing_file, make_export_csv, table
from tests.comparison import connect_duckdb


def make_export_line(**overrides):
    """Build an export line with the given field values inserted verbatim, without quoting or escaping."""
    return ";".join(str(value) for value in (make_contact(1) | overrides).values())


def test_every_line_of_an_accepted_sample_file_is_either_loaded_or_quarantined(
    spark, data_dir
):
    conn = connect_duckdb(data_dir)
    accepted_ids = (
        conn.sql(sql.build_statement("landing_header_check"))
        .filter("accepted")
        .df()
        .file_id
    )
    csv_texts = (
        conn.table("landing_files").df().set_index("file_id").csv_text[accepted_ids]
    )
    lines = {
        (file_id, line_no): line
        for file_id, text in csv_texts.items()
        for line_no, line in enumerate(text.splitlines()[1:], 2)
        if line
    }
    loaded_keys = set(
        conn.sql(sql.build_statement("readable_lines"))
        .select("file_id, line_no")
        .fetchall()
    )
    quarantined = {
        (row.file_id, row.line_no): row.line
        for row in quarantined_lines(spark, data_dir).collect()
    }
    assert (
        quarantined
        == {key: line for key, line in lines.items() if key not in loaded_keys}
        != {}
    )


def test_call_history_without_ids_gets_content_based_keys(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        make_export_csv(
            [
                make_contact(0),
                make_contact(0),
                make_contact(0, age=None, job='a "b"; c'),
            ],
            RAW_TYPES,
        )
    )
    rows = (
        read_call_history(spark, str(path))
        .groupBy("contact_id", "age", "job")
        .count()
        .collect()
    )
    assert {row[1:] for row in rows} == {(37, "services", 2), (None, 'a "b"; c', 1)}

    path.write_text(make_export_csv([make_contact(0)], ["age", "job"]))
    with pytest.raises(MissingColumnsError, match="marital, education, default"):
        read_call_history(spark, str(path))
