import pytest

from callworthy.llm import queries, statements
from callworthy.llm.license_templates import BASE_PHRASES, NOTICES, Template
from callworthy.llm.licenses import scan_licenses
from callworthy.sources.tables import table_path
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    make_prose,
    run_reference_sql,
    write_documents,
)

LICENSE_TEMPLATE = Template("made-up", " ".join(f"w{i}" for i in range(30)), 0.75)


def test_returns_one_span_per_phrase_occurrence(spark):
    texts = [
        "CC-BY-NC cc_by_nc;cc by nc",
        "under the MIT under the mit\nLICENSE",
        "under the mit x the mit license",
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, list(enumerate(texts, 1))), BASE_PHRASES)
    )
    assert [[span[:2] for span in actual[i].spans] for i in (1, 2, 3)] == [
        [(0, 2), (3, 5), (6, 8)],
        [(3, 6)],
        [],
    ]


def test_merges_only_nearby_in_order_diagonals(spark):
    words = LICENSE_TEMPLATE.wording.split()
    texts = [
        ["before", *words[:10], "in", "serted", *words[10:20], *words[21:], "after"],
        [*words[:15], "changed", *words[16:]],
        [*words[:15], *make_prose(1, 40).split(), *words[15:]],
        [*words[15:], *words[:15]],
        [*words, *words],
    ]
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
            [LICENSE_TEMPLATE],
        )
    )
    spans = [
        [(span.first_word, span.last_word, span.similarity) for span in actual[i].spans]
        for i in range(5)
    ]
    assert spans == [
        [(1, 31, 29 / 31)],
        [(0, 29, 29 / 30)],
        [],
        [],
        [(0, 29, 1), (30, 59, 1)],
    ]


def test_detects_notices_in_comments_with_one_word_missing(spark):
    edited_notices = [
        notice.wording.split()[:5] + notice.wording.split()[6:] for notice in NOTICES
    ]
    rows = [
        (i, f"{make_prose(i, 30)}\n# " + "\n# ".join(words))
        for i, words in enumerate(edited_notices)
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, rows), NOTICES))
    assert [[span.label for span in actual[i].spans] for i in range(len(rows))] == [
        [notice.label] for notice in NOTICES
    ]


def test_handles_edge_case_inputs(spark):
    actual = scan_licenses(
        make_documents_df(spark, make_edge_case_texts() + 2 * [(None, "cc by nc")])
    ).collect()
    assert len(actual) == len(set(make_edge_case_texts())) + 1
    assert [(row.doc_id, len(row.spans)) for row in actual if row.spans] == [(None, 1)]
    assert {row.n_words for row in actual if row.doc_id in (901, 902, 903)} == {0}
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("short", "two words")])


def test_license_query_matches_reference_sql_without_python_udfs(
    spark, data_dir, tmp_path
):
    base_rows = (
        spark.read.parquet(table_path(data_dir, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    special_char_rows = [
        (800, "cc by ncé cc by nc  Apache License Version 20"),
        (801, "UNDER THE MİT LICENSE, cc`by{nc"),
    ]
    corpus_dir = write_documents(
        tmp_path, base_rows + special_char_rows + make_edge_case_texts()[:7]
    )
    expected = run_reference_sql(corpus_dir, statements.LICENSE_PHRASES)
    actual_df = queries.license_labels(spark, corpus_dir)
    assert not any(
        name in get_physical_plan(actual_df)
        for name in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert_same_rows(actual_df.select(expected.column_names), expected)
    for row in actual_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and (
            row.score > 0
        ) == bool(row.labels)
