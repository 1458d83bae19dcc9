import pytest
from pyspark.sql.functions import col

from callworthy.llm.corpus import held_out, read_corpus_table
from callworthy.llm.quality_classifier import classify_quality, parse_host_and_path
from callworthy.runtime import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    make_prose,
)

SITE_SCHEMA = "site string, folder string"


def make_low_quality_text(seed: int) -> str:
    # Synthetic text, deliberately corrupted for the test.
    return " ".join(f"{word.upper()}!!###" for word in make_prose(seed, 60).split())


def classify(spark, rows, labels, **kwargs):
    labels = create_local_df(spark, labels, "doc_id long, quality int")
    return classify_quality(
        make_documents_df(spark, rows, SITE_SCHEMA),
        labels,
        col("site"),
        col("folder"),
        **kwargs,
    )


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_mean(
    spark, as_if_large
):
    sites = [
        ("good", "a", 1),
        ("good", "b", 1),
        ("bad", "a", 0),
        ("bad", "b", 0),
        ("mixed", "a", 1),
        ("mixed", "b", 0),
    ]
    doc_sites = [site for site in sites for _ in range(30)] + [("sparse", "a", 0)]
    rows = [
        (i, make_prose(i, 60) if label else make_low_quality_text(i), host, path)
        for i, (host, path, label) in enumerate(doc_sites)
    ]
    labels = [(i, label) for i, (_, _, label) in enumerate(doc_sites) if i % 2]
    ambiguous_text = make_prose(0, 45) + " " + make_low_quality_text(1)[:200]
    rows += [(500 + i, ambiguous_text, f"single {i}", "") for i in range(20)]
    labels += [(500 + i, i % 2) for i in range(20)]
    eval_sites = [
        ("good", "a"),
        ("good", "new"),
        ("mixed", "a"),
        ("bad", "a"),
        ("bad", "new"),
        ("mixed", "b"),
    ]
    rows += [
        (600 + i, ambiguous_text, *site)
        for i, site in enumerate([*eval_sites, ("sparse", "a"), ("unseen", "a")])
    ]

    actual = collect_by_id(classify(spark, rows, labels))
    assert actual[600].text_quality == pytest.approx(0.5, abs=0.1)
    assert [actual[600 + i].kept for i in range(6)] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        actual[603].path_quality < actual[606].path_quality < actual[607].path_quality
    )
    corpus_mean = sum(row.text_quality for row in actual.values()) / len(rows)
    assert actual[607].path_quality == pytest.approx(corpus_mean, abs=0.01)
    assert all(actual[i].kept == label for i, (_, _, label) in enumerate(doc_sites))


def test_sites_of_equal_quality_share_corpus_mean(spark):
    rows = [
        (
            i,
            make_prose(i, 60) if i % 4 else make_low_quality_text(i),
            f"host {i // 40}",
            f"path {i // 8}",
        )
        for i in range(160)
    ]
    actual = collect_by_id(
        classify(
            spark, rows, [(i, int(i % 4 > 0)) for i in range(160)], max_training_rows=60
        )
    )
    assert [row.path_quality for row in actual.values()] == pytest.approx(
        160 * [actual[0].path_quality], abs=1e-6
    )
    assert all(actual[i].kept == (i % 4 > 0) for i in range(160))


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (
            i,
            make_prose(i, 20 * i + 1) if i % 2 else make_low_quality_text(i),
            None,
            None,
        )
        for i in range(40)
    ]
    rows += [(doc_id, text, "host", None) for doc_id, text in make_edge_case_texts()]
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (77_777, 0),
        (901, 1),
    ]
    actual = classify(spark, rows, labels).collect()
    assert len(actual) == len(rows) and all(0 <= row.quality <= 1 for row in actual)
    assert {
        (row.quality, row.kept) for row in actual if row.doc_id in (901, 902, 903)
    } == {(0, False)}
    assert [row.kept for row in actual if row.doc_id in (907, None)] == [True] * 3


def test_handles_missing_labels_and_empty_input(spark):
    rows = [(1, make_prose(1, 60), "a", "b"), (2, make_low_quality_text(2), "a", "b")]
    assert [(row.quality, row.kept) for row in classify(spark, rows, []).collect()] == [
        (0.5, True)
    ] * 2
    assert classify(spark, [], [(1, 1)]).collect() == []


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df, labels_df.where(~held_out(3, 0)), col("source"), col("lang")
    )
    eval_rows = (
        predictions_df.select("doc_id", "kept")
        .join(labels_df.where(held_out(3, 0)), "doc_id")
        .collect()
    )
    assert {row.quality for row in eval_rows} == {0, 1}
    assert sum(row.kept == row.quality for row in eval_rows) >= 0.95 * len(eval_rows)


def test_parses_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://News.example.org/sport/1?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    actual = (
        create_local_df(spark, [(url,) for url in urls], "url string")
        .select(*parse_host_and_path(col("url")))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("news.example.org", "sport"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
