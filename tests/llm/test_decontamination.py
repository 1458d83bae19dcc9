"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from callworthy.llm import bm25, decontamination, queries
from callworthy.llm.batches import Ragged
from callworthy.llm.corpus import read_corpus_table
from callworthy.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    split_question_answer,
)
from callworthy.runtime import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_texts, make_prose


def make_items_df(spark, rows):
    return create_local_df(
        spark, rows, "item_id long, question string, answer string"
    ).withColumn("doc_id", lit(0))


@pytest.mark.parametrize("threshold", [0.15, 0.5, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "ENTRIES_PER_BLOCK", 4)
    rng = np.random.default_rng(4)
    entries = [rng.zipf(1.3, rng.integers(8, 20)) % 900 for _ in range(200)]
    search_queries = [
        rng.zipf(1.3, rng.integers(1, 30)) % 900 for _ in range(60)
    ] + entries[::40]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_idx, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            word: math.log(1 + (200 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * n
            * 2.2
            / (n + length_norm)
            for word, n in Counter(entry).items()
        }
        for query_idx, query in enumerate(search_queries):
            if (
                score := sum(weights.get(word, 0) for word in set(query))
                / sum(weights.values())
            ) >= threshold - 1e-9:
                expected[query_idx, entry_idx] = score

    index = bm25.BM25Index.build(
        Ragged.of_lengths(np.concatenate(entries), np.array(list(map(len, entries))))
    )
    n_blocks_scored = []
    score_blocks = bm25.BM25Index._score_blocks

    def score_blocks_spy(self, query, *args):
        n_blocks_scored.append(len(set(query)))
        return score_blocks(self, query, *args)

    monkeypatch.setattr(bm25.BM25Index, "_score_blocks", score_blocks_spy)
    term = index.vocabulary.get_indexer(np.concatenate(search_queries))
    query = np.repeat(np.arange(len(search_queries)), list(map(len, search_queries)))
    query, entry, score = index.search(query[term >= 0], term[term >= 0], threshold)
    assert len(score) == len(expected) >= 5
    assert dict(zip(zip(query, entry), score)) == pytest.approx(expected)
    assert threshold < 0.5 or sum(n_blocks_scored) < 0.1 * len(search_queries) * 50


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_TEXT_BYTES, 1_000])
def test_find_leaks_detects_copies_without_false_positives(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_TEXT_BYTES", index_bytes)
    question = make_prose(101, 30, "south")
    answer = make_prose(102, 12)
    long_question = make_prose(103, 200)
    items = [
        (1, question, answer),
        (2, long_question, "yes"),
        (3, "Which tide lifts the grey heron's nest?", "spring"),
    ]
    rows = [
        (i, f"{make_prose(i, i)} {question} {make_prose(i + 500, 70 - i)}")
        for i in range(70)
    ]
    rows += [
        (
            100,
            f"{make_prose(200, 90)} “{question.upper().replace(' ', '”,\n“')}” {make_prose(201, 300)} {answer}",
        ),
        (101, " ".join(long_question.split()[30:160])),
        (102, f"{make_prose(202, 40)} {answer}"),
        (103, "Which tide lifts the grey heron's nest? The spring tide."),
        (104, " ".join(reversed(question.split()))),
        (105, " ".join(long_question.split()[:40]) + " yes"),
        (106, make_prose(203, 3_000)),
    ]
    leaks_df = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    leaks = {(row.doc_id, row.item_id): row for row in leaks_df.collect()}
    assert leaks.keys() == {(i, 1) for i in range(70)} | {
        (100, 1),
        (101, 2),
        (102, 1),
        (103, 3),
    }
    assert all(leaks[i, 1][2:] == pytest.approx((1, 1, 0)) for i in range(70))
    assert [leaks[key][3:] for key in [(100, 1), (101, 2), (102, 1)]] == [
        (1, 1),
        (0.65, 0),
        (0, 1),
    ]


def test_handles_edge_case_documents_and_items(spark):
    tail = " ".join(dict(make_edge_case_texts())[904].split()[-20:])
    items = [
        (1, None, None),
        (2, "", "?!"),
        (None, tail, None),
        (4, make_prose(908, 70), ""),
        (4, make_prose(908, 70), ""),
    ]
    docs_df = make_documents_df(spark, make_edge_case_texts())
    actual = flag_contaminated(docs_df, make_items_df(spark, items)).collect()
    assert len(actual) == len(make_edge_case_texts())
    assert {(row.doc_id, row.n_items) for row in actual if row.contaminated} == {
        (904, 1),
        (None, 1),
    }
    assert not any(
        row.contaminated
        for row in flag_contaminated(docs_df, make_items_df(spark, [])).collect()
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_items_df(spark, items)
        ).collect()
        == []
    )


def test_splits_item_after_last_question_mark(spark):
    texts_df = create_local_df(
        spark, [("Who? Why? Because.",), ("No mark",), (None,)], "text string"
    )
    actual = texts_df.select(*split_question_answer(col("text"))).collect()
    assert list(map(tuple, actual)) == [
        ("Who? Why?", " Because."),
        ("No mark", ""),
        (None, ""),
    ]


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, data_dir
):
    items = [
        row.text for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert expected_ids and flagged_ids == expected_ids
