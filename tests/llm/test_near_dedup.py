import random
from itertools import combinations

import numpy as np
import pytest

from callworthy.llm import components, corpus, near_dedup, queries, statements
from callworthy.llm.batches import Ragged, splitmix64
from callworthy.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from callworthy.llm.setsketch import SetSketch
from callworthy.runtime import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    make_prose,
    run_reference_sql,
    split_words,
)


def brute_force_components(nodes, edges) -> dict:
    root = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((root[src], root[dst]))
        root = (
            {node: low if old == high else old for node, old in root.items()}
            if low != high
            else root
        )
    return root


def brute_force_duplicate_groups(rows, shingle_size: int) -> dict:
    words = {doc_id: split_words(ascii_lower(text)) for doc_id, text in rows}
    shingles = {
        doc_id: {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for doc_id, w in words.items()
    }
    pairs = combinations([doc_id for doc_id in shingles if words[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return brute_force_components(shingles, edges)


def registers(element_range: range) -> np.ndarray:
    """Return sketch registers for 200 copies of a set, each offset so that the copies are disjoint."""
    elements = (
        np.array(element_range, np.uint64)
        + 10**6 * np.arange(200, dtype=np.uint64)[:, None]
    )
    return SetSketch().registers(
        Ragged.of_lengths(
            splitmix64(elements.ravel() + 1), np.full(200, len(element_range))
        )
    )


def test_sketch_merge_collision_rate_and_jaccard_estimate():
    left = registers(range(850))
    right = registers(range(50, 1_000))
    sketch = SetSketch()
    assert np.array_equal(sketch.merge(left, right), registers(range(1_000)))
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    n_bands = (left == right).reshape(200, sketch.n_bands, -1).all(axis=2).sum(axis=1)
    assert n_bands.mean() == pytest.approx(
        48 * 0.8**5, rel=0.05
    ) and n_bands.std() == pytest.approx(3.25, rel=0.2)

    estimate, rejection_score = sketch.estimate(
        left, right, (np.full(200, 850), np.full(200, 950)), 0.8
    )
    assert estimate.mean() == pytest.approx(0.8, abs=0.01) and estimate.std() < 0.03
    assert rejection_score.max() < near_dedup.MAX_DOUBT / 2
    _, rejection_score = sketch.estimate(
        left, registers(range(400, 1_250)), (np.full(200, 850),) * 2, 0.8
    )
    assert rejection_score.min() > near_dedup.MAX_DOUBT


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600) if leaf != 500),
    ]
    edges += [tuple(rng.sample(range(1_000, 1_300), 2)) for _ in range(170)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        actual = components.connected_components(
            create_local_df(spark, edges + edges[:9], "a long, b long")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "sketch", [SetSketch(), SetSketch(n_bands=12, registers_per_band=1)]
)
def test_duplicate_groups_match_brute_force_near_threshold(spark, sketch):
    words = [f"w{i}" for i in range(400)]
    passage = make_prose(1, 100)
    rows = [(100 - i, " ".join(words[8 * i : 8 * i + 100])) for i in range(30)]
    rows += [
        (200 + i, f"{passage} {make_prose(i + 2, 26 - i // 4)}") for i in range(64)
    ]
    rows += [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G H i"),
        (3, "q r s t u v w"),
        (4, "q r s t u v w x"),
    ]
    rows += [(5, "One two"), (6, "one\ntwo "), (7, "one two three"), (8, "É"), (9, "é")]
    actual = collect_by_id(
        find_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(sketch=sketch)
        )
    )
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == brute_force_duplicate_groups(rows, 5)
    assert [actual[i].kept for i in range(1, 10)] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
        True,
        True,
    ]


def test_large_groups_and_shared_boilerplate_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    n_pairs, confirm = [], near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        n_pairs.append(pairs_df.select("doc_id", "other_id").distinct().count())
        return confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    monkeypatch.setattr(corpus, "BROADCAST_WORDS", 0)
    rows = [(i, make_prose(1, 100)) for i in range(500)] + [
        (i, f"{make_prose(2, 100)} v{i}") for i in range(500, 1_000)
    ]
    rows += [
        (i, f"{make_prose(3, 100)} {make_prose(i, 20)}") for i in range(1_000, 1_500)
    ]
    rng = random.Random(7)
    words = make_prose(4, 150).split()
    edited = [
        (
            2_100 - i,
            " ".join(
                f"e{rng.randrange(50)}" if rng.random() < i / 12_000 else word
                for word in words
            ),
        )
        for i in range(600)
    ]
    rows += edited
    actual = collect_by_id(find_near_duplicates(make_documents_df(spark, rows)))
    assert [actual[i].component_id for i in range(1_500)] == 500 * [0] + 500 * [
        500
    ] + list(range(1_000, 1_500))
    assert {
        doc_id: actual[doc_id].component_id for doc_id, _ in edited
    } == brute_force_duplicate_groups(edited, 5)
    assert sum(n_pairs) < 5 * len(rows)


def test_handles_edge_case_inputs(spark):
    rows = make_edge_case_texts() + [
        (910, ""),
        (911, dict(make_edge_case_texts())[904] + " more"),
        (None, make_prose(907, 80)),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = find_near_duplicates(docs_df).collect()
    assert len(actual) == len(rows)
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (911, 904)
    ]
    assert {row.n_shingles for row in actual if row.doc_id in (901, 902, 903, 910)} == {
        0
    }
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.where("doc_id IS DISTINCT FROM 911").distinct(),
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, statements.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
