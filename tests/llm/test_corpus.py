from collections import Counter

import pytest
from pyspark.sql.functions import lit

from callworthy.llm import corpus
from callworthy.runtime import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import make_documents_df

EDGE_CASE_IDS = [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**57, 2**63 - 1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_words", [-1, 100])
@pytest.mark.parametrize("chosen", [EDGE_CASE_IDS[::2], 2 * EDGE_CASE_IDS[1::2], []])
def test_semi_and_anti_joins_split_documents_by_id(
    spark, monkeypatch, chosen, broadcast_words
):
    monkeypatch.setattr(corpus, "BROADCAST_WORDS", broadcast_words)
    docs = make_documents_df(
        spark, [(doc_id, "") for doc_id in 2 * EDGE_CASE_IDS]
    ).withColumns({"word": lit(0), "bits": lit(0)})
    ids_df = create_local_df(spark, [(doc_id,) for doc_id in chosen], "doc_id long")
    for result_df, should_match in (
        (corpus.semi_join_ids(docs, ids_df), True),
        (corpus.anti_join_ids(docs, ids_df), False),
    ):
        assert result_df.columns == docs.columns
        expected = {
            doc_id: 2 for doc_id in EDGE_CASE_IDS if (doc_id in chosen) == should_match
        }
        assert Counter(row.doc_id for row in result_df.collect()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_anti_join_on_millions_of_ids_avoids_shuffle(spark):
    docs = spark.range(9_000_000).toDF("doc_id")
    result_df = corpus.anti_join_ids(docs, docs.where("doc_id % 3 = 0"))
    assert (
        "hashpartitioning" not in get_physical_plan(result_df)
        and result_df.count() == 6_000_000
    )
