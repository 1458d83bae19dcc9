import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from callworthy.llm import queries, statements, terms
from callworthy.llm.corpus import read_corpus_table
from callworthy.llm.language_id import identify_languages
from callworthy.llm.lm_scoring import score_texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    ascii_lower,
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    make_prose,
    run_reference_sql,
    split_words,
)


class ReferencePpm:
    """Reference implementation of PPM method D with exclusion that scores one symbol at a time."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        self.chance = cache(self._chance)
        for (context, symbol), n in Counter(
            ngram for text in texts for ngram in self._steps(text)
        ).items():
            for start in range(order + 1):
                self.seen[context[start:]][symbol] += n

    def _steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def _chance(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.seen[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def bits(self, text: str | None) -> float:
        return -sum(math.log2(self.chance(*ngram)) for ngram in self._steps(text))


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm([make_prose(1, 200)], 3)
    for context in (b"the", b"zzz", b"zer"):
        assert sum(
            model.chance(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, broadcast_bytes", [(4, 2_000), (2, terms.BROADCAST_BYTES)]
)
def test_scores_match_brute_force_with_broadcast_or_joined_weights(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(terms, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (i, make_prose(i, 60, "south" if i == 6 else "north")) for i in range(12)
    ] + make_edge_case_texts()
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    model = ReferencePpm(train_texts, order)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )

    scored = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 3 == 0, order
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        tokens, n_train = [*split_words(ascii_lower(text)), None], counts.total()
        assert row.held_out == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), n_train)
        assert row.n_known == sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / (n_train + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(-model.bits(text) * math.log10(2), rel=1e-9)


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    [row] = score_texts(make_documents_df(spark, [(1, "ab")]), lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        8,
    )
    assert score_texts(make_documents_df(spark, []), lit(False)).collect() == []


def test_score_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, statements.UNIGRAM_SCORES)
    assert_same_rows(
        queries.ppm_scores(spark, data_dir).select(expected.column_names), expected
    )


def test_predicts_language_with_minimum_code_length(spark, monkeypatch):
    monkeypatch.setattr(terms, "BROADCAST_BYTES", 10_000)
    labelled = [
        (i, make_prose(i, 150, name), name)
        for i, name in enumerate(3 * list(SYLLABLES))
    ]
    unlabelled = [
        (50, make_prose(50, 6, "east")),
        (51, "12345 !?"),
        *make_edge_case_texts(),
    ]
    rows = labelled + [(doc_id, text, None) for doc_id, text in unlabelled]
    models = {
        name: ReferencePpm([text for _, text, lang in rows if lang == name], 3)
        for name in SYLLABLES
    }

    actual = identify_languages(
        make_documents_df(spark, rows, "lang string"), col("lang")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = next(text for doc_id, text, _ in rows if doc_id == row.doc_id)
        if row.doc_id in (51, 901, 902, 903):
            assert (row.lang_pred, row.score, row.kept) == ("und", 0, False)
        else:
            bits, language = min(
                (model.bits(text), name) for name, model in models.items()
            )
            assert row.lang_pred == language and 1 / 3 <= row.score <= 1
            assert row.bits_per_byte == pytest.approx(
                bits / (len(text.encode()) + 1), rel=1e-9
            )


def test_language_tie_breaks_alphabetically_and_rejects_document(spark):
    rows = [(1, "same text", "b"), (2, "same text", "a")]
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, rows, "lang string"), col("lang"))
    )
    assert (actual[1].lang_pred, actual[1].score, actual[1].kept) == ("a", 0.5, False)


def test_language_id_handles_missing_labels_and_empty_input(spark):
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, [(1, "word"), (2, "1")]), lit(None))
    )
    assert [(actual[i].lang_pred, actual[i].kept) for i in (1, 2)] == [
        ("und", True),
        ("und", False),
    ]
    assert identify_languages(make_documents_df(spark, []), lit("en")).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.ppm_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.where("held_out").collect()
    ]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.95 * len(is_correct)
