"""Detect licence text in documents by n-gram matching and diagonal voting, using only DataFrame operations.

Each word n-gram shared by a document and a template is assigned to a diagonal: its document position minus its
template position. All matches from a verbatim copy fall on one diagonal. An inserted or deleted word shifts later
matches to an adjacent diagonal, so nearby diagonals are merged into a band before the span is verified.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    translate,
    when,
    xxhash64,
)

from callworthy.functions.barrier import optimization_barrier
from callworthy.functions.literals import collection_literal
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.license_templates import TEMPLATES, Template

# All non-alphanumeric ASCII characters. Java regexes match an explicit list much faster than several ranges.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_NGRAM_SCHEMA = "array<struct<template:int, place:int, wanted:string, n_wanted:int>>"
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_HEADER = -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_diagonal_gap: int = 4,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and its verified licence ``spans`` in text order.

    Each span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label`` and a
    ``similarity``: the number of template words matched in order, divided by the greater of the template and span
    lengths. Only A-Z are lowercased. Diagonals at most ``max_diagonal_gap`` apart are merged, but each verbatim copy
    gets its own span, even if copies are adjacent or overlap. Only n-gram matches are shuffled, never document text.

    Null text is treated as empty, with no words or spans. Rows are deduplicated by ID and text, and null is a valid
    ID. Empty input returns an empty result.
    """
    matches = _match_ngrams(
        docs,
        _build_template_ngrams(docs.sparkSession, templates, ngram_size),
        ngram_size,
    )
    group_keys = (*_DOCUMENT_COLUMNS, "template", "n_wanted")
    diagonals = (
        matches.repartition(*_DOCUMENT_COLUMNS)
        .groupBy(*group_keys, (col("position") - col("place")).alias("diagonal"))
        .agg(collect_set(struct("position", "place")).alias("votes"))
        .withColumn("is_verbatim", size("votes") == col("n_wanted") - ngram_size + 1)
    )
    window = Window.partitionBy(*group_keys, "is_verbatim").orderBy("diagonal")
    is_band_start = col("is_verbatim") | (
        col("diagonal") - lag("diagonal").over(window) > max_diagonal_gap
    )
    bands = (
        diagonals.withColumn("band", count_if(is_band_start).over(window))
        .groupBy(*group_keys, "is_verbatim", "band")
        .agg(
            _chain_matches(
                sort_array(flatten(collect_list("votes"))), ngram_size
            ).alias("chain")
        )
    )

    first_word = col("chain.first")
    last_word = col("chain.position") + ngram_size - 1
    similarity = col("chain.n_found") / greatest("n_wanted", last_word - first_word + 1)
    threshold = get(
        collection_literal(
            [template.min_similarity for template in templates], "array<double>"
        ),
        "template",
    )
    span = struct(
        first_word.cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        "template",
        get(
            collection_literal(
                [template.label for template in templates], "array<string>"
            ),
            "template",
        ).alias("label"),
        similarity.alias("similarity"),
    )
    spans = sort_array(collect_list(when(similarity >= threshold, span)))
    return bands.groupBy(*_DOCUMENT_COLUMNS).agg(spans.alias("spans")).drop("text_hash")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    ngrams = []
    for template_idx, template in enumerate(templates):
        words = [
            word
            for word in re.split(SEPARATORS, template.wording.encode().lower().decode())
            if word
        ]
        if len(words) < ngram_size:
            raise ValueError(
                f"The wording {template.wording!r} has fewer than {ngram_size} words."
            )
        for offset in range(len(words) - ngram_size + 1):
            ngram = " ".join(words[offset : offset + ngram_size])
            ngrams.append(
                {
                    "template": template_idx,
                    "place": offset,
                    "wanted": ngram,
                    "n_wanted": len(words),
                }
            )
    return spark.range(1).select(inline(collection_literal(ngrams, _NGRAM_SCHEMA)))


def _match_ngrams(docs: DataFrame, ngrams: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per n-gram match, plus a header row per document so that unmatched documents are retained.

    ``position`` is the word offset in the document and ``place`` is the word offset in the ``template``.
    """
    position = col("position")
    n_words = size("words")
    doc_ngram = [get("words", position + offset) for offset in range(ngram_size)]
    template_ngram = [
        split_part("wanted", lit(" "), lit(offset + 1)) for offset in range(ngram_size)
    ]
    words = optimization_barrier(
        array_remove(split(_ascii_lower(text_or_empty()), SEPARATORS), "")
    )
    positions = (
        docs.select("doc_id", xxhash64(text_or_empty()).alias("text_hash"), "text")
        .select("doc_id", "text_hash", words.alias("words"))
        .withColumn(
            "position",
            explode(
                sequence(lit(_HEADER), greatest(n_words - ngram_size, lit(_HEADER)))
            ),
        )
        .withColumn("hash", xxhash64(*doc_ngram))
    )
    # Safe to broadcast: the templates are a query plan literal, so their size does not depend on the input data.
    return (
        positions.join(
            broadcast(ngrams.withColumn("hash", xxhash64(*template_ngram))),
            "hash",
            "left",
        )
        .where(
            (position == _HEADER)
            | col("wanted").isNotNull() & (col("wanted") == concat_ws(" ", *doc_ngram))
        )
        .select(
            "doc_id",
            "text_hash",
            n_words.cast("long").alias("n_words"),
            position,
            "template",
            "place",
            "n_wanted",
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _chain_matches(matches: Column, ngram_size: int) -> Column:
    """Greedily chain matches that advance in both document and template, and count the template words covered.

    A match that does not advance restarts the chain if the chain has only one match, and is skipped otherwise.
    """

    def make_chain(match: Column, start: Column, n_matched: Column) -> Column:
        doc_position = match["position"].alias("position")
        template_position = match["place"].alias("place")
        return struct(
            doc_position,
            template_position,
            start.alias("first"),
            n_matched.alias("n_found"),
        )

    def start_chain(match: Column) -> Column:
        return make_chain(match, match["position"], lit(ngram_size))

    def extend_chain(chain: Column, match: Column) -> Column:
        n_new_words = least(
            match["position"] - chain["position"],
            match["place"] - chain["place"],
            lit(ngram_size),
        )
        return (
            when(
                n_new_words > 0,
                make_chain(match, chain["first"], chain["n_found"] + n_new_words),
            )
            .when(chain["n_found"] == ngram_size, start_chain(match))
            .otherwise(chain)
        )

    return aggregate(matches, start_chain(matches[0]), extend_chain)
