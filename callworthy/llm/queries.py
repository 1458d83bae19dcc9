"""Predefined queries: each applies one operator, with its production settings, to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
    when,
    zeroifnull,
)

from callworthy.llm.corpus import held_out, read_corpus_table, text_or_empty
from callworthy.llm.decontamination import flag_contaminated, split_question_answer
from callworthy.llm.language_id import identify_languages
from callworthy.llm.license_templates import BASE_PHRASES
from callworthy.llm.licenses import scan_licenses
from callworthy.llm.lm_scoring import score_texts
from callworthy.llm.near_dedup import SimilarityConfig, find_near_duplicates
from callworthy.llm.packing import tokenize_and_split, pack_pieces
from callworthy.llm.quality_classifier import classify_quality
from callworthy.llm.quality_rules import REPEATED_WORDS, TOO_SHORT, RuleCascade
from callworthy.llm.sharding import shuffle_into_shards

N_SHARDS = 24
TOKENIZER_NAME = "byte_bpe_50k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "benchmark").select(
        "item_id", *split_question_answer(col("text"))
    )


def ppm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on six sevenths of the corpus."""
    return score_texts(read_corpus_table(spark, sf_dir, "documents"), held_out(7, 2))


def site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is the host and ``lang`` is the path."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def ppm_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the corpus."""
    is_held_out = held_out(4, 2)
    predictions = identify_languages(
        read_corpus_table(spark, sf_dir, "documents"), when(~is_held_out, col("lang"))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    pieces = (
        tokenize_and_split(docs, tokenizer_file())
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, docs.count())


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document is contaminated by a benchmark item."""
    return flag_contaminated(
        read_corpus_table(spark, sf_dir, "documents"), benchmark_items(spark, sf_dir)
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in 24 shuffled shards of equal row counts, with its stored size and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", text_or_empty()
    )
    return shuffle_into_shards(docs, N_SHARDS, is_stored=True).select(
        "doc_id",
        (octet_length("text").cast("long") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, highest similarity and match positions for the three base phrases."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        zeroifnull(array_max("spans.similarity")).alias("score"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    counts = {
        name: col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = TOO_SHORT.rejects(counts) | REPEATED_WORDS.rejects(counts)
    results = RuleCascade.plan(docs, reported=list(counts)).apply(docs)
    return results.select("doc_id", *counts, base_failed.alias("base_failed"), "kept")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
