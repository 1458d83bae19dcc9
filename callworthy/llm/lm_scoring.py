"""Score text likelihood with a byte-level PPM model trained on the corpus, alongside a word-unigram baseline."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    log10,
    octet_length,
    signum,
    when,
    zeroifnull,
)

from callworthy.llm import ppm
from callworthy.llm.batches import Ragged, word_hashes
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.execution import eager
from callworthy.llm.terms import TermWeights, count_terms, sum_weights
from callworthy.runtime import run_concurrently, materialise


@eager
def score_texts(docs: DataFrame, is_held_out: Column, order: int = 4) -> DataFrame:
    """Train on the documents that are not held out, then score every document.

    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the text's bytes and end-of-text symbol under PPM with ``order`` bytes of
      context. ``bits_per_byte`` is the corresponding code length per symbol.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing. Text is split on ASCII
      whitespace, with A-Z lowercased and an end-of-text token appended. Tokens are identified by 64-bit hashes. The
      text has ``n_tokens`` tokens, of which ``n_known`` occur among the ``train_tokens`` training tokens.

    Null text is treated as empty, so only its end-of-text symbol is scored. A null ``is_held_out`` is treated as
    false. Duplicate rows are retained in both training and output, and IDs are only passed through. With no training
    data, all bytes are equally likely. Empty input returns an empty result.
    """
    df = docs.select(
        "doc_id", coalesce(is_held_out, lit(False)).alias("held_out"), text_or_empty()
    )
    corpus = df.select(
        "text", when(col("held_out"), ppm.NOT_TRAINED).otherwise(0).alias("group")
    )
    ppm_model, (unigrams, n_train, vocab_size) = run_concurrently(
        docs.sparkSession,
        [lambda: ppm.fit_code_lengths(corpus, 1, order), lambda: _fit_unigrams(corpus)],
    )
    n_tokens, n_known, log_counts = (col("words")[i] for i in range(unigrams.width))
    scored = sum_weights(
        df.withColumn("n_symbols", octet_length("text") + 1),
        {"bits": ppm_model, "words": unigrams},
    )
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(n_train + vocab_size + 1)).alias(
            "base_score"
        ),
        (col("bits")[0] * -math.log10(2)).alias("score"),
        (col("bits")[0] / col("n_symbols")).alias("bits_per_byte"),
    )


def _hash_tokens(texts: pa.Array) -> Ragged:
    return word_hashes(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.binary()), ppm.BOUNDARY, b" "
        )
    )


def _fit_unigrams(corpus: DataFrame) -> tuple[TermWeights, int, int]:
    """Fit the unigram model and return its term weights, training token count and vocabulary size.

    Summed over a text, the weights give its token count, in-vocabulary token count and total log10(count + 1).
    """
    train_count = F.sum(when(col("group") == 0, col("n")).otherwise(0))
    by_term = count_terms(corpus, _hash_tokens).groupBy("term")
    counts = materialise(
        by_term.agg(F.sum("n").alias("occurrences"), train_count.alias("n"))
    )
    n_train, vocab_size = counts.agg(
        zeroifnull(F.sum("n")), count_if(col("n") > 0)
    ).first()
    weights = array(lit(1.0), signum("n"), log10(col("n") + 1))
    return (
        TermWeights(_hash_tokens, counts.withColumn("weights", weights), 3),
        n_train,
        vocab_size,
    )
