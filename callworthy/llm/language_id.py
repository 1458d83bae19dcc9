"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    least,
    lit,
    octet_length,
    when,
)

from callworthy.functions.literals import collection_literal
from callworthy.llm import ppm
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.execution import eager
from callworthy.llm.terms import sum_weights
from callworthy.runtime import collect_bounded

UNDETERMINED = "und"
# A label column with higher cardinality is assumed not to contain languages and is rejected.
MAX_LANGUAGES = 1_000


@eager
def identify_languages(
    docs: DataFrame,
    label: Column,
    order: int = 3,
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
    evidence_bytes: int = 32,
) -> DataFrame:
    """Train one static PPM model per non-null ``label``, then predict each document's language from its text alone.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score``, ``bits_per_byte`` under the predicted
    language, and ``kept``. The score is the language's posterior probability under a uniform prior. Code lengths are
    scaled down to the equivalent of ``evidence_bytes`` bytes; otherwise the posterior would saturate for long texts.
    A text is kept if it reaches ``min_score``, which filters out mixed-language text, and does not exceed
    ``max_bits_per_byte``, which filters out languages unseen in training.

    Null texts and texts with no letters are ``und`` with score 0 and are not kept. Ties are broken by language sort
    order. If there are no labels, every text is ``und``, and those containing a letter are kept because there is no
    evidence to reject them. Duplicate rows are retained in both training and output, and IDs are only passed through.
    Empty input returns an empty result.
    """
    df = docs.select("doc_id", text_or_empty(), label.cast("string").alias("label"))
    labels = collect_bounded(
        df.select("label").dropna().distinct(), MAX_LANGUAGES, "The list of languages"
    )
    languages = collection_literal(
        sorted(labels["label"].to_pylist()) or [UNDETERMINED], "array<string>"
    )
    group = coalesce(array_position(languages, col("label")) - 1, lit(ppm.NOT_TRAINED))
    models = ppm.fit_code_lengths(
        df.select("text", group.alias("group")), max(len(labels), 1), order
    )

    features = df.select(
        "doc_id",
        "text",
        col("text").rlike(r"\p{L}").alias("has_letter"),
        (octet_length("text") + 1).alias("n"),
    )
    scored = sum_weights(features, {"bits": models}).withColumn(
        "fewest", array_min("bits")
    )
    has_letter = col("has_letter")
    min_bits = col("fewest")
    scale = least(lit(1.0), evidence_bytes / col("n"))
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, (min_bits - bits) * scale)
    )
    prediction = element_at(languages, array_position("bits", min_bits).cast("int"))
    is_untrained = lit(len(labels) == 0)
    bits_per_byte = min_bits / col("n")
    is_confident = (1 / normaliser >= min_score) & (bits_per_byte <= max_bits_per_byte)
    return scored.select(
        "doc_id",
        when(has_letter, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter & ~is_untrained, 1 / normaliser).otherwise(0.0).alias("score"),
        bits_per_byte.alias("bits_per_byte"),
        (has_letter & (is_untrained | is_confident)).alias("kept"),
    )
