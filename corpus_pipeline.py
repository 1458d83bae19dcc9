"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The four filter stages
return retained rows unchanged, including any extra columns, regardless of their names.

Edge cases:

- Texts that are null or have no words are dropped in the first stage, and texts with no letters in the second. If
  passed directly to a later stage, they are retained and packed as a single end token.
- A null ``source`` or ``lang`` simply contributes no training signal.
- Rows that share an id, including null, are all dropped if any of them is rejected. The near-duplicate stage keeps
  one row per repeated id.
- Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callworthy.llm.corpus import read_corpus_table, anti_join_ids
from callworthy.llm.decontamination import find_leaks
from callworthy.llm.language_id import identify_languages
from callworthy.llm.near_dedup import drop_near_duplicates
from callworthy.llm.packing import pack_documents
from callworthy.llm.quality_classifier import classify_quality
from callworthy.llm.queries import benchmark_items, tokenizer_file
from callworthy.runtime import IntermediateStore, materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than high quality, based on their text and source."""
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    predictions_df = classify_quality(
        docs, labels_df, host=col("source"), path=col("lang")
    )
    return anti_join_ids(docs, predictions_df.where(~col("kept")))


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    return anti_join_ids(
        docs, identify_languages(docs, col("lang")).where(~col("kept"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 5-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    return anti_join_ids(docs, find_leaks(docs, benchmark_items(spark, sf_dir)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 1,024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read back.

    A stage's result is released once the next one is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = IntermediateStore(spark)
    for _, stage in STAGES:
        with store.step():
            docs = materialise(stage(spark, docs, sf_dir))
    return docs
