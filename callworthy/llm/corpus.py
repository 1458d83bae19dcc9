"""Helpers for reading corpus tables and filtering documents by the IDs an operator returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    shiftright,
    zeroifnull,
)

from callworthy.runtime import materialise
from callworthy.sources.tables import require_columns, table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Broadcast ID bitmaps of up to this many 64-bit words. Larger bitmaps fall back to a shuffle join.
BROADCAST_WORDS = 2_000_000

# Sentinel for null IDs, larger than the word index of any 64-bit integer.
_NULL_WORD_INDEX = 2**57


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), TABLE_COLUMNS[name], name
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its ID as a string. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, unchanged. The comparison is null-safe."""
    return _filter_by_id(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, unchanged. The comparison is null-safe."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to an exact sparse bitmap of ``ids`` that stores only non-zero words."""
    word_idx, bit_mask = _bitmap_position(col("doc_id"))
    bitmap = materialise(
        ids.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    lookup = broadcast(bitmap) if bitmap.count() <= BROADCAST_WORDS else bitmap
    word_idx, bit_mask = _bitmap_position(docs["doc_id"])
    return docs.join(
        lookup,
        (word_idx == lookup["word"]) & (bit_mask.bitwiseAND(lookup["bits"]) != 0),
        how,
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask for an integer ID."""
    doc_id = doc_id.cast("long")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), zeroifnull(doc_id.bitwiseAND(63)).cast("int")
    )
    return coalesce(shiftright(doc_id, 6), lit(_NULL_WORD_INDEX)), bit_mask
