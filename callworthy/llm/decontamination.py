"""Detect benchmark contamination in training documents using per-passage BM25 retrieval and n-gram overlap.

Questions and answers are indexed in segments of at most half a passage, and passages overlap by half. A copied segment
is therefore fully contained in some passage and is always retrieved. Text is tokenised into lowercase alphanumeric
words, so matching ignores case, punctuation and line breaks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from callworthy.functions.matrices import concat_ranges
from callworthy.llm.batches import (
    ALPHANUMERIC,
    Ragged,
    text_slices,
    window_hashes,
    word_hashes,
)
from callworthy.llm.bm25 import BM25Index
from callworthy.llm.corpus import text_or_empty
from callworthy.llm.execution import eager
from callworthy.runtime import materialise

# Bytes of benchmark text per broadcast index. Larger benchmarks are sharded, with one corpus scan per shard.
INDEX_TEXT_BYTES = 8 * 2**20

# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_FIELDS = ("question", "answer")
_MEASURES = ("bm25", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item is a candidate if a passage of ``passage_words`` words reaches ``min_bm25`` of the maximum possible score
    for one of its segments. The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words found anywhere in the document; a shorter field is treated as a single n-gram. The item has
    leaked if the fields that reach ``min_overlap`` have at least ``min_words`` covered words in total, which avoids
    false positives from short answers such as "yes" or "42".
    """

    passage_words: int = 64
    min_bm25: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8


def split_question_answer(text: Column) -> tuple[Column, Column]:
    """Split text into question and answer after the last question mark. If there is none, the answer is empty."""
    answer = when(text.contains("?"), substring_index(text, "?", -1)).otherwise("")
    return left(text, length(text) - length(answer)).alias("question"), answer.alias(
        "answer"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Flag documents that contain leaked benchmark items.

    Returns one row per input row with ``doc_id``, ``contaminated``, the leaked item count ``n_items``, and the maximum
    of each metric (0 if nothing leaked). Rows with the same ID, including null, get the same result. See
    ``find_leaks`` for other edge cases.
    """
    leak_stats = (
        find_leaks(docs, items, criteria)
        .groupBy(col("doc_id").alias("leaky_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            *(F.max(name).alias(name) for name in _MEASURES),
        )
    )
    joined = docs.select("doc_id").join(
        leak_stats, col("doc_id").eqNullSafe(col("leaky_id")), "left"
    )
    metrics = (zeroifnull(name).alias(name) for name in ("n_items", *_MEASURES))
    return joined.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), *metrics
    )


@eager
def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked item: both IDs, ``bm25``, ``question_overlap`` and ``answer_overlap``.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. The documents are not shuffled.

    Null texts, questions and answers are treated as empty and match nothing. IDs are only passed through, so duplicate
    rows in either input produce duplicate results. If either input is empty, the result is empty.
    """
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    items = items.select(
        "item_id",
        *(make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in _FIELDS),
    )
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", *_FIELDS)))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / INDEX_TEXT_BYTES)
    shard_id = pmod(xxhash64(*items.columns), lit(n_shards))
    leaks = [
        _search_corpus(texts, items.where(shard_id == shard), criteria)
        for shard in range(n_shards)
    ]
    return reduce(DataFrame.unionByName, leaks)


def _search_corpus(
    texts: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Scan all texts once against a broadcast index of ``items``, then destroy the broadcast."""
    spark, table = texts.sparkSession, items.toArrow()
    metrics_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in _MEASURES)
    )
    schema = StructType(
        [texts.schema["doc_id"], items.schema["item_id"], *metrics_schema]
    )
    fields = _hash_normalized_words(
        pa.concat_arrays([table[name].combine_chunks() for name in _FIELDS])
    )
    if not len(fields.values):
        return spark.createDataFrame([], schema)
    segments, field_idx = _split_into_segments(fields, criteria.passage_words // 2)
    benchmark = (
        vars(BM25Index.build(segments)),
        field_idx % len(table),
        tuple(fields),
        table["item_id"].combine_chunks(),
    )
    benchmark_broadcast = spark.sparkContext.broadcast(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_arrays, segment_to_item, field_words, item_ids = benchmark_broadcast.value
        index = BM25Index(**index_arrays)
        field_words = Ragged(*field_words)
        for batch in text_slices(batches):
            words = _hash_normalized_words(batch["text"])
            doc, segment, score = _retrieve_candidates(index, words, criteria)
            best_scores = {
                (doc[hit], segment_to_item[segment[hit]]): score[hit]
                for hit in np.argsort(score)
            }
            if leaks := list(
                _verify_candidates(best_scores, words, field_words, criteria)
            ):
                doc, item, *metrics = map(pa.array, zip(*leaks, strict=True))
                yield pa.record_batch(
                    [batch["doc_id"].take(doc), item_ids.take(item), *metrics],
                    schema.names,
                )

    result = materialise(texts.mapInArrow(search_partition, schema))
    benchmark_broadcast.destroy()
    return result


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    return word_hashes(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        ALPHANUMERIC,
    )


def _split_into_segments(fields: Ragged, max_words: int) -> tuple[Ragged, np.ndarray]:
    """Split each field evenly into segments of at most ``max_words``. Return the segments and their field indices."""
    n_segments = -(-fields.lengths // max_words)
    field = np.repeat(np.arange(fields.n_rows), n_segments)
    starts = (
        fields.offsets[field]
        + concat_ranges(0, n_segments) * fields.lengths[field] // n_segments[field]
    )
    return Ragged(fields.values, np.append(starts, len(fields.values))), field


def _retrieve_candidates(
    index: BM25Index, words: Ragged, criteria: LeakCriteria
) -> tuple[np.ndarray, ...]:
    """Query the index with every passage of every document. Return the document, segment and score of each hit."""
    stride = criteria.passage_words // 2
    n_passages = np.maximum(-(-words.lengths // stride) - 1, 1)
    doc = np.repeat(np.arange(words.n_rows), n_passages)
    start = words.offsets[doc] + stride * concat_ranges(0, n_passages)
    term = index.vocabulary.get_indexer(words.values)
    in_vocab = np.flatnonzero(term >= 0)
    first, last = np.searchsorted(
        in_vocab, [start, np.minimum(start + 2 * stride, words.offsets[doc + 1])]
    )
    query = np.repeat(np.arange(len(doc)), last - first)
    passage, segment, score = index.search(
        query, term[in_vocab][concat_ranges(first, last - first)], criteria.min_bm25
    )
    return doc[passage], segment, np.minimum(score, 1.0)


def _verify_candidates(
    candidates: dict, words: Ragged, fields: Ragged, criteria: LeakCriteria
) -> Iterator[tuple]:
    """Yield (document, item, score, question overlap, answer overlap) for candidates that meet the leak criteria."""
    ngram_cache: dict[tuple[int, int], np.ndarray] = {}

    def hash_ngrams(row: np.ndarray, width: int) -> np.ndarray:
        return window_hashes(Ragged(row, np.array([0, len(row)])), width).values

    def count_covered_words(field: np.ndarray, doc: int) -> int:
        if not (width := min(criteria.run_words, len(field))):
            return 0
        if (doc, width) not in ngram_cache:
            ngram_cache[doc, width] = np.sort(hash_ngrams(words.row(doc), width))
        doc_ngrams = ngram_cache[doc, width]
        field_ngrams = hash_ngrams(field, width)
        is_match = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, field_ngrams), mode="clip")
            == field_ngrams
        )
        return np.count_nonzero(np.convolve(is_match, np.ones(width)))

    for (doc, item), score in candidates.items():
        item_fields = fields.row(item), fields.row(item + fields.n_rows // 2)
        n_covered = np.array([count_covered_words(field, doc) for field in item_fields])
        overlap = n_covered / [max(len(field), 1) for field in item_fields]
        if n_covered[overlap >= criteria.min_overlap].sum() >= criteria.min_words:
            yield doc, item, score, *overlap
