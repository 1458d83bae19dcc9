"""Count the terms in a corpus and score each text by summing its term weights.

A term is a 64-bit integer, such as a word hash or a few packed bytes. The weight table grows with the corpus and is
never collected in full. The most frequent terms, which would be hot keys in a join, are broadcast within a fixed
memory budget. The remaining terms are counted per text and then joined.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from callworthy.functions.matrices import (
    from_matrix,
    to_list_array,
    run_starts,
    to_vector,
)
from callworthy.llm.batches import Ragged, text_slices
from callworthy.runtime import materialise

TermExtractor = Callable[[pa.Array], Ragged]

BROADCAST_BYTES = 16 * 2**20
# A task merges its buffered counts once they exceed this limit, and flushes them if over half the limit remains.
_MAX_PENDING_COUNTS = 1_500_000
_COUNTING_SLICE_BYTES = 2**21
_TERM_COUNT_SCHEMA = StructType().add("term", LongType()).add("copies", LongType())


@dataclass(frozen=True)
class TermWeights:
    """A materialised table with one row per ``term``: ``occurrences`` and a ``weights`` array of length ``width``."""

    terms_of: TermExtractor
    table: DataFrame
    width: int


def count_terms(docs: DataFrame, extract_terms: TermExtractor) -> DataFrame:
    """Count occurrences (``n``) of each ``term`` per integer ``group``. ``text`` and ``group`` must not be null."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by(["term", "group"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in text_slices(batches, _COUNTING_SLICE_BYTES):
            groups = to_vector(batch["group"])
            for group in np.unique(groups):
                terms, n = np.unique(
                    extract_terms(batch["text"].filter(groups == group)).values,
                    return_counts=True,
                )
                pending.append(
                    pa.table(
                        {
                            "term": terms.view(np.int64),
                            "group": np.full(len(n), group),
                            "n": n,
                        }
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = docs.select("text", col("group").cast("int")).mapInArrow(
        count_partition, "term long, group int, n long"
    )
    return partial_counts.groupBy("term", "group").agg(F.sum("n").alias("n"))


def sum_weights(docs: DataFrame, models: Mapping[str, TermWeights]) -> DataFrame:
    """Replace ``text`` with one array of summed term weights per model, scanning the texts once.

    Returns one row per input row. Terms missing from a model's table have zero weight.
    """
    sc = docs.sparkSession.sparkContext
    lookups = {
        name: (model.terms_of, sc.broadcast(_select_broadcast_terms(model)))
        for name, model in models.items()
    }

    def sum_broadcast_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            result = batch.drop_columns("text")
            for name, (extract_terms, broadcast_terms) in lookups.items():
                term_index, weights = broadcast_terms.value
                terms = extract_terms(batch["text"])
                positions = term_index.get_indexer(terms.values.view(np.int64))
                sums = np.stack([terms.sums(row.take(positions)) for row in weights], 1)
                result = result.append_column(name, from_matrix(sums))
                result = result.append_column(
                    f"_rare_{name}", _term_frequencies(terms.where(positions < 0))
                )
            yield result

    indexed = docs.withColumn("_row", monotonically_increasing_id())
    schema = StructType(list(indexed.drop("text").schema))
    for name in models:
        schema.add(name, ArrayType(DoubleType())).add(
            f"_rare_{name}", ArrayType(_TERM_COUNT_SCHEMA)
        )
    scored = partial_scores = materialise(
        indexed.mapInArrow(sum_broadcast_weights, schema)
    )

    for name, model in models.items():
        sums = array(
            *(F.sum(col("copies") * col("weights")[i]) for i in range(model.width))
        )
        rare_terms = partial_scores.select("_row", inline(f"_rare_{name}")).join(
            model.table, "term"
        )
        scored = (
            scored.join(
                rare_terms.groupBy("_row").agg(sums.alias("_rest")), "_row", "left"
            )
            .withColumn(
                name,
                coalesce(
                    zip_with(name, "_rest", lambda frequent, rare: frequent + rare),
                    name,
                ),
            )
            .drop("_rest", f"_rare_{name}")
        )
    return scored.drop("_row")


def _term_frequencies(terms: Ragged) -> pa.ListArray:
    """Return each distinct ``term`` and its count (``copies``) for each text."""
    values = terms.values[np.lexsort((terms.values, terms.owners))].view(np.int64)
    boundaries = np.union1d(run_starts(values), terms.offsets)
    term_counts = pa.StructArray.from_arrays(
        [values[boundaries[:-1]], np.diff(boundaries)], _TERM_COUNT_SCHEMA.names
    )
    return to_list_array(
        np.diff(np.searchsorted(boundaries, terms.offsets)), term_counts
    )


def _select_broadcast_terms(model: TermWeights) -> tuple[pd.Index, np.ndarray]:
    """Return the most frequent terms that fit the broadcast budget, and their weights.

    The weight matrix has one column per term, plus a trailing column of zeros for lookup misses.
    """
    frequency_bucket = floor(4 * log2("occurrences"))
    capacity = BROADCAST_BYTES // (8 * (1 + model.width))
    selected_buckets = []
    for bucket, n_terms in sorted(
        model.table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_terms) >= 0:
            selected_buckets.append(bucket)
    frequent_terms = (
        model.table.where(frequency_bucket.isin(selected_buckets))
        .select("term", "weights")
        .toArrow()
    )
    weights = np.zeros((model.width, len(frequent_terms) + 1))
    weights[:, :-1] = (
        to_vector(frequent_terms["weights"].combine_chunks().flatten())
        .reshape(-1, model.width)
        .T
    )
    return pd.Index(to_vector(frequent_terms["term"])), weights
