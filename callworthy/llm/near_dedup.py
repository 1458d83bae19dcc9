"""Near-duplicate detection: SetSketch LSH banding, a likelihood-ratio filter, then exact Jaccard verification.

No step enumerates all pairs within a duplicate cluster. Identical shingle sets are deduplicated first. The members of
each LSH bucket are then compared only with its most central member, which connects nearly all clusters at linear cost.
Buckets that still span several components are resolved exactly, using a prefix filter (Xiao et al. 2008) that prunes
documents sharing only boilerplate before any candidate pairs are generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    substring,
    to_json,
    xxhash64,
)

from callworthy.functions.barrier import optimization_barrier
from callworthy.functions.matrices import to_list_array, run_starts, to_vector
from callworthy.llm.batches import Ragged, text_slices, window_hashes, word_hashes
from callworthy.llm.components import connected_components
from callworthy.llm.corpus import semi_join_ids, text_or_empty, anti_join_ids
from callworthy.llm.execution import eager
from callworthy.llm.grouping import with_group_aggregates
from callworthy.llm.setsketch import REGISTER, SetSketch
from callworthy.runtime import materialise

# A pair is dropped without exact verification only if the log-likelihood ratio in favour of a similarity below the
# threshold exceeds this value.
MAX_DOUBT = 20.0

_SLICE_BYTES = 2**20
_PAIR_COLUMNS = ("doc_id", "other_id")
_SET_TYPES = {"shingles": "array<long>", "fingerprint": "binary"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lower-cased. A text with
    fewer words yields a single shingle. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch: SetSketch = SetSketch()

    def is_reached(self, n_common: Column, size: Column, other_size: Column) -> Column:
        ratio = Fraction(str(self.threshold))
        return (
            n_common * ratio.denominator
            >= (size + other_size - n_common) * ratio.numerator
        )


@eager
def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Ids must be integers.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id also matches
    nothing: its component is null and it is kept. Rows with the same id form one node, with the edges of all their
    texts. Empty input returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    sketches = materialise(_compute_sketches(texts, similarity, "fingerprint"))
    eligible = sketches.where((col("size") > 0) & col("doc_id").isNotNull())
    sketch_aggs = [any_value(name).alias(name) for name in ("size", "registers")]
    distinct = materialise(
        eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    duplicates = eligible.join(
        distinct.select("fingerprint", col("doc_id").alias("other_id")), "fingerprint"
    )

    members = _find_candidate_buckets(distinct, similarity.sketch)
    sets = materialise(
        _compute_sketches(semi_join_ids(texts, members), similarity, "shingles")
    )
    edges = _confirm(members.select(*_PAIR_COLUMNS), sets, similarity).unionByName(
        duplicates.select(*_PAIR_COLUMNS)
    )
    roots = connected_components(edges.where("doc_id != other_id"))

    unresolved_pairs = _pairs_across_components(
        sets.join(_find_unresolved_docs(members, roots), "doc_id"), similarity
    )
    clustered = _with_component(sketches, roots)
    if not unresolved_pairs.isEmpty():
        component_edges = _confirm(unresolved_pairs, sets, similarity).select(
            "component", "other_component"
        )
        clustered = _with_component(
            clustered, connected_components(component_edges), node="component"
        )

    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates`` with all their columns, deduplicated by non-null id."""
    results = find_near_duplicates(docs, similarity).dropna(subset="doc_id")
    by_id = results.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = materialise(by_id.where(~col("kept") | (col("n_rows") > 1)))
    unique_docs = anti_join_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    return unique_docs.union(
        semi_join_ids(docs, repeated_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    shingles = window_hashes(word_hashes(pc.ascii_lower(texts)), shingle_words)
    for row in range(shingles.n_rows):
        shingles.row(row).sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_starts(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, set_col: str
) -> DataFrame:
    """Compute each document's set ``size``, ``registers`` and ``set_col`` (``shingles`` or ``fingerprint``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            registers = [row.tobytes() for row in similarity.sketch.registers(sets)]
            if set_col == "shingles":
                set_values = to_list_array(sets.lengths, sets.values.view(np.int64))
            else:
                set_values = [
                    xxhash.xxh3_128_digest(sets.row(row)) for row in range(sets.n_rows)
                ]
            columns = {
                "doc_id": batch["doc_id"],
                "size": sets.lengths,
                "registers": registers,
                set_col: set_values,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        f"doc_id long, size long, registers binary, {set_col} {_SET_TYPES[set_col]}",
    )


def _find_candidate_buckets(sketches: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return the members of all multi-document LSH buckets, with each bucket's most central member as ``other_id``.

    Centrality is the total size of a document's shared buckets. The higher it is, the closer the document is to the
    original text of its near duplicates, and so the more likely it is to match each of them.
    """
    n_bytes = sketch.registers_per_band * REGISTER.itemsize
    bands = (
        xxhash64(lit(i), substring("registers", 1 + i * n_bytes, n_bytes))
        for i in range(sketch.n_bands)
    )
    banded = sketches.select("doc_id", explode(array(*bands)).alias("bucket"))
    collisions = with_group_aggregates(
        banded, "bucket", count("*") > 1, count("*").alias("company")
    )
    members = materialise(
        collisions.withColumn(
            "company", F.sum("company").over(Window.partitionBy("doc_id"))
        )
    )
    central_id = max_by("doc_id", struct("company", bitwise_not("doc_id"))).alias(
        "other_id"
    )
    return materialise(
        with_group_aggregates(members, "bucket", lit(True), central_id).drop("company")
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs that pass the sketch filter and then the exact Jaccard check."""

    @arrow_udf("double")
    def log_likelihood_ratio(
        left: pa.Array, right: pa.Array, size: pa.Array, other_size: pa.Array
    ) -> pa.Array:
        left, right = (
            Ragged.from_binary(side, REGISTER).values.reshape(len(side), -1)
            for side in (left, right)
        )
        sizes = to_vector(size), to_vector(other_size)
        return pa.array(
            similarity.sketch.estimate(left, right, sizes, similarity.threshold)[1]
        )

    def join_both_sides(id_pairs: DataFrame, column: str) -> DataFrame:
        # other_id can be a hot key. Joining on it last lets Spark detect the skew by byte size and split the partition.
        left = sets.select("doc_id", "size", column)
        right = left.toDF("other_id", "other_size", "other")
        return (
            id_pairs.select(pairs.columns).join(left, "doc_id").join(right, "other_id")
        )

    sizes = col("size"), col("other_size")
    candidates = join_both_sides(
        pairs.where("doc_id != other_id").distinct(), "registers"
    )
    filtered = join_both_sides(
        candidates.where(
            log_likelihood_ratio("registers", "other", *sizes) <= MAX_DOUBT
        ),
        "shingles",
    )
    compared = filtered.withColumn(
        "n_common",
        optimization_barrier(F.size(array_intersect("shingles", "other")).cast("long")),
    )
    return compared.where(similarity.is_reached(col("n_common"), *sizes)).select(
        pairs.columns
    )


def _with_component(
    rows: DataFrame, roots: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", coalesce("root", node)).drop("root")


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _find_unresolved_docs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another they have been neither compared with nor connected to."""
    non_central = _with_component(members.where("doc_id != other_id"), roots)
    return (
        with_group_aggregates(non_central, "bucket", _has_multiple_components())
        .select("doc_id", "component")
        .distinct()
    )


def _pairs_across_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs across components by prefix filtering, with no false negatives.

    Each set's shingles are ordered from least to most frequent. The overlap of two sets cannot exceed either set's
    suffix starting at their first common shingle, so a matching pair must share a shingle at which both suffixes are
    long enough to reach the threshold.
    """
    doc_cols = ("doc_id", "component", "size")
    size = col("size")
    n_left = col("n_left")
    shingles = materialise(sets.select(*doc_cols, "shingles")).select(
        *doc_cols, explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("n_owners"), "shingle"
    )
    prefixes = materialise(
        with_group_aggregates(
            shingles,
            "shingle",
            _has_multiple_components(),
            count("*").alias("n_owners"),
            F.min(size).alias("least_size"),
        )
        .withColumn("n_left", row_number().over(frequency_window).cast("long"))
        .where(similarity.is_reached(n_left, size, greatest("least_size", n_left)))
        .select("shingle", *doc_cols, n_left)
    )

    # A document sampled by hash most likely belongs to the shingle's largest component. Excluding that component
    # from one side of the join avoids pairing it with itself.
    main_component = min_by("component", xxhash64("shingle", "doc_id")).alias("main")
    shared_prefixes = with_group_aggregates(
        prefixes, "shingle", _has_multiple_components(), main_component
    )
    non_main = shared_prefixes.where("component != main").select(
        "shingle", struct(*doc_cols, n_left).alias("other")
    )
    return materialise(
        shared_prefixes.join(non_main, "shingle")
        .where("component = main OR component < other.component")
        .where(
            similarity.is_reached(
                least(n_left, "other.n_left"), size, col("other.size")
            )
        )
        .selectExpr(
            "doc_id",
            "component",
            "other.doc_id AS other_id",
            "other.component AS other_component",
        )
        .distinct()
    )
