"""k-nearest-neighbour estimate of mutual information between numeric features and the 0/1 label (Ross 2014).

For each row, take the distance to its k-th nearest same-class neighbour and count the rows of any class
within that radius. In one dimension this only requires a sort, so the values are range-partitioned. Interior
rows, with k same-class neighbours on each side in their partition, are resolved locally. The few boundary
rows are resolved in a second pass, in which each partition counts its values that fall in their intervals.

Ties are broken by jitter that is smaller than any real difference. It is stored as the imaginary part of
the value: NumPy orders complex numbers by real part first, and no precision is lost to rounding.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, try_divide, when

from callworthy.campaign import SEED
from callworthy.functions.hashing import standard_normal
from callworthy.functions.matrices import to_vector
from callworthy.functions.measures import digamma
from callworthy.runtime import checkpoint, collect_bounded, create_local_df

N_NEIGHBOURS = 3
# Each task loads its whole partition into memory, so larger tables get more partitions rather than larger ones.
VALUES_PER_SLICE = 1_000_000

_RESOLVED = -1
_INTERVALS_AT_ONCE = 2**14


def neighbour_mutual_information(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Return ``(feature, n_rows, mutual_information)`` in nats; null if a class has at most ``k`` rows."""
    spark = rows.sparkSession
    class_sizes = rows.selectExpr(
        *(
            f"array(count_if(y = 0 AND {name} IS NOT NULL), count_if(y = 1 AND {name} IS NOT NULL))"
            for name in features
        )
    ).first()
    eligible_features = [i for i, sizes in enumerate(class_sizes) if min(sizes) > k]
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(map(sum, class_sizes)) / values_per_slice),
    )

    exploded = posexplode(
        array(*(col(name).cast("double") for name in features))
    ).alias("feature_no", "value")
    partitioned_df = checkpoint(
        rows.select(key, "y", exploded)
        .where(col("value").isNotNull() & col("feature_no").isin(eligible_features))
        .select(
            "feature_no",
            "value",
            standard_normal(f"ties:{seed}", key, "feature_no").alias("noise"),
            "y",
        )
        .repartitionByRange(n_partitions, "feature_no", "value", "noise")
    )
    mean_digamma_df = (
        _radius_count_histogram(partitioned_df, k, n_partitions + len(features))
        .groupBy("feature_no")
        .agg((F.sum(col("n") * digamma(col("closer"))) / F.sum("n")).alias("crowding"))
    )

    size_rows = [(i, name, *class_sizes[i]) for i, name in enumerate(features)]
    sizes_df = create_local_df(
        spark,
        size_rows,
        "feature_no int, feature string, negatives long, positives long",
    )
    negatives = col("negatives")
    positives = col("positives")
    n_rows = negatives + positives
    class_term = try_divide(
        negatives * digamma(negatives) + positives * digamma(positives), n_rows
    )
    estimate = digamma(n_rows) + digamma(lit(k)) - class_term - col("crowding")
    return sizes_df.join(mean_digamma_df, "feature_no", "left").select(
        "feature",
        n_rows.alias("n_rows"),
        when(estimate < 0, 0.0).otherwise(estimate).alias("mutual_information"),
    )


def _radius_count_histogram(df: DataFrame, k: int, n_runs: int) -> DataFrame:
    """Return ``(feature_no, closer, n)``, where ``n`` rows have exactly ``closer`` rows within their k-NN radius."""

    def get_boundary_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_no, points, labels in _sorted_runs(batches):
            for y in (0, 1):
                in_class = points[labels == y]
                offset = np.minimum(
                    np.arange(len(in_class)), np.arange(len(in_class))[::-1]
                )
                mask = offset < 2 * k
                data = {
                    "value": in_class[mask].real,
                    "noise": in_class[mask].imag,
                    "is_unsettled": offset[mask] < k,
                }
                yield _to_record_batch(feature_no=feature_no, y=y, **data)

    schema = "feature_no long, y long, value double, noise double, is_unsettled boolean"
    boundary_rows = collect_bounded(
        df.mapInArrow(get_boundary_rows, schema),
        8 * k * n_runs,
        "The set of slice ends",
    )
    boundary_intervals = _boundary_intervals(boundary_rows.to_pandas(), k)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature_no, points, labels in _sorted_runs(batches):
            interior = [
                chunk
                for y in (0, 1)
                for chunk in _interior_neighbour_counts(points, points[labels == y], k)
            ]
            n_within_radius, n = np.unique(np.concatenate(interior), return_counts=True)
            yield _to_record_batch(
                feature_no=feature_no, row_no=_RESOLVED, closer=n_within_radius, n=n
            )
            counts = _count_inside(points, boundary_intervals[feature_no])
            yield _to_record_batch(
                feature_no=feature_no,
                row_no=np.flatnonzero(counts),
                closer=counts[counts > 0],
                n=1,
            )

    counts_df = checkpoint(
        df.mapInArrow(
            count_neighbours, "feature_no long, row_no long, closer long, n long"
        )
    )
    is_resolved = col("row_no") == _RESOLVED
    totals_df = (
        counts_df.where(~is_resolved)
        .groupBy("feature_no", "row_no", "n")
        .agg(F.sum("closer").alias("closer"))
    )
    return counts_df.where(is_resolved).unionByName(totals_df)


def _to_record_batch(**columns: np.ndarray | int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(pd.DataFrame(columns))


def _sorted_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the feature index, sorted points and labels for each feature in a partition."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        feature_nos = to_vector(table["feature_no"])
        labels = to_vector(table["y"])
        points = to_vector(table["value"]) + 1j * to_vector(table["noise"])
        for feature_no in np.unique(feature_nos):
            indices = np.flatnonzero(feature_nos == feature_no)
            indices = indices[points[indices].argsort()]
            yield int(feature_no), points[indices], labels[indices]


def _interior_neighbour_counts(
    points: np.ndarray, in_class: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield, in chunks, the k-NN interval counts for points with ``k`` same-class neighbours on each side."""
    for start in range(0, len(in_class) + 1, _INTERVALS_AT_ONCE):
        yield _count_inside(
            points,
            _knn_intervals(in_class[start : start + _INTERVALS_AT_ONCE + 2 * k], k)[
                :, k:-k
            ],
        )


def _boundary_intervals(boundary_rows: pd.DataFrame, k: int) -> dict[int, np.ndarray]:
    """Compute the k-NN intervals of unresolved rows per feature. ``boundary_rows`` includes all their neighbours."""
    intervals: dict[int, list[np.ndarray]] = {}
    for (feature_no, _), group in boundary_rows.sort_values(["value", "noise"]).groupby(
        ["feature_no", "y"]
    ):
        points = group["value"].to_numpy() + 1j * group["noise"].to_numpy()
        intervals.setdefault(feature_no, []).append(
            _knn_intervals(points, k)[:, group["is_unsettled"].to_numpy()]
        )
    return {
        feature_no: np.hstack(class_intervals)
        for feature_no, class_intervals in intervals.items()
    }


def _knn_intervals(points: np.ndarray, k: int) -> np.ndarray:
    """Return the bounds of the open interval centred on each sorted point that extends to its k-th neighbour."""
    padded = np.concatenate([np.full(k, -np.inf), points, np.full(k, np.inf)])
    lower_idx = np.arange(len(points)) + k - 1
    upper_idx = np.arange(len(points)) + k + 1
    for _ in range(k):
        lower = padded[lower_idx]
        upper = padded[upper_idx]
        lower_is_nearer = points - lower < upper - points
        lower_idx = lower_idx - lower_is_nearer
        upper_idx = upper_idx + ~lower_is_nearer
    return np.where(
        lower_is_nearer,
        [lower, points + (points - lower)],
        [points - (upper - points), upper],
    )


def _count_inside(points: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    return np.searchsorted(points, intervals[1], side="left") - np.searchsorted(
        points, intervals[0], side="right"
    )
