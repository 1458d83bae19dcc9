"""Model-agnostic local surrogate explanations (LIME; Ribeiro, Singh and Guestrin 2016) for every row of a table.

Perturbations are sampled independently per feature from the training distribution. Each row is explained by a
proximity-weighted ridge regression of the model's scores on indicators of whether a perturbation falls in the
same bin as the row. Sampling does not depend on the row, so one scored sample is reused for all rows: the model
scores 5,000 perturbations in total rather than per row, and explanations never differ because of sampling noise.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
)

from callworthy.campaign import CATEGORY_FEATURES, NUMERIC_SLOTS, PROBABILITY, SEED
from callworthy.functions.hashing import uniform
from callworthy.functions.literals import collection_literal, sql_bucket
from callworthy.functions.matrices import from_matrix, to_vector
from callworthy.operators.ordering import add_running_totals
from callworthy.operators.quantiles import compute_quantile_cut_points
from callworthy.operators.reshape import unpivot_categorical
from callworthy.runtime import checkpoint, collect_bounded

N_PERTURBATIONS = 5_000
N_CONDITIONS = 8

# The proximity kernel width is this factor times sqrt(n_features).
KERNEL_WIDTH = 0.75
# Ridge penalties: a weak one for feature selection, and one for the final fit that gives the reported weights.
SELECTION_PENALTY = 0.01
FINAL_PENALTY = 1.0

_PERTURBATIONS_PER_BATCH = 20_000


@dataclass(frozen=True)
class Background:
    """Training data summary: distinct quartile cut points per numeric feature, and statistics for every bin."""

    cuts: dict[str, list[float]]
    categorical: Sequence[str]
    bins: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_SLOTS,
        categorical: Sequence[str] = CATEGORY_FEATURES,
    ) -> Self:
        cuts = {
            name: sorted(set(points))
            for name, points in compute_quantile_cut_points(df, numeric, 4).items()
        }
        stack_args = ", ".join(
            f"'{name}', {_bin_sql(name, cuts[name])}, double({name})"
            for name in numeric
        )
        numeric_bins_df = (
            df.selectExpr(
                f"stack({len(numeric)}, {stack_args}) AS (feature, bin_no, value)"
            )
            .where("value IS NOT NULL")
            .groupBy("feature", "bin_no")
            .agg(
                count("*").alias("n_rows"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                avg("value").alias("mean"),
                stddev_pop("value").alias("std_dev"),
            )
        )
        categorical_bins_df = (
            unpivot_categorical(df, categorical)
            .groupBy(col("column_name").alias("feature"), "category")
            .agg(count("*").alias("n_rows"))
        )
        bins_df = add_running_totals(
            numeric_bins_df.unionByName(categorical_bins_df, allowMissingColumns=True),
            ["feature"],
            ["bin_no", "category"],
            {"place": lit(1), "seen": col("n_rows")},
        )
        return cls(
            cuts,
            categorical,
            bins_df.withColumn("bin_no", coalesce("bin_no", expr("int(place - 1)"))),
        )

    @property
    def features(self) -> list[str]:
        return [*self.cuts, *self.categorical]

    def summary(self) -> DataFrame:
        """Return one row per feature and bin, with its share of the rows and, if numeric, its statistics."""
        share = (col("n_rows") / col("seen_total")).alias("share")
        stat_columns = ("min_value", "max_value", "mean", "std_dev")
        return self.bins.select(
            "feature", "bin_no", "category", "n_rows", share, *stat_columns
        )

    def draw(self, n: int, seed: int = SEED) -> DataFrame:
        """Sample ``n`` perturbed records, keyed by ``draw_no``.

        Samples are allocated to bins in proportion to their frequency, and features are shuffled independently.
        Within a numeric bin, values follow a normal distribution truncated to the bin's minimum and maximum.
        """
        first = expr(f"int((seen - n_rows) / seen_total * {n}) + 1")
        last = expr(f"int(seen / seen_total * {n})")
        allocated_df = self.bins.where(first <= last).withColumn(
            "ticket", explode(sequence(first, last))
        )
        window = Window.partitionBy("feature").orderBy(
            uniform(f"order:{seed}", "feature", "ticket"), "ticket"
        )
        level = uniform(f"level:{seed}", "feature", "ticket")
        value = arrow_udf(_truncated_normal, "double")(
            level, "mean", "std_dev", "min_value", "max_value"
        )
        samples_df = allocated_df.withColumns(
            {"draw_no": row_number().over(window).cast("bigint"), "value": value}
        )
        sources = dict.fromkeys(self.cuts, "value") | dict.fromkeys(
            self.categorical, "category"
        )
        return samples_df.groupBy("draw_no").agg(
            *(
                expr(f"max({column}) FILTER (WHERE feature = '{name}') AS {name}")
                for name, column in sources.items()
            )
        )

    def conditions(self) -> Column:
        """Return an array column with the bin label of each model input, such as ``30 < age <= 39``."""
        labels = {
            name: get(
                collection_literal(_range_labels(name, cuts), "array<string>"),
                expr(_bin_sql(name, cuts)),
            )
            for name, cuts in self.cuts.items()
        }
        labels |= {name: concat(lit(f"{name}="), name) for name in self.categorical}
        return array(
            *(coalesce(label, lit(f"{name} is null")) for name, label in labels.items())
        )


def explain_locally(
    df: DataFrame,
    key: str,
    background: Background,
    score_fn: Callable[[DataFrame], DataFrame],
    n_conditions: int = N_CONDITIONS,
    n_perturbations: int = N_PERTURBATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the most influential conditions for each row of ``df``, which must have the model inputs and score.

    ``score_fn`` adds the predicted probability to a DataFrame of model inputs. Each weight is the change in
    probability that the surrogate attributes to a condition; ``local_r2`` is the surrogate's goodness of fit.
    """
    conditions = background.conditions().alias("conditions")
    samples_df = score_fn(checkpoint(background.draw(n_perturbations, seed))).select(
        "draw_no", conditions, PROBABILITY
    )
    samples = collect_bounded(
        samples_df, n_perturbations, "The set of perturbations"
    ).sort_by("draw_no")
    if not samples.num_rows:
        raise ValueError(
            "The background has no training rows to draw perturbations from."
        )
    encoded_conditions = (
        pc.list_flatten(samples["conditions"]).combine_chunks().dictionary_encode()
    )
    known_conditions = encoded_conditions.dictionary
    sample_scores = to_vector(samples[PROBABILITY])
    sample_bins = to_vector(encoded_conditions.indices).reshape(samples.num_rows, -1)

    def fit_surrogates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_bins = pc.index_in(
                batch["conditions"].flatten(), known_conditions
            ).fill_null(-1)
            row_bins = to_vector(row_bins).reshape(batch.num_rows, -1)
            moments = _compute_weighted_moments(
                sample_bins, sample_scores, row_bins, to_vector(batch[PROBABILITY])
            )
            selected, weights, intercepts, r2 = _fit_local_models(moments, n_conditions)
            columns = [
                *batch.columns,
                from_matrix(selected),
                from_matrix(weights),
                intercepts,
                r2,
            ]
            yield pa.record_batch(
                columns,
                [*batch.schema.names, "chosen", "weights", "intercept", "local_r2"],
            )

    schema = (
        f"{key} bigint, {PROBABILITY} double, conditions array<string>,"
        " chosen array<bigint>, weights array<double>, intercept double, local_r2 double"
    )
    fitted_df = df.select(col(key).cast("bigint"), PROBABILITY, conditions).mapInArrow(
        fit_surrogates, schema
    )
    return fitted_df.select(
        "*", posexplode("chosen").alias("place", "feature_no")
    ).select(
        key,
        PROBABILITY,
        (col("place") + 1).alias("condition_rank"),
        collection_literal(background.features, "array<string>")[
            col("feature_no")
        ].alias("feature"),
        expr("conditions[feature_no] AS condition"),
        expr("weights[place] AS weight"),
        "intercept",
        "local_r2",
    )


def _compute_weighted_moments(
    sample_bins: np.ndarray,
    sample_scores: np.ndarray,
    bins: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Compute each row's proximity-weighted Gram matrix of its same-bin indicators, the intercept and the score.

    These are sufficient statistics for the regressions. Rows with identical bins reuse the perturbation term.
    """
    (n_samples, n_features), n_bins = sample_bins.shape, sample_bins.max() + 1
    # One indicator row per bin, then the intercept, the scores, and an all-zero row for unsampled bins.
    design_rows = np.zeros((n_bins + 3, n_samples))
    (
        design_rows[sample_bins, np.arange(n_samples)[:, None]],
        design_rows[n_bins],
        design_rows[n_bins + 1],
    ) = (1, 1, sample_scores)
    is_in_bin = (design_rows == 1).astype(np.int16)
    sqrt_weights = np.exp(
        (np.arange(n_features + 1) - n_features) / (4 * KERNEL_WIDTH**2 * n_features)
    )

    unique_bins, inverse = np.unique(bins, axis=0, return_inverse=True)
    unique_bins = np.column_stack(
        [unique_bins, np.tile([n_bins, n_bins + 1], (len(unique_bins), 1))]
    )
    gram_matrices = []
    chunk_size = max(1, _PERTURBATIONS_PER_BATCH // n_samples)
    for chunk in np.split(unique_bins, range(chunk_size, len(unique_bins), chunk_size)):
        designs = design_rows[chunk]
        designs *= sqrt_weights[
            is_in_bin[chunk[:, :n_features]].sum(axis=1, keepdims=True, dtype=np.int16)
        ]
        gram_matrices.append(designs @ designs.mT)
    instance_rows = np.column_stack([np.ones((len(scores), n_features + 1)), scores])
    return (
        np.concatenate(gram_matrices)[inverse.ravel()]
        + instance_rows[:, :, None] * instance_rows[:, None]
    )


def _fit_local_models(moments: np.ndarray, n_conditions: int) -> tuple[np.ndarray, ...]:
    """Return each row's selected features (by descending absolute weight), weights, intercept and R-squared."""
    n_features = moments.shape[1] - 2
    row_idx = np.arange(len(moments))[:, None]
    sums = moments[:, n_features]
    means = sums / sums[:, [n_features]]
    scatter = moments - means[:, :, None] * sums[:, None]

    def fit_ridge(
        features: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        gram = scatter[
            row_idx[:, None], features[:, :, None], features[:, None]
        ] + penalty * np.eye(features.shape[1])
        weights = np.linalg.solve(gram, scatter[row_idx, features, -1:])[:, :, 0]
        order = np.argsort(-np.abs(weights), axis=1, kind="stable")
        return features[row_idx, order], weights[row_idx, order]

    ranked, _ = fit_ridge(
        np.tile(np.arange(n_features), (len(row_idx), 1)), SELECTION_PENALTY
    )
    selected, weights = fit_ridge(ranked[:, :n_conditions], FINAL_PENALTY)
    explained = np.vecdot(
        weights, scatter[row_idx, selected, -1] + FINAL_PENALTY * weights
    )
    total = scatter[:, -1, -1]
    r2 = np.divide(explained, total, out=np.ones(len(row_idx)), where=total > 1e-9)
    return (
        selected,
        weights,
        means[:, -1] - np.vecdot(means[row_idx, selected], weights),
        r2,
    )


def _bin_sql(name: str, cuts: Sequence[float]) -> str:
    return sql_bucket(name, cuts, right_closed=True)


def _range_labels(name: str, cuts: Sequence[float]) -> list[str]:
    if not cuts:
        return [f"any {name}"]
    bounds = [f"{cut:.6g}" for cut in cuts]
    inner_labels = [f"{low} < {name} <= {high}" for low, high in pairwise(bounds)]
    return [f"{name} <= {bounds[0]}", *inner_labels, f"{name} > {bounds[-1]}"]


def _truncated_normal(
    level: pa.Array, mean: pa.Array, deviation: pa.Array, low: pa.Array, high: pa.Array
) -> pa.Array:
    """Evaluate the inverse CDF at ``level`` for normal distributions truncated to ``[low, high]``."""
    level, mean, deviation, low, high = map(
        to_vector, (level, mean, deviation, low, high)
    )
    z = np.linspace(-6, 6, 2401)
    cdf = np.array([NormalDist().cdf(point) for point in z])
    cdf_low, cdf_high = np.interp(
        ([low, high] - mean) / np.where(deviation > 0, deviation, 1), z, cdf
    )
    return pa.array(
        np.clip(
            mean
            + deviation * np.interp(cdf_low + level * (cdf_high - cdf_low), cdf, z),
            low,
            high,
        )
    )
