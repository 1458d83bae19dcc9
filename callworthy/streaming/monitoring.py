"""Campaign monitoring streams: weekly drift of the call list and daily net value per model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    posexplode,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from callworthy.campaign import CALL_THRESHOLD, COST_PER_CALL, REVENUE_PER_CONVERSION
from callworthy.functions.literals import collection_literal
from callworthy.functions.measures import confusion_counts
from callworthy.operators.drift import (
    Buckets,
    contact_baseline,
    flag_drift,
    monitored_features,
    stability_index,
)
from callworthy.operators.evaluation import filter_valid_scores
from callworthy.operators.lookups import Lookups
from callworthy.runtime import checkpoint
from callworthy.sources import files
from callworthy.sources.warehouse import Warehouse
from callworthy.streaming.sinks import start_aggregate_stream

WEEKLY_DRIFT_TABLE = "weekly_drift"
DAILY_NET_VALUE_TABLE = "daily_net_value"


def track_weekly_drift(
    warehouse: Warehouse,
    prospects: DataFrame,
    contacts: DataFrame,
    lookups: Lookups,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track weekly feature drift (PSI) of prospects against past contacts, and flag weeks with a major shift."""
    buckets, baseline_counts = _load_or_fit_baseline(warehouse, contacts, lookups)
    week_start = trunc(to_date("listed_at"), "week")
    listed_df = prospects.where(col("listed_at").isNotNull()).withColumn(
        "week_start", week_start
    )
    bucketed_df = buckets.assign(
        monitored_features(listed_df, lookups, keep=["week_start"]), keep=["week_start"]
    )
    keys = ["week_start", "column_name"]
    baseline_by_column = collection_literal(
        baseline_counts, "map<string, array<bigint>>"
    )

    def compute_drift(counts_df: DataFrame) -> DataFrame:
        counts_by_bucket = map_from_entries(
            collect_list(struct("bucket_no", "count"))
        ).alias("by_bucket")
        baseline_buckets = posexplode(baseline_by_column[col("column_name")]).alias(
            "bucket_no", "n_baseline"
        )
        comparison_df = (
            counts_df.groupBy(*keys).agg(counts_by_bucket).select("*", baseline_buckets)
        )
        psi_df = stability_index(
            comparison_df.withColumn(
                "n_current", expr("zeroifnull(by_bucket[bucket_no])")
            ),
            keys,
        )
        flagged_df = flag_drift(psi_df.where(col("psi").isNotNull()), ["week_start"])
        return flagged_df.select(*keys, "n_current", "psi", "status", "drift_detected")

    return start_aggregate_stream(
        warehouse,
        WEEKLY_DRIFT_TABLE,
        bucketed_df.groupBy(*keys, "bucket_no").count(),
        trigger_interval,
        compute_drift,
    )


def track_daily_net_value(
    warehouse: Warehouse,
    scores: DataFrame,
    threshold: float = CALL_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track each model's daily confusion counts and the net value of calling its predicted positives."""
    counts = confusion_counts(col("probability") >= threshold, col("y"), 1 - col("y"))
    daily_df = (
        filter_valid_scores(scores)
        .groupBy("model_name", to_date("scored_at").alias("score_date"))
        .agg(*counts)
    )
    conversions = col("true_positives")
    calls = col("true_positives") + col("false_positives")
    net_value_df = daily_df.withColumn(
        "net_value", conversions * REVENUE_PER_CONVERSION - calls * COST_PER_CALL
    )
    return start_aggregate_stream(
        warehouse, DAILY_NET_VALUE_TABLE, net_value_df, trigger_interval
    )


def _load_or_fit_baseline(
    warehouse: Warehouse, contacts: DataFrame, lookups: Lookups
) -> tuple[Buckets, dict[str, list[int]]]:
    """Return the buckets and per-column baseline counts, fitted on the first run and reloaded on restarts.

    The streaming state is keyed by bucket number, so refitting the buckets would invalidate its counts.
    """
    spark = warehouse.spark
    path = warehouse.path(f"{WEEKLY_DRIFT_TABLE}_baseline.json")
    if not files.exists(spark, path):
        baseline_df = checkpoint(contact_baseline(contacts, lookups))
        buckets = Buckets.fit(baseline_df)
        counts: dict[str, list[int]] = {}
        for bucket in sorted(
            buckets.count(baseline_df, baseline_df.limit(0)).collect()
        ):
            counts.setdefault(bucket.column_name, []).append(bucket.n_baseline)
        files.write_json(
            spark, path, {"quantiles": buckets.quantiles, "counts": counts}
        )
    saved_baseline = files.read_json(spark, path)
    return Buckets(saved_baseline["quantiles"]), saved_baseline["counts"]
