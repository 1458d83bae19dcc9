"""Streams over the scoring request log: responses, daily health metrics and the latest score per prospect."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from callworthy.campaign import DEFAULT_THRESHOLD, PROBABILITY
from callworthy.models.base import RecordScorer
from callworthy.runtime import checkpoint, create_local_df
from callworthy.sources.requests import parse_requests
from callworthy.sources.warehouse import Warehouse
from callworthy.streaming.sinks import UpsertTable, start_aggregate_stream, start_stream

RESPONSES_TABLE = "responses"
QUARANTINED_REQUESTS_TABLE = "quarantined_requests"
REQUEST_HEALTH_TABLE = "request_health"
LATEST_SCORES_TABLE = "latest_scores"

_RESPONSE_SCHEMA = f"request_id bigint, {PROBABILITY} double, decision_threshold_used double, predicted_label string"
_LATEST_SCORE_SCHEMA = f"prospect_id bigint, request_id bigint, {PROBABILITY} double, predicted_label string, requested_at timestamp_ntz"


def score_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    scorer: RecordScorer,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one response per valid request, and quarantine the invalid ones with their errors."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_requests(batch_df))
        rejected_df = parsed_df.where("NOT is_valid").select(
            *batch_df.columns, "errors"
        )
        warehouse.append(QUARANTINED_REQUESTS_TABLE, batch_id, rejected_df)
        scored_df = scorer.score_records(parsed_df.where("is_valid"), "request_id")
        threshold_col = lit(threshold).alias("decision_threshold_used")
        warehouse.append(
            RESPONSES_TABLE,
            batch_id,
            scored_df.select(
                "request_id", PROBABILITY, threshold_col, _predicted_label(threshold)
            ),
        )

    return start_stream(
        warehouse,
        RESPONSES_TABLE,
        _deduplicate_requests(requests),
        process_batch,
        trigger_interval,
    )


def read_responses(warehouse: Warehouse) -> DataFrame:
    """Return all responses written so far, or an empty DataFrame if there are none."""
    return warehouse.read_log(RESPONSES_TABLE) or create_local_df(
        warehouse.spark, [], _RESPONSE_SCHEMA
    )


def track_request_health(
    warehouse: Warehouse,
    requests: DataFrame,
    scorer: RecordScorer,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track daily counts of requests, rejections and positive predictions, along with the mean score.

    Scoring runs inside the streaming query, which every model supports except the nearest-neighbour model.
    """
    scored_df = scorer.score_records(
        parse_requests(_deduplicate_requests(requests)), "request_id"
    )
    outcomes_df = scored_df.select(
        to_date(_requested_at()).alias("request_date"),
        "is_valid",
        when(col("is_valid"), col(PROBABILITY)).alias(PROBABILITY),
    )
    daily_df = outcomes_df.groupBy("request_date").agg(
        count("*").alias("n_requests"),
        count_if(~col("is_valid")).alias("n_rejected"),
        count_if(col(PROBABILITY) >= threshold).alias("n_yes"),
        avg(PROBABILITY).alias("mean_probability"),
    )
    return start_aggregate_stream(
        warehouse, REQUEST_HEALTH_TABLE, daily_df, trigger_interval
    )


def upsert_latest_scores(
    warehouse: Warehouse,
    requests: DataFrame,
    scorer: RecordScorer,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the score from each prospect's latest valid request.

    Duplicate requests produce the same row, so no deduplication state is needed.
    """
    table = get_latest_scores_table(warehouse)
    table.create(create_local_df(warehouse.spark, [], _LATEST_SCORE_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = parse_requests(batch_df.where(col("prospect_id").isNotNull())).where(
            "is_valid"
        )
        scored_df = scorer.score_records(valid_df, "request_id").withColumn(
            "requested_at", _requested_at()
        )
        columns = (
            "prospect_id",
            "request_id",
            PROBABILITY,
            _predicted_label(threshold),
            "requested_at",
        )
        table.upsert(scored_df.select(*columns), batch_id)

    return start_stream(
        warehouse, LATEST_SCORES_TABLE, requests, process_batch, trigger_interval
    )


def get_latest_scores_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(
        warehouse, LATEST_SCORES_TABLE, "prospect_id", ["requested_at", "request_id"]
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` without a watermark. The state holds one id per request and never expires.

    Spark shuffles a stream before dropping duplicates, so each Arrow batch is deduplicated first to reduce shuffle
    volume during retry storms. Only the ids leave the JVM for this step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return requests.where(
        is_first_in_batch.asNondeterministic()("request_id")
    ).dropDuplicates(["request_id"])


def _requested_at() -> Column:
    return coalesce("sent_at", "received_at")


def _predicted_label(threshold: float) -> Column:
    return (
        when(col(PROBABILITY) >= threshold, "yes")
        .otherwise("no")
        .alias("predicted_label")
    )
