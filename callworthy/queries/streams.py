"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from callworthy.campaign import CONTACT_TYPES
from callworthy.models.stored import Champion, stored_lookups
from callworthy.queries.inputs import prepare_landing_dir
from callworthy.sources.landing import stream_lines
from callworthy.sources.tables import (
    limit_listing_parallelism,
    lower_file_open_cost,
    read_table,
    read_table_stream,
)
from callworthy.sources.warehouse import Warehouse
from callworthy.streaming import contacts, monitoring, requests


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response per valid scoring request, even if it is duplicated or arrives late."""
    warehouse = Warehouse.temporary(spark)
    champion = Champion.load(spark, data_dir)
    stream_df = read_table_stream(spark, data_dir, "score_requests")
    requests.score_requests(warehouse, stream_df, champion).awaitTermination()
    return requests.read_responses(warehouse)


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejections and positive predictions per day."""
    warehouse = Warehouse.temporary(spark)
    champion = Champion.load(spark, data_dir)
    stream_df = read_table_stream(spark, data_dir, "score_requests")
    requests.track_request_health(warehouse, stream_df, champion).awaitTermination()
    return warehouse.read(requests.REQUEST_HEALTH_TABLE)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's score from its latest valid request."""
    warehouse = Warehouse.temporary(spark)
    champion = Champion.load(spark, data_dir)
    stream_df = read_table_stream(spark, data_dir, "score_requests")
    requests.upsert_latest_scores(warehouse, stream_df, champion).awaitTermination()
    return requests.get_latest_scores_table(warehouse).read().drop("requested_at")


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landing files into the raw contacts and return the result."""
    warehouse = Warehouse.temporary(spark)
    lines = stream_lines(spark, prepare_landing_dir(warehouse, data_dir))
    with limit_listing_parallelism(spark), lower_file_open_cost(spark):
        contacts.upsert_contacts(
            warehouse, lines, read_table(spark, data_dir, "contacts")
        ).awaitTermination()
    return (
        contacts.get_current_contacts_table(warehouse)
        .read()
        .select(*CONTACT_TYPES, "file_id")
    )


def stream_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly prospect drift against historical contacts and flag weeks with a major shift."""
    warehouse = Warehouse.temporary(spark)
    lookups = stored_lookups(spark, data_dir)
    stream_df = read_table_stream(spark, data_dir, "prospects")
    history = read_table(spark, data_dir, "contacts")
    monitoring.track_weekly_drift(
        warehouse, stream_df, history, lookups
    ).awaitTermination()
    return warehouse.read(monitoring.WEEKLY_DRIFT_TABLE)


def stream_daily_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix counts and campaign net value at the call threshold."""
    warehouse = Warehouse.temporary(spark)
    monitoring.track_daily_net_value(
        warehouse, read_table_stream(spark, data_dir, "holdout_scores")
    ).awaitTermination()
    return warehouse.read(monitoring.DAILY_NET_VALUE_TABLE)
