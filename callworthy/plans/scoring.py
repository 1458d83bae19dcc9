"""Batch inference with stored models: lead scoring, call lists and champion/challenger evaluation."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, lit, when, zeroifnull

from callworthy.campaign import (
    CALL_THRESHOLD,
    FREQUENCY_SOURCES,
    KEY,
    PROBABILITY,
    REQUEST_TYPES,
)
from callworthy.functions.features import encode_label_lenient
from callworthy.functions.measures import passes_gate, round_for_ranking
from callworthy.models.base import Model, RecordScorer
from callworthy.models.stored import Champion
from callworthy.operators.evaluation import ranking_metrics
from callworthy.operators.ordering import get_top_n_per_group
from callworthy.plans.layers import GOLD
from callworthy.runtime import checkpoint, create_local_df
from callworthy.sources.requests import parse_requests
from callworthy.sources.warehouse import Warehouse

SCORED_LEADS_TABLE = "scored_leads"
VALID_REQUESTS_TABLE = "valid_requests"
REJECTED_REQUESTS_TABLE = "rejected_requests"

CHALLENGER_PROBABILITY = "challenger_probability"
CALL_LIST_LENGTH = 50


def predicted_label(threshold: float) -> Column:
    """Return 1 (call) if the probability is at least ``threshold``, 0 if it is lower, and null if it is null."""
    return (col(PROBABILITY) >= threshold).cast("int").alias("predicted_label")


def score_leads(
    warehouse: Warehouse, scorer: RecordScorer, threshold: float = CALL_THRESHOLD
) -> DataFrame:
    """Score every row of the gold table and overwrite the scored leads table."""
    features = warehouse.read(GOLD).drop("split", "y")
    scored = scorer.score_inputs(scorer.lookups.apply(features, FREQUENCY_SOURCES), KEY)
    leads = scored.select(
        KEY,
        PROBABILITY,
        predicted_label(threshold),
        lit(datetime.now(UTC)).alias("scored_at"),
    )
    return warehouse.overwrite(SCORED_LEADS_TABLE, leads, keep_schema=True)


def score_with_challenger(
    records: DataFrame, key: str, champion: Champion, challenger: Model
) -> DataFrame:
    """Add champion and challenger probabilities to raw records in a single scan."""
    return champion.score_inputs(
        challenger.score(champion.prepare(records), key, CHALLENGER_PROBABILITY), key
    )


def build_call_lists(
    prospects: DataFrame,
    scorer: RecordScorer,
    threshold: float = CALL_THRESHOLD,
    top_n: int = CALL_LIST_LENGTH,
) -> DataFrame:
    """Return each branch's ``top_n`` highest-scoring prospects with a probability of at least ``threshold``."""
    scored = scorer.score_records(
        prospects.where(col("branch_id").isNotNull()), "prospect_id"
    )
    scores = scored.select(
        "branch_id", "prospect_id", round_for_ranking(PROBABILITY).alias(PROBABILITY)
    )
    eligible = scores.where(col(PROBABILITY) >= threshold)
    ranked = get_top_n_per_group(
        eligible, ["branch_id"], [desc(PROBABILITY), "prospect_id"], top_n, "call_rank"
    )
    return ranked.select("branch_id", "call_rank", "prospect_id", PROBABILITY)


def evaluate_challenger(
    contacts: DataFrame, champion: Champion, challenger: Model
) -> DataFrame:
    """Evaluate both models on the contacts both can score and flag whether the challenger passes the promotion gate."""
    labelled = contacts.select(
        "contact_id", *REQUEST_TYPES, encode_label_lenient().alias("y")
    ).distinct()
    scored = score_with_challenger(labelled, "contact_id", champion, challenger)
    score_by_role = create_map(
        lit("champion"),
        round_for_ranking(PROBABILITY),
        lit("challenger"),
        round_for_ranking(CHALLENGER_PROBABILITY),
    )
    comparable_scores = when(col(CHALLENGER_PROBABILITY).isNotNull(), score_by_role)
    scores = scored.select(
        "y", explode(comparable_scores).alias("model_role", "probability")
    )
    metrics = ranking_metrics(scores, ["model_role"])

    def get_roc_auc(role: str) -> Column:
        return F.max(when(col("model_role") == role, col("roc_auc"))).over(
            Window.partitionBy()
        )

    model_roles = create_local_df(
        contacts.sparkSession, [("champion",), ("challenger",)], "model_role string"
    )
    return model_roles.join(metrics, "model_role", "left").select(
        "model_role",
        zeroifnull("n_rows").alias("n_rows"),
        "roc_auc",
        "pr_auc",
        passes_gate(get_roc_auc("challenger"), get_roc_auc("champion")).alias("passed"),
    )


def validate_and_store_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Write valid requests as typed records and rejected ones with their errors; return all validation results."""
    parsed = checkpoint(parse_requests(requests.dropDuplicates(["request_id"])))
    warehouse.overwrite_all(
        {
            VALID_REQUESTS_TABLE: parsed.where("is_valid").drop(
                "body", "errors", "is_valid"
            ),
            REJECTED_REQUESTS_TABLE: parsed.where("NOT is_valid").select(
                *requests.columns, "errors"
            ),
        }
    )
    return parsed.select("request_id", "is_valid", "errors")
