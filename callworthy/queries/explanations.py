"""Explainability queries for the champion model, and selection of cases for review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callworthy.campaign import CALL_THRESHOLD, PROBABILITY, REQUEST_TYPES
from callworthy.explain import shapley
from callworthy.explain.surrogate import Background, explain_locally
from callworthy.functions.measures import round_for_ranking
from callworthy.models.stored import Champion
from callworthy.models.trees import TreeEnsemble
from callworthy.operators import thresholds
from callworthy.operators.splitting import filter_split, sample_rows
from callworthy.plans.reports import BY_MODEL
from callworthy.queries import inputs
from callworthy.runtime import checkpoint, repartition_if_small
from callworthy.sources.tables import read_table

SAMPLE_SIZE = 200


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's exact Shapley values for every prospect, in log-odds."""
    return shapley.shapley_values(
        *_load_trees_and_prospects(spark, data_dir), ["prospect_id"]
    ).drop("slot_value")


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's top ten features by Shapley importance across all prospects."""
    return shapley.importance(shapley_values(spark, data_dir))


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's Shapley value range and whether high feature values raise or lower the score."""
    return shapley.summary(*_load_trees_and_prospects(spark, data_dir))


def shapley_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build waterfalls from base value to score for the first prospect and the one nearest the call threshold."""
    champion = Champion.load(spark, data_dir)
    prospects = read_table(spark, data_dir, "prospects")
    first = (
        prospects.orderBy("prospect_id").limit(1).withColumn("chosen_as", lit("first"))
    )
    distance = round_for_ranking(F.abs(col(PROBABILITY) - CALL_THRESHOLD)).alias(
        "distance"
    )
    scored = champion.score_records(prospects, "prospect_id").select(
        *prospects.columns, distance
    )
    borderline = (
        scored.orderBy("distance", "prospect_id")
        .limit(1)
        .withColumn("chosen_as", lit("borderline"))
    )

    examples = checkpoint(first.unionByName(borderline.drop("distance")))
    keys = ["chosen_as", "prospect_id"]
    return shapley.waterfall(
        shapley.shapley_values(champion.model.trees, champion.prepare(examples), keys),
        keys,
    )


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest pairwise feature interactions for each prospect."""
    return shapley.strongest_interactions(
        *_load_trees_and_prospects(spark, data_dir), "prospect_id"
    )


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean interaction strength for each pair of the ten most important features."""
    return shapley.interaction_strength(*_load_trees_and_prospects(spark, data_dir))


def surrogate_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training quartile bins and category frequencies used to sample perturbations."""
    return _fit_background(spark, data_dir).summary()


def surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local surrogate's eight most influential conditions for each prospect near the call threshold."""
    champion = Champion.load(spark, data_dir)
    scored = champion.score_records(
        repartition_if_small(read_table(spark, data_dir, "prospects")), "prospect_id"
    )
    borderline = scored.where(
        F.abs(col(PROBABILITY) - CALL_THRESHOLD) <= thresholds.BORDERLINE_BAND
    )
    score_fn = partial(champion.score_inputs, key="draw_no")
    return explain_locally(
        borderline, "prospect_id", _fit_background(spark, data_dir), score_fn
    )


def sample_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 prospects."""
    prospects = read_table(spark, data_dir, "prospects")
    return sample_rows(prospects, "prospect_id", SAMPLE_SIZE).select(
        "sample_no", "prospect_id", *REQUEST_TYPES
    )


def borderline_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout contacts within 0.05 of each model's tuned threshold, flagging the first five as examples."""
    borderline = thresholds.find_borderline_scores(
        _load_scores_with_thresholds(spark, data_dir), BY_MODEL, "contact_id"
    )
    return borderline.select(
        *BY_MODEL, "contact_id", "probability", "threshold", "is_example"
    )


def borderline_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five holdout contacts closest to each model's tuned threshold."""
    nearest = thresholds.find_nearest_to_threshold(
        _load_scores_with_thresholds(spark, data_dir), BY_MODEL, "contact_id"
    )
    return nearest.select(
        *BY_MODEL, "closeness_rank", "contact_id", "probability", "threshold"
    )


def _load_trees_and_prospects(
    spark: SparkSession, data_dir: str
) -> tuple[TreeEnsemble, DataFrame]:
    champion = Champion.load(spark, data_dir)
    return champion.model.trees, champion.prepare(
        repartition_if_small(read_table(spark, data_dir, "prospects"))
    )


def _fit_background(spark: SparkSession, data_dir: str) -> Background:
    return Background.fit(
        filter_split(inputs.load_encoded_features(spark, data_dir), "train")
    )


def _load_scores_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.with_tuned_threshold(
        inputs.load_holdout_scores(spark, data_dir), BY_MODEL
    )
