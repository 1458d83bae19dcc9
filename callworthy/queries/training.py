"""Queries that train, compare and tune models on the contact history."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode
from pyspark.sql.types import StructType

from callworthy.campaign import KEY, PROBABILITY
from callworthy.models import tuning
from callworthy.models.base import DesignSpec, Learner, TrainingSet
from callworthy.models.boosting import BoostingLearner
from callworthy.models.forest import ForestLearner
from callworthy.models.knn import NeighbourLearner, NeighbourModel
from callworthy.models.linear import LogisticLearner
from callworthy.models.network import NetworkLearner
from callworthy.models.registry import ModelRegistry
from callworthy.models.stacking import BASE_PROBABILITIES, StackLearner
from callworthy.operators.neighbours import APPROXIMATE_REACH
from callworthy.operators.splitting import filter_split
from callworthy.plans import trained, training
from callworthy.plans.nightly import run_nightly
from callworthy.queries import inputs
from callworthy.runtime import create_local_df
from callworthy.sources.tables import read_table, table_path
from callworthy.sources.warehouse import Warehouse

# Number of nightly tasks up to and including the gold table build.
_DATA_TASKS = 3


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced, L2-regularised logistic regression and score the test set."""
    return _fit_and_score_test(spark, data_dir, LogisticLearner())


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest of 300 trees and score the test set."""
    return _fit_and_score_test(spark, data_dir, ForestLearner())


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 300 gradient-boosted trees on the full training set with weighted positives and score the test set."""
    return _fit_and_score_test(spark, data_dir, BoostingLearner(max_rows=None))


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network with two hidden layers and score the test set."""
    return _fit_and_score_test(spark, data_dir, NetworkLearner())


def train_stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack a random forest, boosted trees and a neural network, and return base and ensemble test scores."""
    train, test = _load_train_test(spark, data_dir)
    scored = StackLearner().fit(TrainingSet.of(train)).score(test, KEY)
    return scored.select(KEY, "y", *BASE_PROBABILITIES, PROBABILITY)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row by a distance-weighted vote of its 15 nearest neighbours in the training set."""
    train, test = _load_train_test(spark, data_dir)
    model = NeighbourModel(NeighbourLearner(), DesignSpec.fit(train), train)
    return model.score(test, KEY).select(KEY, "y", PROBABILITY)


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test row's 15 approximate nearest training neighbours, at a fraction of the exact search's cost."""
    train, test = _load_train_test(spark, data_dir)
    model = NeighbourModel(
        NeighbourLearner(reach=APPROXIMATE_REACH), DesignSpec.fit(train), train
    )
    neighbours = model.neighbours(test, KEY, decimals=None)
    return neighbours.select(
        "id", posexplode("neighbours").alias("place", "neighbour")
    ).select(
        col("id").alias(KEY),
        (col("place") + 1).alias("neighbour_rank"),
        col("neighbour.id").alias("neighbour_index"),
        "neighbour.distance",
        col("neighbour.y").alias("neighbour_y"),
    )


def compare_models_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five base models on oversampled data and rank them on the original test set."""
    registry = ModelRegistry(Warehouse.temporary(spark))
    return training.compare_models(
        registry, inputs.features(spark, data_dir), oversample=True
    )


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train six models on the gold table and report whether the best one passes the promotion gate."""
    history = read_table(spark, data_dir, "model_runs")
    return training.train_and_register(
        ModelRegistry(inputs.build_gold_warehouse(spark, data_dir), history=history)
    )


def train_serving_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best trained model as a serving bundle, reload it and score every cleaned contact."""
    warehouse = Warehouse.temporary(spark)
    bundle_dir = warehouse.path(training.SERVING_BUNDLE)
    return training.build_serving_bundle(
        warehouse, table_path(data_dir, "contacts"), bundle_dir
    )


def score_with_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a serving bundle, then use it to preprocess and score all current prospects."""
    warehouse = Warehouse.temporary(spark)
    bundle_dir = warehouse.path(training.SERVING_BUNDLE)
    bundle = training.publish_bundle(
        warehouse, table_path(data_dir, "contacts"), bundle_dir
    )
    return trained.score_call_list(bundle, read_table(spark, data_dir, "prospects"))


def review_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five base models' test scores with per-model thresholds, campaign value and flagged life stages."""
    return trained.review_trained_models(
        ModelRegistry(Warehouse.temporary(spark)), inputs.features(spark, data_dir)
    )


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test score of the best tree model into exact feature contributions, with feature ranks."""
    return trained.explain_trained_model(
        ModelRegistry(Warehouse.temporary(spark)), inputs.features(spark, data_dir)
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline through the gold table build, then resume from there in a second run."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = inputs.prepare_landing_dir(warehouse, data_dir)
    history = read_table(spark, data_dir, "model_runs")
    run_nightly(warehouse, landing_dir, history, stop_after=_DATA_TASKS)
    return run_nightly(warehouse, landing_dir, history)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four logistic regression regularisation strengths by cross-validated ROC-AUC."""
    return _run_hyperparameter_search(
        spark, data_dir, tuning.search_logistic, "c double"
    )


def tune_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 20 combinations of distance metric, neighbour count and vote weighting by cross-validated ROC-AUC."""
    param_schema = "metric string, n_neighbours int, weighting string"
    return _run_hyperparameter_search(
        spark, data_dir, tuning.search_neighbours, param_schema
    ).drop("candidate_no")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 25 random forest configurations by cross-validated ROC-AUC."""
    param_schema = "n_trees int, max_depth int, min_split_rows int, min_leaf_rows int, slots_per_split string"
    return _run_hyperparameter_search(
        spark, data_dir, tuning.search_forest, param_schema
    )


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 30 gradient boosting configurations spanning the search space by cross-validated ROC-AUC."""
    param_schema = "n_rounds int, max_depth int, learning_rate double, row_share double, slot_share double, min_child_weight int"
    return _run_hyperparameter_search(
        spark, data_dir, tuning.search_boosting, param_schema
    )


def tune_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 15 neural network configurations by cross-validated ROC-AUC."""
    param_schema = "hidden_layers array<int>, l2_penalty double, learning_rate double, batch_size int"
    trials = _run_hyperparameter_search(
        spark, data_dir, tuning.search_network, param_schema
    )
    return trials.withColumn(
        "hidden_layers", array_join(col("hidden_layers").cast("array<string>"), "-")
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = inputs.load_encoded_features(spark, data_dir)
    return filter_split(df, "train"), filter_split(df, "test")


def _fit_and_score_test(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    train, test = _load_train_test(spark, data_dir)
    return (
        learner.fit(TrainingSet.of(train, n_folds=1))
        .score(test, KEY)
        .select(KEY, "y", PROBABILITY)
    )


def _run_hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    search: Callable[[TrainingSet], tuning.Search],
    settings: str,
) -> DataFrame:
    train, _ = _load_train_test(spark, data_dir)
    result = training.tune(Warehouse.temporary(spark), TrainingSet.of(train), search)
    param_names = StructType.fromDDL(settings).names
    rows = [
        (
            index + 1,
            *(asdict(learner)[name] for name in param_names),
            score,
            index == result.best_no,
        )
        for index, (learner, score) in enumerate(
            zip(result.candidates, result.scores, strict=True)
        )
    ]
    return create_local_df(
        spark,
        rows,
        f"candidate_no int, {settings}, mean_roc_auc double, is_best boolean",
    )
