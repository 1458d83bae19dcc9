"""Tests for the learners, using small models and synthetic contacts with a known signal."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from callworthy.campaign import KEY, PROBABILITY
from callworthy.models.base import OneClassError, TrainingSet
from callworthy.models.boosting import BoostedModel, BoostingLearner
from callworthy.operators.splitting import filter_split
from callworthy.queries import inputs
from callworthy.runtime import checkpoint
from tests import brute_force, builders

BOOSTING_LEARNER = BoostingLearner(n_rounds=4, max_depth=3, learning_rate=0.2)


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    contacts_dir = builders.append_rows(
        tmp_path_factory.mktemp("contacts"),
        contacts=builders.make_random_contacts(2_000),
    )
    return checkpoint(inputs.load_encoded_features(spark, contacts_dir))


@pytest.fixture(scope="module")
def train(rows):
    return TrainingSet.of(filter_split(rows, "train"))


@pytest.fixture(scope="module")
def unseen(rows):
    return rows.where("split != 'train'")


def scores(model, rows):
    return model.score(rows, KEY).toPandas().sort_values(KEY, ignore_index=True)


def test_training_set_rejects_single_class_data(rows):
    with pytest.raises(OneClassError):
        TrainingSet.of(rows.where("y = 0"))


def score_with_mllib(estimator, training_set, holdout_df, features_col, weight_col):
    def add_mllib_columns(rows):
        return rows.withColumns(
            {
                "label": col("y").cast("double"),
                "w": weight_col,
                "features": array_to_vector(features_col),
            }
        )

    scored_df = (
        estimator.setWeightCol("w")
        .fit(add_mllib_columns(training_set.rows))
        .transform(add_mllib_columns(holdout_df))
    )
    return np.ravel(
        scored_df.orderBy(KEY).select(vector_to_array("probability")[1]).collect()
    )


def test_interpreted_and_compiled_trees_match_node_table_predictions(
    spark, train, unseen
):
    trees = BOOSTING_LEARNER.fit(train).trees
    nodes = [node.asDict() for node in trees.to_table(spark).collect()]
    margins = np.array(
        [
            brute_force.predict_trees(nodes, row.asDict())
            for row in unseen.orderBy(KEY).collect()
        ]
    )
    for ensemble in (trees, trees.compiled()):
        np.testing.assert_allclose(
            scores(BoostedModel(ensemble), unseen)[PROBABILITY],
            1 / (1 + np.exp(-margins)),
        )
