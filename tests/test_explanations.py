"""Tests for Shapley values against brute-force subset enumeration, and for local surrogates against known models."""

import random
from itertools import combinations, count
from math import factorial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from callworthy.campaign import CALL_THRESHOLD, PROBABILITY
from callworthy.explain.surrogate import Background, explain_locally
from callworthy.queries import explanations, preparation, production
from callworthy.runtime import create_local_df
from tests import brute_force, builders

SPLIT_THRESHOLDS = {
    "age": (30, 45, 60),
    "balance": (0.0, 300.0),
    "day": (9, 20),
    "housing=yes": (0.5,),
    "job_freq": (0.1,),
}
SPLIT_FEATURES = sorted(SPLIT_THRESHOLDS)


def make_random_trees(depths):
    """Generate random trees whose paths repeat features, often with unsatisfiable split conditions."""
    rng, nodes = random.Random(4), []

    def build_subtree(tree_id, node_ids, depth):
        node = {
            "tree_id": tree_id,
            "node_no": next(node_ids),
            "is_leaf": True,
            "slot": "",
            "split_at": 0.0,
        }
        node |= {"missing_left": False, "left_node": -1, "right_node": -1}
        node |= {"leaf_value": rng.gauss(-0.2, 0.5), "cover": rng.randint(1, 90)}
        if depth:
            left = build_subtree(tree_id, node_ids, depth - 1)
            right = build_subtree(tree_id, node_ids, rng.randrange(depth))
            feature = rng.choice(SPLIT_FEATURES)
            node |= {
                "is_leaf": False,
                "slot": feature,
                "split_at": rng.choice(SPLIT_THRESHOLDS[feature]),
                "leaf_value": 0.0,
            }
            node |= {
                "missing_left": rng.random() < 0.5,
                "left_node": left["node_no"],
                "right_node": right["node_no"],
            }
            node["cover"] = left["cover"] + right["cover"]
        nodes.append(node)
        return node

    for tree_id, depth in enumerate(depths):
        build_subtree(10 * tree_id, count(0, 3), depth)
    return nodes


NODES = make_random_trees([0, 1, 3, 4, 7])


class BruteForceShapley:
    """Compute exact Shapley and interaction values for one prospect by enumerating all feature coalitions."""

    def __init__(self, record):
        coalitions = [
            frozenset(subset)
            for size in range(len(SPLIT_FEATURES) + 1)
            for subset in combinations(SPLIT_FEATURES, size)
        ]
        self.record = record
        self.worth = {
            coalition: brute_force.predict_trees(NODES, record, coalition)
            for coalition in coalitions
        }

    def shapley(self, a):
        m, v = len(SPLIT_FEATURES), self.worth
        return sum(
            factorial(len(s))
            * factorial(m - len(s) - 1)
            / factorial(m)
            * (v[s | {a}] - v[s])
            for s in v
            if a not in s
        )

    def interaction(self, a, b):
        if a == b:
            return self.shapley(a) - sum(
                self.interaction(a, other) for other in SPLIT_FEATURES if other != a
            )
        m, v = len(SPLIT_FEATURES), self.worth
        return sum(
            factorial(len(s))
            * factorial(m - len(s) - 2)
            * (v[s | {a, b}] - v[s | {a}] - v[s | {b}] + v[s])
            for s in v
            if not s & {a, b}
        ) / (2 * factorial(m - 1))


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    tables = builders.stored_models(data_dir) | {
        "champion_trees": NODES,
        "prospects": builders.make_random_prospects(150),
    }
    return builders.append_rows(tmp_path_factory.mktemp("explained"), **tables)


@pytest.fixture(scope="module")
def games(spark, folder):
    return {
        row.prospect_id: BruteForceShapley(row.asDict())
        for row in preparation.prepare_prospects(spark, folder).collect()
    }


def test_shapley_values_match_brute_force(spark, folder, games):
    actual = explanations.shapley_values(spark, folder).collect()
    expected = {
        (key, feature): game.shapley(feature)
        for key, game in games.items()
        for feature in SPLIT_FEATURES
    }
    assert {
        (row.prospect_id, row.slot): row.shapley_value for row in actual
    } == pytest.approx(expected, abs=1e-12)
    assert [row.base_value for row in actual] == pytest.approx(
        [games[0].worth[frozenset()]] * len(expected)
    )


def test_importance_ranks_features_by_mean_absolute_shapley_value(spark, folder, games):
    means = {
        feature: np.mean([abs(game.shapley(feature)) for game in games.values()])
        for feature in SPLIT_FEATURES
    }
    ranked = enumerate(sorted(means, key=means.get, reverse=True), start=1)
    actual = explanations.shapley_importance(spark, folder).collect()
    assert [tuple(row) for row in actual] == [
        (feature, pytest.approx(means[feature]), rank) for rank, feature in ranked
    ]


def test_summary_reports_magnitude_and_direction_per_feature(spark, folder, games):
    actual = explanations.shapley_summary(spark, folder).collect()
    assert sorted(row.slot for row in actual) == SPLIT_FEATURES
    for feature, *stats in actual:
        pairs = np.array(
            [
                (brute_force.get_slot_value(g.record, feature), g.shapley(feature))
                for g in games.values()
            ],
            float,
        )
        correlation = np.corrcoef(pairs[~np.isnan(pairs[:, 0])].T)[0, 1]
        assert stats == pytest.approx(
            [
                np.abs(pairs[:, 1]).mean(),
                pairs[:, 1].min(),
                pairs[:, 1].max(),
                correlation,
            ]
        )


def test_returns_top_three_interactions_per_prospect(spark, folder, games):
    expected = []
    for key, game in sorted(games.items()):
        values = {
            pair: game.interaction(*pair) for pair in combinations(SPLIT_FEATURES, 2)
        }
        strongest = sorted(
            values.items(), key=lambda entry: (-round(abs(entry[1]), 9), entry[0])
        )[:3]
        expected += [
            (key, rank, *pair, pytest.approx(value, abs=1e-12))
            for rank, (pair, value) in enumerate(strongest, 1)
        ]
    assert (
        sorted(map(tuple, explanations.shapley_interactions(spark, folder).collect()))
        == expected
    )


def test_interaction_strength_has_main_effects_on_diagonal(spark, folder, games):
    actual = {
        row[:2]: row.mean_abs_interaction
        for row in explanations.interaction_strength(spark, folder).collect()
    }
    expected = {
        (a, b): np.mean([abs(g.interaction(a, b)) for g in games.values()])
        for a in SPLIT_FEATURES
        for b in SPLIT_FEATURES
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_waterfalls_end_at_margins_of_selected_prospects(spark, folder, games):
    margins = {
        key: game.worth[frozenset(SPLIT_FEATURES)] for key, game in games.items()
    }
    borderline_id = min(
        margins,
        key=lambda key: (
            round(abs(1 / (1 + np.exp(-margins[key])) - CALL_THRESHOLD), 9),
            key,
        ),
    )
    steps = sorted(explanations.shapley_waterfall(spark, folder).collect())
    for chosen_as, key in (("first", 0), ("borderline", borderline_id)):
        prospect_steps = [
            step
            for step in steps
            if (step.chosen_as, step.prospect_id) == (chosen_as, key)
        ]
        magnitudes = {
            feature: abs(games[key].shapley(feature)) for feature in SPLIT_FEATURES
        }
        assert [step.slot for step in prospect_steps] == sorted(
            magnitudes, key=magnitudes.get, reverse=True
        )
        assert prospect_steps[-1].running_margin == pytest.approx(margins[key])


def test_champion_shapley_values_reconstruct_scores(spark, data_dir):
    totals_df = (
        explanations.shapley_values(spark, data_dir)
        .groupBy("prospect_id", "base_value")
        .sum("shapley_value")
    )
    reconstructed = {
        key: 1 / (1 + np.exp(-base - total)) for key, base, total in totals_df.collect()
    }
    scores_df = production.score_prospects(spark, data_dir).select(
        "prospect_id", PROBABILITY
    )
    assert reconstructed == pytest.approx(dict(scores_df.collect()), abs=1e-12)


@pytest.fixture(scope="module")
def background(spark):
    train_df = spark.range(1_001).selectExpr(
        "double(id) AS income",
        "double(id * 7 % 13) AS noise",
        "1D AS flat",
        "IF(id % 4 = 0, 'cat', 'dog') AS pet",
    )
    return Background.fit(train_df, ["income", "noise", "flat"], ["pet"])


def known_model(rows):
    return rows.withColumn(
        PROBABILITY, expr("0.3D + IF(income > 750, 0.4D, 0) - IF(pet = 'cat', 0.2D, 0)")
    )


def test_perturbations_follow_background_distribution(background):
    samples = background.draw(2_000).toPandas()
    assert sorted(samples.draw_no) == list(range(1, 2_001))
    assert (
        samples.income.between(0, 1_000).all()
        and samples.income.nunique() == 2_000
        and (samples.flat == 1).all()
    )
    is_cat = samples.pet == "cat"
    is_high_income = samples.income > 750
    assert (is_cat.mean(), is_high_income.mean()) == pytest.approx(
        (0.25, 0.25), abs=0.002
    )
    assert (is_cat & is_high_income).mean() == pytest.approx(1 / 16, abs=0.015)


def test_surrogates_recover_known_model_and_match_closed_form_ridge(spark, background):
    rows = [(1, 900.0, 1.0, 1.0, "cat"), (2, None, 1.0, 1.0, "newt")]
    scored_df = known_model(
        create_local_df(
            spark,
            rows,
            "key long, income double, noise double, flat double, pet string",
        )
    )
    actual = sorted(
        explain_locally(
            scored_df, "key", background, known_model, n_conditions=2
        ).collect()
    )

    assert [row.condition for row in actual[:2]] == ["income > 750", "pet=cat"]
    assert [row.weight for row in actual[:2]] == pytest.approx([0.4, -0.2], abs=0.002)
    assert all(np.isfinite(row.weight) for row in actual[2:]) and len(actual) == 4

    samples = known_model(background.draw(5_000)).toPandas()
    matches = np.column_stack(
        [
            samples.income > 750,
            samples.pet == "cat",
            samples.noise <= background.cuts["noise"][0],
        ]
    )
    matches = np.vstack([np.ones(3), matches])
    scores = np.append(0.5, samples[PROBABILITY])
    proximity = np.sqrt(np.exp(-(3 - matches.sum(axis=1)) / (0.75 * np.sqrt(4)) ** 2))
    design = np.column_stack([matches[:, :2], np.ones(len(matches))])
    coefficients = np.linalg.solve(
        design.T * proximity @ design + np.diag([1, 1, 0]),
        design.T * proximity @ scores,
    )
    total_sum_squares = (
        proximity @ (scores - np.average(scores, weights=proximity)) ** 2
    )
    r2 = 1 - proximity @ (scores - design @ coefficients) ** 2 / total_sum_squares
    assert [
        actual[0].weight,
        actual[1].weight,
        actual[0].intercept,
        actual[0].local_r2,
    ] == pytest.approx([*coefficients, r2])


def test_returns_eight_conditions_per_borderline_prospect(spark, data_dir):
    scores = production.score_prospects(spark, data_dir).collect()
    borderline_ids = [
        row.prospect_id
        for row in scores
        if abs(row[PROBABILITY] - CALL_THRESHOLD) <= 0.05
    ]
    actual = explanations.surrogate_explanations(spark, data_dir).toPandas()
    assert borderline_ids
    assert actual.groupby("prospect_id").feature.nunique().to_dict() == dict.fromkeys(
        borderline_ids, 8
    )
