"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd

from callworthy.campaign import CATEGORY_FEATURES, NUMERIC_SLOTS


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0])) + 1)
        / 2
    )


def compute_average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def build_design_matrix(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    numeric_df = train_df[list(NUMERIC_SLOTS)].astype(float)
    scaled_df = (
        df[numeric_df.columns].astype(float) - numeric_df.mean()
    ) / numeric_df.std(ddof=0).replace(0, 1)
    indicators = [
        df[name] == value
        for name in CATEGORY_FEATURES
        for value in sorted(train_df[name].dropna().unique())
    ]
    return np.column_stack([scaled_df, *indicators]).astype(float)


def find_k_nearest(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest finite distances, breaking ties by smallest id."""
    indices = np.lexsort((ids, distances.round(9)))[:k]
    return indices[np.isfinite(distances[indices])]


def knn_vote(
    distances: np.ndarray, labels: np.ndarray, weighting: str = "distance"
) -> float:
    distances = distances.round(9)
    if weighting == "uniform":
        return labels.mean()
    return (
        labels[distances == 0].mean()
        if (distances == 0).any()
        else np.average(labels, weights=1 / distances)
    )


def get_slot_value(record: dict, slot: str) -> float | None:
    column, is_indicator, category = slot.partition("=")
    return float(record[column] == category) if is_indicator else record[column]


def predict_trees(
    nodes: list[dict], record: dict, known_slots: set[str] | None = None
) -> float:
    """Sum the predictions of all trees.

    If ``known_slots`` is given, splits on any other slot use the cover-weighted average of both branches.
    """
    nodes_by_id = {(node["tree_id"], node["node_no"]): node for node in nodes}

    def traverse(node: dict) -> float:
        if node["is_leaf"]:
            return node["leaf_value"]
        left, right = (
            nodes_by_id[node["tree_id"], node[side]]
            for side in ("left_node", "right_node")
        )
        if known_slots is not None and node["slot"] not in known_slots:
            return (
                traverse(left) * left["cover"] + traverse(right) * right["cover"]
            ) / node["cover"]
        value = get_slot_value(record, node["slot"])
        return traverse(
            left
            if (node["missing_left"] if value is None else value < node["split_at"])
            else right
        )

    return sum(traverse(node) for node in nodes if node["node_no"] == 0)
