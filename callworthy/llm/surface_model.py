"""Logistic regression on surface text features: character class frequencies, lengths and repetition."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, FloatType, LongType, StructType

from callworthy.functions.hashing import uniform
from callworthy.functions.matrices import from_matrix, run_starts, to_matrix, to_vector
from callworthy.llm.batches import Ragged, text_slices, window_hashes, word_hashes

# Character classes whose frequencies are used as features. All other ASCII characters form an extra symbol class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            _N_CHAR_CLASSES - 1,
        )
        for byte in range(128)
    ]
    + [0] * 128
)

_HASH_BITS = 44
_MAX_NEWTON_STEPS = 50


def with_surface_features(docs: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with ``n_words`` and a ``features`` array."""

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = word_hashes(batch["text"])
            features = from_matrix(
                _extract_features(Ragged.from_binary(batch["text"]), words)
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.lengths)
            )
            yield with_counts.append_column("features", features)

    schema = StructType(list(docs.drop("text").schema))
    return docs.mapInArrow(
        featurise_batches,
        schema.add("n_words", LongType()).add("features", ArrayType(FloatType())),
    )


@dataclass(frozen=True)
class SurfaceModel:
    """Predicts the log-odds of high-quality text as ``intercept + weights . features``.

    ``prior_log_odds`` is the class prior of the training sample.
    """

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    prior_log_odds: float = 0.0

    @classmethod
    def fit(cls, labelled: DataFrame, max_rows: int, l2_penalty: float = 0.01) -> Self:
        """Fit by Newton's method on at most ``max_rows`` rows of ``doc_id``, ``features`` and ``label``."""
        sample_key = uniform("surface model", "doc_id")
        downsampled = labelled.where(sample_key < max_rows / max(labelled.count(), 1))
        sample = (
            downsampled.orderBy(sample_key)
            .limit(max_rows)
            .select("features", "label")
            .toArrow()
        )
        if not len(sample):
            return cls()
        labels = to_vector(sample["label"])
        prior_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if np.ptp(labels) == 0:
            return cls((), prior_log_odds, prior_log_odds)

        features = to_matrix(sample["features"]).astype(np.float64)
        feature_means = features.mean(axis=0)
        design = np.column_stack([features - feature_means, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probabilities = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = design.T * (
                probabilities * (1 - probabilities)
            ) @ design + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - l2_penalty * weights
            )
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(
            tuple(weights[:-1].tolist()),
            float(weights[-1] - weights[:-1] @ feature_means),
            prior_log_odds,
        )

    @property
    def log_odds(self) -> Column:
        return sum(
            (col("features")[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )

    @property
    def evidence(self) -> Column:
        """The log-likelihood ratio of high to low quality, which can be added to any prior log-odds."""
        return self.log_odds - self.prior_log_odds


def _extract_features(text: Ragged, words: Ragged) -> np.ndarray:
    """Return a feature matrix with one row per text and values between 0 and about 1."""
    n_bytes = np.maximum(text.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    char_class_counts = np.bincount(
        text.owners * _N_CHAR_CLASSES + _BYTE_TO_CHAR_CLASS.take(text.values),
        minlength=text.n_rows * _N_CHAR_CLASSES,
    )
    row_ids = words.owners
    adjacent_repeat_rows = row_ids[1:][
        (words.values[1:] == words.values[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    columns = [
        np.sqrt(char_class_counts.reshape(-1, _N_CHAR_CLASSES) / n_bytes[:, None]),
        np.log(n_words) / 10,
        np.log(n_bytes / n_words) / 3,
        np.bincount(adjacent_repeat_rows, minlength=text.n_rows) / n_words,
        _count_duplicates(words) / n_words,
        _count_duplicates(window_hashes(words, 3)) / n_words,
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_duplicates(hashes: Ragged) -> np.ndarray:
    """Count the duplicate hashes in each row, excluding first occurrences."""
    keys = np.sort(
        hashes.owners << _HASH_BITS
        | (hashes.values >> (64 - _HASH_BITS)).view(np.int64)
    )
    return hashes.lengths - np.bincount(
        keys[run_starts(keys)] >> _HASH_BITS, minlength=hashes.n_rows
    )
