"""Cumulative-link ordinal regression on hashed text features (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector maps each text to a latent score, and ordered thresholds divide that scale into grades:

    P(grade > grades[j]) = sigmoid(weights . features - thresholds[j])
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, inline, xxhash64

from wordkin.llm.batches import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    apply_text_udf,
    with_text_columns,
)
from wordkin.llm.features import Features
from wordkin.llm.optimize import minimise
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

FEATURES_PER_PASS = 1024

_MAX_STEPS = 300
_RIDGE = 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _edges(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sql_list(hashes: np.ndarray) -> str:
    """Format hashes as a SQL `IN` list. One string is much faster to pass to Spark than thousands of literals.

    The -1 sentinel keeps the list non-empty and never matches, because hashes are non-negative.
    """
    return f"({', '.join(map(str, [-1, *hashes]))})"


class OrdinalModel(NamedTuple):
    """A fitted model. `weights` align with the ascending `hashes`; `thresholds` separate the ascending `grades`."""

    features: Features
    hashes: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, hashes, values = self.features.entries(texts, only=self.hashes)
        scores = np.bincount(
            rows,
            values * self.weights[np.searchsorted(self.hashes, hashes)],
            len(texts),
        )
        return np.diff(_sigmoid(_edges(self.thresholds) - scores[:, None]), axis=1)

    def transform(
        self, documents: DataFrame, min_grade: float, mean_col: str, tail_col: str
    ) -> DataFrame:
        """Add the expected grade as `mean_col`, P(grade >= `min_grade`) as `tail_col`, and `grade_chances`."""

        def predict(texts: pa.Array) -> pa.Array:
            probs = self.grade_chances(texts)
            tail_probs = np.minimum(probs[:, self.grades >= min_grade].sum(axis=1), 1)
            prob_lists = to_list_array(
                np.arange(len(texts) + 1) * len(self.grades), probs.ravel()
            )
            return to_struct_array(
                **{mean_col: probs @ self.grades, tail_col: tail_probs},
                grade_chances=prob_lists,
            )

        return with_text_columns(
            documents,
            predict,
            f"{mean_col} double, {tail_col} double, grade_chances array<double>",
        )


class Likelihood(NamedTuple):
    """The likelihood of a sparse example-by-feature matrix, given each example's grade index and sample weight.

    The parameter vector holds the feature weights, the first threshold, and the logarithms of the gaps between
    consecutive thresholds. This parameterisation keeps the thresholds ordered.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_features: int
    levels: np.ndarray
    importance: np.ndarray

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [self.n_features, self.n_features + 1]
        )
        return weights, np.cumsum(
            np.concatenate([first_threshold, np.exp(np.clip(log_gaps, -20, 20))])
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.levels)
        )

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood with a small ridge penalty, and its gradient."""
        weights, thresholds = self.unpack(parameters)
        scores = self.scores(weights)
        edges = _edges(thresholds)
        lower = edges[self.levels] - scores
        upper = edges[self.levels + 1] - scores
        # sigmoid(upper) - sigmoid(lower), factored to avoid catastrophic cancellation in the tails.
        gap_factor = -np.expm1(-np.diff(edges))[self.levels]
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_lower = self.importance * (_sigmoid(lower) + (1 - gap_factor) / gap_factor)
        grad_upper = -self.importance * (
            _sigmoid(-upper) + (1 - gap_factor) / gap_factor
        )
        grad_weights = np.bincount(
            self.columns,
            -self.values * (grad_lower + grad_upper)[self.rows],
            self.n_features,
        )
        grad_thresholds = (
            np.bincount(self.levels, grad_upper)[:-1]
            + np.bincount(self.levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        total_loss = self.importance @ losses + _RIDGE * (weights @ weights) / 2
        return total_loss, np.concatenate([grad_weights + _RIDGE * weights, grad_gaps])


class OrdinalFitter:
    """Fits models to a bounded sample of `text`, numeric `grade` and `weight`, as produced by `wordkin.llm.sampling`.

    The feature vectors stay in Spark. Each pass screens all features for those that best explain the current
    residuals, and collects only their columns. An L1 `penalty` then selects among them, and passes continue until no
    inactive feature has a gradient exceeding that penalty. With `non_negative`, a feature can only raise a grade.
    `grades` and `scores` hold each example's grade and latest latent score.
    """

    def __init__(
        self,
        sample: DataFrame,
        features: Features,
        penalty: float,
        non_negative: bool = False,
    ):
        self._features = features
        self._penalty = penalty
        self._non_negative = non_negative
        vector = apply_text_udf(
            sample, features.vectors, "array<struct<feature: long, value: double>>"
        ).alias("vector")
        example_id = xxhash64("text", "grade").alias("example")
        self._vectors = materialize(
            sample.select(example_id, "grade", "weight", vector),
            "vectors",
            wide_rows=True,
        )
        examples = self._vectors.drop("vector").toArrow().sort_by("example")
        self._examples = examples["example"]
        weights = examples["weight"].to_numpy()
        self._importance = weights * len(weights) / (weights.sum() or 1)
        self._hashes = np.zeros(0, np.int64)
        self.grades = examples["grade"].to_numpy().astype(float)
        self.scores = np.zeros(len(weights))

    def _screen(self, residuals: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Return the highest-gain inactive features whose log-likelihood gradient exceeds the L1 penalty."""
        weighted_residuals = pa.table(
            {"example": self._examples, "residual": residuals * self._importance}
        )
        grad = F.sum(col("value") * col("residual"))
        ranked = (
            self._vectors.join(
                broadcast(
                    self._vectors.sparkSession.createDataFrame(weighted_residuals)
                ),
                "example",
            )
            .select("residual", inline("vector"))
            .groupBy("feature")
            .agg(
                grad.alias("pull"),
                (grad * grad / F.sum(col("value") * col("value")))
                .cast("float")
                .alias("gain"),
            )
            .filter(
                (col("pull") if self._non_negative else F.abs("pull")) > self._penalty
            )
            .filter(f"NOT feature IN {_sql_list(active)}")
            .orderBy(desc("gain"), "feature")
        )
        return (
            ranked.limit(max(FEATURES_PER_PASS, len(active)))
            .toArrow()["feature"]
            .to_numpy()
        )

    def _likelihood(self, hashes: np.ndarray, levels: np.ndarray) -> Likelihood:
        entries = expr(f"filter(vector, entry -> entry.feature IN {_sql_list(hashes)})")
        vectors = self._vectors.withColumn("vector", entries).select(
            "example", "vector.feature", "vector.value"
        )
        vectors = vectors.toArrow().sort_by("example")
        (entry_hashes, offsets), (values, _) = flatten_lists(
            vectors["feature"]
        ), flatten_lists(vectors["value"])
        rows = np.repeat(np.arange(len(levels)), np.diff(offsets))
        return Likelihood(
            rows,
            np.searchsorted(hashes, entry_hashes),
            values,
            len(hashes),
            levels,
            self._importance,
        )

    def fit(self) -> OrdinalModel:
        """Fit the model. With no examples it always predicts grade 0; with one distinct grade, always that grade."""
        grades, levels = np.unique(self.grades, return_inverse=True)
        if len(grades) < 2:
            return OrdinalModel(
                self._features,
                self._hashes[:0],
                np.zeros(0),
                np.append(grades, 0)[:1],
                np.zeros(0),
            )
        cumulative_probs = np.cumsum(np.bincount(levels, self._importance))[:-1] / len(
            levels
        )
        initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        self.scores, thresholds, weights = (
            np.zeros(len(levels)),
            initial_thresholds,
            None,
        )
        active, dropped = self._hashes, self._hashes[:0]
        while True:
            edges = _edges(thresholds)
            residuals = _sigmoid(edges[levels] - self.scores) - _sigmoid(
                self.scores - edges[levels + 1]
            )
            candidates = self._screen(residuals, active)
            if weights is not None and not len(candidates):
                break
            hashes = np.union1d(active, candidates)
            likelihood = self._likelihood(hashes, levels)
            initial_params = np.concatenate(
                [np.zeros(len(hashes)), thresholds[:1], np.log(np.diff(thresholds))]
            )
            if weights is not None:
                initial_params[np.searchsorted(hashes, self._hashes)] = weights
            l1 = self._penalty * (np.arange(len(initial_params)) < len(hashes))
            fitted_params = minimise(
                likelihood.loss, initial_params, _MAX_STEPS, l1, self._non_negative
            )
            weights, thresholds = likelihood.unpack(fitted_params)
            self.scores, self._hashes, weights = (
                likelihood.scores(weights),
                hashes[weights != 0],
                weights[weights != 0],
            )
            # A feature that re-enters after being dropped stays in the active set, which prevents cycling.
            active = np.union1d(self._hashes, np.intersect1d(hashes, dropped))
            dropped = np.union1d(dropped, np.setdiff1d(hashes, active))
        return OrdinalModel(self._features, self._hashes, weights, grades, thresholds)
