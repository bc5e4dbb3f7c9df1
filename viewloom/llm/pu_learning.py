"""Positive-unlabelled (PU) learning of a linear classifier.

With the class prior p and logistic loss, the non-negative risk of Kiryo, Niu, du Plessis and
Sugiyama (2017) is

    p * E_positive[loss(+f)] + max(0, E_unlabelled[loss(-f)] - p * E_positive[loss(-f)]).

This is the maximum of two convex functions, the positive-only risk and the unbiased risk, so
Newton steps on a convex combination of the two minimise it in a few passes. Each pass scans all
rows, and only fixed-size aggregates leave the executors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

from viewloom.llm.frames import materialise_with_count
from viewloom.llm.tasks import map_batches

MAX_ITERATIONS = 25
TOLERANCE = 2e-4
SCORE_BINS = 256
PRIOR_CONFIDENCE = 0.9
ROWS_PER_TASK = 100_000

_STEP_SIZES = np.array([4, 2, 1, 0.5, 0.25, 0.1, 0.02])


@dataclass(frozen=True)
class LinearModel:
    """Model weights (the intercept, then one per feature) and the estimated class prior."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for the ``features`` array column."""
        intercept, *coefficients = self.weights
        terms = zip_with(features, lit(coefficients), lambda value, coef: value * coef)
        return 1 / (1 + exp(-aggregate(terms, lit(intercept), lambda acc, x: acc + x)))


def fit(positives: DataFrame, unlabelled: DataFrame, width: int) -> LinearModel:
    """Fit a model on two DataFrames whose ``features`` hold ``width`` roughly unit-scale values.

    If either input is empty, the returned model predicts 0.5 for every row.
    """
    train_df = positives.selectExpr("true AS is_positive", "features")
    train_df, num_rows = materialise_with_count(
        train_df.union(unlabelled.selectExpr("false", "features"))
    )
    train_df = train_df.coalesce(max(2, math.ceil(num_rows / ROWS_PER_TASK)))
    weights = np.zeros(width + 1)
    group_counts, moments = (
        _group_counts_and_means(train_df, lambda x: x.T @ x)
        if num_rows
        else (np.zeros(2), None)
    )
    if not group_counts.all():
        return LinearModel(tuple(weights.tolist()), 0.5)

    ridge = np.diag([1e-3, *[1.0] * width]) * 0.01 / math.sqrt(group_counts[0])
    positive_moments, unlabelled_moments = moments.reshape(2, width + 1, width + 1)
    density_ratio = np.linalg.solve(
        unlabelled_moments + 10 * ridge, positive_moments[0]
    )
    prior = estimate_prior(
        *_group_counts_and_means(train_df, partial(_histogram, weights=density_ratio))
    )

    for _ in range(MAX_ITERATIONS):
        _, loss_stats = _group_counts_and_means(
            train_df, partial(_loss_derivatives, weights=weights)
        )
        risk, step = _newton_step(
            loss_stats, positive_moments[0], weights, prior, ridge
        )
        trials = weights + _STEP_SIZES[:, None] * step
        _, losses = _group_counts_and_means(train_df, partial(_losses, trials=trials))
        risks = (
            np.maximum(prior * losses[0], losses[1])
            - prior * trials @ positive_moments[0]
        )
        risks += np.einsum("ij,jk,ik->i", trials, ridge, trials) / 2
        if risks.min() < risk:
            weights = trials[risks.argmin()]
        if risk - risks.min() < TOLERANCE:
            break
    return LinearModel(tuple(weights.tolist()), prior)


def estimate_prior(group_counts: np.ndarray, histograms: np.ndarray) -> float:
    """Estimate the class prior from score histograms by best-bin estimation (Garg et al., 2021).

    Above a score that no negative reaches, the unlabelled fraction equals the prior times the
    positive fraction. The threshold with the lowest upper confidence bound on that ratio is used.
    Each of two folds selects it for the other, because a minimum of noisy ratios is biased low.
    """
    tail_mass = np.cumsum(histograms.reshape(2, 2, SCORE_BINS)[:, :, ::-1], axis=2)
    positive, unlabelled = (tail_mass + 1e-9) / (tail_mass[:, :, -1:] + 1e-9)
    error_bound = np.sqrt(math.log(4 / (1 - PRIOR_CONFIDENCE)) / group_counts).sum()
    best_bins = [1, 0], np.argmin((unlabelled + error_bound) / positive, axis=1)
    return float(
        np.clip(unlabelled[best_bins].sum() / positive[best_bins].sum(), 0.001, 0.999)
    )


def _newton_step(
    loss_stats: np.ndarray,
    positive_mean: np.ndarray,
    weights: np.ndarray,
    prior: float,
    ridge: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the risk at ``weights`` and the step that minimises the larger of its two branches."""
    dim = len(weights)
    branches = loss_stats * [[prior], [1]]
    risks = (
        branches[:, 0] - prior * positive_mean @ weights + weights @ ridge @ weights / 2
    )
    gradients = branches[:, 1 : dim + 1] - prior * positive_mean + ridge @ weights
    hessians = branches[:, dim + 1 :].reshape(2, dim, dim) + ridge
    low, high = 0.0, 1.0
    for _ in range(30):
        mid = (low + high) / 2
        branch_weights = np.array([1 - mid, mid])
        step = -np.linalg.solve(
            np.tensordot(branch_weights, hessians, 1), branch_weights @ gradients
        )
        clipped, unbiased = risks + gradients @ step + hessians @ step @ step / 2
        low, high = (mid, high) if unbiased > clipped else (low, mid)
    return risks.max(), step


def _group_counts_and_means(
    df: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and per-row means of ``sum_fn`` for the positive and unlabelled groups."""

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        x = np.hstack([np.ones((len(batch), 1)), features])
        is_positive = np.asarray(batch["is_positive"])
        sums = [
            np.append(len(group), sum_fn(group))
            for group in (x[is_positive], x[~is_positive])
        ]
        yield pa.record_batch({"sums": [np.concatenate(sums).astype(float)]})

    partial_sums = map_batches(df, aggregate_batch, "sums array<double>")
    (vector,) = partial_sums.agg(Summarizer.sum(array_to_vector("sums"))).first()
    sums = vector.toArray().reshape(2, -1)
    return sums[:, 0].round(), sums[:, 1:] / np.maximum(sums[:, :1], 1)


def _histogram(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return score histograms for two folds, split by a low-order digit of each row's sum."""
    scores = np.arctan(x @ weights)
    fold = np.floor(x.sum(axis=1) * 1e9) % 2
    return np.histogram2d(
        fold, scores, (2, SCORE_BINS), [(0, 2), (-math.pi / 2, math.pi / 2)]
    )[0]


def _losses(x: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x @ trials.T).sum(axis=0)


def _loss_derivatives(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the negative-label logistic loss, its gradient and its Hessian as one flat array."""
    loss = np.logaddexp(0, x @ weights)
    prob = -np.expm1(-loss)
    return np.hstack([loss.sum(), prob @ x, ((x.T * prob * (1 - prob)) @ x).ravel()])
