"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives. If a fraction `prior` of the corpus is positive, the risk on
negatives can be estimated without any negative labels:

    risk = prior * loss(trusted, as positive)
           + max(0, loss(corpus, as negative) - prior * loss(trusted, as negative))

The `max` keeps the estimate from going negative, which is where such models overfit (Kiryo et
al., "Positive-unlabeled learning with non-negative risk estimator", 2017). With logistic loss
and a model that is linear in its weights, this risk is the maximum of two convex functions, so
Newton's method converges in a few steps. Each step is one aggregation over the features of all
documents, with no sampling.

The class prior is estimated with a preliminary model. Nearly all of its top-scoring documents are
positive, so the prior is the fraction of the corpus in that top bin divided by the fraction of
trusted documents in it (Garg et al., "Mixture proportion estimation and PU learning", 2021).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.llm.arrays import Ragged, matrix_to_ragged
from salesops.llm.tasks import Batches, map_batches, map_texts
from salesops.llm.text_features import FEATURE_COUNT, extract_text_features
from salesops.operators.keyed import distinct_keys
from salesops.sources.scratch import discard, materialize

MIN_WEIGHT_DECAY = 1e-4
MAX_ITERATIONS = 25
_MIN_IMPROVEMENT = 1e-4
_SCORE_BINS = np.linspace(0, 1, 201)
# Knots of each feature's piecewise linear basis, in standard deviations from the mean.
_KNOTS = (-1.0, 1.0)
_WEIGHT_COUNT = 1 + FEATURE_COUNT * (1 + len(_KNOTS))


class QualityModel(NamedTuple):
    """Logistic regression over piecewise linear functions of the standardised text features."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = np.clip((features - self.means) / self.deviations, -5, 5)
        hinges = (np.maximum(np.sign(knot) * (z_scores - knot), 0) for knot in _KNOTS)
        return np.hstack([np.ones((len(features), 1)), z_scores, *hinges])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(features) @ self.weights)


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train on `docs`, using those whose `doc_id` is in `trusted` as the labelled positives.

    Trusted documents should be representative of all positives. `prior` is estimated if omitted.
    Features come from the text only. Duplicate rows in `docs` each count, while duplicate, null
    and unmatched ids in `trusted` are ignored. With no trusted documents, every score is 0.5.
    """

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        return {"features": matrix_to_ragged(extract_text_features(texts)).to_bytes()}

    def sum_moments(features: np.ndarray) -> np.ndarray:
        return np.stack([np.ones_like(features), features, features**2]).sum(axis=1)

    labels = distinct_keys(trusted, "doc_id", "true AS trusted")
    labelled = map_texts(docs, featurize, "features binary").join(
        labels, "doc_id", "left"
    )
    examples = materialize(labelled.fillna(False, "trusted").drop("doc_id"))
    trusted_moments, corpus_moments = _sum_over_examples(examples, sum_moments)
    means, mean_squares = corpus_moments[1:] / np.maximum(corpus_moments[0], 1)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 1e-4))
    model = QualityModel(means, stddevs, np.zeros(_WEIGHT_COUNT), 0.5)
    if trusted_moments.any():
        prior = _estimate_prior(examples, model) if prior is None else prior
        model = _minimise_risk(examples, model._replace(prior=prior))
    discard(examples)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of high quality, for every row regardless of id.

    A null text is scored as an empty string.
    """
    return map_texts(
        docs,
        lambda texts: {"score": pa.array(model.scores(extract_text_features(texts)))},
        "score double",
    )


def _sum_over_examples(
    examples: DataFrame, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape output of `stats_fn` over the trusted examples and over all examples."""
    zero_totals = np.stack([stats_fn(np.zeros((0, FEATURE_COUNT)))] * 2).astype(
        np.float64
    )

    def sum_partition(batches: Batches) -> Batches:
        totals = zero_totals.copy()
        for batch in batches:
            features = Ragged.of_bytes(batch["features"], np.float32).values.astype(
                np.float64
            )
            features = features.reshape(-1, FEATURE_COUNT)
            totals[0] += stats_fn(
                features[batch["trusted"].to_numpy(zero_copy_only=False)]
            )
            totals[1] += stats_fn(features)
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    partial_sums = map_batches(examples, sum_partition, "place long, total double")
    table = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = zero_totals.copy()
    totals.flat[table["place"].to_numpy()] = table["total"].to_numpy()
    return totals


class _QuadraticApproximation(NamedTuple):
    """A function's value, gradient and Hessian at the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2


def _compute_risks(
    examples: DataFrame, model: QualityModel
) -> tuple[_QuadraticApproximation, _QuadraticApproximation]:
    """Return the risk with its negative-class term clipped to zero, and the unbiased risk."""

    def sum_loss_terms(features: np.ndarray) -> np.ndarray:
        inputs = model.inputs(features)
        logits = inputs @ model.weights
        probs = _sigmoid(logits)
        negative_class_loss = np.full(_WEIGHT_COUNT, np.logaddexp(0, logits).sum())
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None])
        return np.vstack(
            [inputs.sum(axis=0), negative_class_loss, probs @ inputs, hessian]
        )

    totals = _sum_over_examples(examples, sum_loss_terms)
    counts = np.maximum(totals[:, :1, :1], 1)
    trusted_means, corpus_means = totals / counts
    # Equivalent to a standard normal prior on the weights, which matters with few trusted examples.
    weight_decay = max(1 / counts[0].item(), MIN_WEIGHT_DECAY)
    # The positive-class logistic loss equals the negative-class loss minus the logit.
    linear_term = model.prior * trusted_means[0]
    weights = model.weights
    return tuple(
        _QuadraticApproximation(
            loss_terms[1, 0]
            - linear_term @ weights
            + weight_decay * weights @ weights / 2,
            loss_terms[2] - linear_term + weight_decay * weights,
            loss_terms[3:] + weight_decay * np.eye(_WEIGHT_COUNT),
        )
        for loss_terms in (model.prior * trusted_means, corpus_means)
    )


def _newton_step(
    clipped: _QuadraticApproximation, unbiased: _QuadraticApproximation
) -> np.ndarray:
    """Find the step that minimises the larger risk, by bisecting on their convex combination."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        _, gradient, hessian = (
            alpha * a + (1 - alpha) * b for a, b in zip(clipped, unbiased)
        )
        step = -np.linalg.solve(hessian, gradient)
        low, high = (
            (alpha, high)
            if clipped.after(step) > unbiased.after(step)
            else (low, alpha)
        )
    return step


def _minimise_risk(examples: DataFrame, model: QualityModel) -> QualityModel:
    risks, step_size = _compute_risks(examples, model), 1.0
    for _ in range(MAX_ITERATIONS):
        step = step_size * _newton_step(*risks)
        risk = max(approx.value for approx in risks)
        if risk - max(approx.after(step) for approx in risks) < _MIN_IMPROVEMENT:
            break
        candidate = model._replace(weights=model.weights + step)
        candidate_risks = _compute_risks(examples, candidate)
        if max(approx.value for approx in candidate_risks) < risk:
            model, risks, step_size = candidate, candidate_risks, 1.0
        else:
            step_size /= 3
    return model


def _estimate_prior(examples: DataFrame, initial_model: QualityModel) -> float:
    """Estimate the class prior from two-fold out-of-fold scores, to avoid in-sample bias."""

    def compute_histograms(train_df: DataFrame, holdout_df: DataFrame) -> np.ndarray:
        model = _minimise_risk(train_df, initial_model)
        return _sum_over_examples(
            holdout_df,
            lambda features: np.histogram(model.scores(features), _SCORE_BINS)[0],
        )

    even, odd = (
        examples.where(f"pmod(xxhash64(features), 2) = {fold}") for fold in (0, 1)
    )
    tail_counts = (compute_histograms(even, odd) + compute_histograms(odd, even))[
        :, ::-1
    ].cumsum(axis=1)
    totals = tail_counts[:, -1:]
    trusted_rates, corpus_rates = (tail_counts / totals)[:, tail_counts[0] > 0]
    # Choose the score threshold that minimises the ratio's 90% upper confidence bound.
    margin = np.sqrt(np.log(40) / (2 * totals)).sum()
    best_index = np.argmin((corpus_rates + margin) / trusted_rates)
    return float(
        np.clip(corpus_rates[best_index] / trusted_rates[best_index], 0.001, 0.999)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
