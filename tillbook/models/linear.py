"""L2-regularised linear models, fitted on the cluster and evaluated as plain column expressions.

The same model is used at every dataset size. Weights are shrunk toward a prior with a fixed penalty, so small samples
mainly move the intercept toward their base rate, while large samples make the prior negligible. The penalty also
keeps the fit well defined when a feature is constant or only one class is present.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import Workspace

# The penalties assume roughly unit-scale features, such as logarithms and proportions.
WEIGHT_PENALTY, INTERCEPT_PENALTY = 0.25, 0.001
MAX_STEPS, TOLERANCE = 100, 1e-6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def fit_classifier(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    prior: LinearModel = LinearModel(),
) -> LinearModel:
    """Fit a logistic regression on a binary (0/1) label."""
    return _fit(examples, features, F.col(label_col), F.lit(1), prior, logistic=True)


def fit_regression(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight_col: str,
    prior: LinearModel = LinearModel(),
) -> LinearModel:
    """Fit a weighted least squares regression."""
    return _fit(
        examples, features, F.col(label_col), F.col(weight_col), prior, logistic=False
    )


def sum_vectors(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Return the element-wise sum of the ``sums`` array column, or zeros if there are no rows."""
    total = np.zeros(length)
    for idx, value in (
        partial_sums.select(F.posexplode("sums")).groupBy("pos").sum("col").collect()
    ):
        total[idx] = value
    return total


def _fit(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
    prior: LinearModel,
    logistic: bool,
) -> LinearModel:
    """Fit by Newton's method with one pass over the data per iteration, halving any step that increases the loss."""
    prior_mean = np.array(
        [prior.intercept, *(prior.weights.get(name, 0.0) for name in features)]
    )
    penalty = np.array([INTERCEPT_PENALTY, *[WEIGHT_PENALTY] * len(features)])
    with Workspace() as workspace:
        values = F.array(label, weight, F.lit(1.0), *features).cast("array<double>")
        train_df = workspace.store(examples.select(values.alias("values")))
        best_coefs, best_loss, step = prior_mean, np.inf, np.zeros_like(prior_mean)
        for _ in range(MAX_STEPS):
            candidate = best_coefs + step
            loss, gradient, hessian = _compute_loss_and_derivatives(
                train_df, candidate, logistic
            )
            loss += penalty @ (candidate - prior_mean) ** 2 / 2
            if loss > best_loss:
                step /= 2
                continue
            gradient += penalty * (candidate - prior_mean)
            best_coefs, best_loss, step = (
                candidate,
                loss,
                -np.linalg.solve(hessian + np.diag(penalty), gradient),
            )
            if -gradient @ step < TOLERANCE * (1 + loss):
                break
    intercept, *weights = (best_coefs + step).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def _compute_loss_and_derivatives(
    df: DataFrame, coefficients: np.ndarray, logistic: bool
) -> tuple[float, np.ndarray, np.ndarray]:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["values"].flatten().to_numpy().reshape(-1, len(coefficients) + 2)
            )
            label = values[:, 0]
            weight = values[:, 1]
            x = values[:, 2:]
            margin = x @ coefficients
            if logistic:
                fitted = 0.5 + 0.5 * np.tanh(margin / 2)
                loss = np.logaddexp(0, margin) - label * margin
                curvature = fitted * (1 - fitted)
            else:
                fitted = margin
                loss = (margin - label) ** 2 / 2
                curvature = 1.0
            parts = [
                [weight @ loss],
                (weight * (fitted - label)) @ x,
                ((x.T * (weight * curvature)) @ x).ravel(),
            ]
            yield pa.record_batch({"sums": [np.concatenate(parts)]})

    dim = len(coefficients)
    total = sum_vectors(
        df.mapInArrow(compute_partial_sums, "sums array<double>"), 1 + dim + dim * dim
    )
    return total[0], total[1 : 1 + dim], total[1 + dim :].reshape(dim, dim)
