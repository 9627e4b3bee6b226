"""Linear models and their least-squares fit.

The results equal those of MLlib's `LinearRegression` with default settings. Working from covariance aggregates and
scoring with plain arithmetic keeps both steps in generated code, with one pass and no feature vector per row.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.operators.moments import ROUNDING_TOLERANCE, Moments

# A difference of variances that is below this share of them has too few digits left to be reported.
PRECISION_LOSS_THRESHOLD = 1e-6


class NoTrainingData(ValueError):
    """There is no usable row to fit a model to."""


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a coefficient per feature.

    A feature is an input column, unless `derived` gives a SQL expression for it. The expressions are saved with the
    model, so training and serving cannot drift apart. `model_id` is set on models that come from a registry.
    """

    intercept: float
    coefficients: Mapping[str, float]
    derived: Mapping[str, str] = field(default_factory=dict)
    model_id: int | None = None

    def prediction(self) -> Column:
        """The model's value for each row of a table or a stream; neither rounded nor clamped."""
        terms = (
            F.expr(self.derived.get(name, name)) * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class FitResult:
    """A model with the number of rows it was fitted to and its error on them. `r2` is NaN for a constant label."""

    model: LinearModel
    n: int
    rmse: float
    r2: float


def with_derived_features(frame: DataFrame, derived: Mapping[str, str]) -> DataFrame:
    """Add a column for each named SQL expression."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in derived.items()}
    )


def fit_least_squares(
    moments: Moments,
    features: Sequence[str],
    label: str,
    derived: Mapping[str, str] | None = None,
) -> FitResult:
    """Fit `label` on `features`, with an intercept and without a penalty.

    A constant feature gets coefficient 0, and so do all features of a constant label. Collinear features share
    their effect.
    """
    if not moments.n:
        raise NoTrainingData(f"no usable rows to fit {label} to")
    data = moments.select([*features, label])
    varies = data.varies()
    used = np.flatnonzero(varies[:-1] & varies[-1])
    scale = np.sqrt(np.diag(data.covariance)[used])
    correlation = data.covariance[np.ix_(used, used)] / np.outer(scale, scale)
    slopes = np.zeros(len(features))
    slopes[used] = (
        np.linalg.lstsq(
            correlation, data.covariance[used, -1] / scale, rcond=ROUNDING_TOLERANCE
        )[0]
        / scale
    )

    intercept = float(data.mean[-1] - slopes @ data.mean[:-1])
    model = LinearModel(
        intercept, dict(zip(features, slopes.tolist())), dict(derived or {})
    )
    if not varies[-1]:
        return FitResult(model, data.n, 0.0, math.nan)
    error = mean_squared_error(model, data, label)
    return FitResult(
        model, data.n, math.sqrt(error), 1 - error / float(data.covariance[-1, -1])
    )


def mean_squared_error(model: LinearModel, moments: Moments, label: str) -> float:
    """The mean squared residual of any linear model on the rows that `moments` describes.

    If it is so small beside the variances that their difference has lost its digits, the rows are read again.
    """
    data = moments.select([*model.coefficients, label])
    residual = np.array([*(-slope for slope in model.coefficients.values()), 1.0])
    error = (
        max(float(residual @ data.covariance @ residual), 0.0)
        + float(residual @ data.mean - model.intercept) ** 2
    )
    if data.rows is None or not error < PRECISION_LOSS_THRESHOLD * float(
        abs(residual) @ abs(data.covariance) @ abs(residual)
    ):
        return error
    misses = (
        F.col(label) - LinearModel(model.intercept, model.coefficients).prediction()
    )
    return data.rows.agg(F.sum(data.weight * misses * misses)).first()[0] / data.n
