"""Robust fare regression that limits the influence of outliers."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.errors import FLOAT_TOLERANCE
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models.fare import FARE_COLUMNS, build_fare_model, fit_line_from_moments
from faregauge.models.linear import FitResult, LinearModel
from faregauge.operators.frames import cached
from faregauge.operators.moments import Moments, compute_weighted_moments

ONE_CENT = 0.01
MIN_SIGMA = 1e-12


@dataclass(frozen=True)
class HuberFit:
    """Huber regression result: the model, the robust residual scale `sigma` and the final mean loss."""

    model: LinearModel
    n_rides: int
    sigma: float
    objective: float


@dataclass(frozen=True)
class TrimmingStep:
    """One trimming iteration: the fit on the remaining rides and the number of outliers removed after it."""

    fit: FitResult
    n_removed: int


def cached_price_points(rides: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the distinct (distance, fare) pairs and their `n_rides` counts for iterative fitting.

    Both columns are recorded to two decimal places, so the aggregation is lossless and its cardinality levels off as
    the number of rides grows.
    """
    return cached(
        rides.filter(has_distance_and_fare())
        .groupBy(*FARE_COLUMNS)
        .agg(F.count("*").alias("n_rides"))
    )


def fit_huber_line(
    rides: DataFrame, limit: float = 1.35, max_steps: int = 500
) -> HuberFit:
    """Fit a Huber regression by minimising the mean of sigma + sigma * H(residual / sigma) over the model and sigma.

    H is the Huber loss: quadratic up to `limit` and linear beyond it, which caps the influence of large residuals.
    Raises `RuntimeError` if the optimiser does not converge within `max_steps` iterations.
    """
    with cached_price_points(rides) as points:
        moments = compute_weighted_moments(points, FARE_COLUMNS, "n_rides")
        ols_fit = fit_line_from_moments(moments)
        # For a perfect linear fit the optimal sigma is 0, which the optimiser cannot reach.
        model, sigma = (
            _minimise_huber(points, moments, limit, max_steps)
            if ols_fit.rmse > FLOAT_TOLERANCE
            else (ols_fit.model, 0.0)
        )
        sigma = max(sigma, MIN_SIGMA)
        scaled_error = F.abs(F.col("fare_amount") - model.prediction()) / sigma
        loss = F.when(scaled_error <= limit, scaled_error * scaled_error).otherwise(
            2 * limit * scaled_error - limit**2
        )
        (total_loss,) = points.agg(F.sum(F.col("n_rides") * loss)).first()
    return HuberFit(model, moments.n, sigma, sigma * (1 + total_loss / moments.n))


def _minimise_huber(
    points: DataFrame, moments: Moments, limit: float, max_steps: int
) -> tuple[LinearModel, float]:
    # Centring the distance speeds up convergence. The default tolerance is relative to the loss, so a single extreme
    # fare would stop the optimiser immediately.
    mean_distance = float(moments.mean[0])
    centred = points.withColumn(
        "offset",
        F.col("distance_km") - mean_distance if moments.varies()[0] else F.lit(0.0),
    )
    regression = LinearRegression(
        labelCol="fare_amount",
        weightCol="n_rides",
        loss="huber",
        epsilon=limit,
        tol=1e-14,
        maxIter=max_steps,
    )
    fitted = regression.fit(
        VectorAssembler(inputCols=["offset"], outputCol="features").transform(centred)
    )
    if fitted.summary.totalIterations >= max_steps:
        raise RuntimeError(f"the Huber line had not converged after {max_steps} steps")
    return (
        build_fare_model(
            fitted.intercept - fitted.coefficients[0] * mean_distance,
            fitted.coefficients[0],
        ),
        fitted.scale,
    )


def trim_and_refit(
    rides: DataFrame, n_rmse: float = 3.0, max_steps: int = 10
) -> list[TrimmingStep]:
    """Iteratively fit the fare model and drop rides whose absolute residual exceeds both `n_rmse` * RMSE and one cent.

    Stops when an iteration removes no rides, or after `max_steps` iterations. Each iteration runs one aggregation:
    outliers are excluded by filters on the cached DataFrame, which is never rewritten.
    """
    steps = []
    with cached_price_points(rides) as inliers:
        moments = compute_weighted_moments(inliers, FARE_COLUMNS, "n_rides")
        while len(steps) < max_steps and (not steps or steps[-1].n_removed):
            fit = fit_line_from_moments(moments)
            abs_residual = F.abs(F.col("fare_amount") - fit.model.prediction())
            inliers = inliers.filter(abs_residual <= max(n_rmse * fit.rmse, ONE_CENT))
            moments = compute_weighted_moments(
                inliers, FARE_COLUMNS, "n_rides", near=moments.mean
            )
            steps.append(TrimmingStep(fit, fit.n - moments.n))
    return steps
