"""Quantile regression of fare on distance: a low, middle and high fare for any distance.

Uses a cutting-plane method. The pinball loss is convex, so its value and gradient at one line give a lower bound for
every other line. Each pass over the rides evaluates a few candidate lines for all quantiles at once, and prunes the
lines that cannot beat the best one by more than the tolerance. Once the search region is empty, the best line is
guaranteed to be within the tolerance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faregauge.models.fare import (
    FARE_COLUMNS,
    build_fare_model,
    fit_line_from_moments,
    get_rate_per_km,
)
from faregauge.models.linear import LinearModel
from faregauge.models.robust import cached_price_points
from faregauge.operators.frames import rows_to_literal
from faregauge.operators.moments import (
    ROUNDING_TOLERANCE,
    Moments,
    compute_weighted_moments,
)

CANDIDATES_PER_PASS = 9
CANDIDATE_SCHEMA = "quantile double, intercept double, rate double"


@dataclass(frozen=True)
class QuantileLine:
    """A fitted line with its mean pinball loss and the share of rides strictly below it."""

    quantile: float
    model: LinearModel
    n_rides: int
    pinball_loss: float
    share_below: float


def fit_quantile_lines(
    rides: DataFrame,
    quantiles: Sequence[float],
    tolerance: float = 0.001,
    max_passes: int = 200,
) -> list[QuantileLine]:
    """Fit one line per quantile, with a mean pinball loss within `tolerance` of the minimum.

    The tolerance is both relative and absolute (USD), since a single outlier fare can account for nearly all the loss.
    """
    if not all(0 < quantile < 1 for quantile in quantiles):
        raise ValueError("quantiles must lie strictly between 0 and 1")
    with cached_price_points(rides) as points:
        moments = compute_weighted_moments(points, FARE_COLUMNS, "n_rides")
        regions = {
            quantile: _initial_search_region(moments, quantile)
            for quantile in quantiles
        }
        noise_floor = ROUNDING_TOLERANCE * (
            abs(moments.mean[-1]) + fit_line_from_moments(moments).rmse
        )
        evaluated, best = [], {}
        for _ in range(max_passes):
            candidates = [
                (quantile, *line)
                for quantile, region in regions.items()
                for line in _generate_candidates(region)
            ]
            evaluated += _evaluate_candidates(points, candidates)
            for quantile in list(regions):
                quantile_candidates = [
                    candidate
                    for candidate in evaluated
                    if candidate.quantile == quantile
                ]
                best[quantile] = min(
                    quantile_candidates,
                    key=lambda candidate: (
                        candidate.loss,
                        candidate.intercept,
                        candidate.rate,
                    ),
                )
                target_loss = best[quantile].loss - max(
                    tolerance * min(best[quantile].loss, 1.0), noise_floor
                )
                for candidate in quantile_candidates:
                    regions[quantile] = _clip_search_region(
                        regions[quantile], candidate, target_loss
                    )
                if len(regions[quantile]) == 0 or target_loss <= 0:
                    del regions[quantile]
            if not regions:
                return [
                    _to_quantile_line(best[quantile], moments.n)
                    for quantile in quantiles
                ]
    raise RuntimeError(
        f"the lines for the quantiles {list(regions)} were not settled in {max_passes} passes"
    )


def _to_quantile_line(candidate: Row, n_rides: int) -> QuantileLine:
    return QuantileLine(
        candidate.quantile,
        build_fare_model(candidate.intercept, candidate.rate),
        n_rides,
        candidate.loss,
        candidate.share_below,
    )


def _evaluate_candidates(
    points: DataFrame, candidates: list[tuple[float, float, float]]
) -> list[Row]:
    """Compute each candidate line's mean loss, its gradient and the share of rides below it, in one pass."""
    quantile = F.col("quantile")
    distance = F.col("distance_km")
    residual = F.col("fare_amount") - (F.col("intercept") + F.col("rate") * distance)
    is_below = (residual < 0).cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n_rides") * value) / F.sum("n_rides")

    return (
        points.select("*", F.inline(rows_to_literal(set(candidates), CANDIDATE_SCHEMA)))
        .groupBy("quantile", "intercept", "rate")
        .agg(
            weighted_mean((quantile - is_below) * residual).alias("loss"),
            weighted_mean(is_below).alias("share_below"),
            F.array(
                weighted_mean(is_below - quantile),
                weighted_mean((is_below - quantile) * distance),
            ).alias("gradient"),
        )
        .collect()
    )


def _initial_search_region(moments: Moments, quantile: float) -> np.ndarray:
    """Return the (intercept, rate) vertices of a region around the least-squares line that must contain the optimum.

    A line that is on average further than `radius` from the least-squares line has a greater loss than that line.
    """
    fit = fit_line_from_moments(moments)
    radius = fit.rmse * (1 + 0.5 / min(quantile, 1 - quantile))
    mean_distance = moments.mean[0]
    max_deviation = max(moments.high[0] - mean_distance, mean_distance - moments.low[0])
    slope_radius = (
        2 * radius * max_deviation / moments.covariance[0, 0]
        if moments.varies()[0]
        else 0.0
    )
    offsets = [
        (-radius, -slope_radius),
        (radius, -slope_radius),
        (radius, slope_radius),
        (-radius, slope_radius),
    ]
    centre = np.array([fit.model.intercept, get_rate_per_km(fit.model)])
    return centre + [
        (fare_offset - slope_offset * mean_distance, slope_offset)
        for fare_offset, slope_offset in offsets
    ]


def _generate_candidates(region: np.ndarray) -> list[list[float]]:
    """Return candidate lines at the region's centre and on a ring around it."""
    centre = region.mean(axis=0)
    positions = np.linspace(0, len(region), CANDIDATES_PER_PASS - 1, endpoint=False)
    boundary = np.column_stack(
        [
            np.interp(positions, range(len(region)), axis, period=len(region))
            for axis in region.T
        ]
    )
    return [centre.tolist(), *(centre + (boundary - centre) / 4).tolist()]


def _clip_search_region(
    region: np.ndarray, candidate: Row, target_loss: float
) -> np.ndarray:
    """Clip a convex region to the half-plane where the candidate's lower bound does not exceed `target_loss`."""
    excess = (
        candidate.loss
        + (region - (candidate.intercept, candidate.rate)) @ candidate.gradient
        - target_loss
    )
    vertices = []
    for curr in range(len(region)):
        prev = curr - 1
        if (excess[prev] > 0) != (excess[curr] > 0):
            vertices.append(
                region[prev]
                + (region[curr] - region[prev])
                * excess[prev]
                / (excess[prev] - excess[curr])
            )
        if excess[curr] <= 0:
            vertices.append(region[curr])
    return np.reshape(vertices, (-1, 2))
