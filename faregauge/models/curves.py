"""Polynomial regression of fare on distance, with the degree selected by cross-validation.

A few extreme outliers make the powers of the distance almost collinear, so power sums over all rides lose the
contribution of typical rides to rounding. Spark therefore sums powers only within narrow distance bins, each relative
to its own origin. The bins are then combined, and the small systems solved, in exact rational arithmetic.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from faregauge.functions.clock import utc_date
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models.linear import LinearModel
from faregauge.operators.frames import cached

# Doubles span about 1,420 natural-log units, which bounds the number of bins.
BINS_PER_LOG_UNIT = 8


@dataclass(frozen=True)
class CurveSelection:
    """The cross-validated error per polynomial degree, and the best degree refitted to all rides.

    An error is None if some fold leaves too few distinct distances to fit the degree. If all are, no model is selected.
    """

    n_rides: int
    cv_rmse: Mapping[int, float | None]
    degree: int | None
    model: LinearModel | None


def select_fare_curve(
    rides: DataFrame, max_degree: int = 3, n_folds: int = 5
) -> CurveSelection:
    """Cross-validate polynomials in distance, with the UTC day of the month modulo `n_folds` as the fold.

    One pass aggregates the rides to the mean fare and its variance (`scatter`) per fold and distance. That variance
    is irreducible error. Every fit and every held-out error is computed from these aggregates.
    """
    fold = (F.dayofmonth(utc_date("event_time")) % n_folds).alias("fold")
    valid_rides = rides.filter(
        has_distance_and_fare() & F.col("event_time").isNotNull()
    )
    mean_fares = valid_rides.groupBy(fold, F.col("distance_km").alias("km")).agg(
        F.count("*").alias("n"),
        F.avg("fare_amount").alias("fare"),
        F.var_pop("fare_amount").alias("scatter"),
    )
    with cached(mean_fares) as points:
        bins = _aggregate_power_sums(points, max_degree)
        n_distances = _count_min_training_distances(points, enough=max_degree + 1)
    n_rides = sum(bin_stats.n for bin_stats in bins)
    cv_rmse = dict.fromkeys(range(max_degree + 1))
    if not n_distances:
        return CurveSelection(n_rides, cv_rmse, None, None)

    centre = max(bins, key=lambda bin_stats: (bin_stats.n, bin_stats.km_from)).km_from
    gram_by_fold = {}
    for bin_stats in bins:
        gram_by_fold[bin_stats.fold] = gram_by_fold.get(
            bin_stats.fold, 0
        ) + _compute_gram_matrix(bin_stats, centre, max_degree)
    irreducible_error = sum(bin_stats.scatter for bin_stats in bins)
    total_gram = sum(gram_by_fold.values())
    for degree in range(n_distances):
        error = sum(
            _squared_error(
                _solve_normal_equations(total_gram - held_out, degree), held_out
            )
            for held_out in gram_by_fold.values()
        )
        cv_rmse[degree] = math.sqrt(
            (irreducible_error + float(min(max(error, 0), sys.float_info.max)))
            / n_rides
        )

    valid_rmse = {degree: rmse for degree, rmse in cv_rmse.items() if rmse is not None}
    degree = min(
        degree
        for degree, rmse in valid_rmse.items()
        if math.isclose(rmse, min(valid_rmse.values()), abs_tol=1e-6)
    )
    intercept, *slopes = map(float, _solve_normal_equations(total_gram, degree))
    powers = {
        f"km_power_{k}": " * ".join([f"(distance_km - {centre!r}D)"] * k)
        for k in range(1, degree + 1)
    }
    return CurveSelection(
        n_rides,
        cv_rmse,
        degree,
        LinearModel(intercept, dict(zip(powers, slopes)), powers),
    )


def _aggregate_power_sums(points: DataFrame, max_degree: int) -> list[Row]:
    """Collect the power sums of distance and fare per fold and bin, both min-max scaled within the bin."""
    binned = points.withColumn(
        "band", F.floor(F.signum("km") * F.log1p(F.abs("km")) * BINS_PER_LOG_UNIT)
    )
    bin_ranges = binned.groupBy("fold", "band").agg(
        *(F.min(name).alias(f"{name}_from") for name in ("km", "fare")),
        *((F.max(name) - F.min(name)).alias(f"{name}_span") for name in ("km", "fare")),
    )
    km, fare = (
        F.zeroifnull(F.try_divide(F.col(x) - F.col(f"{x}_from"), f"{x}_span"))
        for x in ("km", "fare")
    )
    n = F.col("n")
    return (
        binned.join(F.broadcast(bin_ranges), ["fold", "band"])
        .groupBy(*bin_ranges.columns)
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * F.col("scatter")).alias("scatter"),
            F.array(
                *(F.sum(n * F.pow(km, k)) for k in range(2 * max_degree + 1))
            ).alias("powers"),
            F.array(
                *(F.sum(n * fare * F.pow(km, k)) for k in range(max_degree + 1))
            ).alias("with_fare"),
            F.sum(n * fare * fare).alias("fare_squared"),
        )
        .collect()
    )


def _compute_gram_matrix(bin_stats: Row, centre: float, max_degree: int) -> np.ndarray:
    """Compute one bin's exact Gram matrix of the constant 1, the powers of the distance from `centre`, and the fare."""
    degrees = range(max_degree + 1)
    scaled_gram = [
        [*bin_stats.powers[k : k + max_degree + 1], bin_stats.with_fare[k]]
        for k in degrees
    ]
    scaled_gram.append([*bin_stats.with_fare, bin_stats.fare_squared])
    start = Fraction(bin_stats.km_from) - Fraction(centre)
    span = Fraction(bin_stats.km_span)
    unscale = [
        [math.comb(k, j) * start ** max(k - j, 0) * span**j for j in degrees] + [0]
        for k in degrees
    ]
    unscale.append([bin_stats.fare_from, *[0] * max_degree, bin_stats.fare_span])
    unscale, scaled_gram = (
        np.array([list(map(Fraction, row)) for row in matrix])
        for matrix in (unscale, scaled_gram)
    )
    return unscale @ scaled_gram @ unscale.T


def _solve_normal_equations(gram: np.ndarray, degree: int) -> np.ndarray:
    """Solve for the least-squares coefficients, intercept first, by Gauss-Jordan elimination."""
    system = gram[: degree + 1, [*range(degree + 1), -1]]
    for k in range(degree + 1):
        pivot_row = system[k] / system[k, k]
        system -= np.outer(system[:, k], pivot_row)
        system[k] = pivot_row
    return system[:, -1]


def _squared_error(coefficients: Sequence[Fraction], gram: np.ndarray) -> Fraction:
    residual_weights = np.array(
        [*coefficients, *[0] * (len(gram) - len(coefficients) - 1), -1], object
    )
    return residual_weights @ gram @ residual_weights


def _count_min_training_distances(points: DataFrame, enough: int) -> int:
    """Return the minimum number of distinct distances in any training split, capped at `enough`."""
    rank = F.row_number().over(Window.partitionBy("fold").orderBy("km"))
    shortest = (
        points.withColumn("place", rank).filter(F.col("place") <= enough).collect()
    )
    training_distances = (
        {row.km for row in shortest if row.fold != held_out.fold}
        for held_out in shortest
    )
    return min(
        (min(len(distances), enough) for distances in training_distances), default=0
    )
