"""The fare model: a linear regression of fare on ride distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.cells import finite
from faregauge.functions.errors import root_mean_square
from faregauge.functions.rides import has_distance, has_distance_and_fare
from faregauge.models.linear import (
    PRECISION_LOSS_THRESHOLD,
    FitResult,
    LinearModel,
    fit_least_squares,
)
from faregauge.operators.frames import checkpoint_eagerly
from faregauge.operators.joins import join_lookup
from faregauge.operators.moments import ROUNDING_TOLERANCE, Moments, compute_moments

FARE_FEATURES = ("distance_km",)
FARE_COLUMNS = ("distance_km", "fare_amount")
# Errors below a tenth of a cent are treated as rounding noise.
NEGLIGIBLE_RMSE = 0.001


def build_fare_model(intercept: float, rate_per_km: float) -> LinearModel:
    """Build a fare model from an intercept and a rate per kilometre."""
    return LinearModel(float(intercept), {"distance_km": float(rate_per_km)})


def get_rate_per_km(model: LinearModel) -> float:
    """Return a fare model's rate in USD per kilometre."""
    return model.coefficients["distance_km"]


def fit_line_from_moments(moments: Moments) -> FitResult:
    """Fit the least-squares fare line from precomputed `moments`."""
    return fit_least_squares(moments, FARE_FEATURES, "fare_amount")


def fit_fare_model(rides: DataFrame) -> FitResult:
    """Fit the fare line to every ride with a finite distance and fare, in one pass."""
    return fit_line_from_moments(
        compute_moments(rides.filter(has_distance_and_fare()), FARE_COLUMNS)
    )


def with_fare_scores(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_fare`, `residual` (fare minus prediction) and `deviation` (absolute residual), batch or streaming.

    A non-finite distance or fare becomes null, as do the columns derived from it.
    """
    return _with_scores(
        rides.withColumns({name: finite(F.col(name)) for name in FARE_COLUMNS}), model
    )


def score_fares(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Score the rides that have a distance. `deviation` is null where the fare is missing."""
    return with_fare_scores(rides.filter(has_distance()), model)


def score_complete_rides(
    rides: DataFrame, model: LinearModel, *required_columns: str
) -> DataFrame:
    """Score the rides that have a distance, a fare and no nulls in `required_columns`."""
    valid_rides = rides.filter(has_distance_and_fare())
    for name in required_columns:
        valid_rides = valid_rides.filter(F.col(name).isNotNull())
    return _with_scores(valid_rides, model)


def _with_scores(rides: DataFrame, model: LinearModel) -> DataFrame:
    residual = F.col("fare_amount") - F.col("predicted_fare")
    predictions = rides.withColumn("predicted_fare", model.prediction())
    return predictions.withColumns({"residual": residual, "deviation": F.abs(residual)})


def fit_driver_lines(rides: DataFrame) -> DataFrame:
    """Fit a least-squares line per driver and compute its RMSE. The slope is 0 where it cannot be determined.

    The rides are scanned a second time only if `estimate_driver_lines` returns a null RMSE for some driver.
    """
    lines = checkpoint_eagerly(estimate_driver_lines(rides))
    missing_rmse = lines.filter(F.col("rmse").isNull()).drop("rmse")
    if n_missing := missing_rmse.count():
        residual = (
            F.col("fare_amount")
            - F.col("intercept")
            - F.col("distance_coef") * F.col("distance_km")
        )
        affected_rides = join_lookup(
            rides.filter(has_distance_and_fare()),
            missing_rmse,
            ["driver_id"],
            "n_rides",
            n_missing,
        )
        recomputed = affected_rides.groupBy(*missing_rmse.columns).agg(
            root_mean_square(residual).alias("rmse")
        )
        lines = lines.filter(F.col("rmse").isNotNull()).unionByName(recomputed)
    return lines.withColumn(
        "rmse", F.when(F.col("rmse") < NEGLIGIBLE_RMSE, 0.0).otherwise(F.col("rmse"))
    )


def estimate_driver_lines(rides: DataFrame) -> DataFrame:
    """Fit the same lines as `fit_driver_lines`, with a null `rmse` where huge values cause too much precision loss.

    All drivers are fitted by one aggregation, so a hot key (a fleet account) costs no more than its share of the scan.
    """
    distance = F.col("distance_km")
    fare = F.col("fare_amount")
    has_variation = (F.min(distance) < F.max(distance)) & (F.min(fare) < F.max(fare))
    rate = F.coalesce(F.when(has_variation, F.regr_slope(fare, distance)), F.lit(0.0))
    residual_variance = F.abs(F.var_pop(fare) - rate * F.covar_pop(fare, distance))
    is_negligible = (
        residual_variance + ROUNDING_TOLERANCE * F.var_pop(fare) < NEGLIGIBLE_RMSE**2
    )
    is_precise = residual_variance >= PRECISION_LOSS_THRESHOLD * F.var_pop(fare)
    return (
        rides.filter(has_distance_and_fare() & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_rides"),
            rate.alias("distance_coef"),
            (F.avg(fare) - rate * F.avg(distance)).alias("intercept"),
            F.when(is_negligible | is_precise, F.sqrt(residual_variance)).alias("rmse"),
        )
    )
