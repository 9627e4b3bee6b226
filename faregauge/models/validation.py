"""Out-of-sample model evaluation and standard errors of model parameters."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions import errors
from faregauge.functions.clock import utc_date
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models.fare import (
    FARE_COLUMNS,
    fit_line_from_moments,
    get_rate_per_km,
    with_fare_scores,
)
from faregauge.models.linear import (
    FitResult,
    LinearModel,
    NoTrainingData,
    mean_squared_error,
)
from faregauge.models.trend import aggregate_fare_windows
from faregauge.operators.frames import checkpoint_eagerly, create_small_df
from faregauge.operators.moments import (
    compute_moments,
    compute_moments_by_key,
    merge_moments,
)
from faregauge.operators.windows import with_time_of_day


@dataclass(frozen=True)
class ChallengerResult:
    """Comparison of a retrained fare model with the serving model, on rides held out from retraining."""

    challenger: FitResult
    n_test: int
    champion_rmse: float
    challenger_rmse: float
    promoted: bool


def evaluate_challenger(
    rides: DataFrame,
    champion: LinearModel,
    training_days: int = 7,
    min_gain: float = 0.01,
) -> ChallengerResult:
    """Retrain on the `training_days` days before the latest UTC arrival date, and evaluate both models on that date.

    The challenger is promoted only if its relative RMSE improvement exceeds `min_gain`. Runs in a single pass.
    """
    daily_moments = compute_moments_by_key(
        rides.filter(has_distance_and_fare()),
        F.unix_date(utc_date("received_at")),
        FARE_COLUMNS,
    )
    last_day = max(daily_moments, default=0)
    train_moments = [
        moments
        for day, moments in daily_moments.items()
        if last_day - training_days <= day < last_day
    ]
    if not train_moments:
        raise NoTrainingData(
            f"no usable ride arrived in the {training_days} days before the last one"
        )
    challenger = fit_line_from_moments(merge_moments(train_moments))
    test_moments = daily_moments[last_day]
    champion_rmse, challenger_rmse = (
        math.sqrt(mean_squared_error(model, test_moments, "fare_amount"))
        for model in (champion, challenger.model)
    )
    return ChallengerResult(
        challenger,
        test_moments.n,
        champion_rmse,
        challenger_rmse,
        challenger_rmse < (1 - min_gain) * champion_rmse,
    )


def holdout_report(rides: DataFrame, test_days: int = 7) -> DataFrame:
    """Fit the fare model with the last `test_days` days held out, and report train and test metrics.

    The baseline predicts the mean fare of the training split.
    """
    complete_rides = _filter_complete_rides(rides)
    daily_moments = compute_moments_by_key(
        complete_rides, F.unix_date(utc_date("event_time")), FARE_COLUMNS
    )
    first_test_day = max(daily_moments, default=0) - test_days + 1
    daily_train_moments = [
        moments for day, moments in daily_moments.items() if day < first_test_day
    ]
    if not daily_train_moments:
        raise NoTrainingData(f"no usable ride is older than the last {test_days} days")
    train_moments = merge_moments(daily_train_moments)
    model = fit_line_from_moments(train_moments).model

    split = F.when(
        F.unix_date(utc_date("event_time")) < first_test_day, "train"
    ).otherwise("test")
    return (
        with_fare_scores(complete_rides, model)
        .groupBy(split.alias("split_name"))
        .agg(
            F.count("*").alias("n_rides"),
            F.lit(get_rate_per_km(model)).alias("distance_coef"),
            F.lit(model.intercept).alias("intercept"),
            errors.rmse(),
            errors.mae(),
            errors.root_mean_square(
                F.col("fare_amount") - float(train_moments.mean[-1])
            ).alias("baseline_rmse"),
        )
    )


def compute_standard_errors(rides: DataFrame) -> DataFrame:
    """Estimate the fare model's intercept and slope, with classical and driver-clustered standard errors.

    The estimates are null with fewer than three rides, fewer than two drivers or a constant distance.
    """
    valid_rides = rides.filter(has_distance_and_fare() & F.col("driver_id").isNotNull())
    moments = compute_moments(valid_rides, FARE_COLUMNS)
    n_rides = moments.n
    mean_distance = float(moments.mean[0])
    ss_distance = float(moments.n * moments.covariance[0, 0])
    terms = {"intercept": (None, None, None), "distance_km": (None, None, None)}
    if n_rides < 3 or not moments.varies()[0]:
        n_drivers = valid_rides.select("driver_id").distinct().count()
    else:
        model = fit_line_from_moments(moments).model
        residual = F.col("fare_amount") - model.prediction()
        # The diagonal of the sandwich estimator is the sum of each driver's squared influence on the parameters.
        slope_influence = (
            F.sum(residual * (F.col("distance_km") - mean_distance)) / ss_distance
        )
        driver_stats = valid_rides.groupBy("driver_id").agg(
            F.sum(residual * residual).alias("squared_error"),
            F.pow(F.sum(residual) / n_rides - mean_distance * slope_influence, 2).alias(
                "on_intercept"
            ),
            F.pow(slope_influence, 2).alias("on_slope"),
        )
        n_drivers, squared_error, clustered_intercept_var, clustered_slope_var = (
            driver_stats.agg(
                F.count("*"),
                F.sum("squared_error"),
                F.sum("on_intercept"),
                F.sum("on_slope"),
            ).first()
        )
        residual_var = squared_error / (n_rides - 2)
        if n_drivers > 1:
            intercept_std_error = math.sqrt(
                residual_var * (1 / n_rides + mean_distance**2 / ss_distance)
            )
            terms["intercept"] = (
                model.intercept,
                intercept_std_error,
                math.sqrt(clustered_intercept_var),
            )
            terms["distance_km"] = (
                get_rate_per_km(model),
                math.sqrt(residual_var / ss_distance),
                math.sqrt(clustered_slope_var),
            )
    return create_small_df(
        rides.sparkSession,
        [(name, *values, n_rides, n_drivers) for name, values in terms.items()],
        "term_name string, estimate double, std_error double, clustered_std_error double, "
        "n_rides bigint, n_drivers bigint",
    )


def backtest_trend_model(rides: DataFrame, training_days: int = 7) -> DataFrame:
    """Run a rolling backtest, evaluating each day with a trend model fitted on the previous `training_days` days.

    All days are fitted in one aggregation over the windows. Days with a rank-deficient design matrix are skipped;
    hours and minutes are integers, so the zero-determinant check is exact.
    """
    hour = F.col("hour_of_day")
    minute = F.col("minute_of_hour")
    fare = F.col("avg_fare")
    windows = with_time_of_day(
        checkpoint_eagerly(aggregate_fare_windows(rides))
    ).withColumn("test_date", utc_date("window_start"))

    def scaled_covariance(a: Column, b: Column) -> Column:
        return (F.count("*") * F.sum(a * b) - F.sum(a) * F.sum(b)).cast(
            "decimal(18, 0)"
        )

    hh = scaled_covariance(hour, hour)
    hm = scaled_covariance(hour, minute)
    mm = scaled_covariance(minute, minute)
    hf, mf = (
        F.covar_pop(feature, fare) * F.pow(F.count("*"), 2)
        for feature in (hour, minute)
    )
    determinant = hh * mm - hm * hm
    hour_coef = F.try_divide(hf * mm - mf * hm, determinant)
    minute_coef = F.try_divide(mf * hh - hf * hm, determinant)
    daily_fits = (
        windows.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(training_days)))
        )
        .groupBy(F.date_add("test_date", F.col("days_ahead")).alias("test_date"))
        .agg(
            F.count("*").alias("n_train"),
            hour_coef.alias("hour_coef"),
            minute_coef.alias("minute_coef"),
            (F.avg(fare) - hour_coef * F.avg(hour) - minute_coef * F.avg(minute)).alias(
                "intercept"
            ),
            F.avg(fare).alias("mean_fare"),
        )
        .filter(F.col("hour_coef").isNotNull())
    )
    predicted = (
        F.col("intercept") + F.col("hour_coef") * hour + F.col("minute_coef") * minute
    )
    return (
        windows.join(daily_fits, "test_date")
        .groupBy("test_date", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            *(
                F.first(name).alias(name)
                for name in ("hour_coef", "minute_coef", "intercept")
            ),
            errors.root_mean_square(fare - predicted).alias("test_rmse"),
            errors.root_mean_square(fare - F.col("mean_fare")).alias("baseline_rmse"),
        )
    )


def _filter_complete_rides(rides: DataFrame) -> DataFrame:
    return rides.filter(has_distance_and_fare() & F.col("event_time").isNotNull())
