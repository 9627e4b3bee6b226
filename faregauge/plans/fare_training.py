"""Jobs that fit, validate and save fare models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.jobs import ensure_fare_model
from faregauge.models import validation
from faregauge.models.curves import select_fare_curve
from faregauge.models.fare import (
    FARE_COLUMNS,
    FARE_FEATURES,
    fit_driver_lines,
    fit_fare_model,
    score_fares,
    get_rate_per_km,
)
from faregauge.models.hourly import RATE_BREAKS, fit_hourly_rates
from faregauge.models.quantile_lines import fit_quantile_lines
from faregauge.models.robust import fit_huber_line, trim_and_refit
from faregauge.models.store import load_model, load_or_train, save_model
from faregauge.operators.frames import create_small_df
from faregauge.plans.inputs import (
    load_current_fare_model,
    history_files,
    read_ride_history,
    read_rides,
)
from faregauge.sources.tables import replace_table
from faregauge.storage import unique_folder_path

TIMESTAMPED_FARE_COLUMNS = (*FARE_COLUMNS, "event_time")
BAND_PERCENTILES = (5, 50, 95)


def train_fare_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model that predicts fare from distance, and report its parameters and training metrics."""
    with history_files(spark, data_dir) as history_dir:
        model, fit = ensure_fare_model(
            spark,
            history_dir,
            output or unique_folder_path(spark, "fare-model"),
            replace=True,
        )
    return create_small_df(
        spark,
        [(fit.n, get_rate_per_km(model), model.intercept, fit.rmse, fit.r2)],
        "n_rides bigint, distance_coef double, intercept double, rmse double, r2 double",
    )


def fare_model_reuse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the model lifecycle: train on historical rides, reuse the model despite newer data, then force a retrain."""
    model_path = output or unique_folder_path(spark, "fare-model")
    history = read_ride_history(spark, data_dir, *FARE_COLUMNS)
    recent_rides = read_rides(spark, data_dir)
    runs = []
    for run_no, (train_df, replace) in enumerate(
        [(history, False), (recent_rides, False), (recent_rides, True)], start=1
    ):
        model, fit = load_or_train(
            spark, model_path, FARE_FEATURES, partial(fit_fare_model, train_df), replace
        )
        runs.append((run_no, fit is not None, get_rate_per_km(model), model.intercept))
    return create_small_df(
        spark,
        runs,
        "run_no int, trained boolean, distance_coef double, intercept double",
    )


def fare_model_promotion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a challenger on recent rides, evaluate it against the champion on the latest day, and save the winner."""
    champion = load_current_fare_model(spark, data_dir)
    result = validation.evaluate_challenger(read_rides(spark, data_dir), champion)
    challenger = result.challenger.model
    save_model(
        spark,
        challenger if result.promoted else champion,
        output or unique_folder_path(spark, "fare-model"),
    )
    candidates = [
        ("champion", champion, result.champion_rmse, not result.promoted),
        ("challenger", challenger, result.challenger_rmse, result.promoted),
    ]
    return create_small_df(
        spark,
        [
            (role, get_rate_per_km(model), model.intercept, result.n_test, rmse, chosen)
            for role, model, rmse, chosen in candidates
        ],
        "model_role string, distance_coef double, intercept double, n_test bigint, test_rmse double, chosen boolean",
    )


def fare_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fare model against a mean-fare baseline, holding out the last week of the ride history."""
    return validation.holdout_report(
        read_ride_history(spark, data_dir, *TIMESTAMPED_FARE_COLUMNS)
    )


def fare_curve_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate constant, linear and two higher-degree polynomial fits on distance, and save the selected model."""
    selection = select_fare_curve(
        read_ride_history(spark, data_dir, *TIMESTAMPED_FARE_COLUMNS)
    )
    if selection.model:
        save_model(
            spark, selection.model, output or unique_folder_path(spark, "fare-curve")
        )
    return create_small_df(
        spark,
        [
            (degree, selection.n_rides, rmse, degree == selection.degree)
            for degree, rmse in selection.cv_rmse.items()
        ],
        "poly_degree int, n_rides bigint, cv_rmse double, chosen boolean",
    )


def fare_coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors of the fare model's coefficients, with and without clustering by driver."""
    return validation.compute_standard_errors(read_rides(spark, data_dir))


def driver_fare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a base fare and rate per kilometre for each driver, and save them as one table."""
    driver_models = fit_driver_lines(read_rides(spark, data_dir))
    return replace_table(
        driver_models,
        output or unique_folder_path(spark, "fare-models"),
        "driver_lines",
    )


def hourly_rate_fare_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model with a shared base fare and a rate per kilometre for each hour of the day."""
    fit = fit_hourly_rates(
        read_ride_history(spark, data_dir, *TIMESTAMPED_FARE_COLUMNS)
    )
    save_model(
        spark, fit.model, output or unique_folder_path(spark, "hourly-fare-model")
    )
    return create_small_df(
        spark,
        [
            (hour, rate.n_rides, fit.model.intercept, rate.rate_per_km, rate.rmse)
            for hour, rate in fit.hours.items()
        ],
        "hour_of_day int, n_rides bigint, base_fare double, rate_per_km double, rmse double",
    )


def nonlinear_fare_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit hourly, distance-tiered rates on historical rides, and score stored rides alongside the linear baseline."""
    model_path = output or unique_folder_path(spark, "tapered-fare-model")
    fit = fit_hourly_rates(
        read_ride_history(spark, data_dir, *TIMESTAMPED_FARE_COLUMNS), RATE_BREAKS
    )
    save_model(spark, fit.model, model_path)
    rides = read_rides(spark, data_dir).filter(F.col("event_time").isNotNull())
    baseline_scores = score_fares(rides, fit.line).withColumnRenamed(
        "predicted_fare", "linear_fare"
    )
    scored = baseline_scores.withColumn(
        "predicted_fare", load_model(spark, model_path).prediction()
    )
    return scored.select("record_id", "fare_amount", "linear_fare", "predicted_fare")


def robust_fare_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a Huber regression model that is robust to fraudulent and mistyped fares."""
    fit = fit_huber_line(read_ride_history(spark, data_dir, *FARE_COLUMNS))
    save_model(
        spark, fit.model, output or unique_folder_path(spark, "robust-fare-model")
    )
    return create_small_df(
        spark,
        [
            (
                fit.n_rides,
                get_rate_per_km(fit.model),
                fit.model.intercept,
                fit.sigma,
                fit.objective,
            )
        ],
        "n_rides bigint, distance_coef double, intercept double, sigma double, objective double",
    )


def trimmed_fare_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the fare model, trimming outliers and refitting for up to ten rounds, and save the final model."""
    steps = trim_and_refit(read_ride_history(spark, data_dir, *FARE_COLUMNS))
    save_model(
        spark,
        steps[-1].fit.model,
        output or unique_folder_path(spark, "trimmed-fare-model"),
    )
    return create_small_df(
        spark,
        [
            (
                round_no,
                step.fit.n,
                get_rate_per_km(step.fit.model),
                step.fit.model.intercept,
                step.fit.rmse,
                step.n_removed,
            )
            for round_no, step in enumerate(steps, start=1)
        ],
        "round_no int, n_rides bigint, distance_coef double, intercept double, rmse double, n_removed bigint",
    )


def fare_quantile_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit quantile regressions of fare on distance (5th, 50th and 95th percentiles), and save them as one table."""
    quantiles = [percentile / 100 for percentile in BAND_PERCENTILES]
    fits = fit_quantile_lines(
        read_ride_history(spark, data_dir, *FARE_COLUMNS), quantiles
    )
    quantile_models = create_small_df(
        spark,
        [
            (
                percentile,
                fit.n_rides,
                get_rate_per_km(fit.model),
                fit.model.intercept,
                fit.pinball_loss,
                fit.share_below,
            )
            for percentile, fit in zip(BAND_PERCENTILES, fits)
        ],
        "percentile_no int, n_rides bigint, distance_coef double, intercept double, pinball_loss double, "
        "share_below double",
    )
    return replace_table(
        quantile_models,
        output or unique_folder_path(spark, "fare-models"),
        "quantile_lines",
    )
