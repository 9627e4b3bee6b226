"""Batch accuracy metrics for saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions import errors
from faregauge.functions.cells import finite
from faregauge.functions.clock import utc_date
from faregauge.functions.rides import (
    DISTANCE_RANGE,
    has_distance,
    has_distance_and_fare,
)
from faregauge.models.fare import FARE_FEATURES, score_complete_rides, with_fare_scores
from faregauge.models.linear import LinearModel
from faregauge.models.registry import (
    get_model_versions,
    models_to_literal,
    predict_from_struct,
)
from faregauge.models.trend import TREND_FEATURES, aggregate_fare_windows
from faregauge.operators.frames import rows_to_literal, create_small_df
from faregauge.operators.ordered import search_sorted_right
from faregauge.operators.quantiles import exact_quantiles
from faregauge.operators.windows import with_time_of_day


def error_by_day(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Compute bias, MAE, RMSE and R-squared per UTC day. R-squared is null if a day's scored fares are all equal."""
    residual = F.col("residual")
    fare = F.when(residual.isNotNull(), F.col("fare_amount"))
    r2 = F.when(
        F.min(fare) < F.max(fare),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop(fare)),
    )
    return (
        with_fare_scores(rides.filter(F.col("event_time").isNotNull()), model)
        .groupBy(utc_date("event_time").alias("ride_date"))
        .agg(
            F.count("*").alias("n_rides"),
            F.count(residual).alias("n_scored"),
            errors.bias(),
            errors.mae(),
            errors.rmse(),
            r2.alias("r2"),
        )
    )


def error_by_distance(
    rides: DataFrame, model: LinearModel, band_km: int = 5
) -> DataFrame:
    """Compute bias and the exact median and 95th percentile deviation per distance band.

    Negative distances are clamped to the first band, and distances at or above the expected maximum to the last.
    """
    clamped_distance = F.least(
        F.greatest("distance_km", F.lit(-band_km)), F.lit(DISTANCE_RANGE[1])
    )
    band = (F.floor(clamped_distance / band_km) * band_km).cast("int")
    scored = score_complete_rides(rides, model).withColumn("band_start_km", band)
    means = scored.groupBy("band_start_km").agg(
        F.count("*").alias("n_rides"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("predicted_fare").alias("avg_predicted"),
        errors.bias(),
    )
    quantiles = exact_quantiles(
        scored,
        ["band_start_km"],
        "deviation",
        {"median_deviation": 0.5, "p95_deviation": 0.95},
    )
    return means.join(quantiles.drop("n_values"), "band_start_km")


def band_coverage(
    rides: DataFrame, lower_model: LinearModel, upper_model: LinearModel
) -> DataFrame:
    """Compute the fractions of fares strictly below and strictly above the prediction interval, per UTC day."""
    fare = F.col("fare_amount")
    return (
        rides.filter(has_distance_and_fare() & F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("ride_date"))
        .agg(
            F.count("*").alias("n_rides"),
            (F.count_if(fare < lower_model.prediction()) / F.count("*")).alias(
                "share_below"
            ),
            (F.count_if(fare > upper_model.prediction()) / F.count("*")).alias(
                "share_above"
            ),
        )
    )


def rank_fare_models(rides: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank every registered fare model on the rides that have a distance and a fare."""
    return rank_models(
        rides.filter(has_distance_and_fare()),
        FARE_FEATURES,
        "fare_amount",
        registry,
        "n_rides",
    )


def rank_trend_models(rides: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank every registered trend model on the rides' five-minute average fares."""
    return rank_models(
        with_time_of_day(aggregate_fare_windows(rides)),
        TREND_FEATURES,
        "avg_fare",
        registry,
        "n_windows",
    )


def rank_models(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    registry: DataFrame,
    count_col: str,
) -> DataFrame:
    """Rank every registered model by its RMSE from `measure_models`, breaking ties by highest model id."""
    models = [model for _, model in get_model_versions(registry)]
    metrics_by_id = {
        row.model_id: tuple(row)
        for row in measure_models(df, features, label_col, models).collect()
    }
    results = [
        metrics_by_id.get(model.model_id, (model.model_id, 0, None, None, None, 0))
        for model in models
    ]
    results.sort(key=lambda result: (result[-2] or 0.0, -result[0]))
    return create_small_df(
        df.sparkSession,
        [(*result, rank) for rank, result in enumerate(results, start=1)],
        f"model_id bigint, {count_col} bigint, bias double, mae double, rmse double, n_closest bigint, rank_no int",
    )


def measure_models(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    models: Sequence[LinearModel],
) -> DataFrame:
    """Compute error metrics for all models in a single scan, with partial aggregation before the shuffle.

    `n_closest` counts the rows where a model has the lowest absolute error, breaking ties by highest model id.
    """
    models_by_id_desc = models_to_literal(
        sorted(models, key=lambda model: -model.model_id), features
    )
    residuals = F.transform(
        models_by_id_desc,
        lambda model: F.col(label_col) - predict_from_struct(model, features),
    )
    closest_index = F.array_position("deviations", F.array_min("deviations")) - 1
    return (
        df.select(residuals.alias("residuals"))
        .withColumn(
            "deviations", F.transform("residuals", lambda residual: F.abs(residual))
        )
        .select("residuals", closest_index.alias("closest"))
        .select("closest", F.posexplode("residuals").alias("place", "residual"))
        .groupBy(models_by_id_desc[F.col("place")]["model_id"].alias("model_id"))
        .agg(
            F.count("*").alias("n_rows"),
            errors.bias(),
            errors.mae(),
            errors.rmse(),
            F.count_if(F.col("place") == F.col("closest")).alias("n_closest"),
        )
    )


def score_as_of_arrival(rides: DataFrame, registry: DataFrame) -> DataFrame:
    """Score each ride that has a distance using the latest model version as of its `received_at` time.

    The point-in-time lookup needs no shuffle or join. Rides received before the first model was saved get a null
    model id and null scores.
    """
    versions = get_model_versions(registry)
    saved_times = rows_to_literal(
        [[saved_at] for saved_at, _ in versions], "saved_at bigint"
    )["saved_at"]
    n_saved = search_sorted_right(
        saved_times, len(versions), F.unix_micros("received_at")
    )
    active_model = F.get(
        models_to_literal([model for _, model in versions], FARE_FEATURES), n_saved - 1
    )
    predicted = predict_from_struct(F.col("model"), FARE_FEATURES)
    deviation = F.abs(finite(F.col("fare_amount")) - predicted).alias("deviation")
    scored = rides.filter(has_distance()).withColumn("model", active_model)
    return scored.select(
        "record_id",
        "trip_id",
        "model.model_id",
        predicted.alias("predicted_fare"),
        deviation,
    )
