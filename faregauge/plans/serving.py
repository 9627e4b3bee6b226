"""Jobs that run streaming scoring queries over the recorded feed and rides, and return their output.

Rerunning a job with the same `output` resumes from its checkpoint and processes any new files. Most jobs stream a table
as a single backlog. Jobs that depend on what happens between arrivals replay it in batches instead, restarting the
query for each batch.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from faregauge.jobs import StartedJob, start_fare_job, start_trend_job
from faregauge.models.fare import FARE_COLUMNS, FARE_FEATURES
from faregauge.models.registry import get_latest_models
from faregauge.models.store import model_exists, load_model, save_model
from faregauge.models.trend import TREND_COLUMNS, TREND_FEATURES
from faregauge.plans.inputs import (
    load_current_fare_model,
    load_current_trend_model,
    history_files,
    read_rides,
)
from faregauge.sources.feed import decode_lines
from faregauge.sources.tables import (
    read_table,
    stream_table,
    stream_table_in_batches,
    table_path,
)
from faregauge.storage import unique_folder_path
from faregauge.streaming import combined, fares, refresh, replay, streaks, trends
from faregauge.streaming.sinks import Sink, append_available_now, read_output, run
from faregauge.streaming.state import window_state_settings


def fare_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fare job end to end: train on the CSV history if no saved model exists, then score the feed's rides."""
    return _run_end_to_end(
        spark,
        data_dir,
        start_fare_job,
        output or unique_folder_path(spark, "fare-job"),
        fares.FARE_SCORES_SCHEMA,
    )


def fare_trend_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the trend job end to end: train if no saved model exists, then score the feed's closed sliding windows."""
    return _run_end_to_end(
        spark,
        data_dir,
        start_trend_job,
        output or unique_folder_path(spark, "trend-job"),
        trends.TREND_SCORES_SCHEMA,
    )


def stream_fare_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy the current registered fare model and score the feed without retraining."""
    model_path, sink = _model_path_and_sink(
        output or unique_folder_path(spark, "fare-scores")
    )
    save_model(spark, load_current_fare_model(spark, data_dir), model_path)
    model = load_model(spark, model_path, FARE_FEATURES)
    return append_available_now(
        fares.score_feed_lines(
            stream_table_in_batches(spark, data_dir, "ride_feed"), model
        ),
        sink.folder,
    )


def stream_trend_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy the current registered trend model and score the feed in daily batches; closed windows drop late rides."""
    model_path, sink = _model_path_and_sink(
        output or unique_folder_path(spark, "trend-scores")
    )
    save_model(spark, load_current_trend_model(spark, data_dir), model_path)
    for _, lines in replay.replay_deliveries(
        _read_feed_lines(spark, data_dir), replay.split_by_day(), keep_in=output
    ):
        model = load_model(spark, model_path, TREND_FEATURES)
        run(
            sink.append(
                trends.score_closed_windows(decode_lines(lines, *TREND_COLUMNS), model),
                window_state_settings(spark),
            )
        )
    return read_output(spark, sink.folder, trends.TREND_SCORES_SCHEMA)


def fare_stream_model_swap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll out a fare model: serve the previous version for the feed's first day, then restart with the latest."""
    model_path, sink = _model_path_and_sink(
        output or unique_folder_path(spark, "fare-scores")
    )
    latest_models = get_latest_models(read_table(spark, data_dir, "fare_models"), 2)
    releases = latest_models[-1], latest_models[0]
    feed = read_table(spark, data_dir, "ride_feed")
    for batch_index, lines in replay.replay_deliveries(
        feed, replay.split_after_first_day(feed), keep_in=output
    ):
        save_model(spark, releases[batch_index], model_path)
        run(
            sink.append(
                fares.score_with_lineage(
                    lines, load_model(spark, model_path, FARE_FEATURES)
                )
            )
        )
    save_model(spark, releases[-1], model_path)
    return read_output(spark, sink.folder, fares.AUDITED_SCORES_SCHEMA)


def stream_fare_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each ride in the feed whose fare deviates from the prediction by more than 20 USD."""
    lines = stream_table_in_batches(spark, data_dir, "ride_feed")
    model = load_current_fare_model(spark, data_dir)
    return append_available_now(
        fares.detect_fare_alerts(lines, model),
        output or unique_folder_path(spark, "fare-alerts"),
    )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a five-minute window closes with fares well above the time-of-day prediction."""
    alerts = trends.detect_surge_alerts(
        stream_table(spark, data_dir, "rides"),
        load_current_trend_model(spark, data_dir),
    )
    return append_available_now(
        alerts,
        output or unique_folder_path(spark, "surge-alerts"),
        window_state_settings(spark),
    )


def stream_score_trips_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the ride stream and score the first valid record received for each trip."""
    model = load_current_fare_model(spark, data_dir)
    sink = Sink(output or unique_folder_path(spark, "trip-scores"))
    run(fares.start_trip_scoring(stream_table(spark, data_dir, "rides"), model, sink))
    return read_output(spark, sink.folder, fares.TRIP_SCORES_SCHEMA)


def stream_running_window_fares(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Publish provisional sliding-window averages immediately, and update them as more feed data arrives."""
    feed = _read_feed_lines(spark, data_dir)
    sink = Sink(output or unique_folder_path(spark, "running-fares"))
    for _, lines in replay.replay_deliveries(
        feed, replay.split_into_parts(feed, n_deliveries), keep_in=output
    ):
        run(trends.start_running_fares(decode_lines(lines, *TREND_COLUMNS), sink))
    return trends.running_fares_table(spark, sink.folder).read()


def stream_window_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the fare model's error and coverage in each closed five-minute window."""
    windows = trends.aggregate_window_errors(
        stream_table(spark, data_dir, "rides"), load_current_fare_model(spark, data_dir)
    )
    return append_available_now(
        windows,
        output or unique_folder_path(spark, "window-errors"),
        window_state_settings(spark),
    )


def stream_driver_overcharge_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a driver charges well above the predicted fare on three consecutive rides."""
    model = load_current_fare_model(spark, data_dir)
    sink = Sink(output or unique_folder_path(spark, "streak-alerts"))
    run(
        streaks.start_streak_alerts(stream_table(spark, data_dir, "rides"), model, sink)
    )
    return read_output(spark, sink.folder, streaks.STREAK_ALERTS_SCHEMA)


def stream_both_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score one stream with both models, returning each ride's deviation and its window's actual and predicted average."""
    models = load_current_fare_model(spark, data_dir), load_current_trend_model(
        spark, data_dir
    )
    sink = Sink(output or unique_folder_path(spark, "combined-scores"))
    run(
        combined.start_combined_scoring(
            stream_table(spark, data_dir, "rides"), *models, sink
        )
    )
    return read_output(spark, sink.folder, combined.COMBINED_SCORES_SCHEMA)


def stream_fare_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the fare model on each day's new rides, then incrementally update it with them."""
    model_path, sink = _model_path_and_sink(
        output or unique_folder_path(spark, "refreshed-fare-model")
    )
    stored_rides = read_rides(spark, data_dir).select("received_at", *FARE_COLUMNS)
    for _, rides in replay.replay_deliveries(
        stored_rides, replay.split_by_day(), keep_in=output
    ):
        run(refresh.start_model_refresh(rides, model_path, sink))
    return refresh.read_model_updates(spark, sink.folder)


def stream_approx_median_fare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each closed sliding window's approximate median fare, which is robust to outliers."""
    medians = trends.aggregate_median_fares(stream_table(spark, data_dir, "rides"))
    return append_available_now(
        medians,
        output or unique_folder_path(spark, "median-fares"),
        window_state_settings(spark),
    )


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_feed").select("received_at", "line_text")


def _model_path_and_sink(folder: str) -> tuple[str, Sink]:
    return f"{folder}/model", Sink(f"{folder}/results")


def _run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StartedJob],
    folder: str,
    schema: str,
) -> DataFrame:
    model_path, sink = _model_path_and_sink(folder)
    with (
        nullcontext()
        if model_exists(spark, model_path)
        else history_files(spark, data_dir)
    ) as history_dir:
        job = start_job(
            spark,
            history_dir,
            model_path,
            table_path(data_dir, "ride_feed"),
            sink.folder,
        )
    run(job.query)
    return read_output(spark, sink.folder, schema)
