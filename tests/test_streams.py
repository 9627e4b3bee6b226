"""Tests for streaming jobs across micro-batches, restarts and crashes. The corrupt lines are synthetic test data."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from faregauge import jobs
from faregauge.cli import table_jobs
from faregauge.models.fare import build_fare_model, fit_fare_model, get_rate_per_km
from faregauge.models.linear import NoTrainingData
from faregauge.models.store import load_model, save_model
from faregauge.operators.windows import Windowing
from faregauge.plans import audits, serving, sql
from faregauge.sources.feed import stream_lines
from faregauge.sources.tables import read_table
from faregauge.streaming import sinks
from tests.support import (
    add_lines,
    add_rows,
    assert_same_table,
    feed_line,
    drop_last_commit,
    query,
    ride,
    collect_sorted_rows,
    utc,
)

# Fares are 5 + 2 × distance, and the two windows' averages are 15 + minute.
HISTORY_CSV_LINES = (
    "trip_id,driver_id,distance_km,fare_amount,timestamp",
    "a,1,5,15,2024-02-01 10:00:00",
    "b,2,10,25,2024-02-01 10:10:00",
    "c,3,n/a,,unknown",
)


@pytest.fixture
def growing_dir(tmp_path):
    """Create a data directory with models but no rides. Predicted fares are 5 + 2 × distance, averages 30 + minute."""
    add_rows(tmp_path / "data", "fare_models", [(1, utc("00:00"), 5.0, 2.0)])
    add_rows(tmp_path / "data", "trend_models", [(1, utc("00:00"), 30.0, 0.0, 1.0)])
    return tmp_path / "data"


def test_fare_job_trains_once_and_scores_each_line_exactly_once(spark, tmp_path):
    history_dir = add_lines(tmp_path / "history", *HISTORY_CSV_LINES)
    feed_dir = tmp_path / "feed"
    paths = f"{tmp_path}/model", str(feed_dir), f"{tmp_path}/scores"
    add_lines(
        feed_dir,
        feed_line(trip_id="x", fare_amount=20),
        "not json",
        feed_line(distance_km=None),
    )
    first_run = jobs.start_fare_job(spark, history_dir, *paths)
    sinks.run(first_run.query)
    drop_last_commit(tmp_path / "scores")
    add_lines(feed_dir, feed_line(trip_id="y", distance_km=-5, fare_amount="7"))
    second_run = jobs.start_fare_job(spark, None, *paths)
    sinks.run(second_run.query)

    assert (
        first_run.fit.n == 2
        and second_run.fit is None
        and second_run.model == first_run.model
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scores")) == [
        ("x", 1, 10, 20, approx(25), approx(5)),
        ("y", 1, -5, None, approx(-5), None),
    ]


def test_late_ride_updates_only_open_windows(spark, tmp_path, caplog):
    caplog.set_level("INFO", "faregauge")
    history_dir = add_lines(tmp_path / "history", *HISTORY_CSV_LINES)
    output_dir = f"{tmp_path}/scores"
    for batch in (
        {"10:00:30": 10, "10:01:00": 20, "10:04:00": 30, "10:04:10": 40},
        {"10:00:45": 100, "09:50:00": 999, "10:20:00": 50},
    ):
        feed_dir = add_lines(
            tmp_path / "feed",
            *(feed_line(time, fare_amount=fare) for time, fare in batch.items()),
        )
        job = jobs.start_trend_job(
            spark, history_dir, f"{tmp_path}/model", feed_dir, output_dir
        )
        sinks.run(job.query)

    expected_averages = {
        "09:56": 10,
        "09:57": 15,
        "09:58": 15,
        "09:59": 130 / 3,
        "10:00": 40,
        "10:01": 30,
    }
    expected_averages |= {"10:02": 35, "10:03": 35, "10:04": 35}
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (
            utc(start),
            utc(start) + timedelta(minutes=5),
            approx(average),
            approx(15 + utc(start).minute),
        )
        for start, average in expected_averages.items()
    ]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 5
    assert "3 rows read, 8 window updates too late" in caplog.text


def test_follow_mode_processes_new_files_with_configured_windows(spark, tmp_path):
    history_dir = add_lines(tmp_path / "history", *HISTORY_CSV_LINES)
    feed_dir = add_lines(tmp_path / "feed", feed_line("10:10"))
    hourly_config = Windowing(timedelta(hours=1), timedelta(minutes=30), timedelta(0))
    options = jobs.RunOptions(follow=True, every=timedelta(milliseconds=100))
    job = jobs.start_trend_job(
        spark,
        history_dir,
        f"{tmp_path}/model",
        feed_dir,
        f"{tmp_path}/scores",
        hourly_config,
        options=options,
    )
    try:
        job.query.processAllAvailable()
        add_lines(tmp_path / "feed", feed_line("10:30"))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scores")) == [
        (utc("09:30"), utc("10:30"), 25, 20)
    ]


def test_fare_job_supports_console_sink_and_max_files_per_batch(spark, tmp_path):
    save_model(spark, build_fare_model(5, 2), f"{tmp_path}/model")
    for _ in range(2):
        feed_dir = add_lines(tmp_path / "feed", *[feed_line()] * 25)
    options = jobs.RunOptions(max_files_per_batch=1)
    streaming_query = jobs.start_fare_job(
        spark, None, f"{tmp_path}/model", feed_dir, jobs.CONSOLE, options=options
    ).query
    sinks.run(streaming_query)
    assert "Console" in streaming_query.lastProgress.sink.description
    assert [
        progress.sink.numOutputRows for progress in streaming_query.recentProgress
    ] == [25, 25]


def test_follow_mode_propagates_query_exception(spark, tmp_path):
    def fail_batch(*_):
        raise OSError("made-up failure")

    lines_df = stream_lines(spark, add_lines(tmp_path / "feed", feed_line()))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        sinks.run(
            sinks.Sink(f"{tmp_path}/output", follow=True).for_each_batch(
                lines_df, fail_batch
            )
        )


def test_misconfigured_job_fails_before_stream_starts(spark, tmp_path):
    with pytest.raises(NoTrainingData, match="no history"):
        jobs.start_fare_job(
            spark, None, f"{tmp_path}/model", str(tmp_path), jobs.CONSOLE
        )
    with pytest.raises(ValueError, match="without losing rides"):
        jobs.start_trend_job(
            spark,
            None,
            "model",
            "feed",
            "output",
            options=jobs.RunOptions(max_files_per_batch=1),
        )
    save_model(spark, build_fare_model(5, 2), f"{tmp_path}/model")
    with pytest.raises(FileExistsError, match="cannot be resumed"):
        jobs.start_fare_job(
            spark, None, f"{tmp_path}/model", "tcp://localhost", str(tmp_path)
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_feed_health", "ride_feed"),
        ("stream_score_trips_once", "rides"),
        ("stream_driver_overcharge_streaks", "rides"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_crash(
    spark, rough_dir, tmp_path, name, table
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        rough_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = pq.read_table(f"{rough_dir}/{table}.parquet")
    rows = rows.sort_by(
        [("received_at", "ascending"), (rows.column_names[0], "ascending")]
    )
    for batch_index, batch in enumerate([rows[:300], rows[300:620], rows[620:]]):
        result_df = table_jobs()[name](
            spark, add_rows(data_dir, table, batch), str(output_dir)
        )
        if batch_index == 1:
            drop_last_commit(output_dir)
    assert_same_table(result_df, query(rough_dir, sql.load_query(name)))


def test_overcharge_streak_spans_batches_and_alerts_only_on_third_ride(
    spark, growing_dir, tmp_path
):
    def make_overcharged_ride(record_id):
        return ride(record_id, fare_amount=40.0)

    for batch in (
        [make_overcharged_ride(1), ride(2, fare_amount=None)],
        [ride(3, driver_id=2)],
        [make_overcharged_ride(4), make_overcharged_ride(5)],
        [make_overcharged_ride(6), make_overcharged_ride(7)],
    ):
        data_dir = add_rows(growing_dir, "rides", batch)
        alerts_df = serving.stream_driver_overcharge_streaks(
            spark, data_dir, f"{tmp_path}/alerts"
        )
    assert collect_sorted_rows(alerts_df) == [(5, 1, utc("10:00"), 1, 45.0)]


def test_buffers_rides_across_restarts_until_window_closes_and_drops_late_rides(
    spark, growing_dir, tmp_path
):
    def process_batch(*batch):
        return collect_sorted_rows(
            serving.stream_both_models(
                spark, add_rows(growing_dir, "rides", batch), f"{tmp_path}/scores"
            )
        )

    assert (
        process_batch(
            ride(1, "10:01", fare_amount=20), ride(2, "10:05:59", fare_amount=None)
        )
        == []
    )
    expected = [(1, utc("10:00"), 25, 5, 30, 30)]
    assert (
        process_batch(
            ride(3, "10:02", fare_amount=40, distance_km=None),
            ride(4, "10:06", fare_amount=28),
        )
        == expected
    )
    drop_last_commit(tmp_path / "scores")
    expected += [(2, utc("10:05"), 25, None, 28, 35), (4, utc("10:05"), 25, 3, 28, 35)]
    assert process_batch(ride(5, "10:03"), ride(6, "10:30")) == expected


def test_model_error_state_of_open_window_survives_restart(
    spark, growing_dir, tmp_path
):
    for batch in (
        [ride(1, fare_amount=26), ride(2, distance_km=None)],
        [ride(3, fare_amount=18), ride(4, "10:06")],
    ):
        data_dir = add_rows(growing_dir, "rides", batch)
        windows_df = serving.stream_window_model_error(
            spark, data_dir, f"{tmp_path}/errors"
        )
    assert collect_sorted_rows(windows_df) == [
        (utc("10:00"), utc("10:05"), 3, 2, -3, 5, 7)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_trend_scores",
        "fare_stream_model_swap",
        "stream_running_window_fares",
        "stream_fare_model_refresh",
    ],
)
def test_replay_resumes_from_checkpoint_after_crash(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    def run_and_crash(streaming_query):
        sinks.run(streaming_query)
        drop_last_commit(tmp_path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(serving, "run", run_and_crash)
        table_jobs()[name](spark, rough_dir, str(tmp_path))
    assert_same_table(
        table_jobs()[name](spark, rough_dir, str(tmp_path)),
        query(rough_dir, sql.load_query(name)),
    )


def test_single_high_fare_triggers_surge_alert(spark, growing_dir):
    fares = {
        "10:01": 37.6,
        "10:06": 43.75,
        "10:11": 40,
        "10:12": 70,
        "10:13": None,
        "10:16": 999,
    }
    rides = [
        ride(n, time, fare_amount=fare) for n, (time, fare) in enumerate(fares.items())
    ]
    assert collect_sorted_rows(
        serving.stream_surge_alerts(spark, add_rows(growing_dir, "rides", rides))
    ) == [
        (utc("10:00"), utc("10:05"), 1, 37.6, 30),
        (utc("10:10"), utc("10:15"), 2, 55, 40),
    ]


def test_feed_health_counts_lines_by_first_rejection_reason(spark, growing_dir):
    field_overrides = [
        {},
        {},
        {"distance_km": None, "fare_amount": None},
        {"timestamp": "soon"},
        {"fare_amount": 151},
    ]
    lines = [
        (0, utc("10:04"), line)
        for line in ["{", *(feed_line(**overrides) for overrides in field_overrides)]
    ]
    data_dir = add_rows(growing_dir, "ride_feed", [*lines, (1, utc("10:06"), "")])
    assert collect_sorted_rows(audits.stream_feed_health(spark, data_dir)) == [
        (utc("10:00"), utc("10:05"), 6, 2, 1, 1, 0, 1, 1)
    ]


def test_initial_backlog_retains_pre_epoch_windows(spark, growing_dir):
    times = ["1969-07-20 20:17", "10:00"]
    add_rows(
        growing_dir,
        "ride_feed",
        [(n, utc("10:00"), feed_line(time)) for n, time in enumerate(times)],
    )
    data_dir = add_rows(
        growing_dir, "rides", [ride(n, time) for n, time in enumerate(times)]
    )
    for job, minutes in [
        (serving.stream_trend_scores, range(13, 18)),
        (serving.stream_approx_median_fare, range(13, 18)),
        (serving.stream_window_model_error, [15]),
    ]:
        assert [row[0] for row in collect_sorted_rows(job(spark, data_dir))] == [
            utc(f"1969-07-20 20:{n}") for n in minutes
        ]


def test_incremental_model_refresh_matches_batch_fit(spark, growing_dir, tmp_path):
    rides = [
        ride(km, f"2024-03-0{1 + km % 2} 10:00", distance_km=km, fare_amount=km * km)
        for km in range(9)
    ]
    data_dir = add_rows(growing_dir, "rides", rides)
    serving.stream_fare_model_refresh(spark, data_dir, f"{tmp_path}/output")
    refreshed_model = load_model(spark, f"{tmp_path}/output/model")
    batch_model = fit_fare_model(read_table(spark, data_dir, "rides")).model
    assert (get_rate_per_km(refreshed_model), refreshed_model.intercept) == approx(
        (get_rate_per_km(batch_model), batch_model.intercept)
    )
