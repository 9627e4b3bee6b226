"""Test reports against hand-computed results on small tables. The corrupt lines are synthetic."""

from pytest import approx

from faregauge.models.store import load_model
from faregauge.plans import audits, fare_training, retraining, scoring
from tests.support import feed_line, ride, collect_sorted_rows, utc, write_tables

HEADER = "trip_id,driver_id,distance_km,fare_amount,timestamp"
# This model predicts 25 USD for the default 10 km test ride.
FARE_MODELS = [(1, utc("00:00"), 5.0, 2.0)]


def test_amendment_requires_valid_fare_and_alert_withdrawal_requires_non_null_deviation(
    spark, tmp_path
):
    rides = [
        ride(n, fare_amount=fare) for n, fare in enumerate([140, 140, 140, 25, 25])
    ]
    updates = [
        (0, "140.0", 10),
        (1, 30, 10),
        (1, None, 10),
        (2, 30, None),
        (3, 60, 10),
        (4, 25, 10),
    ]
    feed = [
        (
            line_id,
            utc("11:00"),
            feed_line(trip_id=f"trip-{n}", fare_amount=fare, distance_km=km),
        )
        for line_id, (n, fare, km) in enumerate(updates)
    ]
    data_dir = write_tables(
        tmp_path, rides=rides, ride_feed=feed, fare_models=FARE_MODELS
    )
    corrections = scoring.amended_fare_corrections(spark, data_dir)
    assert collect_sorted_rows(
        corrections.select(
            "trip_id", "new_fare_amount", "new_deviation", "alert_change"
        )
    ) == [
        ("trip-1", 30, 5, "withdrawn"),
        ("trip-2", 30, None, None),
        ("trip-3", 60, 35, "raised"),
    ]


def test_audit_reports_zero_counts_for_empty_exports(spark, tmp_path):
    files = {
        "blank": [" "],
        "header": [HEADER],
        "mixed": [HEADER, "a,1,2,9,2024-03-01", "b,1,2,9", "c,1,n/a,9,x", ""],
    }
    lines = [(0, name, line) for name, content in files.items() for line in content]
    assert collect_sorted_rows(
        audits.history_export_audit(spark, write_tables(tmp_path, history_lines=lines))
    ) == [
        ("blank", 0, 0, 0, 0),
        ("header", 0, 0, 0, 0),
        ("mixed", 3, 1, 2, 1),
    ]


def test_promotes_challenger_after_price_increase(spark, tmp_path):
    rides = [
        ride(0, f"2024-03-{d} 10:00", distance_km=km, fare_amount=8 + 2 * km)
        for d in (13, 20)
        for km in (1, 5)
    ]
    stale_ride = ride(0, "2024-03-12 10:00", fare_amount=999)
    data_dir = write_tables(
        tmp_path, rides=[*rides, stale_ride], fare_models=FARE_MODELS
    )
    assert collect_sorted_rows(
        fare_training.fare_model_promotion(spark, data_dir, f"{tmp_path}/model")
    ) == [
        ("challenger", approx(2), approx(8), 2, approx(0), True),
        ("champion", 2, 5, 2, approx(3), False),
    ]
    assert load_model(spark, f"{tmp_path}/model").intercept == approx(8)


def test_superseded_records_are_attributed_to_their_original_window(spark, tmp_path):
    records = [
        ("a", "10:00", 90),
        ("b", "10:01", 20),
        (None, "10:02", 10),
        (None, "10:03", 30),
        ("a", "10:06", 50),
    ]
    rides = [
        ride(n, time, trip_id=trip_id, fare_amount=fare)
        for n, (trip_id, time, fare) in enumerate(records)
    ]
    distortion = audits.repeated_trip_distortion(
        spark, write_tables(tmp_path, rides=rides)
    )
    assert collect_sorted_rows(distortion) == [(utc("10:00"), 4, 1, 37.5, 20)]


def test_change_point_distinguishes_sustained_increase_from_rush_hour_and_surge(
    spark, tmp_path
):
    baseline_fares = [25, 50, 25, 25, 25, 25, 25]
    recent_fares = [25, 50, 75, 25, 25, 30, 30]
    history = [
        ("a", "1", "10", str(fare), f"2024-02-23 1{hour}:30")
        for hour, fare in enumerate(baseline_fares)
    ]
    rides = [
        ride(hour, f"1{hour}:00", fare_amount=fare)
        for hour, fare in enumerate([*recent_fares, 99])
    ]
    data_dir = write_tables(
        tmp_path, ride_history=history, rides=rides, fare_models=FARE_MODELS
    )
    hourly_report = retraining.price_change_point(spark, data_dir)
    assert hourly_report.count() == 7
    assert collect_sorted_rows(hourly_report.filter("chosen")) == [
        (utc("15:00"), 1, 1.2, 1, 1.2, approx(2), True)
    ]


def test_retraining_keeps_latest_valid_record_per_trip_and_overwrites_outputs(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        history_lines=[
            (0, "export", HEADER),
            (1, "export", "a,1,1,99,2024-03-01"),
            (2, "export", ",1,2,9,2024-03-01"),
        ],
        ride_history=[
            ("b", "1", "3", "10", "2024-03-01"),
            ("b", "1", "3", "11", "2024-03-01"),
        ],
        rides=[ride(0, trip_id="a"), ride(1, trip_id=""), ride(2, trip_id="")],
        ride_feed=[(0, utc("11:00"), feed_line(trip_id="a", fare_amount="7"))],
    )
    for _ in range(2):
        (report,) = collect_sorted_rows(
            retraining.retraining_job(spark, data_dir, f"{tmp_path}/output")
        )
    assert report == approx((7, 5, 2, 2, 5, 0, 1.5, 0, 10, 0), abs=1e-9)
    assert spark.read.parquet(f"{tmp_path}/output/training_rides.parquet").count() == 5
    assert load_model(spark, f"{tmp_path}/output/trend_model").intercept == approx(10)
