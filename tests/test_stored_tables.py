"""Tests that table overwrites and upserts stay consistent when a job is rerun or fails mid-write."""

from datetime import date

import pytest

from faregauge import storage
from faregauge.plans import scoring, trends
from faregauge.sources.tables import read_table
from faregauge.sources.trip_table import FEED_ORIGIN, TripTable, to_trip_records
from faregauge.sources.window_table import FareWindowTable
from tests.support import assert_same_table, make_df, ride, collect_sorted_rows, utc


def crash(*_):
    raise InterruptedError


def create_trip_records(spark, origin, *versions):
    rows = [
        ride(record_id, time, trip_id=trip_id, fare_amount=fare)
        for trip_id, time, record_id, fare in versions
    ]
    return to_trip_records(make_df(spark, rows, "rides"), origin, "record_id")


@pytest.mark.parametrize("job", [scoring.batch_fare_scores, trends.batch_trend_scores])
def test_rerun_overwrites_only_its_own_output(
    spark, sample_dir, rough_dir, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("keep")
    job(spark, sample_dir, str(tmp_path))
    assert_same_table(job(spark, rough_dir, str(tmp_path)), job(spark, rough_dir))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("compact_every", [2, 100])
def test_upsert_keeps_latest_trip_record_regardless_of_batch_order(
    spark, tmp_path, compact_every
):
    table = TripTable(spark, str(tmp_path), compact_every)
    table.create(
        create_trip_records(
            spark,
            "rides",
            ("kept", "10:00", 9, 1),
            ("tied", "10:00", 8, 1),
            ("amended", "10:00", 7, 1),
        )
    )
    newer_df = create_trip_records(
        spark, FEED_ORIGIN, ("amended", "12:00", 1, 3), ("tied", "10:00", 3, 3)
    )
    older_df = create_trip_records(
        spark,
        FEED_ORIGIN,
        ("amended", "11:00", 4, 2),
        ("tied", "10:00", 2, 2),
        ("new", "09:00", 5, 2),
    )
    for batch_id, batch_df in enumerate([newer_df, older_df, older_df]):
        table.upsert(batch_df, batch_id)
    fares = dict(collect_sorted_rows(table.read().select("trip_id", "fare_amount")))
    assert fares == {"kept": 1, "new": 2, "tied": 3, "amended": 3}


def test_read_ignores_uncommitted_trip_batch(spark, tmp_path, monkeypatch):
    table = TripTable(spark, str(tmp_path))
    table.create(create_trip_records(spark, "rides", ("a", "10:00", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "touch", crash)
        table.upsert(
            create_trip_records(spark, FEED_ORIGIN, ("lost", "11:00", 2, 2)), 0
        )
    assert table.read().count() == 1
    table.upsert(create_trip_records(spark, FEED_ORIGIN, ("b", "11:00", 3, 3)), 0)
    assert collect_sorted_rows(table.read().select("trip_id")) == [("a",), ("b",)]


def test_repeated_upsert_writes_no_new_data_files(spark, tmp_path):
    table = TripTable(spark, str(tmp_path))
    table.create(create_trip_records(spark, "rides", ("a", "10:00", 1, 1)))
    batch_df = create_trip_records(
        spark, FEED_ORIGIN, ("b", "11:00", 2, 2), ("b", "12:00", 3, 3)
    )
    for operation in (lambda: table.upsert(batch_df, 0), table.compact):
        operation()
        files_before = sorted(tmp_path.rglob("*.parquet"))
        table.upsert(batch_df, 0)
        assert sorted(tmp_path.rglob("*.parquet")) == files_before
    assert spark.read.parquet(f"{tmp_path}/changes/0").count() == 1


def test_window_table_handles_duplicate_and_out_of_order_loads(
    spark, rough_dir, tmp_path
):
    rides_df = read_table(spark, rough_dir, "rides")
    table = FareWindowTable(spark, str(tmp_path))
    table.apply_loads(rides_df.filter(rides_df.received_at >= utc("2024-03-13 00:00")))
    table.apply_loads(rides_df)
    assert_same_table(table.read(), trends.window_table_refresh(spark, rough_dir))


def test_reload_completes_partially_loaded_day(spark, tmp_path):
    morning_rides = [ride(1, fare_amount=20), ride(2, fare_amount=None)]
    evening_rides = [ride(3, fare_amount=40, received_at=utc("22:00"))]
    table = FareWindowTable(spark, str(tmp_path))
    for load in (morning_rides, morning_rides + evening_rides):
        table.apply_loads(make_df(spark, load, "rides"))
    assert collect_sorted_rows(table.read()) == [
        (utc("10:00"), 3, 30, date(2024, 3, 1))
    ]


def test_full_reload_rewrites_only_changed_partitions(spark, tmp_path):
    table = FareWindowTable(spark, str(tmp_path))
    unchanged_ride = ride(1, "2024-03-01 10:00")
    table.apply_loads(
        make_df(spark, [unchanged_ride, ride(2, "2024-03-02 10:00")], "rides")
    )
    files_before = sorted(tmp_path.glob("window_date=2024-03-01/*"))
    updated_ride = ride(2, "2024-03-02 10:00", fare_amount=31)
    new_ride = ride(3, "2024-03-03 10:00")
    table.apply_loads(make_df(spark, [unchanged_ride, updated_ride, new_ride], "rides"))

    assert (
        files_before
        and sorted(tmp_path.glob("window_date=2024-03-01/*")) == files_before
    )
    assert [row[1:3] for row in collect_sorted_rows(table.read())] == [
        (1, 25),
        (1, 31),
        (1, 25),
    ]


def test_late_ride_rewrites_only_its_partition_even_after_crash(
    spark, tmp_path, monkeypatch
):
    table = FareWindowTable(spark, str(tmp_path))
    table.apply_loads(
        make_df(
            spark, [ride(1, "2024-03-01 10:00"), ride(2, "2024-03-02 10:00")], "rides"
        )
    )
    files_before = sorted(tmp_path.glob("window_date=2024-03-02/*"))
    late_df = make_df(
        spark,
        [
            ride(
                3,
                "2024-03-01 10:01",
                fare_amount=35,
                received_at=utc("2024-03-03 08:00"),
            )
        ],
        "rides",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", crash)
        table.apply_loads(late_df)
    table.apply_loads(late_df)

    assert (
        files_before
        and sorted(tmp_path.glob("window_date=2024-03-02/*")) == files_before
    )
    assert collect_sorted_rows(table.read()) == [
        (utc("2024-03-01 10:00"), 2, 30, date(2024, 3, 3)),
        (utc("2024-03-02 10:00"), 1, 25, date(2024, 3, 2)),
    ]
