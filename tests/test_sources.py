"""Tests for the feed, CSV history, synthetic rides and shared storage. The corrupt lines are synthetic test data."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from faregauge import storage
from faregauge.sources.feed import (
    RIDE_COLUMNS,
    decode_lines,
    encode_rides,
    validate_lines,
    stream_lines,
)
from faregauge.sources.history import (
    read_history_csv,
    split_csv_lines,
    parse_history,
    write_history_csv,
)
from faregauge.sources.synthetic import generate_rides
from faregauge.sources.tables import stream_table
from tests.support import add_lines, feed_line, make_df, ride, collect_sorted_rows, utc

HEADER = "trip_id,driver_id,distance_km,fare_amount,timestamp"
FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


def create_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line_text string")


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"trip_id": "a\\u00e9", "driver_id": 1, "distance_km": 2, "fare_amount": 9.5}': (
            "aé",
            1,
            2.0,
            9.5,
        ),
        '{"driver_id": "1", "distance_km": "4.0", "fare_amount": 11}': (
            None,
            None,
            None,
            11.0,
        ),
        '{"distance_km": {"fare_amount": 3}, "driver_id": 2147483648, "trip_id": 17}': (
            "17",
            None,
            None,
            None,
        ),
        '{"distance_km": NaN, "fare_amount": 1e999, "driver_id": 3}': (
            None,
            3,
            None,
            None,
        ),
        '{"quote": {"fare_amount": 1}, "TRIP_ID": "f", "distance_km": 1}': (
            None,
            None,
            1.0,
            None,
        ),
        '{"trip_id": "cut off", "distance_km": 4, "fare_am': (None,) * 4,
        '{"distance_km": 4} and more': (None,) * 4,
        '[{"distance_km": 4}]': (None,) * 4,
        "": (None,) * 4,
    }
    decoded_df = decode_lines(create_lines_df(spark, expected)).select(
        "line_text", *RIDE_COLUMNS[:4]
    )
    assert {
        line: tuple(values) for line, *values in collect_sorted_rows(decoded_df)
    } == expected


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = {
        feed_line(distance_km=1, fare_amount=150, trip_id=None, driver_id="x"): None,
        "null": "malformed",
        feed_line() + ',"x":1': "malformed",
        feed_line() + ',"complete":true} junk': "malformed",
        feed_line() + ',"complete":true}': "malformed",
        '1,"ride":' + feed_line(): "malformed",
        f" {feed_line(note='}', route={})} ": None,
        "{}": "distance",
        feed_line(fare_amount="25", timestamp="unknown"): "fare",
        feed_line(timestamp="2024-02-30 10:00:00", distance_km=900): "time",
        feed_line(fare_amount=4.99): "range",
    }
    assert (
        dict(
            collect_sorted_rows(
                validate_lines(create_lines_df(spark, expected)).select(
                    "line_text", "reason"
                )
            )
        )
        == expected
    )


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.integers(-(2**63), 2**63 - 1),
            FINITE_FLOATS,
            FINITE_FLOATS,
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, values):
    rides_df = make_df(
        spark,
        [(n, *row, utc("10:00:07"), utc("10:01")) for n, row in enumerate(values)],
        "rides",
    )
    columns = [*RIDE_COLUMNS[:4], "event_time"]
    decoded_df = decode_lines(encode_rides(rides_df), *columns, driver_type="bigint")
    assert collect_sorted_rows(decoded_df.select(columns)) == collect_sorted_rows(
        rides_df.select(columns)
    )


def test_encoded_line_is_strict_json_without_non_finite_values(spark):
    rides_df = make_df(
        spark,
        [ride(1, "10:00:07.999", distance_km=math.nan, fare_amount=-math.inf)],
        "rides",
    )
    ((line,),) = collect_sorted_rows(encode_rides(rides_df))
    assert json.loads(line) == {
        "trip_id": "trip-1",
        "driver_id": 1,
        "timestamp": "2024-03-01 10:00:07",
    }


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    for feed in ("tcp://localhost:9999", str(tmp_path)):
        lines_df = stream_lines(spark, feed)
        assert lines_df.isStreaming and lines_df.dtypes == [("line_text", "string")]


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rides.parquet"):
        stream_table(spark, str(tmp_path), "rides")


def test_csv_round_trip_preserves_schema_and_values(spark, tmp_path):
    history_df = make_df(
        spark,
        [('a,"b"\\', " 007", "1e1", None, "unknown "), ("réservé", *[None] * 4)],
        "ride_history",
    )
    write_history_csv(history_df, f"{tmp_path}/csv")
    stored_df = read_history_csv(spark, f"{tmp_path}/csv")
    assert stored_df.dtypes == history_df.dtypes and collect_sorted_rows(
        stored_df
    ) == collect_sorted_rows(history_df)


def test_missing_fields_in_malformed_csv_lines_parse_as_null(spark, tmp_path):
    csv_dir = add_lines(
        tmp_path / "csv",
        HEADER,
        "a,1,2.5,9,2024-03-01 10:00:00,extra",
        "b,1,4",
        "export interrupted",
    )
    rides_df = parse_history(
        read_history_csv(spark, csv_dir), "distance_km", "fare_amount", "event_time"
    )
    assert collect_sorted_rows(rides_df) == [
        (None, None, None),
        (2.5, 9.0, utc("10:00")),
        (4.0, None, None),
    ]


def test_rejects_csv_files_with_mismatched_column_order(spark, tmp_path):
    add_lines(tmp_path / "csv", HEADER, "a,1,2.5,9,2024-03-01")
    csv_dir = add_lines(
        tmp_path / "csv",
        "trip_id,driver_id,fare_amount,distance_km,timestamp",
        "a,1,9,2.5,2024-03-01",
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        parse_history(read_history_csv(spark, csv_dir), "fare_amount").collect()


def test_split_csv_lines_handles_varying_field_counts(spark):
    lines_df = create_lines_df(
        spark, [HEADER, "", "  ", '"a,b", 1,,9,x', "c,1", "d,1,2,9,x,y"]
    )
    assert collect_sorted_rows(split_csv_lines(lines_df)) == [
        ("a,b", " 1", None, "9", "x", True),
        ("c", "1", None, None, None, False),
        ("d", "1", "2", "9", "x", False),
    ]


def test_split_csv_lines_handles_very_wide_rows(spark):
    lines_df = create_lines_df(
        spark,
        ['"a,""b",1,2,9,x' + ",y" * 21_000, f'"{"," * 30_000}",1,2,9,x', "," * 19_999],
    )
    assert collect_sorted_rows(split_csv_lines(lines_df)) == [
        (None, None, None, None, None, False),
        ("," * 30_000, "1", "2", "9", "x", True),
        ('a,"b', "1", "2", "9", "x", False),
    ]


def test_synthetic_rides_depend_only_on_seed_and_ride_number(spark):
    small_df = generate_rides(spark, 50)
    large_df = generate_rides(spark, 5000)
    assert collect_sorted_rows(small_df) == collect_sorted_rows(
        large_df.filter(F.col("ride_no") < 50)
    )
    assert not set(collect_sorted_rows(small_df)) & set(
        collect_sorted_rows(generate_rides(spark, 50, seed=7))
    )
    in_range = "driver_id BETWEEN 1 AND 100 AND distance_km BETWEEN 1 AND 50 AND fare_amount BETWEEN 5 AND 150"
    assert large_df.filter(in_range).select("trip_id").distinct().count() == 5000


def test_scratch_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with storage.scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        storage.write_text(spark, f"{scratch_dir}/note", "réservé")
        assert storage.read_text(spark, f"{scratch_dir}/note") == "réservé"
    assert not Path(scratch_dir).exists()


def test_write_text_overwrites_file_when_plain_rename_fails(
    spark, tmp_path, monkeypatch
):
    storage.write_text(spark, f"{tmp_path}/note", "old")
    local_fs, path = storage._resolve_small_file(spark, f"{tmp_path}/note")
    methods = {
        name: getattr(local_fs, name)
        for name in ("create", "open", "getUri", "getConf")
    }
    stub_fs = SimpleNamespace(**methods, rename=lambda *_: False)
    monkeypatch.setattr(storage, "_resolve_small_file", lambda *_: (stub_fs, path))
    storage.write_text(spark, f"{tmp_path}/note", "new")
    assert storage.read_text(spark, f"{tmp_path}/note") == "new"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(session)
