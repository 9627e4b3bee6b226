"""Tests that streams read each file of a table exactly once, regardless of table layout or file arrival time."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faregauge.cli import table_jobs
from faregauge.operators.frames import session_settings
from faregauge.plans import serving, sql
from faregauge.sources.feed import stream_lines
from faregauge.sources.tables import read_table
from faregauge.streaming import replay
from faregauge.streaming.sinks import append_available_now
from tests.support import (
    add_lines,
    add_rows,
    assert_same_table,
    feed_line,
    query,
    collect_sorted_rows,
    utc,
)

STREAMED_TABLES = ("ride_feed", "rides")
REPLAY_JOBS = [
    "stream_trend_scores",
    "fare_stream_model_swap",
    "stream_running_window_fares",
    "stream_fare_model_refresh",
]


def copy_tables_except_rides(source_dir, target_dir):
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in STREAMED_TABLES)),
    )
    return target_dir


def add_day_partitions(source_dir, target_dir, day_slice=slice(None)):
    for name in STREAMED_TABLES:
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        days = pc.strftime(rows["received_at"], "%Y-%m-%d")
        for day in sorted(days.unique().to_pylist())[day_slice]:
            partition_rows = rows.filter(pc.equal(days, day))
            partition_dir = target_dir / f"{name}.parquet/day={day}"
            partition_dir.mkdir(parents=True)
            for file_index, chunk in enumerate(
                [partition_rows[:9], partition_rows[9:20], partition_rows[20:]]
            ):
                pq.write_table(chunk, partition_dir / f"{file_index}.parquet")
    return str(target_dir)


def get_expected_result(spark, data_dir, name):
    return (
        query(data_dir, sql.load_query(name))
        if name in sql.names()
        else table_jobs()[name](spark, data_dir)
    )


@pytest.mark.parametrize("name", REPLAY_JOBS)
def test_replay_resumed_with_new_partitions_matches_full_run(
    spark, rough_dir, tmp_path, name
):
    data_dir = copy_tables_except_rides(rough_dir, tmp_path / "data")
    for day_slice in (slice(2), slice(2, None)):
        result_df = table_jobs()[name](
            spark,
            add_day_partitions(rough_dir, data_dir, day_slice),
            f"{tmp_path}/output",
        )
    assert_same_table(result_df, get_expected_result(spark, rough_dir, name))


def test_replay_supports_source_and_staging_on_different_file_systems(
    spark, rough_dir, tmp_path
):
    data_dir = copy_tables_except_rides(rough_dir, tmp_path / "data")
    lines = pq.read_table(f"{rough_dir}/ride_feed.parquet").sort_by("received_at")
    for chunk in (lines[:5], lines[5:]):
        add_rows(data_dir, "ride_feed", chunk)
    with session_settings(
        spark, {"fs.viewfs.mounttable.remote.link./data": f"file://{data_dir}"}
    ):
        result_df = serving.fare_stream_model_swap(spark, "viewfs://remote/data")
    assert_same_table(
        result_df, get_expected_result(spark, rough_dir, "fare_stream_model_swap")
    )


def test_late_arriving_files_are_read_once_in_numeric_delivery_order(spark, tmp_path):
    def append_and_replay(*files):
        for line_ids in files:
            add_rows(
                tmp_path / "é 100%, or so",
                "ride_feed",
                [(n, utc("10:00"), "") for n in line_ids],
            )
        feed_df = read_table(spark, f"{tmp_path}/é 100%, or so", "ride_feed").select(
            "line_id"
        )
        return [
            (
                delivery_number,
                [
                    n
                    for (n,) in collect_sorted_rows(
                        append_available_now(lines_df, f"{tmp_path}/seen")
                    )
                ],
            )
            for delivery_number, lines_df in replay.replay_deliveries(
                feed_df, F.floor(F.col("line_id") / 10), f"{tmp_path}/kept, too"
            )
        ]

    assert append_and_replay([100], [-5, 90]) == [
        (-1, [-5]),
        (9, [-5, 90]),
        (10, [-5, 90, 100]),
    ]
    assert append_and_replay([91], [92, 110]) == [
        (9, [-5, 90, 91, 92, 100]),
        (11, [-5, 90, 91, 92, 100, 110]),
    ]
    assert append_and_replay() == [(11, [-5, 90, 91, 92, 100, 110])]


def test_feed_is_read_in_correct_format_regardless_of_name_or_nesting(spark, tmp_path):
    add_rows(tmp_path, "ride_feed", [(0, utc("10:00"), feed_line())])
    shutil.copytree(tmp_path / "ride_feed.parquet", tmp_path / "recorded")
    (tmp_path / "lines").mkdir()
    add_lines(tmp_path / "lines/day=1", feed_line())
    formats = {"ride_feed.parquet/": None, "recorded": "parquet", "lines": None}
    for index, (feed_dir, feed_format) in enumerate(formats.items()):
        lines_df = stream_lines(
            spark, f"{tmp_path}/{feed_dir}", feed_format=feed_format
        )
        assert collect_sorted_rows(
            append_available_now(lines_df, f"{tmp_path}/output-{index}")
        ) == [(feed_line(),)]
