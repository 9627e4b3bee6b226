"""Test the string parsers and UTC time functions. The malformed values are synthetic."""

import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faregauge.functions.cells import decimal_number, finite, iso_time, whole_number
from faregauge.functions.clock import (
    MINUTE,
    floor_time,
    utc_date,
    utc_hour_sql,
    utc_minute_sql,
    format_utc,
)
from faregauge.operators.frames import session_settings
from tests.support import make_df, collect_sorted_rows, utc

VALID_DECIMALS = {
    "2.5": 2.5,
    " 2.5\t": 2.5,
    "-4": -4.0,
    "+.5": 0.5,
    "5.": 5.0,
    "1.5E1": 15.0,
    "0": 0.0,
}
INVALID_DECIMALS = [
    None,
    "",
    "-",
    "n/a",
    "$7.5",
    "7,5",
    "3.2 km",
    "NaN",
    "Infinity",
    "1e999",
    "7d",
    "0x1p3",
    "\u00a07",
]
VALID_INTEGERS = {"7": 7, " 007 ": 7, "-3": -3, "2147483647": 2**31 - 1}
INVALID_INTEGERS = [None, "", "D-12", "4.0", "1e2", "2147483648"]
VALID_TIMESTAMPS = {
    "2024-03-01 10:00:05": utc("10:00:05"),
    " 2024-03-01T10:00:05\t": utc("10:00:05"),
    "2024-03-01 10:00:05.25Z": utc("10:00:05.250"),
    "2024-03-01T12:00:05+02:00": utc("10:00:05"),
    "2024-03-01T06:30-03:30": utc("10:00"),
    "2024-03-01": utc("00:00"),
    "1969-12-31 23:59:59.9999999": utc("1969-12-31 23:59:59.999999"),
    "9999-12-31 23:59": utc("9999-12-31 23:59"),
    "2024-03-10 02:30:00": utc("2024-03-10 02:30"),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "11.03.2024 10:00",
    "2024-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "10:30",
    "2024",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (decimal_number, VALID_DECIMALS, INVALID_DECIMALS),
        (whole_number, VALID_INTEGERS, INVALID_INTEGERS),
        (iso_time, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
    ],
)
def test_parsers_return_value_or_null_without_raising(
    spark, read, readable, unreadable, ansi
):
    expected = readable | dict.fromkeys(unreadable)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, [(cell,) for cell in expected], "cell string")
        assert (
            dict(collect_sorted_rows(df.select("cell", read(F.col("cell")))))
            == expected
        )


def test_non_finite_numbers_become_null(spark):
    df = make_df(
        spark,
        [(value,) for value in (None, math.nan, math.inf, -math.inf, -1e308, 0.0)],
        "x double",
    )
    assert collect_sorted_rows(df.select(finite(F.col("x")))) == [(None,)] * 4 + [
        (-1e308,),
        (0.0,),
    ]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
        ),
        min_size=20,
    )
)
def test_utc_functions_match_python_regardless_of_session_timezone(spark, times):
    result = make_df(spark, [(time,) for time in times], "time timestamp_ltz").select(
        "time",
        utc_date("time"),
        F.expr(utc_hour_sql("time")),
        F.expr(utc_minute_sql("time")),
        format_utc("time"),
        floor_time("time", 5 * MINUTE),
    )
    for time, *actual in collect_sorted_rows(result):
        window_start = time.replace(
            minute=time.minute // 5 * 5, second=0, microsecond=0
        )
        assert actual == [
            time.date(),
            time.hour,
            time.minute,
            f"{time:%Y-%m-%d %H:%M:%S}",
            window_start,
        ]


def test_last_microsecond_before_epoch_is_in_1969(spark):
    df = make_df(spark, [(utc("1969-12-31 23:59:59.999999"),)], "time timestamp_ltz")
    assert collect_sorted_rows(df.select(utc_date("time"), format_utc("time"))) == [
        (date(1969, 12, 31), "1969-12-31 23:59:59")
    ]
