"""Generate a small test dataset that is far dirtier than real data. All rows and malformed text are synthetic.

Values are sampled from coarse grids so that ties, duplicates and exact threshold or window boundary values are common.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from faregauge.sources.history import CSV_HEADER
from tests.support import utc, write_tables

EDGE_CASE_TRIP_IDS = [
    None,
    "",
    " ",
    "00000000-0000-0000-0000-000000000000",
    "Trip-1",
    " trip-1",
    'a,"b"\\',
    "réservé-🚕",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    1.0,
    50.0,
    150.0,
    900.0,
]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " ",
    "n/a",
    "$7.5",
    "7,5",
    "3.2 km",
    "NaN",
    "Infinity",
    "1e999",
    "7d",
    "0x1p3",
    "٣",
]
EDGE_CASE_NUMBER_STRINGS += ["\t8\n", "+.5", "5.", "1.5e1", "-4", " 5"]
EDGE_CASE_DRIVER_IDS = [
    None,
    " 7 ",
    "007",
    "-3",
    "0",
    "D-12",
    "4.0",
    "2147483647",
    "2147483648",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "11.03.2024 10:00",
    "2024-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "10:30",
]
EDGE_CASE_TIMESTAMPS += [
    "2024",
    "2024-3-9 1:2:3",
    "2024-03-09 24:00:00",
    "2024-03-09",
    "2000-01-01 00:00:00",
]
EDGE_CASE_JSON_VALUES = [
    None,
    "7.5",
    "",
    True,
    [1],
    {"fare_amount": 3},
    math.nan,
    math.inf,
]
MALFORMED_LINES = [
    "",
    "  ",
    "keep-alive",
    "200",
    "null",
    "[]",
    '"text"',
    "{}",
    "{'distance_km': 4}",
]
MALFORMED_LINES += [
    '{"distance_km": 4,}',
    '[{"distance_km": 4}]',
    '{"distance_km": 4} x',
]
MALFORMED_LINES += ['{"distance_km": 4}{"distance_km": 5}']


def write_dirty_tables(data_dir: Path, seed: int = 1, n_rows: int = 900) -> str:
    """Write all six tables to `data_dir` and return its path."""
    generator = _DirtyDataGenerator(seed)
    return write_tables(
        data_dir,
        rides=[generator.ride(record_id) for record_id in generator.ids(n_rows)],
        ride_feed=[generator.feed_line(line_id) for line_id in generator.ids(n_rows)],
        ride_history=[
            row
            for _ in range(n_rows)
            for row in [generator.history_row()] * generator.choice([1, 1, 1, 2])
        ],
        history_lines=[
            (line_id, "depot.csv", generator.csv_line())
            for line_id in generator.ids(n_rows)
        ],
        fare_models=[
            (3, utc("2024-03-10 00:00"), 40.0, -1.0),
            (2**40, utc("2024-03-10 23:50"), 8.0, 2.0),
            (5, utc("2024-03-10 00:00"), 8.0, 2.0),
            (7, utc("2024-03-09 23:45"), 4.0, 2.5),
        ],
        trend_models=[
            (2, utc("2024-03-01 00:00"), 32.0, 0.5, 0.125),
            (1, utc("2024-03-02 00:00"), 61.0, 0.0, 0.0),
        ],
    )


class _DirtyDataGenerator(random.Random):
    def ids(self, n_rows):
        return self.sample(range(-n_rows, 10 * n_rows), n_rows)

    def spoil(self, value, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else value

    def trip(self):
        distance = self.randrange(2, 110) / 2
        fare = (8 + 2 * distance) * self.choice(
            [0.75, 1, 1.25, 1.5, 1.5, 2]
        ) + self.choice([0, 0, 20, -20, 0.25])
        trip_id = self.spoil(f"trip-{self.randrange(400)}", EDGE_CASE_TRIP_IDS, 0.3)
        return (
            trip_id,
            self.choice([1, self.randrange(2, 12), self.randrange(2, 90)]),
            distance,
            fare,
        )

    def times(self):
        """Return event and arrival times near two midnights and the DST start, with gaps, late data and clock skew."""
        burst_start = utc(
            self.choice(
                [
                    "2024-03-09 23:30",
                    "2024-03-10 02:10",
                    "2024-03-10 05:10",
                    "2024-03-12 23:30",
                ]
            )
        )
        received_at = burst_start + timedelta(
            seconds=self.choice([0, 1, 1, 1]) * 20 * self.randrange(200)
        )
        lag = self.choice(
            [0, 0, 0, 0.000001, 20, 60, 61, 300, 900, 3600, 86400, 90000, -60, -120]
        )
        return received_at - timedelta(seconds=lag), received_at

    def time_text(self, time: datetime):
        naive = f"{time:%Y-%m-%d %H:%M:%S}"
        with_offset = time.astimezone(
            timezone(timedelta(minutes=self.choice([120, -210])))
        ).isoformat()
        variants = [
            naive,
            naive,
            f" {naive}\t",
            naive[:-3],
            f"{naive[:-3]}Z",
            f"{time:%Y-%m-%dT%H:%M:%S.%fZ}",
            with_offset,
        ]
        return self.spoil(self.choice(variants), EDGE_CASE_TIMESTAMPS)

    def ride(self, record_id):
        trip_id, driver_id, distance, fare = self.trip()
        event_time, received_at = self.times()
        numbers = (self.spoil(number, EDGE_CASE_NUMBERS) for number in (distance, fare))
        event_time = self.spoil(event_time, [None, None, utc("2000-01-01 00:00")], 0.05)
        return (
            record_id,
            trip_id,
            self.spoil(driver_id, [None, -1, 2**40]),
            *numbers,
            event_time,
            received_at,
        )

    def feed_line(self, line_id):
        trip_id, driver_id, distance, fare = self.trip()
        event_time, received_at = self.times()
        fields = [
            ("trip_id", self.spoil(trip_id, [17, True], 0.02)),
            ("driver_id", self.spoil(driver_id, [*EDGE_CASE_JSON_VALUES, 2**31, 2.5])),
            ("distance_km", self.spoil(distance, [*EDGE_CASE_JSON_VALUES, 0, 12])),
            (
                self.spoil("fare_amount", ["Fare_Amount"], 0.03),
                self.spoil(fare, EDGE_CASE_JSON_VALUES),
            ),
            ("timestamp", self.spoil(self.time_text(event_time), [1710000000], 0.01)),
            ("quote", {"fare_amount": 1.0}),
        ]
        self.shuffle(fields)
        line = json.dumps(
            dict(fields[: self.choice([6, 6, 6, 5])]),
            indent=self.spoil(None, [1]),
            ensure_ascii=False,
        )
        truncated_lines = [line[: self.randrange(len(line))] for _ in range(9)]
        return line_id, received_at, self.spoil(line, MALFORMED_LINES + truncated_lines)

    def history_row(self):
        trip_id, driver_id, distance, fare = self.trip()
        day = self.choice([0, 1, 2, 3, 4, 6, 9, 10, 20])
        hour = self.choice([0, 1, 2, 7, 8, 23])
        time = utc("2024-02-20 00:00") + timedelta(
            days=day, hours=hour, seconds=150 * self.randrange(24)
        )
        numbers = (
            self.spoil(str(number), EDGE_CASE_NUMBER_STRINGS)
            for number in (distance, fare)
        )
        return (
            trip_id,
            self.spoil(str(driver_id), EDGE_CASE_DRIVER_IDS),
            *numbers,
            self.time_text(time),
        )

    def csv_line(self):
        cells = [
            (cell or "").replace('"', "").replace("\n", "")
            for cell in [*self.history_row(), "see desk, please"]
        ]
        buffer = io.StringIO()
        quoting = self.spoil(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            cells[: self.spoil(5, [2, 4, 6], 0.2)]
        )
        return self.spoil(
            buffer.getvalue(),
            [
                ",".join(CSV_HEADER),
                "",
                "   ",
                "\t",
                ",,,,",
                ",",
                "# export interrupted",
            ],
        )
