"""Generators for small synthetic test tables dominated by edge cases.

Values are sampled from short lists, so ties, duplicates and nulls are common. The lists include
NaN, infinities, times around DST transitions, and deliberately malformed strings.
"""

import datetime as dt
import random

from mobility.schemas import WEATHER_VARIABLES
from tests.support import (
    INF,
    NAN,
    day,
    moment,
    make_reading,
    make_request,
    make_response,
    trip,
)

_DAYS = [
    *(
        "2023-11-04",
        "2023-11-05",
        "2023-11-30",
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
    ),
    *(
        "2024-03-01",
        "2024-03-02",
        "2024-03-09",
        "2024-03-10",
        "2024-03-16",
        "2024-03-16",
    ),
    *(
        "2024-03-17",
        "2024-03-31",
        "2024-04-01",
        "2024-07-01",
        "2024-07-04",
        "2024-07-31",
    ),
]
_TIMES = [
    *(
        "00:00:00",
        "00:30:00",
        "01:00:00",
        "01:29:59.999999",
        "01:30:00",
        "02:00:00",
        "02:30:00",
    ),
    *("12:15:00", "23:00:00", "23:30:00", "23:59:59.999999"),
]
_ROUTES = [
    *[(88, 203)] * 6,
    *[(1, 2), (1, 2), (2, 1), (2, 3), (3, 88), (1, 88), (265, 1), (2, 2)],
    *[(None, 2), (1, None), (None, None), (0, 999), (-4, 2**40)],
]
_FARE_AMOUNTS = [
    10.0,
    10.0,
    10.0,
    10.01,
    10.1,
    10.2,
    10.3,
    12.504,
    20.0,
    -10.0,
    -10.1,
    0.0,
    -0.0,
    0.004,
]
_DISTANCES = [
    0.5,
    1.0,
    1.0,
    2.5,
    3.0,
    3.0000001,
    10.0,
    25.0,
    0.0,
    -0.0,
    -1.0,
    None,
    NAN,
    INF,
    -INF,
]
_READINGS = [
    0.0,
    0.0,
    0.5,
    1.0,
    1.0,
    2.5,
    7.3,
    12.1,
    21.0,
    -0.1,
    -1.0,
    -1.0,
    -5.0,
    None,
    NAN,
    INF,
]

_DATE_TEXTS = [
    *(None, "", " ", "2024-03-16", "2024316", "20240230", "00000101"),
    *("20240316\n", " 20240316", "２０２４０３１６"),
    *(
        "20081231",
        "20090101",
        "20240531",
        "20240601",
        "99991231",
        "20240318",
        "20240215",
    ),
]
_ZONE_TEXTS = [
    *(None, "", " ", "x", "1.0", "1_0", "1\n", "\t1", "٨٨", "- 1"),
    *("0", "-1", "266", "9" * 400, "+-1"),
]
_CAP_TEXTS = [
    *(None, None, None, None, ""),
    *("3", "3", "3.0", " +3 ", "1", "1.", ".5", "25e-1", "0", "-0", "-1", "1e308"),
    *(
        " ",
        ".",
        "3d",
        "0x10",
        "1e999",
        "NaN",
        "Infinity",
        "3,5",
        "3\n",
        "%s",
        "7" * 3000 + "x",
    ),
]
_CELL_TEXTS = [
    *(
        "1.5",
        "-1",
        "+2",
        " 3.25 ",
        "4.",
        ".5",
        "1e3",
        "1E-2",
        "0.1",
        "16777217",
        "3.4e38",
    ),
    *(None, "", "  "),
    *(
        "3.5e38",
        "nan",
        "inf",
        "12,5",
        "3 mm",
        "1f",
        "-",
        '5"',
        "a\nb",
        "1\n",
        "\t1",
        "\\",
        "١",
    ),
]
_CSV_DATES = [
    *("2024-03-10", "2024-02-29", " 2024-01-02 "),
    *("2024-01-02 01:00:00", "2024-01-02T01:00", "2024-01-02 x\ny"),
    *(
        "2023-02-29",
        "2024-1-2",
        "2024-01-02x",
        "16/03/2024",
        "date",
        " date",
        "",
        " ",
        None,
    ),
]
_LEGACY_TIMES = [
    *("2009-01-05 10:00:00", " 2009-03-08 02:30:00 ", "2008-12-31 23:59:59"),
    *("2009-02-29 08:15:00", None, "", "2009-01-05T10:00:00", "2009-01-05 10:00"),
    *("2009-1-5 10:00:00", "2009-01-05 10:61:00", "2009-01-05"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trips = _generate_trips(rng, 1500)
    return {
        "trips": trips,
        "trip_deliveries": _generate_deliveries(rng, trips),
        "trips_legacy": _generate_legacy_trips(rng),
        "zones": _generate_zones(),
        "requests": _generate_requests(rng),
        "weather_series": _generate_weather_series(rng),
        "weather_csv": _generate_csv_lines(rng),
        "daily_weather": _generate_stored_weather(rng, 150, [None]),
        "location_weather": _generate_stored_weather(rng, 400, [1, 1, 2, 7]),
    }


def _generate_trips(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        pickup = moment(f"{rng.choice(_DAYS)} {rng.choice(_TIMES)}")
        amount = rng.choice(
            _FARE_AMOUNTS
            if rng.random() < 0.85
            else [None, NAN, INF, -INF, 1234.5, 98765.43]
        )
        row = trip(pickup, amount, rng.choice(_ROUTES), rng.choice(_DISTANCES))
        row |= {
            "vendorid": rng.choice([1, 1, None]),
            "passenger_count": rng.choice([1, None]),
            "tpep_dropoff_datetime": rng.choice(
                [None, pickup + dt.timedelta(minutes=9)]
            ),
            "store_and_fwd_flag": rng.choice(["N", "N", "n", "N ", "", None]),
        }
        if rng.random() < 0.08:
            row |= rng.choice(
                [
                    {"file_month": 202403},
                    {"file_month": 202406},
                    {"tpep_pickup_datetime": None},
                ]
            )
        row |= {"fare_amount": amount and amount - 2.5, "extra": row["passenger_count"]}
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        if amount and rng.random() < 0.1:
            rows.append(row | {"total_amount": -amount})
    rows += [
        trip("2024-03-16 05:00", None, (88, 203)),
        trip("2024-03-20 05:00", NAN, (3, 1)),
    ]
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Generate monthly trip deliveries.

    March and July have three versions each, April has only an out-of-month trip, and August is new.
    """
    rows = [
        trip("2024-03-16 10:00", file_month=202404, delivery_no=1),
        trip("2024-08-06 10:00", delivery_no=1),
        trip(None, file_month=202408, delivery_no=1),
    ]
    for month in (202403, 202407):
        candidates = [
            row
            for row in trips + _generate_trips(rng, 200)
            if row["file_month"] == month
        ]
        rows += [
            row | {"delivery_no": delivery_no}
            for delivery_no in (1, 3, 2)
            for row in rng.sample(candidates, 250)
        ]
    rng.shuffle(rows)
    return rows


def _generate_zones() -> list[dict]:
    columns = ("zone_id", "district", "latitude", "longitude", "location_id")
    rows = [
        (1, "North", 10.0, -20.0, 1),
        (2, "north", 10.0625, -20.0, 2),
        (3, None, 10.0, -20.03125, 3),
        (4, "Empty", 10.0, -20.03125, None),
        (88, "North", 10.02, -19.97, 1),
        (203, "unknown", NAN, -20.0, 2),
        (265, None, None, None, None),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _generate_legacy_trips(rng: random.Random) -> list[dict]:
    def sample_point() -> tuple:
        edge_cases = [
            (None, -20.0),
            (NAN, -20.0),
            (10.0, INF),
            (0.0, 0.0),
            (-20.0, 10.0),
            (1e100, 0.0),
            (10.0, -20.015625),
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else (rng.uniform(9.93, 10.13), rng.uniform(-20.1, -19.9))
        )

    return [
        dict(
            zip(
                ("start_lat", "start_lon", "end_lat", "end_lon"),
                sample_point() + sample_point(),
            )
        )
        | {
            "file_month": rng.choice([200901, 200903]),
            "trip_pickup_datetime": rng.choice(_LEGACY_TIMES),
            "payment_type": rng.choice(["CASH", "Credit", "?", None]),
            "trip_distance": rng.choice(_DISTANCES),
            "total_amt": rng.choice([*_FARE_AMOUNTS, None, NAN]),
        }
        for _ in range(600)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    def generate_zone_text(zone: int | None) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_ZONE_TEXTS)
        return rng.choice(["{}", " {} ", "+{}", "00{}"]).format(zone)

    rows = []
    for request_id in rng.sample(range(-50, 5000), 600):
        date = (
            rng.choice(_DATE_TEXTS)
            if rng.random() < 0.25
            else rng.choice(_DAYS).replace("-", "")
        )
        zones = [
            generate_zone_text(zone)
            for zone in rng.choice([*_ROUTES[:14], (3, 1), (4, 7)])
        ]
        if rng.random() < 0.25:
            zones = [rng.choice([None, ""]) for _ in zones]
        requested_at = moment("2024-03-10 01:00") + dt.timedelta(
            minutes=rng.choice([0, 14, 15, 59, 60, 90, 150, 40000])
        )
        rows.append(
            make_request(request_id, date, *zones, rng.choice(_CAP_TEXTS), requested_at)
        )
    return rows


def _generate_weather_series(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in range(160):
        start_date = day(rng.choice([*_DAYS, "2024-08-05", "2024-08-07", "1969-12-30"]))
        num_days = rng.choice([1, 2, 3, 9])
        series = [
            [rng.choice([1.0, 1.0, 1.0, -1.0, 0.1, NAN, None]) for _ in range(num_days)]
            for _ in WEATHER_VARIABLES
        ]
        row = make_response(
            response_id,
            start_date,
            series[0],
            fetched=f"2024-03-10 0{rng.choice([1, 2, 3])}:30",
            location_id=rng.choice([1, 1, 1, 2, 9]),
            utc_offset_s=rng.choice([None, -18000, 0, 41400]),
            variables=series,
        )
        malformed_overrides = [
            {"interval_s": rng.choice([0, 3600])},
            {"end_epoch": row["start_epoch"] + rng.choice([0, -86400, 90000])},
            {"start_epoch": -(2**63), "end_epoch": 2**63 - 1},
            {
                "variables": rng.choice(
                    [None, [], series[1:], [*series, series[0]], [None, *series[1:]]]
                )
            },
            {
                "variables": [
                    *series[:8],
                    rng.choice([series[8][1:], [*series[8], 1.0]]),
                ],
                "location_id": 11,
            },
        ]
        if rng.random() < 0.25:
            row |= rng.choice(malformed_overrides)
        rows += [row] * rng.choice([1, 1, 2])
    rows.append(make_response(200, "2024-02-02", [INF, -INF, 1e-45, 3.4e38]))
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "location_id": rng.choice([1, 2]),
            "date": rng.choice(_CSV_DATES),
        }
        | {name: rng.choice(_CELL_TEXTS) for name in WEATHER_VARIABLES}
        for line_id in range(200)
    ]


def _generate_stored_weather(
    rng: random.Random, count: int, locations: list
) -> list[dict]:
    rows = []
    for load_seq in rng.sample(range(-10, 10 * count), count):
        date = day(rng.choice([*_DAYS, "2024-08-07"])) - dt.timedelta(
            days=rng.choice([0, 0, 1, 2, 3, 4])
        )
        measured_variables = WEATHER_VARIABLES if rng.random() < 0.9 else ()
        values = {name: rng.choice(_READINGS) for name in measured_variables}
        nullable_date = date if rng.random() < 0.95 else None
        rows.append(
            make_reading(
                load_seq,
                nullable_date,
                -1.0,
                location_id=rng.choice(locations),
                **values,
            )
        )
    return rows
