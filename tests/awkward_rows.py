"""Edge-case rows for the input tables. All rows, including corrupt ones, are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from support import HEADER, START, as_bytes, make_csv_record, make_report

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rows_by_table = {
        "observations": [
            *_edge_case_values(),
            *_edge_case_times(),
            *_edge_case_positions(),
            *_edge_case_series(),
        ],
        "csv_lines": _edge_case_lines(),
        "geocode_replies": _edge_case_replies(),
        "places": _edge_case_places(),
        "region_countries": [],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")


def _edge_case_values() -> list[dict]:
    values_by_column = {
        "forecast_site_code": [
            None,
            -99,
            999,
            1000,
            9999,
            10000,
            99999,
            100000,
            2**63 - 1,
        ],
        "observation_time": [None, -1, 24, -(2**63)],
        "wind_direction": [None, 0, 16, 17],
        "wind_speed": [-0.0, 254.0, 255.0, 8.5, math.inf, math.nan, -99.0, 1e300],
        "wind_gust": [0.0, 50.0, -math.inf],
        "visibility": [
            0.0,
            999.0,
            1000.0,
            3999.0,
            4000.0,
            40000.0,
            124999.0,
            125000.0,
            -1.0,
        ],
        "screen_temperature": [-50.0, 49.999999, 50.0, -0.0, 0.005, -0.005, None],
        "pressure": [869.0, 870.0, 1084.0, 1085.0],
        "significant_weather_code": [0.0, 4.0, 30.0, 31.0, None],
        "site_name": [
            None,
            "",
            " ",
            "NA",
            " NA",
            "SHORT",
            "x" * 50,
            "x" * 51,
            "LINE\nBREAK",
        ],
        "region": [
            "",
            "  ",
            "null",
            " -99 ",
            "westrow",
            f"{NO_BREAK_SPACE}Westrow\t",
            "Söder",
        ],
        "country": ["", " ", "ELSEWHERE", "N/A", "WESTROW*"],
        "latitude": [-90.0, 90.0, -0.0, 0.0, 1e-7, None],
        "longitude": [-180.0, 80.0, -99.0],
    }
    cases = [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ]
    cases.append(
        {"site_name": """ o'NEIL "OLD", 2ND/b-c (2001) """, "region": '"Q", a'}
    )
    return [make_report(2001, 120 + hour, **case) for hour, case in enumerate(cases)]


def _edge_case_times() -> list[dict]:
    dates = [
        "0000-01-01T00:00:00",
        "0001-01-01T00:00:00",
        "1582-10-10T00:00:00",
        "1969-12-31T23:59:59",
        "2023-02-29T00:00:00",
        "2024-02-29T07:08:09",
        "2024-03-31T01:30:00",
        "2024-03-31T00:00:60",
        "2024-10-27T00:00:00",
        "9999-12-31T00:00:00",
    ]
    reports = [
        make_report(
            2002, hour, observation_date=date, wind_speed=45.0, delay_minutes=hour * 500
        )
        for date in dates
        for hour in (0, 1, 2, 22, 23)
    ]
    microsecond = 1 / 60e6
    for delay in (
        -microsecond,
        0,
        60,
        60 + microsecond,
        180,
        180 + microsecond,
        540,
        900,
    ):
        reports += [
            make_report(2003, 0, delay, screen_temperature=value)
            for value in (None, 1.5)
        ]
    reports += [
        make_report(2003, 9, microsecond),
        make_report(2003, 21, microsecond, report_id=-5),
    ]
    return reports + reports[-3:]


def _edge_case_positions() -> list[dict]:
    points = [
        *((89.999, longitude) for longitude in (-170.0, 10.0)),
        *((-90.0, longitude) for longitude in (0.0, -120.0)),
        *((-20.0, longitude) for longitude in (-180.0, -179.995)),
        *((30.0, 30.0),) * 8,
        *((round(0.008 * step, 3), 50.0) for step in (3, 0, 5, 1, 4, 2, 7)),
    ]
    return [
        make_report(
            2100 + i, hour, latitude=lat, longitude=lon, screen_temperature=i % 7 * 2.5
        )
        for i, (lat, lon) in enumerate(points)
        for hour in (0, 30)
    ]


def _edge_case_series() -> list[dict]:
    """Return a constant series, a periodic series over the same hours, and a skewed station-hour."""
    rng = random.Random(0)
    constant = [
        make_report(2004, hour, latitude=10.1, wind_direction=hour % 2 * 8)
        for hour in range(264)
    ]
    periodic = [
        make_report(
            2005,
            hour,
            latitude=10.2,
            screen_temperature=hour % 24 / 4,
            wind_speed=hour % 24.0,
        )
        for hour in range(264)
    ]
    skewed = [
        make_report(
            2006,
            3,
            rng.randrange(600),
            screen_temperature=rng.randrange(-(10**6), 10**6) / 1e6,
        )
        for _ in range(2500)
    ]
    return constant + periodic + skewed


def _edge_case_lines() -> list[dict]:
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    duplicate_column_header = (
        " OBSERVATIONDATE,ForecastSiteCode,observationtime,Region,region"
    )
    files = {
        (101, "_hidden + 100%.csv.gz"): [
            f"{BYTE_ORDER_MARK}  \r",
            "",
            quoted_header,
            make_csv_record(),
            "",
        ],
        (101, ".a/b [1]*é.csv"): [
            HEADER + "\r",
            make_csv_record(wind_speed="+010.00", country="OTHER") + "\r",
            "   ",
            make_csv_record(hour=1, site_name='"A ""B"", C" TAIL (2000)', region='" "'),
            make_csv_record(
                hour=2,
                longitude=" -99 ",
                screen_temperature="-0.0",
                country='"OPEN, QUOTE',
            ),
            make_csv_record(3204, 3, site_name='MID"QUOTE (3204)').rsplit(",", 2)[0],
        ],
        (102, "again.csv"): [
            HEADER,
            make_csv_record(),
            make_csv_record(hour=4, screen_temperature=None),
        ],
        (103, "bad cells.csv"): [
            HEADER,
            HEADER,
            "\t",
            ",,,,,,,,,,,,,,",
            make_csv_record(
                observation_time="1.0",
                wind_speed="1e1",
                pressure="1000.",
                latitude="NaN ",
            ),
            make_csv_record(
                wind_direction="9" * 400, visibility="8d", region="CARRIAGE\rRETURN"
            ),
            make_csv_record(site_name='"' + 'long "" ' * 20_000, country="NUL\0"),
            BYTE_ORDER_MARK + make_csv_record(),
        ],
        (104, "only a mark.csv"): [BYTE_ORDER_MARK],
        (104, "long.csv"): [HEADER, make_csv_record() + ","],
        (104, "surrogate.csv"): [HEADER, make_csv_record(), b"\xed\xa0\x80"],
        (104, "spaced.csv"): [
            HEADER.replace(",Region", ", Region"),
            make_csv_record(),
            make_csv_record() + ",x",
        ],
        (104, "twice.csv"): [duplicate_column_header, "a,b", "a,b,c,first,second"],
        (104, "keyless.csv"): ["ForecastSiteCode,ObservationTime", "1,2"],
        (-1, "no temperature.csv"): [HEADER, make_csv_record(screen_temperature="NA")],
    }
    return [
        {
            "batch_id": batch_id,
            "file_name": name,
            "line_no": line_no,
            "raw_line": as_bytes(line),
        }
        for (batch_id, name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _edge_case_replies() -> list[dict]:
    bodies = [
        '{"address": {"town": "First", "town": "Last", "state_district": "", "county": "C"}}',
        '{"address": {"postcode": 123, "city": true, "village": {"a": [1, null]}, "": "x"}}',
        ' {"address": {"state": "W\\u00c9STROW", "State": "x", "county": "Tab\\t\\"\\n"}} \n',
        '{"address": {}}',
        '{"address": {"town": "Trailing"}} junk',
        '{"address": {"town": "Two"}}, {"address": {}}',
        json.dumps({"address": json.dumps({"town": "Quoted"})}),
        '[{"address": {"town": "Listed"}}]',
    ]
    return [
        {
            "reply_id": 10_000_000 + i,
            "forecast_site_code": 2106 + i,
            "latitude": 30.0,
            "longitude": 30.0,
            "received_at": START + timedelta(hours=i),
            "http_status": None if i % 2 else 500,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ] + [{"reply_id": -1, "forecast_site_code": 1, "received_at": datetime(2024, 1, 1)}]


def _edge_case_places() -> list[dict]:
    points = [
        (90.0, 0.0),
        (-89.99, 180.0),
        (-20.0, 179.99),
        (30.01, 30.0),
        (29.99, 30.0),
        (29.99, 30.0),
        (math.nan, 0.0),
        (None, 30.0),
        (91.0, 10.0),
        (-0.0, 50.0),
    ]
    return [
        {"place_id": -i, "lat": lat, "lon": lon, "town": f' Odd,\n"{i}" ', "county": ""}
        for i, (lat, lon) in enumerate(points, start=1)
    ]
