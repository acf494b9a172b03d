"""Builders for small test datasets. The synthetic edge-case dataset has many ties, gaps and malformed values."""

import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import make_zip, make_csv, make_trip, with_bad_checksum
from tripmart.schemas import TRIP_FIELDS

_TRIP_SCHEMA_FIELDS = [
    *((name, pa.string()) for name in (*TRIP_FIELDS, "source_file")),
    ("batch_year", pa.int32()),
]
SCHEMAS = {
    "trips": _TRIP_SCHEMA_FIELDS,
    "trip_reissues": [*_TRIP_SCHEMA_FIELDS, ("delivered_at", pa.timestamp("us"))],
    "trip_files": [
        ("path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("content", pa.binary()),
    ],
    "mart_files": [
        ("run_id", pa.int64()),
        ("file_name", pa.string()),
        ("content", pa.string()),
    ],
    "calendar_days": [
        ("cal_date", pa.date32()),
        ("season", pa.string()),
        ("holiday_name", pa.string()),
    ],
    "gender_labels": [("gender", pa.string()), ("gender_label", pa.string())],
    "station_stock": [
        *(
            ("station_id", pa.int64()),
            ("stock_date", pa.date32()),
            ("zone_id", pa.int64()),
        ),
        *(
            ("lat", pa.float64()),
            ("lon", pa.float64()),
            ("docks", pa.int32()),
            ("bikes", pa.int32()),
        ),
    ],
    "trip_incidents": [
        *(
            ("case_id", pa.int64()),
            ("bike_id", pa.int64()),
            ("start_ts", pa.timestamp("us")),
        ),
        *(
            ("kind", pa.string()),
            ("status", pa.string()),
            ("reported_at", pa.timestamp("us")),
        ),
    ],
}

# Two station networks as (id, name, latitude, longitude), including renamed, moved and renumbered stations.
_CONNECTED_STATIONS = (
    ("1", "Hub", "40.7005", "-73.9905"),
    ("1.0", "Hub ", "40.7005", "-73.9905"),
    ("1", "Hub", "40.7015", "-73.9905"),
    ("2", ' "Old Gate", North \\ Side', "40.7031", "-73.9881"),
    ("3", "Caf\u00e9 \U0001f6b2", "40.7100", "-73.9800"),
    ("3", "Cafe\u0301 \uff5e", "40.7100", "-73.9800"),
    ("4", "Caf\u00e9 \U0001f6b2", "40.7101", "-73.9801"),
    ("5", "Depot", "0", "-0.0001"),
    ("6", "#6", "4.0701e1", "-73.9899"),
    (None, "Unnumbered", "40.7", "-73.99"),
    ("0", "Zero", "40.7", "-73.99"),
)
_ISOLATED_STATIONS = (
    ("-7", "Date line west", "10", "179.999"),
    ("8", "Date line east", "10", "-179.999"),
    ("9007199254740993", "Pole", "89.999", "10"),
    ("9007199254740992", "Across the pole", "89.999", "-170"),
    ("11", "Nowhere", "91", "200"),
)

# Trips cluster around these times to cover a year boundary, a leap day and both daylight saving transitions.
_BUSY_TIMES = (
    datetime(2015, 12, 31, 23),
    datetime(2016, 2, 29, 23),
    datetime(2016, 3, 13, 1, 30),
    datetime(2016, 11, 6, 0, 30),
    datetime(2016, 12, 31, 11),
    datetime(2019, 5, 31, 23),
    datetime(2019, 6, 10, 8),
)
_TIMESTAMP_FORMATS = (
    "{:%Y-%m-%d %H:%M:%S}",
    " {:%Y-%m-%d  %H:%M:%S}.9990 ",
    "{0.month}/{0.day}/{0:%Y} {0.hour}:{0:%M}",
)
_DIRTY_VALUES = (
    None,
    "",
    "NULL",
    "nan",
    "\\N",
    " ",
    "inf",
    "1d",
    "0x1p3",
    "1e999",
    "12,5",
    "2/30/2015 8:10",
    "1e2",
    "-.5",
)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def edge_case_trips(count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    trips = [_edge_case_trip(rng) for _ in range(count)]
    duplicates = rng.sample(trips, count // 10)
    return (
        trips
        + duplicates
        + [
            {**row, "source_file": "201701-trips.csv", "batch_year": 2017}
            for row in duplicates[::2]
        ]
    )


def _edge_case_trip(rng: random.Random) -> dict:
    start = rng.choice(_BUSY_TIMES) + timedelta(minutes=5 * rng.randrange(40))
    seconds = rng.choice(
        [-30, 0, 300, 300, 300, 600, 600, 601, 900, 1800, 5400] * 5
        + [70_000, 3_000_000]
    )
    stop = start + timedelta(seconds=seconds + rng.choice([0, 0, 60, -61, 3600]))
    timestamp_format = rng.choice(_TIMESTAMP_FORMATS)
    network = _ISOLATED_STATIONS if rng.random() < 0.2 else _CONNECTED_STATIONS
    station_fields = {
        f"{prefix}_{name}": value
        for prefix in ("start", "end")
        for name, value in zip(
            ("station_id", "station_name", "lat", "lon"), rng.choice(network)
        )
    }
    row = make_trip(
        batch_year=start.year,
        trip_duration=rng.choice(["{}", "{}.9", " {} "]).format(seconds),
        start_time=timestamp_format.format(start),
        stop_time=timestamp_format.format(stop),
        bike_id=rng.choice([1, 1, 1, 1, *range(2, 12)]),
        user_type=rng.choice(["Subscriber", "Subscriber", "Customer", "Customer "]),
        birth_year=rng.choice(
            [None, "\\N", 1019, 1020, 1920, "1975.0", 1995, 2002, 2019, 2021]
        ),
        gender=rng.choice("012U"),
        source_file=rng.choice(
            [f"{start:%Y%m}-trips.csv"] * 6 + ["east-trips.csv", "201613-trips.zip"]
        ),
        **station_fields,
    )
    if rng.random() < 0.25:
        row[rng.choice(TRIP_FIELDS)] = rng.choice(_DIRTY_VALUES)
    return row


def edge_case_files() -> dict[str, bytes]:
    csvs = [make_csv(edge_case_trips(20, seed)) for seed in range(5)]
    quoted_csv = make_csv(
        edge_case_trips(20, 5), quoting=csv.QUOTE_ALL, lineterminator="\r\n"
    )
    return {
        "raw/2013/201306-trips.csv": csvs[0]
        + b"\n \ntoo,short\n"
        + b"," * 15
        + b"\n"
        + b"," * 14,
        "raw/2013/201307-trips.zip": make_zip({"a.csv": csvs[1]}),
        "raw/2013/201307-trips.csv": csvs[1],
        "raw/2013/201311-trips.csv.zip": make_zip(
            {"d/": b"", "d/a.csv": quoted_csv, "m/._a.csv": b"\xff", "a.txt": b""}
        ),
        "raw/2014/201401-trips.csv": b"\xef\xbb\xbf\r\n\n" + quoted_csv,
        "raw/2014/east trips+1%.csv": csvs[2],
        "raw/2014/201413-trips.csv": csvs[3] + b"x," * 30_000,
        "raw/2014/201402-trips.zip": make_zip({"a.csv": csvs[2]})[:-30],
        "raw/2014/201403-trips.zip": with_bad_checksum(csvs[2]),
        "raw/2014/201404-trips.zip": make_zip({"a.csv": csvs[2], "b.csv": csvs[3]}),
        "raw/2014/201405-trips.zip": make_zip({"about.txt": b"nothing"}),
        "raw/2014/201406-trips.zip": csvs[2],
        "raw/2014/201407-trips.csv": csvs[2] + b"\xe9",
        "raw/2014/201408-trips.csv": b"",
        "raw/2014/201409-trips.csv": b"\xef\xbb\xbf\r\n",
        "raw/2015/201501-trips.csv": make_csv([]),
        "raw/2015/201502-trips.csv": make_csv([]),
        "raw/2014/notes.txt": b"Docks were serviced.",
        "raw/2014/201401-Trips.csv": csvs[4],
        "raw/2014/201401-trips.csv.tmp": csvs[4],
        "raw/2014/old/201401-trips.csv": csvs[4],
        "raw/2012/201201-trips.csv": csvs[4],
        "raw/inbox/201401-trips.csv": csvs[4],
        "raw/9999/201307-trips.zip": make_zip({"sample.csv": csvs[1]}),
    }


def edge_case_marts() -> dict[tuple[int, str], str]:
    return {
        (1, "mart_trips_daily.csv"): "startdate,count,sum\n2011-06-22,3.0,20.5\n",
        (1, "mart_trips_hourly.csv"): (
            '﻿startdate,starthour,count,sum\r\n\r\n2011-06-22,9:,1,5.5\r\n"2011-06-22",9:,"1",5.5\r\n'
            "2011-06-22,09,1,2\r\n2011-06-22,10\r\n2011-02-30,10,,1\r\n2011-6-2,x,x,1"
        ),
        (
            1,
            "mart_start_stations.csv",
        ): "startdate,start station id,count\n2011-06-22,72.0,3\n",
        (1, "mart_bikes.csv"): (
            "bikeid,min,max,count,sum\n1,2011-06-22,2011-06-23,1,2.5\n1,2011-06-22,2011-06-23,1,2.5\n"
            "99,2010-01-01,2010-02-01,1,1e1\n,2010-01-01,2010-02-01,0,1\n"
        ),
        (1, "mart_customers.csv"): (
            ",startdate,gender,age bracket,usertype,count\n"
            '0,2011-06-22,1,"(18, 25]",Customer,2\n1,2011-06-22,2,"(18, 25]",Customer,\n'
        ),
        (1, "mart_distinct_stations.csv"): (
            "station id,station latitude,station longitude,station name\n"
            '72.0,40.7,-74,"A ""B"", C"\n72,40.70,-74.0,"A ""B"", C"\n,x,NaN, pad \n'
        ),
        (1, "master_data_depots.csv"): "depot,bays\nYard,54\n",
        (2, "mart_trips_daily.csv"): "count,sum\n3,20.5\n",
        (
            2,
            "mart_trips_hourly.csv",
        ): "sum,count,starthour,startdate\n5.5,1,9:,2011-06-22\n",
        (2, "mart_start_stations.csv"): "",
        (
            2,
            "mart_bikes.csv",
        ): "min,max,count,sum\n2011-06-22,2011-06-23,99999999999999999999,2.5\n",
        (2, "mart_customers.csv"): "startdate,gender,age bracket,usertype,count\n",
        (
            2,
            "mart_distinct_stations.csv",
        ): "station name,station id\nback\\slash,9\nNULL,10\n,\n",
        (2, "mart_extra.csv"): "\n\n",
        (3, "notes.csv"): "nothing\n",
    }


def edge_case_stock() -> list[dict]:
    rng = random.Random(0)
    return [
        {
            "station_id": station_id,
            "stock_date": timestamp.date() + timedelta(day_offset),
            "zone_id": rng.choice([1] * 8 + [2, None]),
            "lat": rng.choice([40.7, 40.71, 40.8] * 3 + [91.0]),
            "lon": -73.99,
            "docks": rng.choice([-1, 0, 1, 2, 2, 5, 5, 40]),
            "bikes": rng.choice([None, 0, 0, 1, 3, 9]),
        }
        for timestamp in _BUSY_TIMES
        for day_offset in (0, 1)
        for station_id in range(9)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Build the edge-case tables.

    Cases include a year and a delivery with no valid trips, an inactive station, and a calendar that ends early.
    """
    trips = [
        *edge_case_trips(400),
        make_trip(batch_year=2020, bike_id="?", gender="only dropped"),
    ]
    for start_time in ["2/29/2016 12:00"] * 20 + ["6/10/2019 12:00"]:
        trips.append(
            make_trip(start_time=start_time, start_station_id=12, end_station_id=12)
        )

    def make_delivery(rows: list[dict], day: int, **overrides) -> list[dict]:
        return [
            {**row, **overrides, "delivered_at": datetime(2020, 7, day)} for row in rows
        ]

    march_trips = [row for row in trips if row["source_file"] == "201603-trips.csv"]
    first_day = date(2015, 12, 1)
    return {
        "trips": trips,
        "trip_reissues": [
            *make_delivery(march_trips[20:] + march_trips[30:35], 9),
            *make_delivery(march_trips[:5], 2),
            *make_delivery(
                [make_trip(bike_id=None)], 3, source_file="201905-trips.csv"
            ),
            *make_delivery(
                edge_case_trips(10, seed=9),
                3,
                source_file="202101-trips.csv",
                batch_year=2021,
            ),
        ],
        "trip_files": [
            {
                "path": path,
                "modified_at": datetime(2020, 3, 8, 2, minute),
                "content": content,
            }
            for minute, (path, content) in enumerate(edge_case_files().items())
        ],
        "mart_files": [
            {"run_id": run_id, "file_name": name, "content": content}
            for (run_id, name), content in edge_case_marts().items()
        ],
        "calendar_days": [
            {
                "cal_date": day,
                "season": f"Q{(day.month + 2) // 3}",
                "holiday_name": "First" if day.day == 1 else None,
            }
            for day in (first_day + timedelta(day_offset) for day_offset in range(1280))
        ],
        "gender_labels": [
            {"gender": code, "gender_label": f"label {code}"} for code in "0123"
        ],
        "station_stock": edge_case_stock(),
    }
