"""Generate a synthetic snapshot with corrupt records, ties, boundary values and date edge cases."""

import math
import random
from datetime import date
from pathlib import Path

from tests.builders import (
    HEADER,
    make_station_line,
    make_change,
    format_date,
    make_date_range,
    listing,
    make_observation,
    write_snapshot,
)

INVALID_DATES = [
    *[
        None,
        "",
        "unknown",
        "20220230",
        "20210229",
        "19000229",
        "20221301",
        "20220100",
        "20220132",
    ],
    *[
        "2022011",
        "202201011",
        "2022-01-01",
        "+2020111",
        "-2020111",
        " 2020111",
        "2020111 ",
    ],
    *["2020111\n", "202011.0", "00000101", "20220199", "２０２２０１０１"],
]
EDGE_CASE_DATES = ["00010101", "15821010", "19691231", "20000229", "99991231"]
EDGE_CASE_IDS = [
    None,
    "",
    "V",
    "vmm00000001",
    " VMM0000001",
    "VMM00000001 ",
    "01000000001",
    "Đồ",
    "a/b",
]
EDGE_CASE_VALUES = [
    None,
    -9999,
    -1001,
    -1000,
    1000,
    1001,
    0.0,
    -0.0,
    12.5,
    20001,
    math.nan,
    math.inf,
]
INVALID_NUMBERS = ["1e999", "1_0", "-Inf", "72F", "12d", "0x1p3", "NaN", "Inf"]

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
LONG_SERIES_STATION_IDS = [f"VMM0000000{number}" for number in range(1, 5)] + [
    "USW00000001",
    "VM～",
    "VM😀",
]


def _generate_long_series(rng: random.Random) -> list[tuple]:
    """Generate four years of readings with variable-length gaps and coarse values to force ties."""
    rows = []
    for station_index, station in enumerate(LONG_SERIES_STATION_IDS):
        station_rng = random.Random(min(station_index, 5))
        gap_days = 0
        for day in make_date_range(date(2019, 12, 10), 1500):
            gap_days = (
                gap_days - 1
                if gap_days
                else (station_rng.random() < 0.02) * station_rng.randint(1, 9)
            )
            seasonal_offset = -60 * math.cos(day.timetuple().tm_yday / 58.1)
            mean = 10 * int((seasonal_offset + station_rng.gauss(0, 15)) / 10) + (
                0 if station_index == 4 else 270
            )
            mean += station_rng.choice([-250, 250]) * (station_rng.random() < 0.01)
            if not gap_days:
                rows += [
                    make_observation(
                        station,
                        day,
                        mean,
                        q_flag="O" if station_rng.random() < 0.01 else None,
                    ),
                    make_observation(
                        station,
                        day,
                        min(mean + rng.choice([-10, 0, 50, 60]), 360),
                        "TMAX",
                    ),
                    make_observation(
                        station, day, mean - rng.choice([-10, 50, 70]), "TMIN"
                    ),
                    make_observation(
                        station, day, rng.choice([0, 0, 9, 10, 10, 250]), "PRCP"
                    ),
                ]
    return rows


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = _generate_long_series(rng)
    rows += [
        make_observation("VMM00000005", day, 180)
        for day in make_date_range(date(2020, 1, 1), 1461)
    ]
    for _ in range(4000):
        day = rng.choice(make_date_range(date(2021, 12, 25), 14))
        rows.append(
            make_observation(
                rng.choice(
                    [*EDGE_CASE_IDS, "VMM00000006", "VMM00000007", "VMM00000009"]
                ),
                (
                    rng.choice(INVALID_DATES + EDGE_CASE_DATES)
                    if rng.random() < 0.4
                    else day
                ),
                rng.choice(EDGE_CASE_VALUES),
                rng.choice(
                    ["TAVG", "TAVG", "TMAX", "TMIN", "PRCP", "SNOW", "tavg", "", None]
                ),
                q_flag=rng.choice([None, None, None, "", "I", "X"]),
                s_flag=rng.choice([None, "S", "s"]),
                obs_time=rng.choice(
                    [None, "", "0700", " 7 ", "\\N", 'a,"b"\\', "x\r\ny"]
                ),
                file_year=rng.choice([2021, 2022]),
            )
        )
    rows += rng.sample(rows, 2000)
    rng.shuffle(rows)
    return rows


def _generate_stations(rng: random.Random) -> list[tuple]:
    rows = [
        listing(station, "SHARED", lat=21 + i / 200)
        for i, station in enumerate(LONG_SERIES_STATION_IDS)
    ]
    rows += [
        rows[0],
        listing("VMM00000001", ' Old, "B" ', lat="9.5"),
        listing("VMM00000002", "HẢI", lat="N/A"),
        listing("VMM00000003", "", lon=""),
        listing("VMM00000005", "\\N", lon="105.9", elevation="-999.9"),
        listing("VMM00000006", "two\nlines", lat="-0.5", lon="-0.0", elevation="high"),
        listing("VMM00000007", "FAR", lat="99.9999"),
        listing("", "NAMELESS"),
        listing("AY000000001", lat="-90", lon="0"),
        listing("AY000000002", lat="-90.0000", lon="120"),
        listing("AY000000003", lat="-89.995", lon="-60"),
        listing("FJ000000001", lat="-17", lon="180"),
        listing("FJ000000002", lat="-17", lon="-180"),
        listing("FJ000000003", lat="-17", lon="-179.995"),
        listing("FJ000000004", lat="-17", lon="179.995"),
    ]
    rows += [listing(f"ZZ{number:09d}", lat="0", lon="0") for number in range(12)]
    chain_ids = rng.sample(range(40), 40)
    return rows + [
        listing(f"CH{n:09d}", lat="47", lon=8 + i / 80) for i, n in enumerate(chain_ids)
    ]


def _generate_observation_lines(
    rng: random.Random, observations: list[tuple]
) -> list[tuple]:
    def to_csv_line(row: tuple) -> str:
        fields = [
            *row[:3],
            rng.choice([row[3], 215, "", "-3", "1.5", "1e2", "abc"]),
            *row[4:7],
        ]
        return (
            ",".join("" if field is None else str(field) for field in fields) + ",0700"
        )

    csv_safe_rows = [
        row for row in observations if "\n" not in str(row[1]) and row[3] in range(400)
    ]
    malformed_lines = [
        "",
        "   ",
        HEADER,
        ",,,,,,,",
        "VMM00000001",
        "<html>busy</html>",
        "#a," * 30000,
    ]
    malformed_lines += [
        f"VMM00000001,20220101,TAVG,1,,,S,{time}" for time in ("700", "0700,", "07000")
    ]
    malformed_lines += [
        f"VMM00000001,20220102,TAVG,{value},,,S," for value in INVALID_NUMBERS
    ]
    files = {
        name: [
            HEADER,
            *map(to_csv_line, rng.sample(csv_safe_rows, 300)),
            *malformed_lines,
        ]
        for name in ("2020.csv.gz", "2022.csv.gz", "_notes [old].txt")
    }
    files["2021.csv.gz"] = [HEADER]
    files["2023.csv.gz"] = [
        "",
        "VMM00000001,20230101,TAVG,10,,,,",
        "USW00000001,20230101,TAVG,5",
    ]
    files["2017.csv.gz"] = ["a,,a,b,c,d,e,f,g,h", "01,1.5,-2,,x,1,1,1,1,1e3,9", "2,3"]
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    rows = [(3 * i - 50, name, text) for i, (name, text) in enumerate(file_lines)]
    rng.shuffle(rows)
    return rows


def _generate_station_lines(rng: random.Random) -> list[tuple]:
    lines = [
        make_station_line("VMM00000001", "FIRST"),
        make_station_line("VMM00000001", "\tHẢI😀　\xa0", elevation="-999.9"),
        make_station_line("VMM00000001", "", lat="90.0001"),
        make_station_line("VMM00000004", "SHARED", lat="21.015"),
        make_station_line("VMM00000008", "EDGE", lat="-90", lon="180", elevation="?")
        + " remark",
        make_station_line("vmm00000002", "LOWER"),
        make_station_line("01000000001", "DIGITS"),
        " " + make_station_line("VMM00000003", "SHIFTED"),
        *["", " \t ", "VMM000", "VMM00000002  22.3"],
    ]
    rows = list(enumerate(lines + lines[3:]))
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: random.Random) -> list[tuple]:
    days = [format_date(day) for day in make_date_range(date(2023, 12, 22), 14)]
    rows = [
        make_change(
            change_id,
            rng.choice(
                ["insert", "insert", "update", "delete", "delete", "UPDATE", None]
            ),
            rng.choice(
                [*LONG_SERIES_STATION_IDS[:3], "VMM00000006", "VMM00000009", None, ""]
            ),
            rng.choice(days + INVALID_DATES[:4] + EDGE_CASE_DATES),
            rng.choice([None, 100, 250]),
            rng.choice(["TAVG", "TAVG", "TMAX", None]),
            minute=15 * rng.randrange(400) - (30_000_000 if change_id % 50 == 0 else 0),
        )
        for change_id in rng.sample(range(-2000, 5000), 1500)
    ]
    return rows + rng.sample(rows, 200)


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    return write_snapshot(
        folder,
        observations=observations,
        stations=_generate_stations(rng),
        observation_lines=_generate_observation_lines(rng, observations),
        station_lines=_generate_station_lines(rng),
        observation_changes=_generate_changes(rng),
        terrain=[
            (1, 21.5, 105.5, 900.0),
            (2, -89.5, 179.5, None),
            (3, -17.5, -179.5, -999.9),
        ],
        element_types=[
            ("TAVG", "mean", "degC", 10, -1000, 600),
            ("PRCP", "rain", "mm", 0, 0, 20000),
            ("SNOW", "snow", "mm", 1, 5, 1),
        ],
    )
