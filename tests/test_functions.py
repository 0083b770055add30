import calendar
import math
import re
import sys
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, unix_seconds

from isotherm.frames import create_small_dataframe
from isotherm.functions import dates, geo, numbers, text
from isotherm.functions.lines import parse_station_fields
from isotherm.schemas import STATION_FIELDS, sanitize_column_name
from tests.awkward import INVALID_DATES, INVALID_NUMBERS, EDGE_CASE_DATES


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def parse_date_or_none(date_str):
    if date_str is None or not re.fullmatch("[0-9]{8}", date_str):
        return None
    year = int(date_str[:4])
    month = int(date_str[4:6])
    day = int(date_str[6:])
    is_valid = (
        year > 0
        and 1 <= month <= 12
        and 1 <= day <= calendar.monthrange(year, month)[1]
    )
    return date(year, month, day) if is_valid else None


@pytest.mark.parametrize("ansi, policy", [("true", "EXCEPTION"), ("false", "LEGACY")])
def test_parse_date_accepts_only_valid_dates(spark, configure, ansi, policy):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.legacy.timeParserPolicy": policy}
    )
    generated_dates = [
        f"{y}{m:02}{d:02}"
        for y in (1900, 2000, 2023)
        for m in range(14)
        for d in range(33)
    ]
    values = INVALID_DATES + EDGE_CASE_DATES + generated_dates
    assert evaluate(spark, dates.parse_date("value"), values) == [
        parse_date_or_none(v) for v in values
    ]


def test_parse_month_key_requires_eight_digits_and_valid_month(spark):
    expected_keys = {"20220131": 202201, "20220230": 202202, "00011200": 112}
    malformed_dates = [
        None,
        "",
        "220105",
        "2022-01-05",
        "20221301",
        "20220001",
        "20220105\n",
        "202201051",
    ]
    month_keys = evaluate(
        spark, dates.parse_month_key("value"), [*expected_keys, *malformed_dates]
    )
    assert month_keys == [*expected_keys.values(), *[0] * len(malformed_dates)]


def test_to_double_converts_only_finite_decimal_numbers(spark):
    valid_cases = {"-15": -15, "+1.": 1, ".5": 0.5, " 007 ": 7, "1E+40": 1e40}
    invalid_inputs = [*INVALID_NUMBERS, None, "", ".", "-", "1e", "1 2", "１"]
    converted = evaluate(
        spark, numbers.to_double("value"), [*valid_cases, *invalid_inputs]
    )
    assert converted == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_day_of_leap_year_is_consistent_across_years(spark):
    days = [date(2021, 2, 28), date(2020, 2, 29), date(2021, 3, 1), date(2021, 12, 31)]
    assert evaluate(spark, dates.day_of_leap_year("value"), days, "date") == [
        59,
        60,
        61,
        366,
    ]


def test_utc_hour_and_date_truncation_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)]
    hour = unix_seconds(dates.utc_hour("value"))
    assert evaluate(spark, hour, timestamps, "timestamp") == [-3600]
    assert evaluate(spark, dates.utc_date("value"), timestamps, "timestamp") == [
        date(1969, 12, 31)
    ]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - separators


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ0-.é😀" + text.WHITE_SPACE, max_size=100), min_size=20, max_size=40
    )
)
def test_parse_station_fields_matches_stripped_fixed_width_slices(spark, lines):
    lines = [line * 4 for line in lines]
    expected = [
        tuple(line[start - 1 : end].strip() for _, _, start, end in STATION_FIELDS)
        for line in lines
    ]
    assert evaluate(spark, struct(parse_station_fields("value")), lines) == expected


def test_extract_country_code_returns_unmodified_id_prefix(spark):
    station_ids = ["VMM1", "vm", " V", "V", "", None]
    assert evaluate(spark, text.extract_country_code("value"), station_ids) == [
        "VM",
        "vm",
        " V",
        "V",
        "",
        None,
    ]


def test_matches_fully_rejects_trailing_newline(spark):
    is_match = text.matches_fully(col("value"), "a|b")
    assert evaluate(spark, is_match, ["a", "b\n", "ab"]) == [True, False, False]


def test_to_double_returns_null_for_non_decimal_strings(spark):
    values = ["-0.5", "7", "", "N/A", "NaN", "Infinity", "12d"]
    assert evaluate(spark, numbers.to_double("value"), values) == [-0.5, 7] + [None] * 5


def test_sorted_median(spark):
    arrays = [[], [1.0], [1.0, 4.0], [1.0, 2.0, 9.0]]
    medians = evaluate(spark, numbers.sorted_median("value"), arrays, "array<double>")
    assert medians == [None, 1, 2.5, 2]


def test_distances_are_correct_across_antimeridian_and_pole(spark):
    endpoints = [geo.to_point(col("value")[i], col("value")[i + 1]) for i in (0, 2)]
    pairs = [
        [0, 179.5, 0, -179.5],
        [89.5, 0, 89.5, 180],
        [90, 1, 90, 99],
        [5, 180, 5, -180],
    ]
    distances_km = evaluate(
        spark, geo.chord_to_arc(geo.chord_distance(*endpoints)), pairs, "array<double>"
    )
    one_degree_km = pytest.approx(math.radians(geo.EARTH_RADIUS_KM))
    assert distances_km == [one_degree_km, one_degree_km, 0, 0]


def test_z_order_interleaves_coordinate_bits(spark):
    low = -geo.EARTH_RADIUS_KM
    high = geo.EARTH_RADIUS_KM
    points = [(low, low, low), (high, low, low), (low, high, low), (low, low, high)]
    data_type = "struct<x: double, y: double, z: double>"
    z_order_keys = evaluate(spark, geo.z_order(col("value")), points, data_type)
    assert z_order_keys == [
        0,
        int("001" * 21, 2),
        int("010" * 21, 2),
        int("100" * 21, 2),
    ]


def test_sanitize_column_name():
    assert [sanitize_column_name(name) for name in ("M-Flag", "Value")] == [
        "M_Flag",
        "Value",
    ]
