"""Check queries against hand-computed results on synthetic rows: ties, thresholds and date boundaries."""

import math
from datetime import date

import pytest

from isotherm.queries.registry import all_queries
from tests.builders import (
    HEADER,
    make_date_range,
    listing,
    make_observation,
    write_snapshot,
)

EVE = date(2020, 12, 31)
NEW_YEAR = date(2021, 1, 1)
FEBRUARY = date(2020, 2, 1)
LEAP_DAY = date(2020, 2, 29)


def rounded(value):
    return round(value, 9) + 0.0 if type(value) in (int, float) else value


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name: str, expected: list[tuple], **tables) -> None:
        def normalize(rows):
            return sorted((list(map(rounded, row)) for row in rows), key=repr)

        actual = all_queries()[query_name](
            spark, write_snapshot(tmp_path, **tables)
        ).collect()
        assert normalize(actual) == normalize(expected)

    return assert_query_result


def make_daily_series(
    station, start_date, values, element="TAVG", **flags
) -> list[tuple]:
    """Return one observation per day from start_date, skipping days whose value is None."""
    dated_values = zip(make_date_range(start_date, len(values)), values)
    return [
        make_observation(station, d, value, element, **flags)
        for d, value in dated_values
        if value is not None
    ]


def make_month_observations(station, year, month, value, days=20) -> list[tuple]:
    return make_daily_series(station, date(year, month, 1), [value] * days)


def make_archive_lines(files: dict[str, list[str]]) -> list[tuple]:
    """Return numbered lines in reverse, so queries must order by line ID, not input position."""
    lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(line_id, *line) for line_id, line in enumerate(lines)][::-1]


class TestExploration:
    def test_country_report_merges_years_across_files_and_groups_invalid_dates(
        self, expect
    ):
        rows = [
            make_observation("VM1", NEW_YEAR, 300, "TMAX", file_year=2020),
            make_observation("VM1", NEW_YEAR, -9999, "TMAX", q_flag="X"),
            make_observation("VM1", "20210229", None, "TMAX"),
            make_observation("VM1", NEW_YEAR, 1, "tmax"),
            make_observation("vm1", NEW_YEAR, 1, "TMAX"),
        ]
        yearly_stats = [(2021, "A", -484.95, 30, -999.9), (None, "A", None, None, None)]
        expected = [("VM1", "TMAX", *stats) for stats in yearly_stats]
        stations = [listing("VM1", "A"), listing("vm1", "B")]
        expect("country_report_by_sql", expected, observations=rows, stations=stations)

    def test_single_value_widens_inferred_column_type(self, expect):
        lines = make_archive_lines(
            {"f": ["a,b,c,d", "0700,1,1", "  ", "-2,1.5,x,,extra", ",3,4"]}
        )
        columns = [("a", "integer", 3, 1), ("b", "double", 3, 0), ("c", "string", 3, 0)]
        expected = [
            ("f", i, *column)
            for i, column in enumerate([*columns, ("d", "string", 3, 3)], 1)
        ]
        expect("infer_file_schemas", expected, observation_lines=lines)

    def test_last_rows_skip_blank_lines_and_header(self, expect):
        lines = make_archive_lines(
            {"long": [HEADER, *["A,1,T,2"] * 6, " "], "short": [HEADER, " b,,,7F"]}
        )
        expected = [("long", line_id, "A", "1", "T", 2) for line_id in range(2, 7)]
        expected.append(("short", 9, " b", None, None, None))
        expect("last_rows_per_file", expected, observation_lines=lines)

    def test_untyped_read_preserves_raw_values(self, expect):
        lines = make_archive_lines({"f": ["h", "", "007, x,,7F,5,6,7,8,9"]})
        expected = [
            ("f", "h", *[None] * 7),
            ("f", "007", " x", None, "7F", "5", "6", "7", "8"),
        ]
        expect("read_untyped_files", expected, observation_lines=lines)


class TestDashboards:
    def test_world_report_does_not_double_count_duplicate_stations(self, expect):
        rows = make_daily_series("US1", EVE, [10, 30]) + [
            make_observation("US1", EVE, None),
            make_observation("XX9", EVE, 1),
        ]
        expected = [(2020, "US", "US1", 2020, "A", 1, 1, 1, 1)]
        expected += [(2021, "US", "US1", 2021, "A", 1, 3, 3, 3)]
        stations = [listing("US1", "A")] * 2
        expect(
            "world_yearly_temperature", expected, observations=rows, stations=stations
        )

    def test_city_temperature_aggregates_daily_readings_by_station_name(self, expect):
        rows = make_daily_series("VM1", FEBRUARY, [100, 100]) + make_daily_series(
            "VM2", LEAP_DAY, [400]
        )
        stations = [
            listing("VM1", "HUE"),
            listing("VM2", "HUE"),
            listing("VM2", "Huế"),
        ] * 2
        expected = [("VM", "HUE", FEBRUARY, 2, 3, 20, 40, 10)]
        expected += [("VM", "Huế", FEBRUARY, 1, 1, 40, 40, 40)]
        expect(
            "monthly_city_temperature", expected, observations=rows, stations=stations
        )

    def test_daily_extremes_break_ties_by_smallest_station_id(self, expect):
        values = [
            ("VMb", 1000),
            ("VMZ", 1000),
            ("VMZ", 0),
            ("VM2", -1000),
            ("VM1", -1000),
        ]
        rows = [
            make_observation(station, LEAP_DAY, value)
            for station, value in [*values, ("VM0", 1001)]
        ]
        expected = [("VM", LEAP_DAY, 4, 0, 100, -100, "VMZ", "VM1")]
        expect("national_daily_temperature", expected, observations=rows)

    def test_ranking_requires_300_days_and_returns_top_five(self, expect):
        rows = [
            row
            for i in range(6)
            for row in make_daily_series(f"VM{i}", NEW_YEAR, [200] * 300)
        ]
        rows += make_daily_series("VMHOT", NEW_YEAR, [400] * 299)
        cities = ["B", None, None, None, None]
        expected = [("VM", 2021, i + 1, f"VM{i}", cities[i], 300, 20) for i in range(5)]
        stations = [listing("VM0", "a"), listing("VM0", "B")]
        expect(
            "hottest_stations_per_year", expected, observations=rows, stations=stations
        )

    def test_year_over_year_compares_only_complete_months_in_consecutive_years(
        self, expect
    ):
        rows = (
            make_month_observations("VM1", 2020, 2, 100)
            + make_month_observations("VM1", 2021, 2, 130)
            + make_month_observations("VM1", 2023, 2, 0)
        )
        rows += make_month_observations(
            "VM2", 2020, 2, 0, days=19
        ) + make_month_observations("VM2", 2021, 2, 500)
        expect(
            "year_over_year_change",
            [("VM", date(2021, 2, 1), 1, 13, 10, 3)],
            observations=rows,
        )

    def test_wide_table_falls_back_to_min_max_midpoint(self, expect):
        rows = make_daily_series("VM1", EVE, [5]) + make_daily_series(
            "VM1", EVE, [300, 300, 300], "TMAX"
        )
        rows += make_daily_series("VM1", EVE, [100, 105], "TMIN") + make_daily_series(
            "VM1", EVE, [20000, -1], "PRCP"
        )
        expected = [
            ("VM1", EVE, 0.5, 30, 10, 2000, 0.5),
            ("VM1", NEW_YEAR, None, 30, 10.5, None, 20.25),
            ("VM1", date(2021, 1, 2), None, 30, None, None, None),
        ]
        expect("daily_weather_wide", expected, observations=rows)

    def test_map_grid_floors_coordinates_and_weights_stations_equally(self, expect):
        rows = make_daily_series("A", FEBRUARY, [100] * 9) + make_daily_series(
            "B", LEAP_DAY, [200]
        )
        rows += make_daily_series("C", EVE, [1])
        stations = [
            listing("A", "", -0.5, 3.9),
            listing("A", "", 7, 7),
            listing("B", "", -1, 3),
        ]
        stations.append(listing("C", "", 90.1, 0))
        expected = [(-1, 3, FEBRUARY, 2, 15)]
        expect("temperature_map_grid", expected, observations=rows, stations=stations)

    def test_rollup_counts_distinct_stations_at_every_level(self, expect):
        december = (1, 1, 1, 1, 1)
        january = (1, 1, 3, 3, 3)
        overall = (1, 2, 2, 3, 1)
        expected = [
            ("month", "VM", 2020, 12, *december),
            ("month", "VM", 2021, 1, *january),
            ("year", "VM", 2020, None, *december),
            ("year", "VM", 2021, None, *january),
            ("country", "VM", None, None, *overall),
            ("world", None, None, None, *overall),
        ]
        expect(
            "temperature_rollup",
            expected,
            observations=make_daily_series("VM1", EVE, [10, 30]),
        )


class TestAudits:
    def test_date_audit_counts_each_date_in_exactly_one_category(self, expect):
        days = [
            None,
            "",
            "20210229",
            "2020011",
            "20191231",
            "20200229",
            "20200229",
            "20210101",
        ]
        rows = [make_observation(None, day, 1, file_year=2020) for day in days]
        expect(
            "audit_observation_dates", [(2020, None, 1, 3, 1, 2, 1)], observations=rows
        )

    def test_station_join_audit_classifies_every_join_outcome(self, expect):
        rows = [
            make_observation(station, EVE, 1)
            for station in ("A", "B", "B", "B", "a", None)
        ]
        expected = [("A", 1, 1, 1, "matched"), ("B", 3, 2, 6, "multiplied")]
        expected += [
            ("C", 0, 2, 0, "silent"),
            *[(station, 1, 0, 0, "unlisted") for station in ("a", None)],
        ]
        stations = list(map(listing, "ABBCC"))
        expect("audit_station_join", expected, observations=rows, stations=stations)

    def test_missing_value_sentinel_biases_report(self, expect):
        rows = make_daily_series("A", NEW_YEAR, [201, -9999]) + make_daily_series(
            "B", NEW_YEAR, [10], q_flag="X"
        )
        expected = [
            ("A", 2021, 2, -489.9, 1, 20.1, -510),
            ("B", 2021, 1, 1, 0, None, None),
        ]
        expect("audit_report_bias", expected, observations=rows)

    def test_reconciliation_compares_max_values_with_null_safe_equality(self, expect):
        lake_readings = [("1", 5), ("1", 9), ("2", None), ("3", 1), ("lake only", 1)]
        rows = [make_observation("A", *reading) for reading in lake_readings] + [
            make_observation("A", EVE, 1)
        ]
        downloaded = [
            "A,1,TAVG,9.0",
            "A,2,TAVG,NaN",
            "A,3,TAVG,",
            "A,4,TAVG,1",
            "A,5,TAVG",
            "A,,TAVG,1",
        ]
        lines = make_archive_lines({"2022.csv.gz": [HEADER, *downloaded]})
        expected = [(2022, "A", 2, 1, 2, 1)]
        expect(
            "reconcile_download_with_lake",
            expected,
            observations=rows,
            observation_lines=lines,
        )

    def test_most_frequent_flag_breaks_ties_by_code_point(self, expect):
        value_flag_pairs = [(1, "a"), (-9999, "X"), (None, None), (1, None)]
        rows = [
            make_observation("A", EVE, value, q_flag=flag, s_flag="S")
            for value, flag in value_flag_pairs
        ]
        rows.append(make_observation("A", EVE, 1, s_flag="s"))
        expected = [
            (2020, "S", "TAVG", 4, 2, 0.5, 2, "X"),
            (2020, "s", "TAVG", 1, 0, 0, 0, None),
        ]
        expect("source_quality_rates", expected, observations=rows)

    def test_element_plausibility_bounds_are_inclusive(self, expect):
        rows = make_daily_series(
            "A", NEW_YEAR, [-1, 0, 50, 51], "PRCP"
        ) + make_daily_series("A", NEW_YEAR, [1], "ODD")
        element_types = [
            ("PRCP", "rain", "mm", 10, 0, 50),
            ("ODD", "odd", "x", 0, 0, 9),
        ]
        expected = [("A", 2021, "PRCP", "mm", 2, 2, 2.5, 0, 5)]
        expected += [("A", 2021, "ODD", "x", 1, 0, None, None, None)]
        expect(
            "yearly_element_summary",
            expected,
            observations=rows,
            element_types=element_types,
        )

    def test_completeness_includes_first_and_last_dates(self, expect):
        rows = make_daily_series("A", EVE, [1, None, -9999, 1, -9999], q_flag="X") * 2
        expected = [("A", "TAVG", EVE, date(2021, 1, 3), 2, 2, 0.5)]
        expect("station_inventory", expected, observations=rows)

    def test_reporting_gap_requires_seven_days_and_counts_leap_day(self, expect):
        rows = [
            make_observation("A", date(2020, *month_day), 1)
            for month_day in [(2, 22), (3, 1)]
        ]
        rows += [
            make_observation("B", date(2021, *month_day), 1)
            for month_day in [(2, 22), (3, 1)]
        ]
        expect(
            "reporting_gaps",
            [("A", "TAVG", date(2020, 2, 23), LEAP_DAY, 7)],
            observations=rows,
        )


class TestClimate:
    def test_anomaly_baseline_window_wraps_around_year_boundary(self, expect):
        rows = make_daily_series("A", date(2019, 12, 25), [100] * 15)
        rows += make_daily_series("A", date(2020, 12, 25), [0] * 15)
        expected = [
            ("A", date(2020, 1, 1), 10, 30, 5, 5),
            ("A", NEW_YEAR, 0, 30, 5, -5),
        ]
        expect("daily_anomalies", expected, observations=rows)

    def test_record_high_requires_thirty_prior_days_and_exceeds_their_max(self, expect):
        rows = make_daily_series("A", date(2020, 1, 1), [100] * 29 + [200, 200], "TMAX")
        rows += make_daily_series("A", EVE, [900, 201, 201], "TMAX")
        expect(
            "record_highs",
            [("A", NEW_YEAR, 20.1, 20, date(2020, 1, 30))],
            observations=rows,
        )

    def test_temperature_index_thresholds_are_exclusive(self, expect):
        rows = make_daily_series("A", NEW_YEAR, [250, 251, 0, -1], "TMAX")
        rows += make_daily_series("A", NEW_YEAR, [200, 201, 0, 0, -1], "TMIN")
        expected = [("A", 2021, 1, 1, 1, 1, 25.1, -0.1, 10 / 3)]
        expect("yearly_temperature_indices", expected, observations=rows)

    def test_wet_and_dry_spells_end_at_year_boundary_or_missing_day(self, expect):
        rows = make_daily_series("A", EVE, [500, 10, 10, 9, 0, 0, None, 0, 300], "PRCP")
        expected = [
            ("A", 2020, 1, 1, 50, 50, None, 0, 1),
            ("A", 2021, 7, 3, 32.9, 30, 2.9, 3, 2),
        ]
        expect("yearly_rainfall_indices", expected, observations=rows)

    def test_tied_break_points_resolve_to_earliest(self, expect):
        levels = {2019: 0, 2020: 30, 2021: 0}
        rows = [
            row
            for y in levels
            for m in range(1, 13)
            for row in make_month_observations("A", y, m, levels[y])
        ]
        expect(
            "station_break_points",
            [("A", 36, date(2020, 1, 1), 1.5)],
            observations=rows,
        )

    def test_monthly_normal_weights_three_years_equally(self, expect):
        rows = (
            make_month_observations("A", 2019, 1, 10, 31)
            + make_month_observations("A", 2020, 1, 20)
            + make_month_observations("A", 2021, 1, 30)
        )
        rows += (
            make_month_observations("A", 2019, 2, 0)
            + make_month_observations("A", 2020, 2, 0)
            + make_month_observations("A", 2021, 2, 0, 19)
        )
        expect("monthly_normals", [("A", 1, 3, 2, 1, 1, 3)], observations=rows)

    def test_global_anomaly_weights_cells_by_area_not_station_count(self, expect):
        slopes = {"A": 0, "B": 0, "C": 10}
        year_offsets = (-1, 0, 1)
        rows = [
            row
            for s in slopes
            for y in year_offsets
            for row in make_month_observations(s, 2020 + y, 1, slopes[s] * y)
        ]
        stations = [
            listing("A", "", 0, 0),
            listing("B", "", 4.9, 4.9),
            listing("C", "", 60, 0),
        ]
        low_lat_weight = math.cos(math.radians(2.5))
        high_lat_weight = math.cos(math.radians(62.5))
        expected = [
            (
                date(2020 + y, 1, 1),
                y * high_lat_weight / (low_lat_weight + high_lat_weight),
                2,
                3,
            )
            for y in year_offsets
        ]
        expect("global_anomaly_series", expected, observations=rows, stations=stations)

    def test_cumulative_degree_days_reset_in_january(self, expect):
        rows = make_daily_series("A", EVE, [100, 180, 170, 200]) + make_daily_series(
            "A", date(2021, 3, 1), [150]
        )
        expected = [
            ("A", date(2020, 12, 1), 1, 8, 0, 8, 0),
            ("A", NEW_YEAR, 3, 1, 2, 1, 2),
        ]
        expected.append(("A", date(2021, 3, 1), 1, 3, 0, 4, 2))
        expect("degree_days", expected, observations=rows)

    def test_days_at_percentile_threshold_are_neither_warm_nor_cold(self, expect):
        rows = make_daily_series(
            "A", date(2020, 1, 1), range(1, 31)
        ) + make_daily_series("A", NEW_YEAR, range(31, 61))
        expected = [("A", 2020, 30, 0, 5), ("A", 2021, 30, 6, 0)]
        expect(
            "warm_and_cold_days",
            expected,
            observations=rows + make_daily_series("A", FEBRUARY, [999]),
        )


class TestQuality:
    def test_consistency_check_reports_first_violated_rule(self, expect):
        rows = make_daily_series("A", EVE, [50, 10, 0]) + make_daily_series(
            "A", EVE, [10, 10], "TMAX"
        )
        rows += make_daily_series("A", EVE, [20, 10, 1], "TMIN", q_flag="I")
        expected = [("A", EVE, 5, 1, 2, "min_above_max")]
        expected.append(("A", date(2021, 1, 2), 0, None, 0.1, "mean_below_min"))
        expect("temperature_consistency_check", expected, observations=rows)

    def test_copied_month_requires_same_dates_and_five_distinct_values(self, expect):
        rows = [
            row
            for s in "BA"
            for row in make_daily_series(s, FEBRUARY, [1, 2, 3, 4, 5] * 4)
        ]
        rows += make_daily_series("LATER", date(2020, 2, 2), [1, 2, 3, 4, 5] * 4)
        rows += [
            row
            for s in "XY"
            for row in make_daily_series(s, FEBRUARY, [1, 2, 3, 4] * 5)
        ]
        expected = [(station, "TAVG", FEBRUARY, 20, 2, "A") for station in "AB"]
        expect("copied_station_months", expected, observations=rows)

    def test_neighbour_check_flags_deviation_of_exactly_eight_degrees(self, expect):
        values = {"A": [181, 0], "B": [100, 0], "C": [102], "FAR": [0, 0]}
        rows = [
            row
            for station in values
            for row in make_daily_series(station, EVE, values[station])
        ]
        stations = [
            listing(s, "", 0, lon)
            for s, lon in zip(values, (179.9, -179.9, 180, 178.9))
        ]
        expected = [("A", EVE, 18.1, 2, 10.1, True), ("B", EVE, 10, 2, 14.15, False)]
        expected.append(("C", EVE, 10.2, 2, 14.05, False))
        expect(
            "neighbour_temperature_check",
            expected,
            observations=rows,
            stations=stations,
        )

    def test_correlation_requires_thirty_daily_differences_with_nonzero_variance(
        self, expect
    ):
        alternating = [day % 2 for day in range(31)]
        values = {
            "A": alternating,
            "B": [-5 * v for v in alternating],
            "C": range(31),
            "D": alternating[:30],
        }
        rows = [
            row
            for station in values
            for row in make_daily_series(station, EVE, values[station])
        ]
        correlations = {
            "AB": -1,
            "BA": -1,
            "AC": None,
            "CA": None,
            "BC": None,
            "CB": None,
        }
        expected = [
            (*pair, 30, correlation) for pair, correlation in correlations.items()
        ]
        stations = list(map(listing, values))
        expect("neighbour_correlations", expected, observations=rows, stations=stations)

    def test_site_prefers_station_with_longest_history(self, expect):
        rows = make_daily_series("A", EVE, [10, 20]) + make_daily_series(
            "B", NEW_YEAR, [25, 30, 40]
        )
        days = make_date_range(EVE, 4)
        readings = [(1, "A", 1, 0), (2.5, "B", 2, 0.5), (3, "B", 1, 0), (4, "B", 1, 0)]
        expected = [("A", day, *reading) for day, reading in zip(days, readings)]
        stations = [listing("A", "", 21, 105), listing("B", "", 21.008, 105)]
        expect("site_daily_temperature", expected, observations=rows, stations=stations)
