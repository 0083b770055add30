"""End-to-end tests from downloaded files to reports, on a dataset small enough to check by hand."""

import gzip
import os
import uuid
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from isotherm import cli
from isotherm.errors import MissingInputError, RejectedRowsError
from isotherm.operators.reports import element_counts
from isotherm.plans import ingest, publish, reporting
from isotherm.plans.progress import DEFAULT_RUN, ProgressTracker
from isotherm.plans.rebuild import rebuild
from isotherm.sources.line_archive import archive_downloads
from isotherm.sources.year_files import YearFiles
from tests.builders import (
    HEADER,
    Stop,
    to_multiset,
    make_station_line,
    get_parquet_mtimes,
    make_table_df,
    write_lines,
)

# Synthetic observations, including a quality flag, missing and invalid values, a date in the
# wrong year's file, and a station missing from the catalogue.
RAW_LINES_BY_YEAR = {
    2021: [
        "USW00000001,20210101,TAVG,10,,,W,",
        "01000000001,20210101,TAVG,1",
        ",20210101,TAVG,2",
    ],
    2022: [
        "VMM00000001,20220101,TAVG,200,H,,S,",
        "VMM00000001,20220102,TAVG,250,H,,S,0700",
        "VMM00000001,20220103,TAVG,300,H,I,S,",
        "VMM00000001,20220103,TMAX,340,,,S,",
        "VMM00000001,20220104,TAVG,,,,S,",
        "VMM00000001,20230101,TAVG,180,H,,S,",
        "VMM00000002,20220101,TAVG,-15,H,,S,",
        "VMM00000002,20220102,TAVG,abc,H,,S,",
        "VMM00000002,20220102,PRCP,12,,,S,",
        "VMM00000003,20220101,TAVG,,,,S,",
        "VMM00000009,20220101,TAVG,270,H,,S,",
        "USW00000001,20220101,TAVG,50,,,W,2400",
    ],
    2023: [
        "VMM00000001,20230102,TAVG,220,H,,S,",
        "VMM00000001,20230230,TAVG,100,H,,S,",
    ],
}
YEARS = list(RAW_LINES_BY_YEAR)
VM_ROW_COUNT = 13
STATION_NAMES = {
    "VMM00000001": "ALPHA",
    "VMM00000002": "BRAVO",
    "VMM00000003": "CHARLIE",
}

EXPECTED_REPORTS = [
    (2022, "VMM00000001", "TAVG", 2022, "ALPHA", 25.0, 30.0, 20.0),
    (2022, "VMM00000001", "TAVG", 2023, "ALPHA", 18.0, 18.0, 18.0),
    (2022, "VMM00000002", "TAVG", 2022, "BRAVO", -1.5, -1.5, -1.5),
    (2022, "VMM00000003", "TAVG", 2022, "CHARLIE", None, None, None),
    (2023, "VMM00000001", "TAVG", 2023, "ALPHA", 22.0, 22.0, 22.0),
    (2023, "VMM00000001", "TAVG", None, "ALPHA", 10.0, 10.0, 10.0),
]


@pytest.fixture
def files(spark, tmp_path):
    for year, lines in RAW_LINES_BY_YEAR.items():
        write_lines(tmp_path / "files" / f"{year}.csv.gz", [HEADER, *lines])
    return YearFiles(spark, str(tmp_path / "files"))


@pytest.fixture
def catalogue(tmp_path):
    return write_lines(
        tmp_path / "stations.txt",
        [make_station_line(*item) for item in STATION_NAMES.items()],
    )


@pytest.fixture
def stop_before_recording(monkeypatch):
    """Inject one failure after a step runs but before it is recorded, the worst case for recovery."""
    original_record = ProgressTracker.record
    steps_to_fail = set()

    def record_or_fail(self, steps):
        if steps_to_fail.intersection(steps):
            steps_to_fail.clear()
            raise Stop
        original_record(self, steps)

    monkeypatch.setattr(ProgressTracker, "record", record_or_fail)
    return steps_to_fail.add


def test_ingest_year_is_idempotent(files, lake):
    for _ in range(2):
        ingest.ingest_year(files, lake, 2022)
    assert element_counts(lake.observations([2022])).collect() == [
        ("TAVG", "VM", 9),
        ("PRCP", "VM", 1),
        ("TAVG", "US", 1),
        ("TMAX", "VM", 1),
    ]


def test_gzip_file_is_decompressed_only_once(spark, files, lake, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_lines = YearFiles._dealt_out

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count_lines(self, path):
        lines_df = original_read_lines(self, path)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(YearFiles, "_dealt_out", read_and_count_lines)
    ingest.ingest_year(files, lake, 2022)
    assert rows_read.value == len(RAW_LINES_BY_YEAR[2022])


def test_ingest_preserves_existing_year_when_source_file_is_missing(
    spark, files, lake, tmp_path
):
    ingest.ingest_year(files, lake, 2022)
    with pytest.raises(MissingInputError):
        ingest.ingest_year(YearFiles(spark, str(tmp_path / "nowhere")), lake, 2022)
    assert lake.observations().count() == 12


def test_convert_year_overwrites_output_with_self_contained_files(files, tmp_path):
    for year in (2022, 2023):
        ingest.convert_year(files, year, str(tmp_path / "plain"))
    [part_file] = get_parquet_mtimes(tmp_path / "plain")
    table = pq.ParquetFile(part_file).read()
    assert (table.num_columns, table["countryCode"].to_pylist()) == (9, ["VM", "VM"])


def test_publish_country_appends_and_requires_source_partition(files, lake, warehouse):
    ingest.ingest_year(files, lake, 2022)
    with pytest.raises(MissingInputError):
        publish.publish_country(lake, warehouse, 2023, "US")
    assert not warehouse.exists("US_raw")
    for _ in range(2):
        publish.publish_country(lake, warehouse, 2022, "US")
    expected_row = ("USW00000001", "20220101", "TAVG", 50, None, None, "W", "2400")
    assert to_multiset(warehouse.table("US_raw")) == {expected_row: 2}


def test_backfill_checks_all_files_exist_before_writing(files, lake, warehouse):
    with pytest.raises(MissingInputError):
        publish.backfill(files, lake, warehouse, [2022, 1999], "VM")
    assert lake.partitions() == []


def test_resumed_backfill_skips_completed_years(
    files, lake, warehouse, stop_before_recording
):
    stop_before_recording("raw/VM/2023")
    with pytest.raises(Stop):
        publish.backfill(files, lake, warehouse, YEARS, "VM")
    raw_dir = warehouse.files("VM_raw").folder
    completed_mtimes = get_parquet_mtimes(lake.root) | get_parquet_mtimes(
        f"{raw_dir}/load-2022"
    )
    publish.backfill(files, lake, warehouse, YEARS[::-1] * 2, "VM")
    assert warehouse.table("VM_raw").count() == VM_ROW_COUNT
    assert (
        completed_mtimes.items()
        < (
            get_parquet_mtimes(lake.root) | get_parquet_mtimes(warehouse.location)
        ).items()
    )


def test_backfill_rerun_reloads_only_changed_files(
    files, lake, warehouse, reopen, tmp_path
):
    publish.backfill(files, lake, warehouse, YEARS, "VM")
    unchanged_mtimes = get_parquet_mtimes(lake.folder(2021)) | get_parquet_mtimes(
        lake.folder(2023)
    )
    write_lines(
        tmp_path / "files" / "2022.csv.gz", [HEADER, RAW_LINES_BY_YEAR[2022][0]]
    )
    write_lines(tmp_path / "files" / "2023.csv.gz", [HEADER, *RAW_LINES_BY_YEAR[2023]])
    reopened_warehouse = reopen(warehouse)
    for _ in range(2):
        publish.backfill(files, lake, reopened_warehouse, YEARS, "VM")
        assert reopened_warehouse.table("VM_raw").count() == 1 + len(
            RAW_LINES_BY_YEAR[2023]
        )
    assert (2022, "US") not in lake.partitions()
    assert unchanged_mtimes.items() < get_parquet_mtimes(lake.root).items()
    publish.backfill(files, lake, reopened_warehouse, YEARS, "VM", run="once more")
    assert not unchanged_mtimes.keys() & get_parquet_mtimes(lake.root).keys()


@pytest.mark.parametrize("joined", [False, True])
def test_backfill_detects_content_change_with_same_file_size(
    files, lake, warehouse, tmp_path, joined
):
    """The single-member gzip also keeps its mtime; the multi-member gzip keeps its final trailer."""
    path = tmp_path / "files" / "2022.csv.gz"
    for value in (1, 2):
        members = [f"{HEADER}\nVM1,20220101,TAVG,{value}\n", *["US1\n"] * joined]
        path.write_bytes(b"".join(gzip.compress(text.encode(), 0) for text in members))
        os.utime(path, (1, value if joined else 1))
        publish.backfill(files, lake, warehouse, [2022], "VM")
        assert warehouse.table("VM_raw").select("Value").collect() == [(value,)]


def test_report_is_published_for_late_arriving_year(files, catalogue, lake, warehouse):
    ingest.load_stations(catalogue, lake, warehouse)
    assert reporting.publish_yearly_reports(lake, warehouse, [2023], "VM").isEmpty()
    ingest.ingest_year(files, lake, 2023)
    assert to_multiset(
        reporting.publish_yearly_reports(lake, warehouse, [2023], "VM")
    ) == to_multiset(EXPECTED_REPORTS[4:])


def test_rebuild_applies_catalogue_updates(files, catalogue, lake, warehouse, tmp_path):
    rebuild(files, catalogue, lake, warehouse, [2023], "VM")
    write_lines(
        tmp_path / "stations.txt", [make_station_line("VMM00000001", "RENAMED")]
    )
    reports_df = rebuild(files, catalogue, lake, warehouse, [2023], "VM")
    cities_df = reports_df.select("City").union(
        warehouse.table("VM_temp").select("City")
    )
    assert to_multiset(cities_df) == {("RENAMED",): 3}


def test_rebuild_resumes_after_failure_at_each_stage(
    files, catalogue, lake, warehouse, stop_before_recording
):
    stages = ["stations", "lake/2023", "raw/VM/2022", "daily/VM", "report/VM/2023"]
    for step in stages:
        stop_before_recording(step)
        with pytest.raises(Stop):
            rebuild(files, catalogue, lake, warehouse, YEARS, "VM", run=step)
        assert to_multiset(
            rebuild(files, catalogue, lake, warehouse, YEARS, "VM", step)
        ) == to_multiset(EXPECTED_REPORTS)
        tables = ("stations", "VM_raw", "VM_temp", "VM_temp_refused", "VM_avg_tmp_2022")
        assert [warehouse.table(name).count() for name in tables] == [
            3,
            VM_ROW_COUNT,
            9,
            1,
            4,
        ]

    mtimes_before = get_parquet_mtimes(warehouse.location) | get_parquet_mtimes(
        lake.root
    )
    assert to_multiset(
        rebuild(files, catalogue, lake, warehouse, YEARS, "VM", step)
    ) == to_multiset(EXPECTED_REPORTS)
    assert (
        get_parquet_mtimes(warehouse.location) | get_parquet_mtimes(lake.root)
        == mtimes_before
    )


def test_reloading_stations_duplicates_daily_rows_but_not_report_rows(
    files, catalogue, lake, warehouse
):
    publish.backfill(files, lake, warehouse, [2022], "VM")
    for _ in range(2):
        ingest.load_stations(catalogue, lake, warehouse)
    daily_rows = to_multiset(reporting.build_daily_table(warehouse, "VM", strict=True))
    position = (Decimal("21"), Decimal("105.8"))
    expected_row = (
        "VMM00000001",
        date(2022, 1, 2),
        "TAVG",
        250,
        "H",
        None,
        "S",
        "0700",
        *position,
        "ALPHA",
    )
    assert (daily_rows.total(), daily_rows[expected_row], lake.stations().count()) == (
        16,
        2,
        3,
    )
    report_df = reporting.publish_yearly_report(lake, warehouse, 2022, "VM")
    assert to_multiset(report_df) == to_multiset(
        row[1:] for row in EXPECTED_REPORTS[:4]
    )
    assert reporting.publish_yearly_report(lake, warehouse, 2022, "VM").count() == 8


def test_strict_daily_build_failure_preserves_existing_table(
    files, catalogue, lake, warehouse
):
    rebuild(files, catalogue, lake, warehouse, [2022], "VM")
    publish.backfill(files, lake, warehouse, [2023], "VM")
    with pytest.raises(RejectedRowsError):
        reporting.build_daily_table(warehouse, "VM", strict=True)
    assert warehouse.table("VM_temp").count() == 8
    rejected_df = warehouse.table("VM_temp_refused").select("date_str", "reason")
    assert rejected_df.collect() == [("20230230", "date")]


def test_daily_view_is_persistent_and_reflects_new_loads(
    spark, files, catalogue, lake, warehouse
):
    ingest.load_stations(catalogue, lake, warehouse)
    publish.backfill(files, lake, warehouse, [2022], "VM")
    reporting.define_daily_view(warehouse, "VM_raw")
    assert warehouse.table(reporting.DAILY_VIEW).count() == 8
    publish.backfill(files, lake, warehouse, [2023], "VM")
    assert warehouse.table(reporting.DAILY_VIEW).count() == 10
    view = spark.newSession().catalog.getTable(
        warehouse.qualified(reporting.DAILY_VIEW)
    )
    assert (view.tableType, view.isTemporary) == ("VIEW", False)


def test_publish_all_countries_is_idempotent(
    files, lake, warehouse, stop_before_recording
):
    for year in YEARS:
        ingest.ingest_year(files, lake, year)
    publish.publish_all_countries(lake, warehouse, [2021])
    stop_before_recording("publish/2022")
    with pytest.raises(Stop):
        publish.publish_all_countries(lake, warehouse)
    assert ProgressTracker(warehouse).finished() == {
        "publish/2021": [lake.stamp(2021), "US", None]
    }
    expected = {("US", 2021): 1, ("US", 2022): 1, ("VM", 2022): 11, ("VM", 2023): 2}
    for run_id in (DEFAULT_RUN, DEFAULT_RUN, "again"):
        publish.publish_all_countries(lake, warehouse, run=run_id)
        published_df = warehouse.table(publish.ALL_COUNTRIES_TABLE).select(
            "countryCode", "fileYear"
        )
        assert to_multiset(published_df) == expected
        assert warehouse.table(publish.NO_COUNTRY_TABLE).count() == 2


def test_lake_deletions_propagate_to_published_tables(files, lake, warehouse, tmp_path):
    for lines in (RAW_LINES_BY_YEAR[2021], ["VM1"]):
        write_lines(tmp_path / "files" / "2021.csv.gz", [HEADER, *lines])
        ingest.ingest_year(files, lake, 2021)
        publish.publish_all_countries(lake, warehouse)
    assert to_multiset(
        warehouse.table(publish.ALL_COUNTRIES_TABLE).select("countryCode")
    ) == {("VM",): 1}
    assert warehouse.table(publish.NO_COUNTRY_TABLE).isEmpty()


def test_sketches_of_earlier_years_persist_across_restarts(
    files, lake, warehouse, reopen
):
    for year in (2022, 2023):
        ingest.ingest_year(files, lake, year)
        sketches_df = reporting.update_station_sketches(lake, reopen(warehouse), [year])
    assert set(to_multiset(sketches_df.select("file_year"))) == {(2022,), (2023,)}


def test_ingest_routes_each_line_to_either_lake_or_quarantine(
    files, lake, warehouse, reopen, tmp_path
):
    write_lines(tmp_path / "files" / "extra.gz", [HEADER, RAW_LINES_BY_YEAR[2023][0]])
    lines_df = archive_downloads(files.spark, files.folder)
    for batch_df in (lines_df, lines_df.filter("file_name = '2022.csv.gz'")):
        warehouse = reopen(warehouse)
        ingest.ingest_with_quarantine(batch_df, lake, warehouse)
    expected_counts = [
        ("2021.csv.gz", 1, 2),
        ("2022.csv.gz", 9, 3),
        ("2023.csv.gz", 1, 1),
    ]
    assert to_multiset(warehouse.table(ingest.INGEST_COUNTS_TABLE)) == to_multiset(
        [*expected_counts, ("extra.gz", 1, 0)]
    )
    counts_by_year = to_multiset(lake.observations().select("file_year"))
    assert counts_by_year == {(2021,): 1, (2022,): 9, (2023,): 1, (None,): 1}
    counts_by_reason = to_multiset(
        warehouse.table(ingest.LINE_QUARANTINE_TABLE).select("reason")
    )
    assert counts_by_reason == {("field_count",): 2, ("value",): 3, ("date",): 1}
    expected_row = (
        "VMM00000001",
        "20230102",
        "TAVG",
        220,
        "H",
        None,
        "S",
        None,
        2023,
        "VM",
    )
    assert lake.observations([2023]).collect() == [expected_row]


def test_validate_catalogue_splits_lines_into_typed_and_quarantine_tables(
    spark, warehouse
):
    lines = [make_station_line("VMM00000001", name) for name in ("OLD", "NEW")] + [
        "",
        "VMM0",
    ]
    ingest.validate_catalogue(
        make_table_df(spark, "station_lines", list(enumerate(lines))), warehouse
    )
    typed_df = warehouse.table(ingest.TYPED_STATION_TABLE).select("station_name", "lon")
    assert typed_df.collect() == [("NEW", Decimal("105.8"))]
    quarantine_df = warehouse.table(ingest.STATION_QUARANTINE_TABLE).select(
        "line_id", "verdict"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(0, "superseded"), (2, "blank"), (3, "bad_id")]
    )


def test_cli_runs_jobs_in_sequence(files, catalogue, lake, warehouse, capsys):
    def run_cli(command):
        """Run the command with an empty database to simulate a separate process."""
        database_args = (
            ["--database", f"test_{uuid.uuid4().hex}"]
            if "--location" in command
            else []
        )
        return cli.main(command + database_args)

    source_args = ["--files", files.folder]
    catalogue_args = ["--catalogue", catalogue]
    warehouse_args = ["--location", warehouse.location]
    country_args = ["--country", "VM"]
    storage_args = ["--lake", lake.root, *warehouse_args]
    for command in (
        ["ingest-year", *source_args, "--lake", lake.root, "--year", "2022"],
        ["publish-country", *storage_args, *country_args, "--year", "2022"],
        [
            "backfill",
            *source_args,
            *storage_args,
            *country_args,
            "--years",
            "2021",
            "2023",
        ],
        ["load-stations", *catalogue_args, *storage_args],
        ["upsert-stations", *catalogue_args, *storage_args],
        ["store-observations", *storage_args],
        ["restore-version", *warehouse_args, "--version", "1"],
        ["expire-versions", *warehouse_args],
        ["daily-table", *warehouse_args, *country_args],
        ["yearly-reports", *storage_args, *country_args, "--years", "2022"],
    ):
        assert run_cli(command) == 0
    assert cli.main(["compact-lake", "--lake", lake.root]) == 0
    assert "BRAVO" in capsys.readouterr().out
    assert warehouse.table("VM_temp").count() == 9
    assert run_cli(["daily-table", *warehouse_args, *country_args, "--strict"]) == 1
    assert (
        run_cli(["yearly-reports", *storage_args, *country_args, "--years", "2021"])
        == 1
    )
    assert "no rows of VM for 2021" in capsys.readouterr().err


def test_cli_lists_and_exports_queries(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "heat_waves: " in capsys.readouterr().out
    command = [
        "query",
        "element_country_counts",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(command) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 100


@pytest.fixture
def parts(spark, tmp_path):
    for i in range(2):
        lines = [HEADER, *RAW_LINES_BY_YEAR[2022][i::2]]
        write_lines(tmp_path / "parts" / "2022.csv.gz" / f"{i}.csv.gz", lines)
    return YearFiles(spark, str(tmp_path / "parts"))


def test_new_multipart_year_is_ingested_without_materializing(
    files, parts, lake, monkeypatch
):
    monkeypatch.setattr(
        ingest, "materialize", lambda df: pytest.fail("the year was copied")
    )
    ingest.ingest_year(parts, lake, 2022)
    assert to_multiset(
        lake.observations().drop("file_year", "country_code")
    ) == to_multiset(files.read(2022))


def test_corrupt_part_file_leaves_no_partial_year_in_lake(parts, lake, tmp_path):
    # Truncate the file to simulate an incomplete download.
    part_file = tmp_path / "parts" / "2022.csv.gz" / "1.csv.gz"
    part_file.write_bytes(part_file.read_bytes()[:-30])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.ingest_year(parts, lake, 2022)
    assert lake.years() == []
