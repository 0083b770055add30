import csv
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from isotherm.errors import MissingInputError
from isotherm.frames import create_small_dataframe
from isotherm.sources.catalogue import read_catalogue, read_lines
from isotherm.sources.exports import FORMATS, read_export, write_export
from isotherm.sources.line_archive import restore_catalogue, restore_year_files
from isotherm.sources.snapshot import Snapshot
from isotherm.sources.year_files import YearFiles
from tests.awkward import INVALID_NUMBERS
from tests.builders import (
    HEADER,
    to_multiset,
    get_parquet_mtimes,
    make_table_df,
    make_observation,
    write_lines,
    write_table,
)

# Synthetic CSV lines, most of them deliberately malformed.
LINES = [
    "VMM00000001,20220102,TAVG,250,H,,S,0700",
    "",
    "   ",
    " vm ,2022,tavg,abc",
    "VMM00000001,20220103,TAVG,-1.5,,,,0600,extra,fields",
    HEADER,
    *[f"VM1,,TAVG,{value}" for value in INVALID_NUMBERS],
]
EXPECTED_ROWS = [
    ("VMM00000001", "20220102", "TAVG", 250, "H", None, "S", "0700"),
    (" vm ", "2022", "tavg", None, None, None, None, None),
    ("VMM00000001", "20220103", "TAVG", -1.5, None, None, None, "0600"),
    ("StationId", "DateStr", "Element", None, "M-Flag", "Q-Flag", "S-Flag", "Obs-Time"),
    *[("VM1", None, "TAVG", None, None, None, None, None)] * len(INVALID_NUMBERS),
]


class TestYearFiles:
    @pytest.mark.parametrize("name", ["2022.csv.gz", "2022.csv.gz/part-0.csv.gz"])
    @pytest.mark.parametrize("header", [True, False])
    def test_schema_is_applied_by_position(self, spark, tmp_path, name, header):
        write_lines(tmp_path / name, LINES)
        df = YearFiles(spark, str(tmp_path), header).read(2022)
        assert to_multiset(df) == to_multiset(
            EXPECTED_ROWS[1:] if header else EXPECTED_ROWS
        )

    def test_failfast_raises_on_malformed_line(self, spark, tmp_path):
        write_lines(tmp_path / "2022.csv.gz", LINES)
        with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
            YearFiles(spark, str(tmp_path)).read(2022, mode="FAILFAST").collect()

    def test_failfast_raises_on_non_numeric_value(self, spark, tmp_path):
        write_lines(tmp_path / "2022.csv.gz", [HEADER, LINES[0].replace("250", "72F")])
        with pytest.raises(SparkRuntimeException, match="72F"):
            YearFiles(spark, str(tmp_path)).read(2022, mode="FAILFAST").collect()

    def test_untyped_fields_do_not_depend_on_the_first_line(self, spark, tmp_path):
        write_lines(tmp_path / "2022.csv.gz", ["short", LINES[0]])
        untyped_df = (
            YearFiles(spark, str(tmp_path)).read_untyped().select("_c0", "_c3", "_c7")
        )
        assert to_multiset(untyped_df) == to_multiset(
            [("short", None, None), ("VMM00000001", "250", "0700")]
        )


class TestLineArchive:
    def test_multipart_restore_drops_only_the_header_line(self, spark, tmp_path):
        rows = [
            (i, "2022.csv.gz", line) for i, line in enumerate([HEADER, *LINES * 20])
        ]
        restore_year_files(
            make_table_df(spark, "observation_lines", rows).repartition(7),
            str(tmp_path),
        )
        assert len(list(tmp_path.glob("2022.csv.gz/part-*.gz"))) == 7
        assert to_multiset(YearFiles(spark, str(tmp_path)).read(2022)) == to_multiset(
            EXPECTED_ROWS * 20
        )

    def test_restore_prevents_path_traversal(self, spark, tmp_path):
        rows = [(1, "../outside", "a"), (2, "..", "b"), (3, "_hidden*", "c")]
        restore_year_files(
            make_table_df(spark, "observation_lines", rows), str(tmp_path / "files")
        )
        assert [path.name for path in tmp_path.iterdir()] == ["files"]
        restored_df = YearFiles(spark, str(tmp_path / "files")).read_untyped(width=1)
        assert to_multiset(restored_df) == to_multiset(row[1:] for row in rows)

    def test_catalogue_line_order_is_preserved_across_part_files_and_splits(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.adaptive.enabled": "false"})
        configure({"spark.sql.files.maxPartitionBytes": "100"})
        expected_lines = [f"line {(i * 37) % 200}" for i in range(200)]
        archive_df = make_table_df(
            spark, "station_lines", list(enumerate(expected_lines))
        ).repartition(3)
        restore_catalogue(archive_df, str(tmp_path / "stations"))
        rows = read_lines(spark, str(tmp_path / "stations")).collect()
        assert [row.raw_line for row in sorted(rows)] == expected_lines


class TestCatalogue:
    def test_short_and_blank_lines_produce_empty_fields(self, spark, tmp_path):
        lines = ["VMM00000003  10.8000  106.7000 -999.9    \tHẢI", ""]
        stations_df = read_catalogue(
            spark, write_lines(tmp_path / "stations.txt", lines)
        )
        expected_row = (
            "VMM00000003",
            "VM",
            "10.8000",
            "106.7000",
            "-999.9",
            "",
            "HẢI",
            "",
            "",
            "",
        )
        assert to_multiset(stations_df) == to_multiset([expected_row, ("",) * 10])

    def test_missing_catalogue_raises(self, spark, tmp_path):
        with pytest.raises(MissingInputError):
            read_catalogue(spark, str(tmp_path / "none.txt"))


class TestLake:
    @staticmethod
    def readings(spark, *station_ids, year=2022):
        rows = [
            make_observation(station_id, "20220101", 1, file_year=year)
            for station_id in station_ids
        ]
        return make_table_df(spark, "observations", rows)

    def test_unusual_country_codes_round_trip_as_partition_values(self, spark, lake):
        codes = ["01", "vm", "VM", "a/", "%4", " V", None]
        lake.replace_year(
            2022, self.readings(spark, *[code and f"{code}X" for code in codes])
        )
        stored_df = lake.observations().select("file_year", "country_code")
        assert (
            to_multiset(stored_df)
            == to_multiset(lake.partitions())
            == to_multiset((2022, code) for code in codes)
        )

    def test_replace_year_drops_stale_partitions_and_preserves_other_years(
        self, spark, lake, configure
    ):
        configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
        prior_year_df = self.readings(spark, "US2", year=2021)
        lake.create_from(self.readings(spark, "VM1", "US1").union(prior_year_df))
        prior_year_mtimes = get_parquet_mtimes(lake.folder(2021))
        lake.replace_year(2022, self.readings(spark, "VM2"))
        assert to_multiset(lake.observations().select("station_id")) == to_multiset(
            [("VM2",), ("US2",)]
        )
        assert get_parquet_mtimes(lake.folder(2021)) == prior_year_mtimes

    def test_missing_partition_reads_as_empty_unless_required(self, spark, lake):
        lake.replace_year(2022, self.readings(spark, "VM1"))
        lake.require(2022, "VM")
        assert lake.observations([2022], "US").isEmpty()
        assert lake.observations(country="VM").count() == 1
        with pytest.raises(MissingInputError):
            lake.require(2022, "US")


class TestSnapshot:
    def test_reads_table_from_directory_of_part_files(self, spark, tmp_path):
        for part in range(2):
            path = tmp_path / "observations.parquet" / f"part-{part}.parquet"
            write_table(
                path, "observations", [make_observation("VM1", "20220101", part)]
            )
        snapshot = Snapshot(spark, str(tmp_path))
        streamed_rows = []
        (
            snapshot.stream("observations")
            .writeStream.foreachBatch(
                lambda batch_df, _: streamed_rows.extend(batch_df.collect())
            )
            .trigger(availableNow=True)
            .start(checkpointLocation=str(tmp_path / "checkpoint"))
            .awaitTermination()
        )
        assert len(streamed_rows) == 2
        assert to_multiset(streamed_rows) == to_multiset(
            snapshot.observations().drop("country_code")
        )


class TestExports:
    TEXTS = [None, "", " ", " a ", "007", '"', '""', 'a,"b"', "\\", '\\"', "\\N"]
    TEXTS += ["null", "#x", "é😀", "a\nb", "a\r\nb", "\r", "a\r", "\t", "text"]

    @pytest.mark.parametrize("file_format", FORMATS)
    def test_round_trip_preserves_all_values(self, spark, tmp_path, file_format):
        values = [None, 0.1 + 0.2, -1e300, float("inf")]
        rows = [
            (a, values[i % 4], b) for i, a in enumerate(self.TEXTS) for b in self.TEXTS
        ]
        export_df = create_small_dataframe(
            spark, rows, "text string, value double, other string"
        )
        write_export(export_df, str(tmp_path), file_format)
        assert to_multiset(
            read_export(spark, str(tmp_path), export_df.schema, file_format)
        ) == to_multiset(rows)

    def test_defaults_to_standard_gzip_csv_and_overwrites_previous_export(
        self, spark, tmp_path
    ):
        write_export(spark.range(5), str(tmp_path))
        write_export(
            create_small_dataframe(spark, [(0, 'A, "B"')], "id int, name string"),
            str(tmp_path),
        )
        [part_file] = tmp_path.glob("*.csv.gz")
        with gzip.open(part_file, "rt", newline="") as csv_file:
            assert list(csv.reader(csv_file)) == [["id", "name"], ["0", 'A, "B"']]

    def test_unsupported_format_raises(self, spark, tmp_path):
        with pytest.raises(ValueError, match="xlsx"):
            write_export(spark.range(1), str(tmp_path), "xlsx")
