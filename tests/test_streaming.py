"""Streaming jobs must produce the same tables regardless of arrival order, batch size or restarts."""

import os
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isotherm.frames import create_small_dataframe
from isotherm.operators.audits import compute_control_totals
from isotherm.queries import streams
from isotherm.sources.snapshot import TABLE_SCHEMAS, Snapshot
from isotherm.streaming import feed, landing, reports
from isotherm.streaming.runner import STATE_SETTINGS
from isotherm.streaming.tables import AppendTable, KeyedTable
from tests.awkward import write_edge_case_snapshot
from tests.builders import (
    HEADER,
    Stop,
    to_multiset,
    make_change,
    get_parquet_mtimes,
    make_table_df,
    listing,
    make_observation,
    write_lines,
    write_table,
)
from tests.comparison import assert_matches_sql

# (job class, source table, whether it joins to stations, SQL for the expected result)
JOBS = [
    (reports.YearlyReport, "observations", True, streams.STREAM_YEARLY_TEMPERATURE_SQL),
    (reports.HeatAlerts, "observations", False, streams.STREAM_HEAT_ALERTS_SQL),
    (
        feed.DailyTemperatures,
        "observation_changes",
        True,
        streams.STREAM_DAILY_TEMPERATURE_SQL,
    ),
    (
        feed.LatestReadings,
        "observation_changes",
        False,
        streams.STREAM_LATEST_READINGS_SQL,
    ),
    (
        feed.ArrivalDelays,
        "observation_changes",
        False,
        streams.STREAM_ARRIVAL_DELAYS_SQL,
    ),
    (
        feed.StationSessions,
        "observation_changes",
        False,
        streams.STREAM_STATION_SESSIONS_SQL,
    ),
]


class FileStreamSource:
    """A test input directory that is read as a stream, one file per micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(folder))

    def next_path(self):
        return self.folder / f"{len(os.listdir(self.folder))}.parquet"

    def deliver(self, job, *rows, static=()):
        """Write rows to a new input file, run the job to completion and return its output table."""
        write_table(self.next_path(), self.table, rows)
        job.start(self.stream, *static).awaitTermination()
        return job.table.read()


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def changes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", "observation_changes")


@pytest.mark.parametrize(
    "kind, table, joins, sql", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_out_of_order_batches_and_crash_do_not_change_result(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, joins, sql
):
    source = FileStreamSource(spark, tmp_path / "inbox", table)
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = np.random.default_rng(0).permutation(rows.num_rows)
    for batch_indices in np.split(
        shuffled_indices, [rows.num_rows // 2, rows.num_rows * 9 // 10]
    ):
        pq.write_table(rows.take(batch_indices), source.next_path())
    job = kind(spark, str(tmp_path / "job"))
    inputs = (
        [source.stream, Snapshot(spark, awkward_dir).stations()]
        if joins
        else [source.stream]
    )
    original_write = type(job.table).write

    def write_then_fail(self, batch_df, batch_id, **options):
        original_write(self, batch_df, batch_id, **options)
        if batch_id == 1 and self.path == job.table.path:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(type(job.table), "write", write_then_fail)
        job.start(*inputs).awaitTermination()
    resumed_query = job.start(*inputs)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert_matches_sql(job.table.read(), awkward_dir, sql)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_late_observation_emits_heat_alerts_exactly_once(spark, tmp_path):
    def make_hot_days(*days):
        return [
            make_observation("VM1", date(2022, 7, day), 350, "TMAX") for day in days
        ]

    source = FileStreamSource(spark, tmp_path / "inbox", "observations")
    job = reports.HeatAlerts(spark, str(tmp_path / "job"))
    expected = [
        ("VM1", date(2022, 7, day), date(2022, 7, day - 2)) for day in (3, 4, 5)
    ]
    assert source.deliver(job, *make_hot_days(1, 2, 2, 4, 5)).isEmpty()
    assert to_multiset(source.deliver(job, *make_hot_days(3))) == to_multiset(expected)
    cooler_reading = make_observation("VM1", date(2022, 7, 3), 100, "TMAX")
    assert to_multiset(
        source.deliver(job, *make_hot_days(3), cooler_reading)
    ) == to_multiset(expected)


def test_deleting_latest_reading_restores_previous_reading(spark, tmp_path, changes):
    job = feed.LatestReadings(spark, str(tmp_path / "job"))
    inserts = [
        make_change(day, "insert", "VM1", date(2024, 1, day), day) for day in (1, 2)
    ]
    assert changes.deliver(job, *inserts).first().obs_value == 2
    assert (
        changes.deliver(job, make_change(9, "delete", "VM1", "20240102"))
        .first()
        .obs_value
        == 1
    )
    stale_update = make_change(5, "update", "VM1", "20240102", 7)
    assert changes.deliver(
        job, stale_update, make_change(10, "delete", "VM1", "20240101")
    ).isEmpty()


def test_late_change_merges_two_sessions(spark, tmp_path, changes):
    def make_pings(*minutes):
        return [
            make_change(int(minute), "ping", "VM1", None, minute=minute)
            for minute in minutes
        ]

    job = feed.StationSessions(spark, str(tmp_path / "job"))
    assert to_multiset(
        changes.deliver(job, *make_pings(0, 60, 90.001)).select("change_count")
    ) == {(1,): 3}
    assert to_multiset(
        changes.deliver(job, *make_pings(30, 60)).select("change_count")
    ) == to_multiset([(3,), (1,)])


def test_invalid_inserts_are_quarantined(spark, tmp_path, changes):
    job = feed.DailyTemperatures(spark, str(tmp_path / "job"))
    keys = [
        ("VM1", "20240101"),
        ("VM1", "20240230"),
        ("VM9", "20240101"),
        (None, "20240101"),
    ]
    inserts = [
        make_change(change_id, "insert", *key, 5) for change_id, key in enumerate(keys)
    ]
    daily_df = changes.deliver(
        job, *inserts, static=[make_table_df(spark, "stations", [listing("VM1")])]
    )
    assert daily_df.select("change_id").collect() == [(0,)]
    rejected_df = job.refused.read().select("change_id", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(1, "date"), (2, "station"), (3, "station")]
    )


def test_landing_files_are_loaded_exactly_once_across_restarts(spark, tmp_path, lake):
    def load_and_get_totals():
        landing.start_loading(
            str(landing_dir), lake, files_per_batch=1
        ).awaitTermination()
        return to_multiset(compute_control_totals(lake.observations()))

    landing_dir = tmp_path / "landing"
    line = "VMM00000001,20220101,TAVG,10,,,S,"
    assert not load_and_get_totals()
    write_lines(
        landing_dir / "2022.csv.gz" / "piece-1.csv.gz", [HEADER, line, "", ",,,x"]
    )
    write_lines(landing_dir / "notes.csv.gz", [line])
    assert load_and_get_totals() == to_multiset(
        [(2022, "VM", 1, 1, 10), (2022, None, 1, 0, None)]
    )

    os.utime(
        write_lines(
            landing_dir / "2022.csv.gz" / "old-piece.csv", [line, HEADER, line]
        ),
        (1, 1),
    )
    write_lines(landing_dir / "2023.csv.gz", [HEADER, line])
    expected = to_multiset(
        [(2022, "VM", 3, 3, 30), (2022, None, 1, 0, None), (2023, "VM", 1, 1, 10)]
    )
    assert load_and_get_totals() == load_and_get_totals() == expected
    assert lake.observations([2022], "VM").count() == 3
    with pytest.raises(ValueError, match="stream"):
        lake.replace_year(2022, make_table_df(spark, "observations", []))


def test_keyed_table_keeps_latest_versions_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = [
        ({"a": 1, "b": 1, None: 1}, ""),
        ({"a": 2}, "ab"),
        ({None: 3}, ""),
        ({"b": 4}, "a"),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        deletes_df = create_small_dataframe(
            spark, [(key,) for key in deleted_keys], "key string"
        )
        table.write(
            create_small_dataframe(spark, list(upserts.items()), schema),
            batch_id,
            deletes_df,
        )
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {
            key: value
            for key, value in expected.items()
            if key not in set(deleted_keys)
        } | upserts
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert sorted(path.name[:7] for path in tmp_path.glob("batch-*")) == [
        "batch-2",
        "batch-3",
    ]
    with pytest.raises(ValueError, match="laid out"):
        KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=2).read()


@pytest.fixture
def pieces_read(monkeypatch):
    """Spy on KeyedTable._read and return the set that tracks which partitions were read."""
    read_partitions = set()
    original_read = KeyedTable._read

    def read_spy(table, partitions):
        read_partitions.update(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(KeyedTable, "_read", read_spy)
    return read_partitions


@pytest.mark.parametrize("kind", [feed.LatestReadings, feed.StationSessions])
def test_single_station_batch_reads_only_its_partition(
    spark, tmp_path, changes, pieces_read, kind
):
    def make_insert(station, year, day):
        minute = (year - 2020) * 365 * 24 * 60 + day
        reading_fields = (f"VM{station}", date(year, 1, day), day)
        return make_change(
            minute * 100 + station, "insert", *reading_fields, minute=minute
        )

    job = kind(spark, str(tmp_path / "job"))
    changes.deliver(
        job,
        *[make_insert(i, year, 1) for i in range(30) for year in (2021, 2022, 2023)],
    )
    mtimes_before = get_parquet_mtimes(job.folder)
    pieces_read.clear()
    write_table(changes.next_path(), changes.table, [make_insert(7, 2023, 2)])
    job.start(changes.stream).awaitTermination()
    assert len(pieces_read) == 1 and len(mtimes_before) > 30
    assert mtimes_before.items() < get_parquet_mtimes(job.folder).items()


def test_readers_ignore_partially_written_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), TABLE_SCHEMAS["station_lines"])
    table.write(make_table_df(spark, "station_lines", [(1, "whole")]), 0)
    write_table(tmp_path / "batch=1" / "part.parquet", "station_lines", [(2, "half")])
    assert table.read().collect() == [(1, "whole")]
