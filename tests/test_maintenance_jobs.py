from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from isotherm.errors import MissingInputError
from isotherm.operators import joins
from isotherm.operators.changes import deduplicate_readings, build_revision_history
from isotherm.plans import compaction, maintenance, observation_store
from isotherm.plans.ingest import STATION_TABLE
from isotherm.plans.observation_store import (
    BASE_TABLE,
    IGNORED_CHANGES_TABLE,
    OBSERVATION_VIEW,
    ObservationStore,
)
from isotherm.schemas import STATION_NAMES
from isotherm.sources.journal import JsonJournal
from isotherm.sources.lake import to_lake_layout
from tests.builders import (
    Stop,
    to_multiset,
    make_station_line,
    make_change,
    get_parquet_mtimes,
    make_table_df,
    listing,
    make_observation,
    write_lines,
)

OBSERVATIONS = [
    make_observation("VM1", "20190101", 50),
    make_observation("VM1", "20200101", 100),
    make_observation("VM1", "20200101", 110),
    make_observation("VM1", "20210101", 300),
    make_observation("VM1", "20210102", 200),
    make_observation("VM2", "20210101", 70),
    make_observation("VM1", "unknown", 1),
    make_observation(None, "20210101", 2),
]
CHANGES = [
    make_change(1, "delete", "VM1", "20200101"),
    make_change(3, "update", "VM1", "20210101", 100),
    make_change(2, "update", "VM1", "20210101", 999, minute=60),
    make_change(4, "insert", "VM2", "20240101", 40),
    make_change(4, "insert", "VM2", "20240101", 40),
    make_change(5, "update", "VM1", "unknown", None),
    make_change(6, "DELETE", "VM1", "20190101"),
    make_change(7, "delete", None, "20210101"),
    make_change(8, None, "VM1", "20190101"),
]
EXPECTED_MERGED_ROWS = [
    ("VM1", "20190101", 50),
    ("VM1", "20210101", 100),
    ("VM1", "20210102", 200),
    ("VM2", "20210101", 70),
    ("VM2", "20240101", 40),
    ("VM1", "unknown", None),
    (None, "20210101", 2),
]


@pytest.fixture
def observations(spark):
    return make_table_df(spark, "observations", OBSERVATIONS)


@pytest.fixture
def changes(spark):
    return make_table_df(spark, "observation_changes", CHANGES)


@pytest.fixture(params=["pending", "folded"])
def store(request, observations, warehouse, monkeypatch):
    """Return a loaded store whose changes either stay pending or exceed the broadcast limit."""
    if request.param == "folded":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    loaded_store = ObservationStore(warehouse)
    loaded_store.load(observations, date(2024, 1, 1))
    return loaded_store


def values(df):
    return to_multiset(df.select("station_id", "date_str", "obs_value"))


def test_out_of_order_and_replayed_batches_match_single_merge(
    store, changes, warehouse
):
    for ids in ([3, 7], [5, 1, 2, 6], [4, 8, 2, 6]):
        merged_df = maintenance.merge_changes(
            changes.filter(col("change_id").isin(ids)), warehouse
        )
    assert (
        values(merged_df) == values(store.read()) == to_multiset(EXPECTED_MERGED_ROWS)
    )
    ignored_df = warehouse.table(IGNORED_CHANGES_TABLE).select("change_id")
    assert to_multiset(ignored_df) == to_multiset([(6,), (7,), (8,)])


def test_late_arriving_change_does_not_restore_deleted_reading(spark, store):
    for change_id, change_type in [(10, "delete"), (6, "update")]:
        change = make_change(change_id, change_type, "VM2", "20210101")
        store.merge(make_table_df(spark, "observation_changes", [change]))
    assert store.read().filter("station_id = 'VM2'").isEmpty()


def test_update_rewrites_only_affected_month_and_bucket(spark, warehouse, monkeypatch):
    monkeypatch.setattr(observation_store, "ROWS_PER_BUCKET", 10)
    rows = [
        make_observation(f"VM{i}", date(2021, month, 1), 1)
        for i in range(10)
        for month in (1, 2, 3)
    ]
    maintenance.store_observations(
        make_table_df(spark, "observations", rows), warehouse
    )
    original_dirs = warehouse.files(BASE_TABLE).folders
    for change_id, (broadcast_limit, expected_rewrites) in enumerate(
        [(joins.MAX_BROADCAST_BYTES, 0), (0, 1)]
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
        updates = [make_change(change_id, "update", "VM1", "20210201", 5)]
        merged_df = maintenance.merge_changes(
            make_table_df(spark, "observation_changes", updates), warehouse
        )
        assert to_multiset(merged_df.select("obs_value")) == {(1,): 29, (5,): 1}
        assert (
            len(original_dirs - warehouse.files(BASE_TABLE).folders)
            == expected_rewrites
        )
    assert len(original_dirs) == 9


def test_versions_with_sparse_changes_share_one_base(
    spark, changes, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    extra_rows = [(f"US{i}", "20210101", i) for i in range(100)]
    initial_df = make_table_df(
        spark,
        "observations",
        OBSERVATIONS + [make_observation(*row) for row in extra_rows],
    )
    store = ObservationStore(warehouse)
    store.load(initial_df)
    store.merge(changes.filter("change_id = 3"))
    store.merge(changes.filter("change_id <> 3"))
    store.restore(1)
    assert len({version.base for version in store.versions()}) == 1
    assert values(store.read(3)) == to_multiset(EXPECTED_MERGED_ROWS + extra_rows)
    assert values(warehouse.table(OBSERVATION_VIEW)) == values(initial_df)

    store.restore(3)
    deletes = [
        make_change(10 + i, "delete", *row[:2]) for i, row in enumerate(extra_rows)
    ]
    store.merge(make_table_df(spark, "observation_changes", deletes))
    assert len({version.base for version in store.versions()}) == 2
    assert values(warehouse.table(OBSERVATION_VIEW)) == to_multiset(
        EXPECTED_MERGED_ROWS
    )


def test_merged_table_can_be_reloaded_from_itself(store, changes, warehouse):
    maintenance.store_observations(
        maintenance.merge_changes(changes, warehouse), warehouse
    )
    assert values(warehouse.table(OBSERVATION_VIEW)) == to_multiset(
        EXPECTED_MERGED_ROWS
    )


@pytest.mark.parametrize("journal", ["observations_pending", "_observation_versions"])
def test_interrupted_merge_preserves_last_version_and_can_be_retried(
    store, observations, changes, reopen, monkeypatch, journal
):
    original_add = JsonJournal.add

    def fail_before_journal_write(self, record):
        if self.folder.endswith(journal):
            raise Stop
        return original_add(self, record)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(JsonJournal, "add", fail_before_journal_write)
        store.merge(changes)
    reopened_warehouse = reopen(store.warehouse)
    assert values(ObservationStore(reopened_warehouse).read()) == values(observations)
    assert values(
        maintenance.merge_changes(changes, reopened_warehouse)
    ) == to_multiset(EXPECTED_MERGED_ROWS)


def test_expiry_after_restore_deletes_only_unreferenced_files(
    store, observations, changes
):
    def get_version_files(*versions):
        return {
            Path(urlparse(uri).path)
            for version in versions
            for uri in store.read(version).inputFiles()
        }

    store.merge(changes.filter("change_id = 2"), date(2024, 1, 31))
    store.merge(changes, date(2024, 2, 1))
    assert store.restore(1, date(2024, 3, 1)) == 4
    all_files = set(get_parquet_mtimes(store.warehouse.location))
    expired_files = get_version_files(2) - get_version_files(3, 4)
    assert store.expire(days=30) == []
    assert (
        expired_files
        and set(get_parquet_mtimes(store.warehouse.location))
        == all_files - expired_files
    )
    assert values(store.read(3)) == to_multiset(EXPECTED_MERGED_ROWS)
    assert values(store.warehouse.table(OBSERVATION_VIEW)) == values(observations)
    for expired_version in (1, 2):
        with pytest.raises(MissingInputError):
            store.read(expired_version)


def test_expiry_lists_but_does_not_delete_directories_from_earlier_process(
    observations, warehouse, reopen
):
    for month in (1, 6):
        ObservationStore(warehouse).load(observations, date(2024, month, 1))
    mtimes_before = get_parquet_mtimes(warehouse.location)
    unreferenced_dirs = ObservationStore(reopen(warehouse)).expire()
    assert set(unreferenced_dirs) > warehouse.files(BASE_TABLE, 1).folders
    assert get_parquet_mtimes(warehouse.location) == mtimes_before


@pytest.fixture
def cluttered(observations, lake):
    """Return a lake with three appends to 2022, one to 2020, and a file with an extra column."""
    for _ in range(3):
        lake.append(observations)
    lake.append(observations.withColumn("file_year", lit(2020)))
    extra_column_df = (
        to_lake_layout(observations.limit(1))
        .drop("countryCode")
        .withColumn("note", lit("x"))
    )
    extra_column_df.write.parquet(lake.folder(2022, "VM"), mode="append")
    return lake


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_columns(
    spark, cluttered
):
    expected_rows = to_multiset(cluttered.observations())
    mtimes_2020 = get_parquet_mtimes(cluttered.folder(2020))
    compaction.compact(cluttered)
    assert to_multiset(cluttered.observations()) == expected_rows
    assert to_multiset(compaction.file_counts(cluttered).select("files")) == {(1,): 4}
    assert get_parquet_mtimes(cluttered.folder(2020)) == mtimes_2020
    assert (
        spark.read.parquet(cluttered.folder(2022, "VM")).filter("note = 'x'").count()
        == 1
    )
    compacted_mtimes = get_parquet_mtimes(cluttered.root)
    compaction.compact(cluttered)
    assert (
        get_parquet_mtimes(cluttered.root) == compacted_mtimes
        and len(compacted_mtimes) == 4
    )


def test_interrupted_compaction_recovers_from_staged_copy(cluttered, monkeypatch):
    expected_rows = to_multiset(cluttered.observations())
    original_finish = compaction._finish

    def truncate_partition_and_fail(lake):
        if lake.compactions.latest():
            lake.spark.range(0).write.parquet(lake.folder(2022, "VM"), mode="overwrite")
            raise Stop

    monkeypatch.setattr(compaction, "_finish", truncate_partition_and_fail)
    with pytest.raises(Stop):
        compaction.compact(cluttered)
    with pytest.raises(ValueError, match="unfinished"):
        cluttered.append(cluttered.observations([2020]))
    monkeypatch.setattr(compaction, "_finish", original_finish)
    compaction.compact(cluttered)
    assert to_multiset(cluttered.observations()) == expected_rows


def test_refresh_recomputes_only_affected_station_years(
    spark, observations, changes, warehouse
):
    def make_stations_df(name):
        return make_table_df(
            spark, "stations", [listing("VM1", name), listing("VM2", name)]
        )

    # The station name identifies which rows were recomputed.
    maintenance.store_current_report(
        observations, make_stations_df("STORED"), warehouse
    )
    renamed_stations_df = make_stations_df("REDONE")
    for _ in range(2):
        report_df = maintenance.refresh_current_report(
            observations, changes, renamed_stations_df, warehouse
        )
        assert to_multiset(report_df) == to_multiset(
            [
                ("VM1", 2019, "STORED", 5, 5, 5),
                ("VM1", 2021, "REDONE", 15, 20, 10),
                ("VM2", 2021, "STORED", 7, 7, 7),
                ("VM2", 2024, "REDONE", 4, 4, 4),
            ]
        )


def test_revision_history_orders_by_change_id_not_arrival_time(observations, changes):
    history_df = build_revision_history(changes, observations)
    assert to_multiset(
        history_df.select("change_id", "version_no", "previous_value", "replaced_by")
    ) == to_multiset(
        [
            (1, 1, 110, None),
            (2, 1, 300, 3),
            (3, 2, 999, None),
            (4, 1, None, None),
            (5, 1, 1, None),
        ]
    )


def test_deduplication_applies_tiebreakers_in_priority_order(spark):
    ranked_rows = [
        make_observation("VM1", "d", 1, file_year=2022, s_flag=None),
        make_observation("VM1", "d", 1, file_year=2022, s_flag="S"),
        make_observation("VM1", "d", 0, file_year=2022),
        make_observation("VM1", "d", 5, file_year=2021),
        make_observation("VM1", "d", 9, file_year=2023, q_flag="X"),
        make_observation("VM1", "d", None, file_year=2024),
    ]
    rows = [(f"S{i}", *row[1:]) for i in range(6) for row in reversed(ranked_rows[i:])]
    expected = [(f"S{i}", *row[1:], 6 - i) for i, row in enumerate(ranked_rows)]
    assert to_multiset(
        deduplicate_readings(make_table_df(spark, "observations", rows))
    ) == to_multiset(expected)


def test_deduplication_quarantines_null_keys_and_is_idempotent(observations, warehouse):
    deduplicated_df = maintenance.deduplicate(observations, warehouse).drop("copies")
    assert to_multiset(warehouse.table(maintenance.KEYLESS_TABLE)) == to_multiset(
        OBSERVATIONS[-1:]
    )
    assert to_multiset(
        deduplicate_readings(deduplicated_df).drop("copies")
    ) == to_multiset(deduplicated_df)


def test_upsert_leaves_one_complete_row_per_station(spark, lake, warehouse, tmp_path):
    ids = [f"VMM0000000{i}" for i in range(4)]
    existing_rows = [
        listing(ids[i], name)
        for i, name in [(0, "B"), (0, "A"), (1, "SAME"), (2, "OLD")]
    ]
    warehouse.append(
        STATION_TABLE,
        STATION_NAMES.to_stored(make_table_df(spark, "stations", existing_rows)),
    )
    incoming_rows = [
        (ids[1], "SAME"),
        (ids[2], "Z"),
        (ids[2], "NEW"),
        (ids[2], ""),
        (ids[3], "ADDED"),
    ]
    path = write_lines(
        tmp_path / "stations.txt", [make_station_line(*row) for row in incoming_rows]
    )

    log_df = maintenance.upsert_stations(path, lake, warehouse)
    assert to_multiset(log_df.select("station_name", "outcome")) == to_multiset(
        [
            ("A", "retained"),
            ("SAME", "unchanged"),
            ("NEW", "updated"),
            ("ADDED", "inserted"),
        ]
    )
    assert warehouse.table(maintenance.IGNORED_LINES_TABLE).count() == 1
    first_run_rows = to_multiset(warehouse.table(STATION_TABLE))
    assert [len(row) for row in first_run_rows.elements()] == [10] * 4
    maintenance.upsert_stations(path, lake, warehouse)
    assert (
        to_multiset(warehouse.table(STATION_TABLE))
        == to_multiset(lake.stations())
        == first_run_rows
    )
