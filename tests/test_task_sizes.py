"""Check that larger inputs add tasks instead of enlarging per-task sorts. All data is synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, substring

from isotherm import partitioning
from isotherm.models import forecast
from isotherm.operators import changes, climatology, dashboards, infill, quality, series
from isotherm.plans import compaction
from isotherm.plans.observation_store import BASE_TABLE, ObservationStore
from isotherm.workspace import materialize
from tests.builders import (
    to_multiset,
    make_date_range,
    get_parquet_mtimes,
    make_table_df,
    listing,
    make_observation,
)

ROWS_PER_TASK = 100
STATIONS = [f"VM{i:02d}" for i in range(40)]
DAYS = [
    day for month in range(1, 13) for day in make_date_range(date(2021, month, 1), 5)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        make_observation(station, day, 10 * i)
        for i, station in enumerate(STATIONS)
        for day in DAYS
    ]
    return materialize(make_table_df(spark, "observations", rows))


def assert_balanced_across_tasks(df, expected_count):
    partition_sizes = to_multiset(df.select(spark_partition_id()))
    assert partition_sizes.total() == expected_count
    assert (
        len(partition_sizes) >= 8
        and max(partition_sizes.values()) <= expected_count / 4
    )


def test_constant_runs_are_sorted_in_small_tasks(readings):
    assert_balanced_across_tasks(quality.find_constant_runs(readings), 40 * 12)


def test_deduplication_sorts_once_unless_keys_are_skewed(spark, readings, capsys):
    deduplicated_df = changes.deduplicate_readings(readings.union(readings))
    assert_balanced_across_tasks(deduplicated_df, 40 * 60)
    deduplicated_df.explain()
    assert "Sort" not in capsys.readouterr().out.partition(" Exchange ")[2]

    skewed_rows = [
        make_observation("VMHOT", DAYS[0], i) for i in range(2 * ROWS_PER_TASK)
    ]
    deduplicated_df = changes.deduplicate_readings(
        readings.union(make_table_df(spark, "observations", skewed_rows))
    )
    deduplicated_df.explain()
    assert "partial_min" in capsys.readouterr().out.rpartition(" Exchange ")[2]
    assert to_multiset(deduplicated_df) == to_multiset(
        [
            (*skewed_rows[-1], len(skewed_rows)),
            *((*row, 1) for row in to_multiset(readings)),
        ]
    )


def test_forecast_day_pairs_are_sorted_in_small_tasks(readings):
    assert_balanced_across_tasks(forecast.build_day_pairs(readings), 40 * 48)


def test_rolling_means_are_sorted_in_small_tasks(readings):
    assert_balanced_across_tasks(series.rolling_means(readings), 40 * 60)


def test_site_series_are_sorted_in_small_tasks(spark, readings):
    paired_stations = [
        listing(station, lat=i // 2) for i, station in enumerate(STATIONS)
    ]
    assert_balanced_across_tasks(
        infill.site_series(readings, make_table_df(spark, "stations", paired_stations)),
        20 * 60,
    )


def test_country_day_summary_is_sorted_in_small_tasks(spark, readings, capsys):
    daily_df = dashboards.summarize_by_country_day(readings)
    daily_df.explain()
    plan_below_explode = capsys.readouterr().out.partition("Generate posexplode")[2]
    assert (
        f", {max(24, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in plan_below_explode
    )
    assert to_multiset(daily_df) == to_multiset(
        ("VM", day, 40, 19.5, 39, 0, "VM39", "VM00") for day in DAYS
    )


def test_anomalies_are_sorted_in_small_tasks(readings):
    assert_balanced_across_tasks(
        climatology.daily_anomalies(readings, min_peers=5), 40 * 60
    )


def test_month_from_single_input_partition_is_written_by_small_tasks(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "64"})
    rows = [
        make_observation(station, day, 1)
        for station in STATIONS
        for day in make_date_range(DAYS[0], 30)
    ]
    ObservationStore(warehouse).load(
        make_table_df(spark, "observations", rows).coalesce(1)
    )
    files = get_parquet_mtimes(warehouse.files(BASE_TABLE).folder)
    rows_per_file = [pq.read_metadata(path).num_rows for path in files]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) <= len(rows) / 4


def test_lake_is_compacted_by_small_tasks(readings, lake):
    multi_country_df = readings.withColumn("station_id", substring("station_id", 3, 2))
    for _ in range(2):
        lake.append(multi_country_df)
    compaction.compact(lake)
    files_per_task = Counter(
        path.name.split("-")[1] for path in get_parquet_mtimes(lake.observations_path)
    )
    assert files_per_task.total() == 40 and max(files_per_task.values()) <= 5
    assert to_multiset(compaction.file_counts(lake).select("files", "rows")) == {
        (1, 120): 40
    }
