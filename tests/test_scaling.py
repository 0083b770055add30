"""Check the query plans and partitioning that jobs need to scale to large, skewed data."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from isotherm.operators import joins
from isotherm.operators.changes import apply_changes
from isotherm.operators.reports import yearly_temperature
from isotherm.plans import maintenance, reporting
from isotherm.plans.ingest import STATION_TABLE
from isotherm.plans.observation_store import BASE_TABLE
from isotherm.plans.publish import as_raw_rows
from isotherm.queries.registry import all_queries
from isotherm.schemas import OBSERVATION_COLUMNS, READING_KEY, STATION_NAMES
from isotherm.streaming.landing import start_loading
from isotherm.workspace import materialize
from tests.builders import to_multiset, get_parquet_mtimes, make_table_df, listing

# Settings that make Spark plan joins on small tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}

SHUFFLE_COUNTS = {
    "audit_observation_dates": 1,
    "audit_station_join": 1,
    "element_country_counts": 1,
    "approx_temperature_quantiles": 1,
    "monthly_normals": 2,
    "clipped_climatology": 2,
    "daily_anomalies": 2,
    "rolling_mean_temperature": 2,
    "fill_short_gaps": 2,
    "degree_days": 2,
    "heat_waves": 2,
    "record_highs": 2,
    "warm_and_cold_days": 2,
    "yearly_rainfall_indices": 2,
    "warming_trends": 2,
    "station_break_points": 2,
    "stuck_sensor_runs": 2,
    "station_inventory": 2,
    "reporting_gaps": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed readings in which a third of the rows duplicate one reading of one station."""
    is_hot_key = col("id") % 3 == 0
    skewed_df = spark.range(600_000, numPartitions=16).select(
        when(is_hot_key, "VM0")
        .otherwise(expr("concat(id % 41 + 10, id % 500)"))
        .alias("station_id"),
        when(is_hot_key, 0).otherwise(col("id")).cast("string").alias("date_str"),
        lit("TAVG").alias("element"),
        when(is_hot_key, 1.0).otherwise(col("id")).alias("obs_value"),
        *[lit("").alias(name) for name in OBSERVATION_COLUMNS[4:]],
        "id",
    )
    return materialize(skewed_df)


def get_largest_task_share(df):
    partition_sizes = df.groupBy(spark_partition_id()).count().toPandas()["count"]
    return partition_sizes.max() / partition_sizes.sum()


def test_yearly_report_pushes_down_filters_and_prunes_columns(sample, plan_of):
    report_df = yearly_temperature(sample.observations([2022], "VM"), sample.stations())
    plan = plan_of(report_df, "formatted")
    for pushed_filter in (
        "(file_year,2022)",
        "StringStartsWith(station_id,VM)",
        "EqualTo(element,TAVG)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<station_id:string,station_name:string>" in plan
    assert "flag" not in plan


def test_lake_read_prunes_partitions_by_year_and_country(sample, lake):
    lake.create_from(sample.observations([2021, 2022]))
    files = lake.observations([2022], "VM").inputFiles()
    assert files and all("/fileYear=2022/countryCode=VM/" in path for path in files)


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_uses_partial_aggregation_and_expected_shuffle_count(
    spark, sample_dir, plan_of, name
):
    result_df = all_queries()[name](spark, sample_dir)
    plan = plan_of(result_df)
    stages = plan.split(" Exchange ")
    assert len(stages) - 1 == SHUFFLE_COUNTS[name]
    assert "partial_" in stages[-1]
    assert plan.count("FileScan") == len(
        result_df.inputFiles()
    ), "a table is read twice"
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_is_salted(
    lopsided, configure, monkeypatch, plan_of, how
):
    lookup_df = (
        lopsided.where("id < 900").selectExpr("station_id", "id % 2 AS name").distinct()
    )
    broadcast_df = joins.lookup_join(lopsided, lookup_df, ["station_id"], "id", how)
    assert "BroadcastHashJoin" in plan_of(broadcast_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    salted_df = joins.lookup_join(lopsided, lookup_df, ["station_id"], "id", how)
    assert "Broadcast" not in plan_of(salted_df)
    assert get_largest_task_share(salted_df) < 0.15
    totals = [
        df.groupBy("station_id", "name").sum("id") for df in (salted_df, broadcast_df)
    ]
    assert to_multiset(totals[0]) == to_multiset(totals[1])


def test_salting_scales_with_key_frequency_and_distributes_duplicates(
    lopsided, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    lookup_df = materialize(lopsided.select("station_id").distinct().coalesce(1))
    salt_counts_df = lookup_df.select(
        joins._salt_count_by_key_share(lopsided, ["station_id"]).alias("salts")
    )
    assert dict(salt_counts_df.groupBy("salts").count().collect()) == {
        64: 1,
        1: lookup_df.count() - 1,
    }
    joined_df = joins.lookup_join(lopsided, lookup_df, ["station_id"], "date_str")
    assert joined_df.count() == 600_000
    assert get_largest_task_share(joined_df) < 0.15


def test_salted_join_handles_null_keys_non_string_keys_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    facts_df = spark.range(300).selectExpr("id", "int(nullif(id % 3, 2)) AS key")
    lookup_df = spark.range(1, 5).selectExpr("id AS key", "-id AS name")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "id", "left")
    assert to_multiset(joined_df) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )
    assert joins.lookup_join(facts_df.limit(0), lookup_df, ["key"], "id").isEmpty()
    struct_facts_df = facts_df.withColumn("key", struct("key"))
    struct_lookup_df = struct_facts_df.select("key").distinct()
    assert (
        joins.lookup_join(struct_facts_df, struct_lookup_df, ["key"], "id").count()
        == 300
    )


def test_merge_uses_skew_join_for_hot_key(lopsided, configure, plan_of):
    conflicting_df = lopsided.withColumn("obs_value", xxhash64("id").cast("double"))
    net_changes_df = materialize(
        lopsided.where("id < 3").withColumn("change_type", lit("update"))
    )
    configure(LARGE_SCALE_CONF)
    merged_df = apply_changes(conflicting_df, net_changes_df)
    assert merged_df.toArrow().num_rows == 400_001
    assert "skew=true" in plan_of(merged_df)


def test_large_country_is_salted_without_splitting_station_months(
    lopsided, lake, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "64"})
    date_str = format_string(
        "2022%02d%02d", expr("id div 3 % 12 + 1"), expr("id % 28 + 1")
    )
    lake.replace_year(2022, lopsided.withColumn("date_str", date_str))
    country_tables = [
        pq.ParquetFile(path).read()
        for path in get_parquet_mtimes(lake.folder(2022, "VM"))
    ]
    months_per_file = [
        {date_str[:6] for date_str in table["DateStr"].to_pylist()}
        for table in country_tables
    ]
    assert sum(map(len, country_tables)) == 200_000
    assert max(map(len, country_tables)) <= 100_000
    assert sum(map(len, months_per_file)) == 12
    assert len(get_parquet_mtimes(lake.root)) == len(country_tables) + 41


def test_lake_write_distributes_duplicates_across_tasks(lopsided, lake, configure):
    configure(
        LARGE_SCALE_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    )
    lake.replace_year(2022, lopsided.repartition(32, "id"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in get_parquet_mtimes(lake.root)
    ]
    assert sum(row_counts) == 600_000
    assert max(row_counts) < 75_000


def test_daily_view_distributes_duplicates_across_tasks(
    spark, lopsided, warehouse, configure
):
    ids = [row.station_id for row in lopsided.select("station_id").distinct().collect()]
    stations_df = make_table_df(spark, "stations", list(map(listing, ids)))
    warehouse.append(STATION_TABLE, STATION_NAMES.to_stored(stations_df))
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    warehouse.append("raw", as_raw_rows(lopsided))
    reporting.define_daily_view(warehouse, "raw")
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    view_df = warehouse.table(reporting.DAILY_VIEW)
    assert view_df.count() == 600_000
    assert get_largest_task_share(view_df) < 0.15


def test_file_stream_distributes_duplicates_across_tasks(
    lopsided, lake, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    few_countries_df = lopsided.withColumn(
        "station_id", regexp_replace("station_id", r"^\d", "US")
    )
    few_countries_df.select(OBSERVATION_COLUMNS).write.csv(
        str(tmp_path / "landing" / "2022.csv.gz")
    )
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    start_loading(str(tmp_path / "landing"), lake).awaitTermination()
    rows_per_task = Counter()
    for path in get_parquet_mtimes(lake.observations_path):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == 600_000
    assert max(rows_per_task.values()) < 0.15 * 600_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_extra_shuffle(
    lopsided, plan_of
):
    changed_df = lopsided.where("id % 30 = 1")
    candidates_df = joins.bloom_prefilter(lopsided, changed_df, READING_KEY)
    assert (
        20_000
        == candidates_df.where("id % 30 = 1").count()
        > 0.99 * candidates_df.count()
    )
    assert plan_of(candidates_df).count("Exchange hashpartitioning") == 1


def test_merged_table_read_does_not_shuffle(sample, warehouse, configure, plan_of):
    maintenance.store_observations(sample.observations([2023]), warehouse)
    merged_df = maintenance.merge_changes(sample.changes(), warehouse)
    configure(LARGE_SCALE_CONF)
    plan = plan_of(merged_df.where("element = 'PRCP'"), "formatted")
    assert "hashpartitioning" not in plan and "EqualTo(element,PRCP)" in plan


def test_large_merge_preserves_base_files_and_shuffles_only_candidate_rows(
    lopsided, warehouse, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    initial_df = lopsided.where("id < 150000")
    maintenance.store_observations(initial_df, warehouse)
    base_files = warehouse.files(BASE_TABLE)
    deletes_df = initial_df.where("id % 30 = 1").selectExpr(
        "*", "id change_id", "'delete' change_type"
    )
    merged_df = maintenance.merge_changes(deletes_df, warehouse)
    assert warehouse.files(BASE_TABLE) == base_files
    agg_exprs = (count("*"), F.sum("obs_value"))
    assert (
        merged_df.agg(*agg_exprs).first()
        == initial_df.where("id % 30 <> 1").agg(*agg_exprs).first()
    )
    shuffle_input_plan = (
        plan_of(merged_df).partition("SortMergeJoin")[2].split(" Exchange ")[1]
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", shuffle_input_plan)
