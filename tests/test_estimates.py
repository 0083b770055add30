"""Validate sketches, samples and previews against exact query results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, when

from isotherm.operators.sampling import sample_per_group
from isotherm.operators.sketches import (
    active_stations,
    find_heavy_hitter_stations,
    station_sketches,
)
from isotherm.plans.reporting import update_station_sketches
from isotherm.queries import estimates, exploration
from isotherm.queries.shared_sql import PARSED_DATE_SQL
from tests.awkward import write_edge_case_snapshot
from tests.builders import to_multiset
from tests.comparison import connect


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


def fetch_exact_rows(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def normalize_rows(rows):
    """Return a multiset of stringified rows, so that NaN equals NaN and -0.0 equals 0.0."""
    return to_multiset(
        [str(x + 0.0 if isinstance(x, float) else x) for x in row] for row in rows
    )


def test_active_station_estimates_are_within_five_percent(spark, data_dir):
    expected = fetch_exact_rows(
        data_dir,
        """SELECT element, file_year, count(*), count(DISTINCT station_id) FROM observations
           WHERE station_id IS NOT NULL AND element IS NOT NULL
           GROUP BY element, ROLLUP (file_year)""",
    )
    rows = estimates.approx_active_stations(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected
    }


def test_yearly_sketches_merge_without_double_counting_stations(spark):
    df = spark.range(400_000).selectExpr(
        "'TAVG' AS element",
        "int(id div 200000) AS file_year",
        "string(id - file_year * 100000) AS station_id",
    )
    estimates_df = active_stations(station_sketches(df)).select(
        "file_year", "station_estimate"
    )
    assert dict(estimates_df.collect()) == pytest.approx(
        {0: 200_000, 1: 200_000, None: 300_000}, rel=0.03
    )


def test_incremental_sketch_updates_match_full_recompute(sample, warehouse):
    for years in ([2020], [2021], [2021]):
        incremental_df = update_station_sketches(sample, warehouse, years)
    recomputed_df = station_sketches(sample.observations([2020, 2021]))
    assert to_multiset(active_stations(incremental_df)) == to_multiset(
        active_stations(recomputed_df)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = fetch_exact_rows(
        data_dir,
        f"""SELECT station_id[1:2] AS country, month({PARSED_DATE_SQL}) AS obs_month,
                   list(obs_value / 10 ORDER BY obs_value)
            FROM observations WHERE element = 'TAVG' AND q_flag IS NULL AND abs(obs_value) <= 1000
              AND country IS NOT NULL AND obs_month IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    rows = sorted(estimates.approx_temperature_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*group[:2], len(group[2])) for group in groups
    ]
    for row, (_, _, values) in zip(rows, groups):
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_busiest_stations_match_exact_heavy_hitters(spark, data_dir):
    expected = fetch_exact_rows(
        data_dir,
        """SELECT station_id, count(*) AS own, sum(count(*)) OVER () AS total FROM observations
           WHERE station_id IS NOT NULL GROUP BY 1 QUALIFY own > 0.002 * total""",
    )
    assert to_multiset(
        estimates.approx_busiest_stations(spark, data_dir)
    ) == to_multiset(expected)


def test_detects_heavy_hitter_spread_across_partitions(spark):
    station_id = when(col("id") % 400 == 7, "BUSY").otherwise(col("id").cast("string"))
    df = spark.range(200_000, numPartitions=16).select(station_id.alias("station_id"))
    assert find_heavy_hitter_stations(df).collect() == [("BUSY", 500, 200_000)]


def test_sample_is_subset_of_source_with_expected_group_sizes(spark, data_dir):
    source_rows = fetch_exact_rows(
        data_dir,
        """SELECT file_year, station_id[1:2], station_id, date_str, element, obs_value, q_flag,
                  count(*) OVER (PARTITION BY file_year, station_id[1:2])
           FROM observations WHERE station_id IS NOT NULL""",
    )
    sampled_rows = exploration.sample_observations(spark, data_dir).collect()
    assert normalize_rows(sampled_rows) <= normalize_rows(source_rows)
    group_sizes = to_multiset(row[:2] for row in source_rows)
    assert to_multiset(row[:2] for row in sampled_rows) == {
        group: min(size, 100) for group, size in group_sizes.items()
    }


def test_duplicates_are_sampled_as_separate_rows(spark):
    """Each group has 30 identical rows out of 100, so their sampled count is hypergeometric."""
    df = spark.range(100_000).selectExpr(
        "id div 100 AS batch", "greatest(id % 100, 29) AS value"
    )
    sampled_df = sample_per_group(df, ["batch"], 20)
    duplicate_counts = (
        sampled_df.groupBy("batch")
        .agg(count_if(col("value") == 29))
        .toPandas()
        .iloc[:, 1]
    )
    assert duplicate_counts.mean() == pytest.approx(20 * 0.3, abs=0.2)
    assert duplicate_counts.var() == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.15)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(2000).selectExpr("nullif(id % 3, 0) AS batch", "id % 700 AS value")
    sampled_rows = to_multiset(sample_per_group(df, ["batch"], 10))
    assert sampled_rows.total() == 30
    assert (
        to_multiset(sample_per_group(df.repartition(5, "value"), ["batch"], 10))
        == sampled_rows
    )
    assert to_multiset(sample_per_group(df, ["batch"], 10, seed=1)) != sampled_rows


def test_preview_returns_five_joined_rows(spark, data_dir):
    joined_rows = fetch_exact_rows(
        data_dir,
        f"""SELECT station_id, date_str, {PARSED_DATE_SQL}, element, obs_value, station_name
            FROM observations JOIN stations USING (station_id)
            WHERE file_year = 2022 AND station_id ^@ 'VM'""",
    )
    preview_rows = exploration.preview_joined_rows(spark, data_dir).collect()
    assert len(preview_rows) == 5
    assert normalize_rows(preview_rows) <= normalize_rows(joined_rows)
