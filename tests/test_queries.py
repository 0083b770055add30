"""Run every query on sample, edge-case and empty data, comparing to reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from isotherm.errors import MissingInputError
from isotherm.queries import learning
from isotherm.queries.registry import all_queries, get_query_sql
from tests.awkward import write_edge_case_snapshot
from tests.builders import write_snapshot
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
SNAPSHOTS = ["sample", "awkward", "empty"]
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# Reference SQL covering every result column except the model outputs.
PARTIAL_REFERENCE_SQL = {
    "estimate_missing_tavg": learning.DAYS_WITH_EXTREMES_SQL,
    "forecast_next_day": learning.FORECAST_DAYS_SQL,
    "predict_quality_flags": learning.SCORED_READINGS_SQL,
    "temperature_from_location": learning.PLACED_MONTHS_SQL,
    "climate_zones": learning.FULL_PROFILES_SQL,
}

# These queries target a specific year and must fail if it is missing, rather than load no rows.
QUERIES_REQUIRING_YEAR_DATA = [
    "ingest_year_to_lake",
    "convert_year_to_parquet",
    "reload_year_in_lake",
    "publish_country_raw",
    "backfill_years",
    "rebuild_warehouse",
]
SQL_COMPARISON_CASES = [
    (name, snapshot)
    for name in WITH_SQL
    for snapshot in SNAPSHOTS
    if not (snapshot == "empty" and name in QUERIES_REQUIRING_YEAR_DATA)
]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries. Planning dominates, so snapshots run concurrently."""
    sessions = {snapshot: spark.newSession() for snapshot in SNAPSHOTS}
    pools = {snapshot: ThreadPoolExecutor(2) for snapshot in SNAPSHOTS}

    def run_query(name: str, snapshot: str) -> pa.Table:
        return QUERIES[name](sessions[snapshot], folders[snapshot]).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    yield {
        (c["name"], c["snapshot"]): pools[c["snapshot"]].submit(run_query, **c)
        for c in cases
    }
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, snapshot", SQL_COMPARISON_CASES)
def test_query_matches_reference_sql(results, folders, name, snapshot):
    expected = run_sql(folders[snapshot], get_query_sql(QUERIES[name]))
    assert_same_table(results[name, snapshot].result(), expected)
    assert expected.num_rows > 0 or snapshot == "empty"


@pytest.mark.parametrize(
    "name, snapshot", [(name, "empty") for name in QUERIES_REQUIRING_YEAR_DATA]
)
def test_query_raises_when_year_is_missing(results, name, snapshot):
    with pytest.raises(MissingInputError):
        results[name, snapshot].result()


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_expected_rows_and_finite_values(
    results, folders, name, snapshot
):
    result = results[name, snapshot].result()
    assert (result.num_rows == 0) == (snapshot == "empty")
    if name in PARTIAL_REFERENCE_SQL:
        expected = run_sql(folders[snapshot], PARTIAL_REFERENCE_SQL[name])
        assert_same_table(result.select(expected.column_names), expected)
    passthrough_columns = {"obs_value", "tavg"}
    for field in result.schema:
        if pa.types.is_floating(field.type) and field.name not in passthrough_columns:
            assert np.isfinite(result[field.name].to_numpy()).all(), field.name
