"""The resumable end-to-end pipeline from downloaded files to a country's reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from isotherm.concurrency import run_concurrently
from isotherm.filesystem import stamp
from isotherm.plans.ingest import STATION_TABLE, load_stations
from isotherm.plans.progress import DEFAULT_RUN, ProgressTracker
from isotherm.plans.publish import backfill, raw_table_name
from isotherm.plans.reporting import build_daily_table, publish_yearly_reports
from isotherm.sources.lake import Lake
from isotherm.sources.warehouse import Warehouse
from isotherm.sources.year_files import YearFiles


def rebuild(
    files: YearFiles,
    catalogue_path: str,
    lake: Lake,
    warehouse: Warehouse,
    years: Sequence[int],
    country: str,
    run: str = DEFAULT_RUN,
) -> DataFrame:
    """Load stations and yearly files, then build the raw table, daily table and yearly reports.

    Returns the reports. Rerunning resumes after an interruption at any stage. After a new download,
    only the steps that depend on changed files run again.
    """
    spark = lake.spark
    progress = ProgressTracker(warehouse, run)

    def refresh_stations() -> None:
        progress.when_due(
            "stations",
            [lake.root, stamp(spark, catalogue_path)],
            lambda: load_stations(catalogue_path, lake, warehouse, replace=True),
        )

    def refresh_daily_table() -> None:
        progress.when_due(
            f"daily/{country}",
            warehouse.stamp(raw_table_name(country)) + warehouse.stamp(STATION_TABLE),
            lambda: build_daily_table(warehouse, country),
        )

    run_concurrently(
        spark,
        refresh_stations,
        lambda: backfill(files, lake, warehouse, years, country, run),
    )
    _, reports = run_concurrently(
        spark,
        refresh_daily_table,
        lambda: publish_yearly_reports(lake, warehouse, years, country, run),
    )
    return reports
