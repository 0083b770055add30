"""Publish observations from the lake to the warehouse's raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when, xxhash64

from isotherm.concurrency import map_concurrently
from isotherm.functions.text import COUNTRY_PATTERN, matches_fully
from isotherm.plans.ingest import ingest_year
from isotherm.plans.progress import DEFAULT_RUN, ProgressTracker
from isotherm.schemas import OBSERVATION_COLUMNS, OBSERVATION_NAMES
from isotherm.sources.lake import Lake, LakeReader
from isotherm.sources.layout import repartition_for_write
from isotherm.sources.warehouse import Warehouse, country_table_name
from isotherm.sources.year_files import YearFiles

ALL_COUNTRIES_TABLE = "raw_by_country"
NO_COUNTRY_TABLE = "raw_without_country"
BY_COUNTRY_AND_YEAR = ["countryCode", "fileYear"]

# Batch size: an interrupted run loses the work on at most this many years.
YEARS_PER_WRITE = 4


def raw_table_name(country: str) -> str:
    return country_table_name(country, "raw")


def as_raw_rows(observations: DataFrame) -> DataFrame:
    """Select the eight source columns and rename them to match the warehouse schema."""
    return OBSERVATION_NAMES.to_stored(observations.select(OBSERVATION_COLUMNS))


def publish_country(lake: Lake, warehouse: Warehouse, year: int, country: str) -> None:
    """Append one year to a country's raw table, failing fast if it is missing from the lake.

    Existing rows are never modified, so a second call duplicates the year.
    Use :func:`backfill` for an idempotent load.
    """
    table = raw_table_name(country)
    lake.require(year, country)
    warehouse.append(table, as_raw_rows(lake.observations([year], country)))


def backfill(
    files: YearFiles,
    lake: Lake,
    warehouse: Warehouse,
    years: Iterable[int],
    country: str,
    run: str = DEFAULT_RUN,
) -> None:
    """Idempotently load yearly files into the lake and the country's rows into its raw table.

    A year is ingested only if its file has changed since the last load, and its rows in the raw
    table are replaced only if the lake data has changed. Rerunning therefore resumes an interrupted
    run or picks up a new download, and other countries reuse the years already ingested.
    """
    table = raw_table_name(country)
    progress = ProgressTracker(warehouse, run)
    fingerprints = {
        year: [lake.root, *files.stamps(year)] for year in sorted(set(years))
    }
    checkpoints = progress.finished()

    def is_loaded(year: int) -> bool:
        *content_fingerprint, delivery_fingerprint = fingerprints[year]
        *previous_content, previous_delivery = checkpoints.get(f"lake/{year}", [None])
        if content_fingerprint != previous_content or year not in lake.years():
            return False
        # A redelivered file may differ despite a matching fingerprint, so compare row checksums.
        return delivery_fingerprint == previous_delivery or _checksums_match(
            files.read(year), lake.observations([year])
        )

    def backfill_year(year: int) -> None:
        if not is_loaded(year):
            ingest_year(files, lake, year)
        if checkpoints.get(f"lake/{year}") != fingerprints[year]:
            progress.record({f"lake/{year}": fingerprints[year]})
        rows = as_raw_rows(lake.observations([year], country))
        progress.when_due(
            f"raw/{country}/{year}",
            lake.stamp(year, country),
            lambda: warehouse.append_once(table, rows, str(year)),
        )

    map_concurrently(lake.spark, backfill_year, fingerprints)


def publish_all_countries(
    lake: LakeReader,
    warehouse: Warehouse,
    years: Iterable[int] | None = None,
    run: str = DEFAULT_RUN,
) -> None:
    """Publish every country's rows for ``years`` (default: all), partitioned by country and year.

    Only unpublished or changed years are read. Each is fully overwritten, so a country removed from
    the lake is also removed from the warehouse. Rows whose station id does not start with a country
    code are quarantined by year.
    """
    progress = ProgressTracker(warehouse, run)
    checkpoints = progress.finished()
    if years is None:
        tables = filter(
            None, map(warehouse.files, [ALL_COUNTRIES_TABLE, NO_COUNTRY_TABLE])
        )
        years = [
            *lake.years(),
            *(year for files in tables for _, year in files.partitions),
        ]
    fingerprints = {year: lake.stamp(year) for year in dict.fromkeys(years)}
    stale_years = [
        year
        for year in fingerprints
        if checkpoints.get(f"publish/{year}", [None])[0] != fingerprints[year]
    ]
    if not stale_years and not warehouse.exists(NO_COUNTRY_TABLE):
        _publish_years(lake, warehouse, [])
    for start in range(0, len(stale_years), YEARS_PER_WRITE):
        batch = stale_years[start : start + YEARS_PER_WRITE]
        batch_checkpoints = {f"publish/{year}": [fingerprints[year]] for year in batch}
        for country, year in _publish_years(lake, warehouse, batch):
            batch_checkpoints[f"publish/{year}"].append(country)
        progress.record(batch_checkpoints)


def _publish_years(
    lake: LakeReader, warehouse: Warehouse, years: list[int]
) -> list[tuple]:
    """Publish ``years`` to both tables in a single write and return the partitions written.

    Rows without a country go to the null partitions, which back the quarantine table.
    """
    country_code = col("country_code")
    rows = lake.observations(years).withColumn(
        "country_code", when(matches_fully(country_code, COUNTRY_PATTERN), country_code)
    )
    repartitioned = repartition_for_write(
        OBSERVATION_NAMES.to_stored(rows), BY_COUNTRY_AND_YEAR
    )
    staged = warehouse.stage(ALL_COUNTRIES_TABLE, repartitioned, BY_COUNTRY_AND_YEAR)
    for table, new_files in (
        (ALL_COUNTRIES_TABLE, staged.only(lambda country, _: country is not None)),
        (NO_COUNTRY_TABLE, staged.only(lambda country, _: country is None)),
    ):
        warehouse.publish(table, new_files, keep=lambda _, year: year not in years)
    return list(staged.partitions)


def _checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Check for identical readings, including duplicates, by comparing sums of row hashes."""
    row_hash = xxhash64(to_json(struct(*OBSERVATION_COLUMNS))).cast("decimal(38)")
    return left.agg(F.sum(row_hash)).first() == right.agg(F.sum(row_hash)).first()
