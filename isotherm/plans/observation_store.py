"""A versioned, merge-on-read store that applies the change feed to observations.

Readings are stored in a *base* table, partitioned by month and station bucket. A merge rewrites
only a small table of *pending* changes, which the ``observations`` view applies without shuffling
the base. Once the pending changes are too large to broadcast, a Bloom filter on their keys limits
the shuffle to the few readings that may match. When they also reach a tenth of the rows in the
affected partitions, they are compacted into just those partitions. Every change keeps its id, and
deletes are kept as tombstones, so a change that arrives after a newer one was applied is ignored.
"""

import math
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from isotherm.concurrency import run_concurrently
from isotherm.errors import MissingInputError
from isotherm.filesystem import discard
from isotherm.functions.dates import parse_month_key
from isotherm.operators import changes as feed
from isotherm.operators.joins import anti_join_sql, fits_broadcast
from isotherm.schemas import OBSERVATION_COLUMNS, OBSERVATION_NAMES, READING_KEY
from isotherm.sources.journal import JsonJournal
from isotherm.sources.layout import repartition_for_write
from isotherm.sources.table_files import TableFiles
from isotherm.sources.warehouse import Warehouse
from isotherm.workspace import materialize, release

OBSERVATION_VIEW = "observations"
BASE_TABLE = "observations_base"
PENDING_TABLE = "observations_pending"
IGNORED_CHANGES_TABLE = "ignored_changes"

COLUMNS = [*OBSERVATION_COLUMNS, "change_id", "change_type"]
PARTITION_BY = ["reading_month", "bucket"]
ROWS_PER_BUCKET = 1_000_000_000
MAX_BUCKETS = 256

# Limit write amplification: compaction rewrites at most this many base rows per change.
MAX_REWRITES_PER_CHANGE = 10

STORED = "(SELECT * FROM {base} WHERE change_type IS DISTINCT FROM 'delete')"
UNCHANGED = f"""
SELECT /*+ BROADCAST(pending) */ {", ".join(OBSERVATION_COLUMNS)}
FROM {STORED} LEFT ANTI JOIN {{pending}} AS pending USING ({", ".join(READING_KEY)})
"""
CHANGED = f"SELECT {', '.join(OBSERVATION_COLUMNS)} FROM {{pending}} WHERE change_type <> 'delete'"


@dataclass(frozen=True)
class Version:
    """Metadata for one version of the store.

    ``base`` and ``pending`` are the versions of the two tables. ``highest_folded`` is the highest
    change id compacted into the base. ``backlog`` is the number of pending changes if they are too
    large to broadcast, and 0 otherwise.
    """

    number: int
    dated: str
    base: int
    pending: int
    buckets: int
    highest_folded: int | None
    backlog: int = 0

    @property
    def query(self) -> str:
        """SQL for the merged readings, with placeholders for tables ``base`` and ``pending``."""
        unchanged_sql = UNCHANGED
        if pending_count := self.backlog:
            unchanged_sql = anti_join_sql(
                STORED, "{pending}", READING_KEY, OBSERVATION_COLUMNS, pending_count
            )
        return f"{unchanged_sql} UNION ALL {CHANGED}"


class ObservationStore:
    """An observation table in which every load, merge and restore commits a numbered version.

    Versions are dated today by default. Each job starts from the latest committed version and
    commits as its last step, so an interrupted job leaves that version intact and can be retried.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._journal = JsonJournal(
            self.spark, f"{warehouse.location}/_observation_versions"
        )

    def versions(self) -> list[Version]:
        """Return the unexpired versions, oldest first."""
        return [
            Version(**record) for record in self._journal.latest().get("versions", [])
        ]

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version, by default the latest. Raises an error if it has expired."""
        version = self._version(number)
        base, pending = (files.read(self.spark) for files in self._files(version))
        return self.spark.sql(version.query, base=base, pending=pending)

    def load(self, observations: DataFrame, dated: date | None = None) -> int:
        """Fully reload the store from ``observations``, which may be read from the store itself."""
        buckets = min(
            math.ceil(observations.count() / ROWS_PER_BUCKET) or 1, MAX_BUCKETS
        )
        rows = observations.select(
            *OBSERVATION_COLUMNS,
            lit(None).cast("long").alias("change_id"),
            lit(None).cast("string").alias("change_type"),
        )
        staged_tables = run_concurrently(
            self.spark,
            lambda: self._stage_base(rows, buckets, like=rows),
            lambda: self.warehouse.stage(PENDING_TABLE, rows.limit(0)),
        )
        return self._commit(*staged_tables, Version(0, "", 0, 0, buckets, None), dated)

    def merge(self, changes: DataFrame, dated: date | None = None) -> int:
        """Merge changes, in any order or batching, and quarantine the invalid ones."""
        version = self._version(None)
        base, pending = self._files(version)
        invalid_changes = changes.filter(~feed.is_valid_change())
        all_changes = changes.select(COLUMNS).union(pending.read(self.spark))
        _, pending = run_concurrently(
            self.spark,
            lambda: self.warehouse.replace_matching(
                IGNORED_CHANGES_TABLE,
                invalid_changes,
                invalid_changes.select("change_id"),
            ),
            lambda: self._stage_pending(
                feed.get_latest_changes(all_changes).select(COLUMNS), base, version
            ),
        )
        latest_changes = pending.read(self.spark)
        if fits_broadcast(latest_changes.select(READING_KEY)):
            return self._commit(base, pending, replace(version, backlog=0), dated)
        affected_partitions = _get_affected_partitions(latest_changes, version.buckets)
        backlog = latest_changes.count()
        base_rows = (
            base.only(lambda *partition: partition in affected_partitions)
            .read(self.spark)
            .select(COLUMNS)
        )
        if base_rows.count() > MAX_REWRITES_PER_CHANGE * backlog:
            return self._commit(base, pending, replace(version, backlog=backlog), dated)
        base, version = self._fold(latest_changes, base_rows, base, version)
        empty_pending = self.warehouse.stage(PENDING_TABLE, latest_changes.limit(0))
        discard(self.spark, pending.folder)
        return self._commit(base, empty_pending, version, dated)

    def restore(self, number: int, dated: date | None = None) -> int:
        """Restore an earlier version without copying data. Intermediate versions are retained."""
        version = self._version(number)
        return self._commit(*self._files(version), version, dated)

    def expire(self, days: int = 30) -> list[str]:
        """Expire the versions that are at least ``days`` older than the latest.

        Folders that are no longer referenced are deleted if this process wrote them. The rest are
        returned for the storage owner to delete.
        """
        *older, latest = self.versions() or [self._version(None)]
        cutoff_date = date.fromisoformat(latest.dated) - timedelta(days)
        expired = [
            version for version in older if version.dated <= cutoff_date.isoformat()
        ]
        retained = [version for version in [*older, latest] if version not in expired]
        self._journal.supersede({"versions": list(map(asdict, retained))})
        unreferenced = self._folders(expired) - self._folders(retained)
        return [
            folder for folder in sorted(unreferenced) if not discard(self.spark, folder)
        ]

    def _version(self, number: int | None) -> Version:
        matches = [
            version for version in self.versions() if number in (None, version.number)
        ]
        if not matches:
            raise MissingInputError(
                f"The stored observations have no version {number or 'yet'}"
            )
        return matches[-1]

    def _files(self, version: Version) -> tuple[TableFiles, TableFiles]:
        get_files = self.warehouse.files
        return get_files(BASE_TABLE, version.base), get_files(
            PENDING_TABLE, version.pending
        )

    def _folders(self, versions: list[Version]) -> set[str]:
        return {
            path
            for version in versions
            for files in self._files(version)
            for path in files.folders
        }

    def _stage_base(self, rows: DataFrame, buckets: int, like: DataFrame) -> TableFiles:
        rows, like = (
            OBSERVATION_NAMES.to_stored(_with_partition_columns(df, buckets))
            for df in (rows, like)
        )
        repartitioned = OBSERVATION_NAMES.from_stored(
            repartition_for_write(rows, PARTITION_BY, like)
        )
        return self.warehouse.stage(BASE_TABLE, repartitioned, PARTITION_BY)

    def _stage_pending(
        self, latest_changes: DataFrame, base: TableFiles, version: Version
    ) -> TableFiles:
        """Stage each reading's latest change, unless the base has the same or a newer one."""
        if version.highest_folded is None:
            return self.warehouse.stage(PENDING_TABLE, latest_changes)
        latest_changes = materialize(latest_changes)
        late_partitions = _get_affected_partitions(
            latest_changes.filter(col("change_id") <= version.highest_folded),
            version.buckets,
        )
        base_rows = base.only(lambda *partition: partition in late_partitions).read(
            self.spark
        )
        compacted_ids = base_rows.select(
            *READING_KEY, col("change_id").alias("folded")
        ).dropna()
        newer_changes = latest_changes.join(compacted_ids, READING_KEY, "left").filter(
            "folded IS NULL OR folded < change_id"
        )
        pending = self.warehouse.stage(PENDING_TABLE, newer_changes.select(COLUMNS))
        release(latest_changes)
        return pending

    def _fold(
        self,
        latest_changes: DataFrame,
        base_rows: DataFrame,
        base: TableFiles,
        old: Version,
    ) -> tuple[TableFiles, Version]:
        """Compact changes into the affected partitions, whose current rows are ``base_rows``."""
        merged = base_rows.join(
            latest_changes.select(READING_KEY), READING_KEY, "left_anti"
        ).union(latest_changes)
        rewritten = self._stage_base(
            merged, old.buckets, like=base_rows.union(latest_changes)
        )
        max_change_id = latest_changes.agg(
            greatest(F.max("change_id"), lit(old.highest_folded))
        ).first()[0]
        return rewritten.over(base), replace(
            old, highest_folded=max_change_id, backlog=0
        )

    def _commit(
        self, base: TableFiles, pending: TableFiles, like: Version, dated: date | None
    ) -> int:
        warehouse = self.warehouse
        history = self.versions()
        version = replace(
            like,
            number=history[-1].number + 1 if history else 1,
            dated=(dated or datetime.now(timezone.utc).date()).isoformat(),
            base=warehouse.publish(BASE_TABLE, base, keeps_versions=True),
            pending=warehouse.publish(PENDING_TABLE, pending, keeps_versions=True),
        )
        table_names = {"base": BASE_TABLE, "pending": PENDING_TABLE}
        qualified_names = {
            role: warehouse.qualified(name) for role, name in table_names.items()
        }
        warehouse.define_view(OBSERVATION_VIEW, version.query.format(**qualified_names))
        self._journal.supersede({"versions": list(map(asdict, [*history, version]))})
        return version.number


def _with_partition_columns(df: DataFrame, buckets: int) -> DataFrame:
    """Add the month and station bucket partition columns.

    Changes have no source file, so the month comes from the date, or is 0 if it cannot be parsed.
    """
    bucket = pmod(F.hash("station_id"), lit(buckets))
    return df.withColumns({"reading_month": parse_month_key(), "bucket": bucket})


def _get_affected_partitions(changes: DataFrame, buckets: int) -> set[tuple[int, int]]:
    """Collect the partitions affected by ``changes``, bounded in number by months times buckets."""
    return set(
        map(
            tuple,
            _with_partition_columns(changes, buckets)
            .select(PARTITION_BY)
            .distinct()
            .collect(),
        )
    )
