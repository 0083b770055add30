"""A warehouse of persistent tables and views that later jobs can open from its location alone.

A table is replaced by writing a new folder and then committing it to the table's journal. The
journals are the source of truth, and the session catalog is synced with them whenever the warehouse
is opened or a table is used. Replacement is atomic: a failure leaves the old or the new version.
"""

import re
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from isotherm.errors import MissingInputError
from isotherm.filesystem import (
    to_absolute_uri,
    discard,
    list_names,
    make_unique_folder,
    stamp,
)
from isotherm.functions.text import is_country_code
from isotherm.sources.journal import JsonJournal
from isotherm.sources.table_files import TableFiles, sql_string

# Table property holding the journal version that a catalog entry is synced to.
VERSION = "isotherm.version"
UNCOMMITTED_VERSION = 0

# Lossless widening conversions for each numeric type.
WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


def country_table_name(country: str, suffix: str) -> str:
    """Return the name of a per-country table, such as ``VM_raw``.

    Catalogs are case-insensitive, so lowercase codes are rejected to avoid table name collisions.
    """
    if not is_country_code(country):
        raise ValueError(f"A country code is two capital letters, not {country!r}")
    return f"{country}_{suffix}"


class Warehouse:
    """A database of file-backed tables. Opening it registers existing tables and views.

    ``location`` applies only if the database is not yet in the catalog. ``file_format`` and
    ``options`` are passed to Spark for new tables. Only one process may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.database = _validate_identifier(database)
        self.file_format = file_format
        self.options = dict(options or {})
        self._lock = threading.RLock()
        self._in_line: dict[str, int] = {}
        location_clause = (
            ""
            if location is None
            else f"LOCATION {sql_string(to_absolute_uri(spark, location))}"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        details = dict(spark.sql(f"DESCRIBE DATABASE `{database}`").collect())
        self.location = unquote(details["Location"])
        names = list_names(spark, f"{self.location}/_tables")
        # Register tables first, then views in definition order, as a view may depend on older ones.
        for name in sorted(
            names, key=lambda name: self._journal(name).latest().get("defined", 0)
        ):
            self._version(name)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_identifier(name)}`"

    def exists(self, name: str) -> bool:
        return self._version(name) is not None or self._is_listed(name)

    def table(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingInputError(
                f"The warehouse at {self.location} has no table {name}"
            )
        return self.spark.table(self.qualified(name))

    def files(self, name: str, version: int | None = None) -> TableFiles | None:
        """Return the manifest at ``version`` (default latest), or None if not a warehouse table."""
        version = version or self._version(name)
        record = self._journal(name).read(version) if version else {}
        return TableFiles.from_record(record["files"]) if "files" in record else None

    def unused_folders(self) -> list[str]:
        """List orphaned folders from replaced versions and failed writes, for manual cleanup.

        Call only while no job is writing. Tables that retain versions handle their own expiry.
        """
        names = list_names(self.spark, f"{self.location}/_tables")
        tables = {name: files for name in names if (files := self.files(name))}
        in_use = {
            base_path for files in tables.values() for base_path in files.by_write()
        }
        return [
            folder
            for name in tables
            if not self._journal(name).latest()["keeps_versions"]
            for subfolder in list_names(self.spark, f"{self.location}/{name}")
            if (
                folder := to_absolute_uri(
                    self.spark, f"{self.location}/{name}/{subfolder}"
                )
            )
            not in in_use
        ]

    def stamp(self, name: str) -> list[str]:
        """Return a fingerprint that changes whenever a warehouse table's data changes."""
        return [
            stamp(self.spark, folder)
            for folder in sorted(self._own_files(name).folders)
        ]

    def append(self, name: str, df: DataFrame, max_rows_per_file: int = 0) -> None:
        """Append ``df`` to a table, creating it if needed. Not idempotent: reruns add duplicates.

        Columns are matched by name, and those missing from ``df`` are null. Nothing is written if
        ``df`` has an extra column or an incompatible type. A table created by another tool is
        written through the catalog, and keeps its own layout and file sizes.
        """
        with self._lock:
            is_untracked = self._version(name) is None and self._is_listed(name)
        if is_untracked:
            _conform_to_schema(df, self.table(name).schema).write.insertInto(
                self.qualified(name)
            )
        else:
            files = self._unpartitioned(name, df.schema)
            writer = files.writer(_conform_to_schema(df, files.schema))
            writer.save(
                files.folder, mode="append", maxRecordsPerFile=max_rows_per_file
            )
            self.spark.catalog.refreshTable(self.qualified(name))

    def append_once(self, name: str, df: DataFrame, load_id: str) -> None:
        """Append ``df`` idempotently. Reusing a ``load_id`` overwrites only that load's rows.

        Each load has its own subfolder, so the table needs no extra column and an interrupted
        load can safely be retried.
        """
        files = self._unpartitioned(name, df.schema)
        folder = f"{files.folder}/load-{_validate_identifier(load_id)}"
        files.writer(_conform_to_schema(df, files.schema)).save(
            folder, mode="overwrite"
        )
        self.spark.catalog.refreshTable(self.qualified(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from it, and return the new table."""
        self.publish(name, self.stage(name, df, partition_by))
        return self.spark.table(self.qualified(name))

    def replace_matching(
        self, name: str, df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Like :meth:`replace`, but retain existing rows that have no match in ``keys_df``."""
        if self.exists(name):
            df = df.unionByName(
                self.table(name).join(keys_df, keys_df.columns, "left_anti")
            )
        return self.replace(name, df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        keep: Callable[..., bool] = lambda *values: True,
    ) -> DataFrame:
        """Like :meth:`replace`, but overwrite only the partitions present in ``df``. Other
        partitions are retained unless ``keep`` returns false for their values."""
        self.publish(name, self.stage(name, df, partition_by), keep)
        return self.spark.table(self.qualified(name))

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableFiles:
        """Write ``df`` to a new version folder, invisible to readers until :meth:`publish`."""
        self._own_files(name)
        table_folder = f"{self.location}/{name.lower()}"
        return TableFiles.write(
            df, table_folder, self.file_format, self.options, partition_by
        )

    def publish(
        self,
        name: str,
        files: TableFiles,
        keep: Callable[..., bool] | None = None,
        keeps_versions: bool = False,
    ) -> int:
        """Commit ``files`` plus existing partitions that satisfy ``keep``, and return the version.

        The previous version is retained for active readers. Unless ``keeps_versions`` is set,
        folders used only by the version before that are deleted, provided this process wrote them.
        """
        with self._lock:
            previous = self._own_files(name)
            if previous and keep:
                files = files.over(previous.only(keep))
            if files == previous:
                return self._version(name)
            record = {"files": files.to_record(), "keeps_versions": keeps_versions}
            version = self._journal(name).add(record)
            self._version(name)
            if (
                not keeps_versions
                and version > 2
                and (expired := self.files(name, version - 2))
            ):
                for folder in expired.folders - previous.folders - files.folders:
                    discard(self.spark, folder)
        return version

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view. ``query`` may reference only catalog tables."""
        with self._lock:
            record = self._journal(name).latest()
            if self._version(name) is None or record.get("query") != query:
                # Create the view first so that an invalid query is never committed to the journal.
                self._create_view(name, query, UNCOMMITTED_VERSION)
                record = {
                    "query": query,
                    "database": self.database,
                    "defined": time.time(),
                }
                self._mark(name, self._journal(name).add(record), "VIEW")

    def _journal(self, name: str) -> JsonJournal:
        return JsonJournal(
            self.spark, f"{self.location}/_tables/{_validate_identifier(name).lower()}"
        )

    def _is_listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _own_files(self, name: str) -> TableFiles | None:
        with self._lock:
            files = self.files(name)
            if files is None and self._is_listed(name):
                raise ValueError(
                    f"{name} is a view or was made elsewhere; it takes only appends"
                )
        return files

    def _unpartitioned(self, name: str, schema: StructType) -> TableFiles:
        """Return an unpartitioned table's manifest for appending, creating the table if needed."""
        with self._lock:
            if (files := self._own_files(name)) is None:
                table_folder = f"{self.location}/{name.lower()}"
                folder = make_unique_folder(self.spark, table_folder, "version")
                layout = (self.file_format, self.options, [], folder, {(): folder})
                self.publish(name, files := TableFiles(schema.toNullable(), *layout))
        if files.partition_by:
            raise ValueError(f"{name} is replaced by partition, not appended to")
        return files

    def _version(self, name: str) -> int | None:
        """Sync the catalog entry with the journal and return the current version.

        Return None if the journal is empty or another tool has since replaced the catalog entry.
        """
        with self._lock:
            latest_version = max(self._journal(name).numbers(), default=None)
            if latest_version is None:
                return None
            if not self._is_listed(name):
                catalog_version = UNCOMMITTED_VERSION
            elif self._in_line.get(name.lower()) == latest_version:
                return latest_version
            else:
                props = dict(
                    self.spark.sql(
                        f"SHOW TBLPROPERTIES {self.qualified(name)}"
                    ).collect()
                )
                if VERSION not in props:
                    return None
                catalog_version = int(props[VERSION])
            if catalog_version != latest_version:
                self._register(name, latest_version, catalog_version)
            self._in_line[name.lower()] = latest_version
            return latest_version

    def _register(self, name: str, version: int, catalog_version: int) -> None:
        table = self.qualified(name)
        record = self._journal(name).read(version)
        if "query" in record:
            query = record["query"].replace(
                f"`{record['database']}`.", f"`{self.database}`."
            )
            return self._create_view(name, query, version)
        files = TableFiles.from_record(record["files"])
        existing = (
            None
            if catalog_version == UNCOMMITTED_VERSION
            else self.files(name, catalog_version)
        )
        if existing and existing.definition == files.definition:
            self._mark(name, UNCOMMITTED_VERSION)
            statements = list(files.repoint_statements(table, existing.partitions))
        else:
            statements = list(files.repoint_statements(table, {}))
            if self._is_listed(name):
                self.spark.sql(f"DROP TABLE {table}")
            props_clause = _version_clause(
                UNCOMMITTED_VERSION if statements else version
            )
            self.spark.sql(files.create_statement(table, props_clause))
        for statement in statements:
            self.spark.sql(statement)
        if existing or statements:
            self._mark(name, version)

    def _create_view(self, name: str, query: str, version: int) -> None:
        props_clause = _version_clause(version)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {props_clause} AS {query}"
        )

    def _mark(self, name: str, version: int, object_type: str = "TABLE") -> None:
        self.spark.sql(
            f"ALTER {object_type} {self.qualified(name)} SET {_version_clause(version)}"
        )


def _version_clause(version: int) -> str:
    return f"TBLPROPERTIES ('{VERSION}' = '{version:d}')"


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for name, dtype in df.dtypes:
        if target_types.get(name.lower()) not in {dtype, *WIDER_TYPES.get(dtype, ())}:
            raise ValueError(
                f"The columns {schema.simpleString()} cannot hold {name} {dtype}"
            )
    input_cols = {name.lower(): df[name] for name in df.columns}
    return df.select(
        [
            input_cols.get(f.name.lower(), lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A name may hold only letters, digits and underscores, not {name!r}"
        )
    return name
