"""Track the folders of a table version and generate the DDL to register them in a catalog."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from isotherm.filesystem import list_names, make_unique_folder
from isotherm.frames import create_small_dataframe

# Spark's placeholder for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition column values that identify one partition.
PartitionValues = tuple[int | str | None, ...]


def sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def list_partitions(
    spark: SparkSession, folder: str, fields: Sequence[StructField]
) -> dict[PartitionValues, str]:
    """Map partition values to their paths under ``folder``, without opening any files."""
    if not fields:
        return {(): folder}
    partitions = {}
    for name in list_names(spark, folder):
        raw_value = name.partition("=")[2]
        parse = int if isinstance(fields[0].dataType, IntegralType) else unquote
        value = None if raw_value == NULL_PARTITION else parse(raw_value)
        for child_values, path in list_partitions(
            spark, f"{folder}/{name}", fields[1:]
        ).items():
            partitions[(value, *child_values)] = path
    return partitions


@dataclass(frozen=True)
class TableFiles:
    """Manifest of a table version written to ``folder``; ``partitions`` may point to older folders.

    An unpartitioned table has the single partition ``()``.
    """

    schema: StructType
    file_format: str
    options: dict[str, str]
    partition_by: list[str]
    folder: str
    partitions: dict[PartitionValues, str]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        parent: str,
        file_format: str,
        options: Mapping[str, str],
        partition_by: Sequence[str],
    ) -> "TableFiles":
        """Write ``df`` to a new folder under ``parent`` without affecting concurrent readers."""
        spark = df.sparkSession
        schema = df.schema.toNullable()
        folder = make_unique_folder(spark, parent, "version")
        files = cls(schema, file_format, dict(options), list(partition_by), folder, {})
        files.writer(df).save(folder, mode="append", partitionBy=files.partition_by)
        partition_fields = [schema[name] for name in partition_by]
        return replace(
            files, partitions=list_partitions(spark, folder, partition_fields)
        )

    @classmethod
    def from_record(cls, record: dict) -> "TableFiles":
        partitions = {tuple(values): folder for values, folder in record["partitions"]}
        schema = StructType.fromJson(record["schema"])
        return cls(**record | {"schema": schema, "partitions": partitions})

    def to_record(self) -> dict:
        encoded = {
            "schema": self.schema.jsonValue(),
            "partitions": list(self.partitions.items()),
        }
        return vars(self) | encoded

    @property
    def folders(self) -> set[str]:
        return set(self.partitions.values())

    @property
    def definition(self) -> tuple:
        """The settings that a catalog cannot change without recreating the table."""
        return (
            self.schema.simpleString(),
            self.file_format,
            self.options,
            self.partition_by,
        )

    def only(self, predicate: Callable[..., bool]) -> "TableFiles":
        """Return a copy with only the partitions whose values satisfy ``predicate``."""
        selected = {
            values: path
            for values, path in self.partitions.items()
            if predicate(*values)
        }
        return replace(self, partitions=selected)

    def over(self, previous: "TableFiles") -> "TableFiles":
        """Merge with the partitions of ``previous``, preferring this version's on conflict."""
        if previous.partitions and previous.definition != self.definition:
            raise ValueError(
                f"Partitions of {self.definition} do not fit {previous.definition}"
            )
        return replace(self, partitions=previous.partitions | self.partitions)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.options)

    def by_write(self) -> dict[str, list[str]]:
        """Group partition folders by the base path of the version that wrote them."""
        grouped: dict[str, list[str]] = {}
        for folder in self.partitions.values():
            grouped.setdefault(
                folder.rsplit("/", len(self.partition_by))[0], []
            ).append(folder)
        return grouped

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version directly from its files, bypassing the catalog."""
        dfs = [
            spark.read.options(**self.options, basePath=base_path)
            .load(
                folders,
                self.file_format,
                self.schema,
                recursiveFileLookup=not self.partition_by,
            )
            .select(self.schema.names)
            for base_path, folders in self.by_write().items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_small_dataframe(spark, [], self.schema)
        )

    def create_statement(self, table: str, properties: str) -> str:
        """Return DDL for an external table with no partitions yet. Dropping it deletes no files."""
        options = self.options | (
            {} if self.partition_by else {"recursiveFileLookup": "true"}
        )
        options_sql = ", ".join(
            " ".join(map(sql_string, option)) for option in options.items()
        )
        clauses = [
            f"CREATE TABLE {table} ({self.schema.toDDL()}) USING {self.file_format}",
            options_sql and f"OPTIONS ({options_sql})",
            self.partition_by and f"PARTITIONED BY ({', '.join(self.partition_by)})",
            f"LOCATION {sql_string(self.folder)} {properties}",
        ]
        return " ".join(filter(None, clauses))

    def repoint_statements(
        self, table: str, existing: Mapping[PartitionValues, str]
    ) -> Iterator[str]:
        """Yield the DDL to update a table from its ``existing`` partitions to this version's.

        Retained partitions are relocated in place, so none is missing during the update.
        """

        def format_spec(values: PartitionValues) -> str:
            literals = [
                "NULL" if value is None else sql_string(str(value)) for value in values
            ]
            assignments = ", ".join(map(" = ".join, zip(self.partition_by, literals)))
            return f"PARTITION ({assignments})" if values else ""

        add_clauses = []
        for values, folder in self.partitions.items():
            if values and values not in existing:
                add_clauses.append(
                    f"{format_spec(values)} LOCATION {sql_string(folder)}"
                )
            elif existing.get(values, folder) != folder:
                yield f"ALTER TABLE {table} {format_spec(values)} SET LOCATION {sql_string(folder)}"
        if add_clauses:
            yield f"ALTER TABLE {table} ADD {' '.join(add_clauses)}"
        if stale_partitions := existing.keys() - self.partitions.keys():
            yield f"ALTER TABLE {table} DROP {', '.join(map(format_spec, stale_partitions))}"
