"""Compaction of the small files that repeated appends leave in a lake. Rows are unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from isotherm.filesystem import discard, make_unique_folder
from isotherm.frames import create_small_dataframe
from isotherm.partitioning import estimate_task_count
from isotherm.sources.lake import LAKE_SCHEMA, PARTITION_COLUMNS, Lake

ROWS_PER_FILE = 500_000
ROWS_PER_RUN = 10_000


def file_counts(lake: Lake) -> DataFrame:
    """Return a snapshot of the ``files`` and ``rows`` counts per ``fileYear`` and ``countryCode``.

    No data columns are read, and only one small row per partition is collected.
    """
    counts = []
    if lake.years():
        partitions = _stored(lake, LAKE_SCHEMA).groupBy(PARTITION_COLUMNS)
        file_count = count_if(col("_metadata.row_index") == 0)
        counts = partitions.agg(file_count, count("*")).collect()
    schema = "fileYear int, countryCode string, files bigint, rows bigint"
    return create_small_dataframe(lake.spark, counts, schema)


def compact(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the partitions that have more than one file per ``rows_per_file`` rows.

    Overwriting a partition is not atomic, so its rows are staged first. From then on the lake
    rejects other writes; if the job is interrupted, writes stay blocked until a rerun completes.
    """
    lake.require_batch_fed()
    _finish(lake)
    target_files = ceil(col("rows") / rows_per_file)
    fragmented = file_counts(lake).filter(col("files") > target_files)
    # Filtering only on partition columns enables partition pruning.
    partition_hash = xxhash64(*PARTITION_COLUMNS)
    if not (hashes := [row[0] for row in fragmented.select(partition_hash).collect()]):
        return
    partition_key = struct(*PARTITION_COLUMNS).alias("_folder")
    partition_targets = broadcast(
        fragmented.select(partition_key, target_files.alias("_pieces"))
    )
    # Keep chunks of consecutive rows together and distribute them evenly, regardless of content.
    chunk_id = F.hash("_metadata.file_name") + expr(
        f"_metadata.row_index div {ROWS_PER_RUN}"
    )
    lake.compactions.supersede({"copy": None})
    staging_path = make_unique_folder(lake.spark, lake.root, "compacting")
    (
        _stored(lake, _read_merged_schema(lake))
        .filter(partition_hash.isin(hashes))
        .select("*", partition_key, chunk_id.alias("_piece"))
        .join(partition_targets, "_folder")
        .withColumn("_piece", pmod("_piece", "_pieces"))
        .drop("_folder", "_pieces")
        # Small files let all cores read the staged data in parallel, however well it compresses.
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
        .parquet(staging_path, mode="append")
    )
    lake.compactions.supersede({"copy": staging_path})
    _finish(lake)


def _finish(lake: Lake) -> None:
    if not (pending := lake.compactions.latest()):
        return
    if staging_path := pending["copy"]:
        staged = lake.spark.read.parquet(staging_path)
        (
            staged.repartition(
                estimate_task_count(lake.spark, staged.count()),
                *PARTITION_COLUMNS,
                "_piece",
            )
            .drop("_piece")
            .sortWithinPartitions(*PARTITION_COLUMNS, "Element")
            .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            .parquet(
                lake.observations_path, mode="overwrite", partitionBy=PARTITION_COLUMNS
            )
        )
    lake.compactions.supersede({})
    if staging_path:
        discard(lake.spark, staging_path)


def _stored(lake: Lake, schema: StructType) -> DataFrame:
    return lake.spark.read.schema(schema).parquet(lake.observations_path)


def _read_merged_schema(lake: Lake) -> StructType:
    """Return the merged schema of all files, since other tools may have added columns."""
    merged_schema = lake.spark.read.parquet(
        lake.observations_path, mergeSchema=True
    ).schema
    data_fields = [
        field for field in merged_schema if field.name not in PARTITION_COLUMNS
    ]
    return StructType(data_fields + [LAKE_SCHEMA[name] for name in PARTITION_COLUMNS])
