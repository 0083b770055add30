"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from isotherm.filesystem import discard, make_unique_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotherm-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is kept until the application exits."""
    return make_unique_folder(spark, shared_folder(spark), "isotherm", temporary=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint, but also gives the optimizer accurate size
    statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.parquet(folder, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Eagerly delete the files behind :func:`materialize` results, which must no longer be in use.

    Any other DataFrame is ignored.
    """
    for df in dfs:
        if df in _folders:
            discard(df.sparkSession, _folders.pop(df))
