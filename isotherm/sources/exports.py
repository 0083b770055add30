"""CSV and Parquet exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("csv_gzip", "parquet")

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, file_format: str = "csv_gzip") -> None:
    """Write ``df`` to a folder, overwriting any existing export.

    In CSV a null is an empty field and an empty string is ``""``, so they remain distinguishable.
    """
    _check_format(file_format)
    writer = df.write.mode("overwrite")
    if file_format == "parquet":
        writer.parquet(path)
    else:
        writer.options(**CSV_DIALECT).csv(path, compression="gzip")


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv_gzip"
) -> DataFrame:
    """Read the output of :func:`write_export`; ``path`` may also be a single part file."""
    _check_format(file_format)
    reader = spark.read.schema(schema)
    if file_format == "parquet":
        return reader.parquet(path)
    # Spark reads unquoted empty fields as null, as well as any text equal to nullValue (by default
    # the empty string). A sentinel that no export contains preserves quoted empty strings.
    return reader.options(**CSV_DIALECT).csv(
        path, multiLine=True, nullValue=uuid.uuid4().hex
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"The export format is one of {FORMATS}, not {file_format!r}")
