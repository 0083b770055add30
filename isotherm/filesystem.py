"""File system helpers for any Hadoop-compatible URI."""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import SparkSession

# Files and folders that this process created and is therefore allowed to delete.
_made_here: set[str] = set()


class FileEntry(NamedTuple):
    path: str
    size: int
    modified: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or have no scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted names in ``folder``, skipping those hidden to Spark; empty if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        sorted(name for name, _, _ in _iter_visible_entries(fs, hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Recursively list the files that Spark would read at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)

    def walk(folder) -> Iterator[FileEntry]:
        for _, child, status in _iter_visible_entries(fs, folder):
            if status.isDirectory():
                yield from walk(child)
            else:
                yield FileEntry(
                    child.toString(), status.getLen(), status.getModificationTime()
                )

    return sorted(walk(hadoop_path)) if fs.exists(hadoop_path) else []


def stamp(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at or under ``path`` to detect additions, deletions and rewrites."""
    return digest(list_files(spark, path))


def digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]


def read_trailing_long(spark: SparkSession, file: FileEntry) -> int:
    """Read the last eight bytes of a file as a long; return 0 if the file is shorter."""
    if file.size < 8:
        return 0
    fs, hadoop_path = _resolve_path(spark, file.path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(file.size - 8)
        return stream.readLong()
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has written {path}")
    _made_here.add(path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_unique_folder(
    spark: SparkSession, parent: str, prefix: str, temporary: bool = False
) -> str:
    """Create a uniquely named folder in ``parent``, deleted when Spark exits if ``temporary``."""
    fs, hadoop_path = _resolve_path(
        spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    path = fs.makeQualified(hadoop_path).toString()
    _made_here.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this process created it or an ancestor; return whether it was deleted.

    Other paths are never deleted, regardless of what a caller or stored metadata says about them.
    """
    parts = path.split("/")
    if ".." in parts or _made_here.isdisjoint(accumulate(parts, "{}/{}".format)):
        return False
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
    _made_here.discard(path)
    return True


def _iter_visible_entries(fs, folder) -> Iterator[tuple]:
    for status in fs.listStatus(folder):
        child = status.getPath()
        if not (name := child.getName()).startswith((".", "_")):
            yield name, child, status
