"""Parquet tables that support exactly-once streaming writes.

Each micro-batch writes to a folder named after its id, which readers ignore until it is committed.
A batch that is replayed after a restart replaces its first attempt.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from isotherm.filesystem import discard, exists, list_names, make_unique_folder
from isotherm.frames import create_small_dataframe
from isotherm.sources.journal import JsonJournal

LAYOUT_COLUMNS = ["batch", "live", "bucket", "period"]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch. ``schema`` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(StructType.fromDDL(self.schema).names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .mode("overwrite")
            .parquet(self._folder(batch_id))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batches with an id less than ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in order. Only the latest batch can be incomplete."""
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in list_names(self.spark, self.path)
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        if batch_ids and not exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[self._folder(batch_id) for batch_id in batch_ids])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class PartitionSegment(NamedTuple):
    """The data that one batch wrote to one partition. ``batch`` is the batch's folder path."""

    batch: str
    bucket: int
    period: int

    @property
    def part(self) -> str:
        return f"{self.bucket}_{self.period}"

    @property
    def folder(self) -> str:
        return f"{self.batch}/part={self.part}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Rows are partitioned by hashing the first key column into ``buckets`` buckets, and by the
    integer SQL expression ``period``. A batch appends a segment only to the partitions it changes,
    and reads return the latest version of each key. A partition that reaches ``compact_every``
    segments is compacted into one, so writes never scan or rewrite unchanged partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: str = "0"
    buckets: int = 1
    compact_every: int = 16

    def write(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``.

        ``removed`` must include the columns that ``period`` references, with their stored values.
        A batch that is already committed is skipped.
        """
        committed_ids = self._journal.numbers()
        if batch_id in committed_ids:
            return
        versions = self._filed(df.select(self._columns), batch_id, live=True)
        if removed is not None:
            tombstones = self._filed(removed, batch_id, live=False).select(
                *self.keys, *LAYOUT_COLUMNS
            )
            versions = versions.unionByName(tombstones, allowMissingColumns=True)
        existing_segments = self._pieces(batch_id)
        segment_counts = Counter(seg.part for seg in existing_segments)
        to_compact = [
            seg
            for seg in existing_segments
            if segment_counts[seg.part] >= self.compact_every
        ]
        if to_compact or removed is not None:
            versions = self._newest(versions.unionByName(self._read(to_compact)))
        folder = make_unique_folder(self.spark, self.path, f"batch-{batch_id}")
        (
            versions.withColumn("part", concat_ws("_", "bucket", "period"))
            # A tombstone is only needed while an older segment may still contain the key.
            .filter(col("live") | ~col("part").isin({seg.part for seg in to_compact}))
            .hint("rebalance", "part")
            .write.parquet(folder, mode="append", partitionBy="part")
        )
        segments = [
            seg
            for seg in existing_segments
            if segment_counts[seg.part] < self.compact_every
        ]
        for name in list_names(self.spark, folder):
            segments.append(
                PartitionSegment(
                    folder, *map(int, name.removeprefix("part=").split("_"))
                )
            )
        self._journal.add({"layout": self._layout, "pieces": segments}, batch_id)
        if len(committed_ids) > 1:
            self._tidy(committed_ids[-2], still_needed=existing_segments)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before`` (the latest or a future one).

        ``matching`` filters by key and prunes buckets. It must contain the first key column and may
        contain others. If it has a ``since`` column, earlier periods may be pruned as well.
        """
        segments = self._pieces(before)
        if matching is not None and segments:
            since = (
                F.min("since") if "since" in matching.columns else F.min(lit(-math.inf))
            )
            min_period_by_bucket = dict(
                matching.groupBy(self._bucket).agg(since).collect()
            )
            segments = [
                seg
                for seg in segments
                if seg.period >= min_period_by_bucket.get(seg.bucket, math.inf)
            ]
        versions = self._read(segments)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            versions = versions.join(matching, join_keys, "left_semi")
        if len(segments) > len({seg.part for seg in segments}):
            versions = self._newest(versions)
        return versions.filter("live").select(self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _stored(self) -> StructType:
        layout_ddl = "batch bigint, live boolean, bucket int, period int"
        return StructType.fromDDL(f"{self.schema}, {layout_ddl}")

    @property
    def _bucket(self) -> Column:
        return pmod(F.hash(self.keys[0]), lit(self.buckets))

    @property
    def _layout(self) -> list:
        return [self.keys[0], self.buckets, self.period]

    @property
    def _journal(self) -> JsonJournal:
        """The commit log, which maps each committed batch id to the table's segments at the time."""
        return JsonJournal(self.spark, f"{self.path}/_batches")

    def _filed(self, df: DataFrame, batch_id: int, live: bool) -> DataFrame:
        period = zeroifnull(expr(self.period)).cast("int")
        layout_exprs = [lit(batch_id).cast("long"), lit(live), self._bucket, period]
        return df.withColumns(dict(zip(LAYOUT_COLUMNS, layout_exprs)))

    def _pieces(self, before: int | None) -> list[PartitionSegment]:
        batch_ids = [
            batch_id
            for batch_id in self._journal.numbers()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return []
        commit = self._journal.read(batch_ids[-1])
        if commit["layout"] != self._layout:
            raise ValueError(
                f"{self.path} is laid out by {commit['layout']}, not {self._layout}"
            )
        return [PartitionSegment(*seg) for seg in commit["pieces"]]

    def _read(self, segments: Sequence[PartitionSegment]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.spark, [], self._stored)
        reader = self.spark.read.schema(self._stored).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[seg.folder for seg in segments])

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._stored.names), struct("batch", "live")).alias(
            "newest"
        )
        return versions.groupBy(*self.keys, "period").agg(latest).select("newest.*")

    def _tidy(self, batch_id: int, still_needed: Sequence[PartitionSegment]) -> None:
        """Delete segments superseded by compaction after ``batch_id``, if this process wrote them."""
        active_batches = {seg.batch for seg in still_needed}
        for seg in set(self._pieces(batch_id + 1)).difference(still_needed):
            discard(
                self.spark, seg.folder if seg.batch in active_batches else seg.batch
            )
        self._journal.forget(batch_id)
