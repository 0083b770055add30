"""Start streaming queries with the configuration and guarantees shared by all streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.frames import create_small_dataframe

# Late data is always accepted, so no watermark evicts state and it must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval`` (e.g. ``"1 minute"``); if None, process the backlog and stop."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and id to ``write_batch``.

    After a restart, the last batch may be replayed with the same id and rows, so ``write_batch``
    must be idempotent. The checkpoint is stored in ``folder``, next to the tables that depend on
    its batch ids.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation: state is only committed as the batch is read, which a join may skip.
            batch_df.count()
            # Rebind the batch to the outer session. A stateful stream's own session disables
            # adaptive query execution, and therefore skew handling.
            write_batch(
                create_small_dataframe(spark, [], batch_df.schema).union(batch_df),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    with _start_lock, _state_defaults(spark):
        return with_trigger(writer, interval).start()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query clones the session.

    State partitions are fixed on first start and never coalesced, so their number defaults to the
    core count.
    """
    defaults = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)
