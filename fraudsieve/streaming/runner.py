"""Start streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.sources.upserts import UpsertTable
from fraudsieve.sources.versions import VersionedFolder

# Late data is never dropped, so state keyed by request or batch is unbounded; RocksDB stores it on disk.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies the session config at startup."""
    with _query_start_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    folder: VersionedFolder,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Call ``write_batch(df, tag)`` for each micro-batch; it must commit one version of ``folder`` with that tag.

    Spark may replay the last micro-batch on restart; the tag shows whether it was already committed. ``every`` sets
    a processing-time trigger, such as ``"10 seconds"``. Without it, the query processes available data and stops.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        latest_version = folder.newest()
        if latest_version and latest_version.tag == tag:
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, tag)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_idempotently)
        .trigger(**trigger)
    )
    with _apply_default_conf(
        stream_df.sparkSession, LARGE_STATE_CONF if large_state else {}
    ):
        return writer.option("checkpointLocation", f"{folder.root}/_checkpoint").start()


def start_upsert_stream(
    agg_df: DataFrame,
    table: UpsertTable,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a table."""
    return start(agg_df, table.folder, table.apply, "update", every, large_state)
