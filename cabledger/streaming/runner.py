"""Start streaming queries, assign batch names that are stable across restarts, and await termination."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabledger.session import default_settings, is_local
from cabledger.sources.tables import AppendTable, KeyedTable

log = logging.getLogger(__name__)

LOADS_BETWEEN_COMPACTIONS = 100

_POLL_SECONDS = 1.0

# Keep state off-heap in RocksDB, with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_name)`` per micro-batch, saving offsets and state in ``checkpoint_dir``.

    Batch names are unique across queries and stay the same when a batch is replayed after a failure.
    If ``write_batch`` raises, the query stops and the batch is not committed.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError(
                "cannot tell which reader a batch belongs to; leave PYSPARK_PIN_THREAD on"
            )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition opens a state store, and Spark's default of 200 brings no benefit on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, defaults):
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def append_and_compact(
    table: AppendTable, batch_df: DataFrame, batch_name: str
) -> None:
    """Append a batch and periodically compact the table. The calling query must be the table's only writer."""
    table.append(batch_df, batch_name)
    batch_id = int(batch_name.rpartition("-")[2])
    if (batch_id + 1) % LOADS_BETWEEN_COMPACTIONS == 0:
        table.compact()


def start_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation in each batch."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.holds(batch_name):
            # Spark commits state while evaluating a batch, so even an already written batch must be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            append_and_compact(table, batch_df, batch_name)

    return start(aggregate_df, checkpoint_dir, write_batch, every, "update")


def wait(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Block until all queries terminate or ``stop`` is set, then stop any that are still active.

    A failed query does not stop the others; its error is raised once they have also terminated.
    """
    try:
        while (active := [query for query in queries if query.isActive]) and not (
            stop and stop.is_set()
        ):
            with suppress(StreamingQueryException):
                active[0].awaitTermination(_POLL_SECONDS)
            for query in active:
                if query.exception():
                    log.error(
                        "reader %s failed; its last batch does not count as done",
                        query.id,
                    )
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if error := query.exception():
            raise error
