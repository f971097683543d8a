"""Streaming consumers of the ride topic: one writes to the ride table, the other to the raw archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.operators.lines import to_archive_lines, unarchivable
from cabledger.operators.parsing import (
    is_valid_ride,
    filter_valid_rides,
    filter_invalid_rides,
    parse_lines,
    parse_messages,
)
from cabledger.schemas import RIDE_FIELDS
from cabledger.session import cached
from cabledger.sources import dataset
from cabledger.sources.archive import SMALL_FILE_LINES
from cabledger.sources.stores import Stores
from cabledger.streaming.runner import start, wait

log = logging.getLogger(__name__)


def store_rides(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Append each ride with a positive fare to the ride table, exactly once; quarantine incomplete ones."""
    rides_table = stores.rides
    quarantine_table = stores.quarantine

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            rides_table.append(filter_valid_rides(batch_df), batch_name)
            quarantine_table.append(filter_invalid_rides(batch_df), batch_name)

    # Only quarantined rides need the raw payload, so null it for valid rides to keep it out of the cache.
    invalid_payload = when(~is_valid_ride(), col("value"))
    positive_fare_df = (
        parse_messages(messages)
        .where(col("fare_amount") > 0)
        .withColumn("value", invalid_payload)
    )
    return start(positive_fare_df, stores.progress("rides"), write_batch, every)


def archive_messages(
    messages: DataFrame,
    stores: Stores,
    every: str | None = None,
    carry_on: bool = False,
) -> StreamingQuery:
    """Archive each message as one line, exactly once; route messages without text to the unarchivable table.

    A failed upload stops the query. With ``carry_on``, its lines are saved for `upload_pending_batches` instead.
    """
    archive = stores.archive
    unarchivable_table = stores.unarchivable

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            unarchivable_table.append(unarchivable(batch_df), batch_name)
            try:
                archive.append(to_archive_lines(batch_df), batch_name)
            except Exception as error:
                if not carry_on:
                    raise
                log.error(
                    "could not archive batch %s, so its lines are kept for later: %s",
                    batch_name,
                    error,
                )
                stores.undelivered.append(to_archive_lines(batch_df), batch_name)

    return start(messages, stores.progress("archive"), write_batch, every)


def upload_pending_batches(stores: Stores) -> int:
    """Upload undelivered batches that are still missing from the archive, and return the number uploaded."""
    pending = sorted(stores.undelivered.loads().keys() - stores.archive.loads().keys())
    for batch_name in pending:
        stores.archive.append(
            stores.undelivered.read_load(stores.undelivered.find_load(batch_name)),
            batch_name,
        )
    log.info("delivered %d kept batches", len(pending))
    return len(pending)


def fan_out(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> list[StreamingQuery]:
    """Start both consumers. Each has its own checkpoint, so either can stop or lag independently."""
    return [
        store_rides(messages, stores, every),
        archive_messages(messages, stores, every),
    ]


def compare_stores(stores: Stores) -> DataFrame:
    """Count ``archived`` lines and ``stored`` rides by status."""
    archived_df = parse_lines(stores.archive.read()).select(
        "status", lit(True).alias("in_archive")
    )
    stored_df = stores.rides.read().select("status", lit(False).alias("in_archive"))
    return (
        archived_df.unionByName(stored_df)
        .groupBy("status")
        .agg(
            count_if("in_archive").alias("archived"),
            count_if(~col("in_archive")).alias("stored"),
        )
    )


def stream_rides_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty ride table and return its rows."""
    stores = Stores.fresh(spark, "rides")
    wait(store_rides(dataset.topic(data_dir).stream(spark), stores))
    return stores.rides.read().select(*RIDE_FIELDS, "event_date")


def archive_raw_messages(
    spark: SparkSession, data_dir: str, lines_per_file: int = SMALL_FILE_LINES
) -> DataFrame:
    """Stream the topic into an empty archive as small files and return its lines."""
    stores = Stores.fresh(spark, "archive", lines_per_file)
    wait(archive_messages(dataset.topic(data_dir).stream(spark), stores))
    return stores.archive.read().select("line")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers concurrently and return each sink's record counts by status."""
    stores = Stores.fresh(spark, "fanout")
    wait(*fan_out(dataset.topic(data_dir).stream(spark), stores))
    return compare_stores(stores)
